"""Headed CSV text tables: a lossless export format and the legacy layout.

Lossless export: RFC 4180 quoting (inner quotes doubled), no trimming of
blanks, multi-line fields, microsecond ISO-8601 timestamps with zone. A NULL
is written as an unquoted empty field and an empty string as ``""``; on read
the two are told apart because the unquoted empty field is mapped to a
marker that only NULL produces (a field holding exactly one NUL character
would read back as NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_NULL_ON_READ = "\u0000"


def write_csv_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as headed CSV files (no row-index column) to a new folder."""
    df.write.mode("errorifexists").options(**_COMMON).option("nullValue", "").option("emptyValue", '""').csv(path)
    return path


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by :func:`write_csv_table` with declared types."""
    return spark.read.schema(schema).options(**_COMMON).option("nullValue", _NULL_ON_READ).csv(path)


def read_legacy_csv(spark: SparkSession, path: str, schema: T.StructType, index_column: str = "_row_index") -> DataFrame:
    """Read fact tables in the legacy CSV layout: a header whose first name is
    empty, a row-index column before the data columns, booleans written
    ``True``/``False``, NULL as an empty field, ISO-8601 UTC timestamps and
    RFC 4180 quoting. Columns are matched by position to ``schema``; the
    index column is dropped. The layout cannot tell an empty string from
    NULL, so both read as NULL."""
    with_index = T.StructType([T.StructField(index_column, T.LongType(), True), *schema.fields])
    opts = dict(_COMMON)
    opts["timestampFormat"] = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
    frame = (
        spark.read.schema(with_index)
        .options(**opts)
        .option("enforceSchema", "true")
        .option("nullValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return frame.drop(index_column)
