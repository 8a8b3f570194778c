"""Partitioned tables that change by snapshots.

A snapshot is a small table naming the folder that holds each partition. A change writes the new
partitions into a folder of its own and then a new snapshot that points to them; only that last
write makes the change visible. A job that stops anywhere before leaves the table as it was, other
partitions' files are never touched, and a partition without rows is simply not named any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.sources.store import current_version, read_current, write_version

SNAPSHOT = "part long, folder string"
# Spark's folder name for the partition of rows without a value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _folders(spark: SparkSession, table_dir: str) -> dict[int | None, str]:
    """Partition values with their folders, relative to the table. There are as many as partitions."""
    if current_version(spark, f"{table_dir}/snapshots") is None:
        return {}
    return {r.part: r.folder for r in read_current(spark, f"{table_dir}/snapshots", SNAPSHOT).collect()}


def stored_partitions(spark: SparkSession, table_dir: str) -> dict[int | None, str]:
    """The partitions of the current snapshot with their folders."""
    return {part: f"{table_dir}/{at}" for part, at in _folders(spark, table_dir).items()}


def replace_partitions(rows: DataFrame, table_dir: str, by: str, replaced: Sequence[int] | None = None) -> None:
    """Put `rows` in place of the `replaced` partitions (all, if None) of the table.

    `by` names the whole-number column that gives a row's partition; its values must be among those
    replaced. Rows where it is NULL are a partition too. Rows may come from the table itself.
    """
    spark = rows.sparkSession
    folder = f"files/{uuid.uuid4().hex}"
    rows.withColumn("_part", F.col(by).cast("long")).write.partitionBy("_part").parquet(f"{table_dir}/{folder}")
    written = spark.read.schema(T.StructType([T.StructField("_part", T.LongType())])).parquet(f"{table_dir}/{folder}")
    named = {r[0]: NO_VALUE if r[0] is None else r[0] for r in written.distinct().collect()}
    new = {part: f"{folder}/_part={name}" for part, name in named.items()}
    old = {} if replaced is None else _folders(spark, table_dir)
    unasked = set(new) - set(replaced if replaced is not None else new)
    if unasked:
        raise ValueError(f"rows outside the replaced partitions: {list(unasked)[:5]}")
    kept = {part: at for part, at in old.items() if part not in set(replaced or ())}
    write_version(spark.createDataFrame(list((kept | new).items()), SNAPSHOT).coalesce(1), f"{table_dir}/snapshots")


def read_partitions(
    spark: SparkSession, table_dir: str, schema: T.StructType, parts: Sequence[int] | None = None
) -> DataFrame:
    """The rows of the current snapshot, or of some of its partitions."""
    folders = stored_partitions(spark, table_dir)
    paths = [at for part, at in folders.items() if parts is None or part in set(parts)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
