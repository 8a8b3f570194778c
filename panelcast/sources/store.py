"""Writing and reading the jobs' own tables.

Tables are Parquet folders. A write lands in a folder the run chose; a folder
that already holds a finished table is never silently clobbered, so a rerun
or resumed run writes next to earlier output instead of over it.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_finished_table(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new Parquet table at ``path``; fails if a table is
    already there."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table kept in ``table_dir``. The
    version folder is named by its UTC start time, so the newest finished
    version is the current table; a failed write never becomes current and
    earlier versions are left as they are."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return write_table(df, f"{table_dir.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:8]}", partition_by)


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """The newest finished version folder in ``table_dir``, or None."""
    base = table_dir.rstrip("/")
    for name in reversed(list_children(spark, base)):
        if name.startswith("v-") and is_finished_table(spark, f"{base}/{name}"):
            return f"{base}/{name}"
    return None


def read_current(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    """The current version of the table kept in ``table_dir``."""
    path = current_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no finished version of a table in {table_dir}")
    return read_table(spark, path, schema)
