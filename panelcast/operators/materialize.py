"""Materialising a frame that several branches of a plan read."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for all later readers.

    With a shared checkpoint folder configured the rows are written there and
    the lineage is cut, so a lost executor costs a re-read, not a recompute
    of the whole plan. Without one the rows are persisted to executor memory
    and disk, and lost blocks are recomputed from the plan."""
    spark = df.sparkSession
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return df.checkpoint(eager=True)
    persisted = df.persist(StorageLevel.MEMORY_AND_DISK)
    persisted.count()
    return persisted
