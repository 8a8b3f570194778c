"""Keep-first deduplication and latest-record selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the first by ``order_by``. NULL keys form one
    group. Spark plans this as a per-partition group limit before the
    shuffle, so a hot key is trimmed map-side."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_per_key(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """For each ``key`` the ``order_cols`` of its greatest row by those
    columns (compared left to right). One aggregate with map-side combining,
    so a key holding a large share of the rows costs one row per partition
    in the shuffle."""
    latest = F.max(F.struct(*[F.col(c) for c in order_cols]))
    fields = [F.col(f"_latest.{c}").alias(c) for c in order_cols]
    return df.groupBy(key).agg(latest.alias("_latest")).select(key, *fields)
