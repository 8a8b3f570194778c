"""Table checks: schema and value rules, profiles and period gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def validate_columns(
    df: DataFrame,
    expected: T.StructType,
    nullable: Sequence[str] = (),
    ranges: dict[str, tuple[int, int]] | None = None,
) -> DataFrame:
    """Report rule violations of ``df`` against the ``expected`` schema without dropping
    or changing rows.

    Rules per expected column: ``present`` (1 if missing), ``type`` (1 if the
    type differs or the column is missing), ``not_null`` (number of NULLs;
    skipped for ``nullable`` columns) and ``range`` for columns in
    ``ranges`` (values outside ``[lo, hi]``; NULL not counted). All counts
    come from one aggregate pass over the table.

    Output: column_name, rule, violations."""
    ranges = ranges or {}
    actual = {f.name: f.dataType for f in df.schema.fields}
    static_rows: list[tuple[str, str, int]] = []
    counted: list[tuple[str, str, F.Column]] = []
    for field in expected.fields:
        name = field.name
        present = name in actual
        static_rows.append((name, "present", 0 if present else 1))
        static_rows.append((name, "type", 0 if present and actual[name] == field.dataType else 1))
        if name not in nullable:
            if present:
                counted.append((name, "not_null", F.count_if(F.col(name).isNull())))
            else:
                static_rows.append((name, "not_null", 0))
        if name in ranges:
            lo, hi = ranges[name]
            if present:
                counted.append((name, "range", F.count_if((F.col(name) < lo) | (F.col(name) > hi))))
            else:
                static_rows.append((name, "range", 0))
    static = df.sparkSession.createDataFrame(
        static_rows, "column_name string, rule string, violations bigint"
    )
    if not counted:
        return static
    one_pass = df.agg(*[e.alias(f"_{i}") for i, (_, _, e) in enumerate(counted)])
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(r).alias("rule"),
                    F.col(f"_{i}").cast("long").alias("violations"),
                )
                for i, (c, r, _) in enumerate(counted)
            ]
        )
    )
    return static.unionByName(one_pass.select(stacked.alias("v")).select("v.*"))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: column_name, data_type (SQL name), 1-based
    position, num_rows and num_cols. The row count is one aggregate."""
    fields = df.schema.fields
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.lit(i + 1).cast("long").alias("position"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )
    size = df.agg(F.count(F.lit(1)).alias("num_rows"))
    return size.select(per_column.alias("c"), "num_rows").select(
        "c.*", "num_rows", F.lit(len(fields)).cast("long").alias("num_cols")
    )


def missing_periods(df: DataFrame, entity: Sequence[str], period: str) -> DataFrame:
    """Per entity, every whole period strictly between its first and last
    period that has no row. Each row looks only at the next row in period
    order, so a gap between neighbours emits its missing periods and no
    group is ever collected. Rows with a NULL period are ignored."""
    rows = df.select(*entity, period).where(F.col(period).isNotNull()).distinct()
    w = Window.partitionBy(*entity).orderBy(period)
    nxt = F.lead(F.col(period), 1).over(w)
    gaps = rows.withColumn("_next", nxt).where(F.col("_next") > F.col(period) + 1)
    return gaps.select(
        *entity, F.explode(F.sequence(F.col(period) + 1, F.col("_next") - 1)).alias(period)
    )
