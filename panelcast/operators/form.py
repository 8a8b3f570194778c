"""Group form: the mean of a value per group and period, and its running
mean over periods in which every period weighs the same."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_period_means(
    df: DataFrame,
    side_keys: dict[str, str],
    group: Sequence[str],
    period: str,
    value: str,
) -> DataFrame:
    """Mean ``value`` per (side, team, group, period) and its expanding mean.

    ``side_keys`` maps a side name to the column that names the side's team,
    e.g. ``{"by": "team_id", "against": "opponent_team"}``. Every input row
    is fanned out once per side, and one hash aggregate (combined map-side)
    computes all sides; rows with a NULL key are dropped. The running mean
    is ``avg(mean) over (side, team, group) ordered by period``, so a period
    with many rows counts once.

    Output: side, team, *group, period, mean_points, expanding_mean_points."""
    sides = F.explode(
        F.array(*[F.struct(F.lit(name).alias("side"), F.col(col).alias("team")) for name, col in side_keys.items()])
    )
    fanned = df.select(sides.alias("_s"), *group, period, value).select(
        "_s.side", "_s.team", *group, period, value
    )
    keys = ["side", "team", *group, period]
    for k in keys:
        fanned = fanned.where(F.col(k).isNotNull())
    means = fanned.groupBy(*keys).agg(F.avg(F.col(value).cast("double")).alias("mean_points"))
    w = (
        Window.partitionBy("side", "team", *group)
        .orderBy(period)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return means.withColumn("expanding_mean_points", F.avg("mean_points").over(w))
