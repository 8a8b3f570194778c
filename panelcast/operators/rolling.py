"""Row-count rolling means and period shifts over an entity × period panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rolling_name(stat: str, n: int, direction: str = "previous") -> str:
    return f"{stat}_rolling_{direction}_{n}"


def rolling_means(
    df: DataFrame,
    entity: Sequence[str],
    period: str,
    stats: Sequence[str],
    n: int,
    direction: str = "previous",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Per entity, rows ordered by period: the mean of each stat over the
    current row and the ``n - 1`` rows before it (``previous``) or after it
    (``next``). Frames count rows, not periods, and the mean is NULL unless
    all ``n`` values exist and are non-NULL.

    Returns the entity, period and ``keep`` columns plus one
    ``{stat}_rolling_{direction}_{n}`` double per stat. All means share one
    window, so they cost one shuffle and one sort."""
    if n < 1:
        raise ValueError("window must hold at least one row")
    if direction == "previous":
        lo, hi = -(n - 1), 0
    elif direction == "next":
        lo, hi = 0, n - 1
    else:
        raise ValueError("direction is 'previous' or 'next'")
    w = Window.partitionBy(*entity).orderBy(F.col(period).asc_nulls_first()).rowsBetween(lo, hi)
    means = [
        F.when(F.count(s).over(w) == n, F.avg(F.col(s).cast("double")).over(w)).alias(
            rolling_name(s, n, direction)
        )
        for s in stats
    ]
    return df.select(*entity, period, *keep, *means)


def from_previous_period(
    df: DataFrame,
    entity: Sequence[str],
    period: str,
    columns: Sequence[str],
) -> DataFrame:
    """Replace each of ``columns`` by its value on the same entity's row at
    exactly ``period - 1``; NULL when that row is missing, so nothing is
    carried across a gap.

    Requires ``(entity, period)`` to be unique. Then the previous row in
    period order is the only candidate, and a guarded ``lag`` gives the same
    rows as shifting the period by one and equi-joining, without the join."""
    w = Window.partitionBy(*entity).orderBy(F.col(period).asc_nulls_first())
    prev_period = F.lag(F.col(period), 1).over(w)
    adjacent = prev_period == F.col(period) - 1
    out = df
    for c in columns:
        out = out.withColumn(c, F.when(adjacent, F.lag(F.col(c), 1).over(w)))
    return out
