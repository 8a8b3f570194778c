"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows of a narrow side that is shipped to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when a count
    proves it holds at most ``max_rows`` rows; otherwise both sides are
    shuffled on the keys (sort-merge join, with adaptive skew splitting).

    ``small`` is counted once, so it should be cheap to evaluate (a
    checkpointed, aggregated or column-pruned frame)."""
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)
