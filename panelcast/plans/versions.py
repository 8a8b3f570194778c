"""Every version of each player's match figures, with the time in which it applied.

Fetches repeat a player's whole history, so nearly all observations equal the one before. They are
compared within weeks first and only changes are kept. What is left is small, however often a
player was fetched, and is then put in order over the whole season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators.joins import join_small
from panelcast.sources import raw

FIGURES = ["total_points", "minutes", "bonus", "bps"]
MATCH = ["player_id", "fixture"]
ORDER = ["fetched_at", "fetch_id"]


def observations(summaries: DataFrame, raw_players: DataFrame) -> DataFrame:
    """What each fetch of a known player says about each played match; of several entries for a match
    in one fetch, the first. Reads only these fields of the histories."""
    known = raw_players.select(F.col("id").alias("element")).distinct()
    fields = ["fixture", "team_h_score", *FIGURES]
    entries = F.arrays_zip(*[F.col(f"history.{name}").alias(name) for name in fields])
    played = F.filter(entries, lambda e: e["fixture"].isNotNull() & e["team_h_score"].isNotNull())
    rows = join_small(summaries, known, "element", "left_semi").select(
        F.col("element").alias("player_id"), *ORDER, played.alias("played")
    )
    fixtures = F.transform("played", lambda e: e["fixture"])
    first = F.filter("played", lambda e, i: F.array_position(fixtures, e["fixture"]) == i + 1)
    return rows.select("player_id", *ORDER, F.explode(first).alias("e")).select("player_id", *ORDER, "e.fixture", *[f"e.{f}" for f in FIGURES])


def _changes(rows: DataFrame, within: list[str]) -> DataFrame:
    """The rows whose figures differ from the row before, and the first one of each group."""
    order = Window.partitionBy(*within).orderBy(*ORDER)
    figures = F.struct(*FIGURES)
    flagged = rows.withColumn("_same", F.lag(figures).over(order).eqNullSafe(figures))
    return flagged.where(~F.col("_same")).drop("_same")


def versions(observed: DataFrame) -> DataFrame:
    """One row per match and version of its figures: valid from the fetch that first had them until
    the next version. Figures that return to earlier values start a new version; the order in which
    fetches landed and copies of a fetch make no difference."""
    weekly = _changes(observed.withColumn("week", F.date_trunc("week", "fetched_at")), [*MATCH, "week"])
    order = Window.partitionBy(*MATCH).orderBy(*ORDER)
    return _changes(weekly, MATCH).select(
        *MATCH,
        F.row_number().over(order).cast("long").alias("version"),
        *FIGURES,
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(order).alias("valid_to"),
    )


def history_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The versions found in the whole fetch log."""
    return versions(observations(raw.read_raw_summaries(spark, source_dir), raw.read_raw_players(spark, source_dir)))
