"""Last season's closing form for the players and teams of a new one.

Player ids are given out anew each season, so players are linked by their name hash, where exactly
one player of either season has it. Promoted clubs take the place of those they replace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators.joins import join_small
from panelcast.operators.materialize import materialize
from panelcast.plans.fact import fact_table_frames
from panelcast.plans.features import MIN_MINUTES, PLAYER_FORM_STATS

CLOSING_ROWS = 5
# The last gameweek that stands in for last season.
LAST_SEASON_ENDS = 19
CLUB = ["effective_team_id", "element_type"]


def _unique_hashes(fact: DataFrame, name: str) -> DataFrame:
    """Name hashes that a single player has, with that player's id."""
    players = fact.where(F.col("player_names_hash").isNotNull()).select("player_names_hash", "player_id").distinct()
    found = players.groupBy("player_names_hash").agg(F.min("player_id").alias(name), F.count("*").alias("_n"))
    return found.where("_n = 1").drop("_n")


def closing_form(fact: DataFrame, n: int = CLOSING_ROWS) -> DataFrame:
    """Each player's mean statistics over their last `n` rows; NULL if there are fewer or one is NULL."""
    newest = Window.partitionBy("player_id").orderBy(F.col("gameweek").desc())
    last = fact.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= n)
    means = [F.when(F.count(s) == n, F.avg(F.col(s).cast("double"))).alias(f"{s}_last_season") for s in PLAYER_FORM_STATS]
    return last.groupBy("player_id").agg(*means)


def closing_team_form(fact: DataFrame) -> DataFrame:
    """Mean points per club and position, every gameweek weighing the same."""
    weekly = fact.where(F.col("minutes") > MIN_MINUTES).groupBy(*CLUB, "gameweek").agg(F.avg("total_points").alias("_mean"))
    return weekly.groupBy(*CLUB).agg(F.avg("_mean").alias("team_points_last_season"))


def carried_form(last: DataFrame, new: DataFrame) -> DataFrame:
    """One row per player of the new season's fact rows with last season's closing form, NULL where
    the player, or the club and position, has none."""
    players = new.select("player_id", "player_names_hash", *CLUB).distinct()
    links = _unique_hashes(last, "last_player_id").join(_unique_hashes(new, "player_id"), "player_names_hash")
    form = closing_form(last).withColumnRenamed("player_id", "last_player_id")
    linked = players.join(links.drop("player_names_hash"), "player_id", "left").join(form, "last_player_id", "left")
    return join_small(linked, materialize(closing_team_form(last)), CLUB, "left").select(
        "player_id", "last_player_id", *[f"{s}_last_season" for s in PLAYER_FORM_STATS], "team_points_last_season"
    )


def carry_over_form(spark: SparkSession, source_dir: str) -> DataFrame:
    """The two halves of the stored season, the first one standing in for last season."""
    fact = materialize(fact_table_frames(spark, source_dir))
    return carried_form(fact.where(F.col("gameweek") <= LAST_SEASON_ENDS), fact.where(F.col("gameweek") > LAST_SEASON_ENDS))
