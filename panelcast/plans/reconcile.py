"""Finished matches that a player's latest fetch lacks or reports differently from the fixture list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.dedup import keep_first
from panelcast.operators.joins import join_small
from panelcast.operators.materialize import materialize
from panelcast.plans.fixtures import player_fixtures_from
from panelcast.plans.histories import latest_fetch_entries, latest_fetches
from panelcast.plans.ingest import fixtures_table, players_table, teams_table
from panelcast.sources import raw


def history_problems(players: DataFrame, teams: DataFrame, fixtures: DataFrame, summaries: DataFrame) -> DataFrame:
    """One row per player and finished match of their team with a problem, the first that applies:
    `missing` from the latest fetch, `unscored` there, or `score_differs`.

    Matches before the first one in the fetch predate the player's arrival. Players without a fetch,
    or with no kick-off time in it, give no rows.
    """
    entries = materialize(
        latest_fetch_entries(summaries, players.select("player_id")).select(
            "player_id", "source_pos", "fixture", "kickoff_time", "team_h_score", "team_a_score"
        )
    )
    arrived = entries.groupBy("player_id").agg(F.min("kickoff_time").alias("arrived"))
    fetched = latest_fetches(summaries).select(F.col("element").alias("player_id"), "fetched_at")
    results = fixtures.where("finished").select(
        F.col("id").alias("fixture_id"), F.col("team_h_score").alias("_home"), F.col("team_a_score").alias("_away")
    )
    expected = join_small(player_fixtures_from(players, teams, fixtures), results, "fixture_id")
    expected = expected.join(arrived, "player_id").where(F.col("kickoff_time") >= F.col("arrived"))
    reported = keep_first(entries, ["player_id", "fixture"], ["source_pos"]).select(
        "player_id", F.col("fixture").alias("fixture_id"), "team_h_score", "team_a_score", F.lit(True).alias("_found")
    )
    same = F.col("team_h_score").eqNullSafe(F.col("_home")) & F.col("team_a_score").eqNullSafe(F.col("_away"))
    problem = (
        F.when(F.col("_found").isNull(), "missing")
        .when(F.col("team_h_score").isNull(), "unscored")
        .when(~same, "score_differs")
    )
    checked = expected.join(reported, ["player_id", "fixture_id"], "left").withColumn("problem", problem)
    return checked.where(F.col("problem").isNotNull()).join(fetched, "player_id").select(
        "player_id", "fixture_id", "gameweek", "kickoff_time", "problem", "fetched_at"
    )


def reconcile_histories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players to fetch again, with the matches that are wrong."""
    return history_problems(
        players_table(raw.read_raw_players(spark, source_dir)),
        teams_table(raw.read_raw_teams(spark, source_dir)),
        fixtures_table(raw.read_raw_fixtures(spark, source_dir)),
        raw.read_raw_summaries(spark, source_dir),
    )
