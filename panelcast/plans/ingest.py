"""Typed dimension tables from the raw player, team and fixture lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import parse_decimal, parse_utc_timestamp
from panelcast.sources import raw, schemas


def players_table(raw_players: DataFrame) -> DataFrame:
    """One row per player id (exact copies count once) with the project's
    names: ``id -> player_id``, ``web_name -> player_name``. The quoted
    ownership share becomes a double; names pass byte for byte."""
    deduped = raw_players.dropDuplicates(["id"])
    return deduped.select(
        F.col("id").alias("player_id"),
        "first_name",
        "second_name",
        F.col("web_name").alias("player_name"),
        "element_type",
        "team",
        "team_code",
        "now_cost",
        parse_decimal("selected_by_percent").alias("selected_by_percent"),
        F.col("chance_of_playing_this_round").cast("double").alias("chance_of_playing_this_round"),
        F.col("chance_of_playing_next_round").cast("double").alias("chance_of_playing_next_round"),
        "status",
        "news",
        "news_added",
    )


def teams_table(raw_teams: DataFrame) -> DataFrame:
    """Teams with the project's names; identical repeated records count once."""
    return raw_teams.select(
        F.col("id").alias("team_id"),
        F.col("code").alias("team_code"),
        F.col("name").alias("team_name"),
        F.col("short_name").alias("team_name_short"),
        "strength",
    ).dropDuplicates()


def fixtures_table(raw_fixtures: DataFrame) -> DataFrame:
    """Fixtures with the kick-off text parsed to a UTC timestamp; one row per
    fixture id."""
    cols = [
        parse_utc_timestamp("kickoff_time").alias("kickoff_time") if f.name == "kickoff_time" else F.col(f.name)
        for f in schemas.RAW_FIXTURES.fields
    ]
    return raw_fixtures.dropDuplicates(["id"]).select(*cols)


def next_gameweek(fixtures: DataFrame) -> DataFrame:
    """One row, ``next_gameweek``: the smallest event among fixtures not yet
    started (NULL event or NULL started are ignored; NULL when none)."""
    pending = fixtures.where((F.col("started") == F.lit(False)) & F.col("event").isNotNull())
    return pending.agg(F.min("event").cast("long").alias("next_gameweek"))


def ingest_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed players table read from ``source_dir``."""
    return players_table(raw.read_raw_players(spark, source_dir))


def ingest_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed teams table read from ``source_dir``."""
    return teams_table(raw.read_raw_teams(spark, source_dir))


def ingest_fixtures(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed fixtures table read from ``source_dir``."""
    return fixtures_table(raw.read_raw_fixtures(spark, source_dir))


def next_gameweek_from(spark: SparkSession, source_dir: str) -> DataFrame:
    """The next gameweek to be played, from the fixtures in ``source_dir``."""
    return next_gameweek(raw.read_raw_fixtures(spark, source_dir))
