"""The denormalised fact table and the reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelcast.functions.columns import effective_team_id, name_hash
from panelcast.operators.joins import join_small
from panelcast.operators.quality import column_profile, missing_periods, validate_columns
from panelcast.plans.histories import player_histories_table
from panelcast.plans.ingest import players_table, teams_table
from panelcast.sources import raw, schemas
from panelcast.sources.schemas import FACT_COLUMNS

# Valid gameweeks of a season.
GAMEWEEK_RANGE = (1, 38)


def with_name_hash(players: DataFrame) -> DataFrame:
    return players.withColumn("player_names_hash", name_hash("first_name", "second_name"))


def fact_table_from(players: DataFrame, histories: DataFrame, teams: DataFrame) -> DataFrame:
    """Players (one row per player) joined with their clean history on
    ``player_id`` and with their **current** team on ``team_code``; every
    past match is credited to that team. Players without matches or with an
    unknown team code drop out.

    The name hash is computed once per player, before the join. The player
    and team sides are each broadcast only when a count proves them small."""
    people = with_name_hash(players).select(*schemas.FACT_PLAYER_COLUMNS, "player_names_hash")
    matches = histories.drop("fixture")
    clubs = teams.select("team_code", *schemas.FACT_TEAM_COLUMNS)
    joined = join_small(join_small(matches, people, "player_id", "inner"), clubs, "team_code", "inner")
    return joined.withColumn("effective_team_id", effective_team_id("team_code")).select(*FACT_COLUMNS)


def fact_table_frames(spark: SparkSession, source_dir: str) -> DataFrame:
    raw_players = raw.read_raw_players(spark, source_dir)
    histories = player_histories_table(raw.read_raw_summaries(spark, source_dir), raw_players)
    return fact_table_from(players_table(raw_players), histories, teams_table(raw.read_raw_teams(spark, source_dir)))


def validation_report(fact: DataFrame) -> DataFrame:
    """Violations of the fact table's 44-column expected schema, per column and rule."""
    expected = schemas.FACT_TABLE
    checked = [f for f in expected.fields if f.name not in schemas.VALIDATION_EXCLUDED]
    return validate_columns(
        fact,
        T.StructType(checked),
        nullable=schemas.VALIDATION_NULLABLE,
        ranges={"gameweek": GAMEWEEK_RANGE},
    )


def player_name_hashes(raw_players: DataFrame) -> DataFrame:
    """One row per player id with its name hash."""
    return with_name_hash(players_table(raw_players)).select("player_id", "player_names_hash")


# ------------------------------------------------------------ table queries


def fact_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 48-column fact table: one row per player and played gameweek."""
    return fact_table_frames(spark, source_dir)


def fact_table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size and column types of the fact table."""
    return column_profile(fact_table_frames(spark, source_dir))


def validate_fact_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule violations of the fact table; rows are neither dropped nor changed."""
    return validation_report(fact_table_frames(spark, source_dir))


def missing_gameweeks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per player, the gameweeks without a row between the first and last."""
    return missing_periods(fact_table_frames(spark, source_dir), ["player_id"], "gameweek")


def player_name_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    """The numeric name hash of every player."""
    return player_name_hashes(raw.read_raw_players(spark, source_dir))
