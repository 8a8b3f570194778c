"""Readers for the raw tables as they land, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources import schemas


def _read(spark: SparkSession, source_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_raw_players(spark: SparkSession, source_dir: str) -> DataFrame:
    return _read(spark, source_dir, "players", schemas.RAW_PLAYERS)


def read_raw_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    return _read(spark, source_dir, "teams", schemas.RAW_TEAMS)


def read_raw_fixtures(spark: SparkSession, source_dir: str) -> DataFrame:
    return _read(spark, source_dir, "fixtures", schemas.RAW_FIXTURES)


def read_raw_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    return _read(spark, source_dir, "player_summaries", schemas.RAW_PLAYER_SUMMARIES)
