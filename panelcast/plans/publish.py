"""Jobs that publish one table and report on what they wrote.

Each job builds its table from the raw tables, writes it as a new version
under ``table_root/<name>`` (the newest finished version is the current
table, so a publish replaces the previous one for every reader, and a failed
write never does) and returns a small report computed from the written
files, so the report describes exactly what readers see. The reports read
only the columns they need from the Parquet files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.quality import column_profile
from panelcast.plans.fact import fact_table_frames
from panelcast.plans.features import PLAYER_WINDOW, player_form, training_rows
from panelcast.plans.histories import player_histories_table, quarantine_table
from panelcast.plans.ingest import fixtures_table, players_table, teams_table
from panelcast.session import new_run_dir, source_store
from panelcast.sources import raw
from panelcast.sources.store import read_current, read_table, write_version


def publish(df: DataFrame, table_root: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the new current version of table ``name`` and return
    the written table."""
    path = write_version(df, f"{table_root.rstrip('/')}/{name}", partition_by)
    return read_table(df.sparkSession, path)


def _size(name: str, table: DataFrame, *extra: F.Column) -> DataFrame:
    return table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("long").alias("num_rows"), *extra)


def _gameweek_range(col: str) -> list[F.Column]:
    return [F.min(col).cast("long").alias("min_gameweek"), F.max(col).cast("long").alias("max_gameweek")]


def publish_players(spark: SparkSession, source_dir: str, table_root: str) -> DataFrame:
    """The players table; reports its row count."""
    written = publish(players_table(raw.read_raw_players(spark, source_dir)), table_root, "players")
    return _size("players", written)


def publish_teams(spark: SparkSession, source_dir: str, table_root: str) -> DataFrame:
    """The teams table; reports its row count."""
    written = publish(teams_table(raw.read_raw_teams(spark, source_dir)), table_root, "teams")
    return _size("teams", written)


def publish_fixtures(spark: SparkSession, source_dir: str, table_root: str) -> DataFrame:
    """The fixtures table; reports its row count and the next gameweek."""
    written = publish(fixtures_table(raw.read_raw_fixtures(spark, source_dir)), table_root, "fixtures")
    pending = (F.col("started") == F.lit(False)) & F.col("event").isNotNull()
    upcoming = F.min(F.when(pending, F.col("event"))).cast("long").alias("next_gameweek")
    return _size("fixtures", written, upcoming)


def publish_player_histories(spark: SparkSession, source_dir: str, table_root: str) -> DataFrame:
    """The clean match history; reports its row count and gameweek range."""
    table = player_histories_table(raw.read_raw_summaries(spark, source_dir), raw.read_raw_players(spark, source_dir))
    written = publish(table, table_root, "player_histories")
    return _size("player_histories", written, *_gameweek_range("gameweek"))


def publish_fact_table(spark: SparkSession, source_dir: str, table_root: str) -> DataFrame:
    """The fact table; reports its row count, column count and column types
    (one row per column)."""
    written = publish(fact_table_frames(spark, source_dir), table_root, "fact_table")
    return column_profile(written)


def publish_player_stats(spark: SparkSession, source_dir: str, table_root: str) -> DataFrame:
    """The player statistics table; reports its row count."""
    written = publish(player_form(fact_table_frames(spark, source_dir), PLAYER_WINDOW), table_root, "player_stats")
    return _size("player_stats", written, *_gameweek_range("gameweek"))


def publish_training_data(spark: SparkSession, source_dir: str, table_root: str) -> DataFrame:
    """The training table; reports its row count per set (``cold_start``,
    ``train``, ``test``; NULL for rows without a gameweek)."""
    written = publish(training_rows(fact_table_frames(spark, source_dir), PLAYER_WINDOW), table_root, "training_data")
    return written.groupBy("set").agg(F.count(F.lit(1)).cast("long").alias("num_rows"))


def publish_quarantine(spark: SparkSession, source_dir: str, table_root: str) -> DataFrame:
    """The rejected history entries as a quarantine table; reports the
    number of entries per reason."""
    table = quarantine_table(raw.read_raw_summaries(spark, source_dir), raw.read_raw_players(spark, source_dir))
    written = publish(table, table_root, "quarantine_histories")
    return written.groupBy("reason").agg(F.count(F.lit(1)).cast("long").alias("num_rows"))


# ------------------------------------------------------------ table queries


def tables_of(spark: SparkSession, source_dir: str) -> str:
    """The folder with the current tables made from ``source_dir``."""
    return source_store(spark, "tables", source_dir)


def _stored(job: Callable[[SparkSession, str, str], DataFrame], name: str, spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a publishing job on the current tables of ``source_dir``, keep its
    report as the table ``<name>_report`` next to them and return the stored rows."""
    root = tables_of(spark, source_dir)
    write_version(job(spark, source_dir, root), f"{root}/{name}_report")
    return read_current(spark, f"{root}/{name}")


def stored_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the current players table, report its row count; the stored rows."""
    return _stored(publish_players, "players", spark, source_dir)


def stored_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the current teams table, report its row count; the stored rows."""
    return _stored(publish_teams, "teams", spark, source_dir)


def stored_fixtures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the current fixtures table, report its row count and the next
    gameweek; the stored rows."""
    return _stored(publish_fixtures, "fixtures", spark, source_dir)


def stored_player_histories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the current match history, report its row count and gameweek
    range; the stored rows."""
    return _stored(publish_player_histories, "player_histories", spark, source_dir)


def stored_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the current quarantine table, report its entries per reason;
    the stored rows."""
    return _stored(publish_quarantine, "quarantine_histories", spark, source_dir)


def stored_fact_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the current fact table, report its size and column types; the
    stored rows."""
    return _stored(publish_fact_table, "fact_table", spark, source_dir)


def stored_player_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the current player statistics, report their row count and
    gameweek range; the stored rows."""
    return _stored(publish_player_stats, "player_stats", spark, source_dir)


def stored_training_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the current training table, report its rows per set; the stored
    rows."""
    return _stored(publish_training_data, "training_data", spark, source_dir)


def quarantine_reason_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the quarantine table into a new folder; entries per reason."""
    return publish_quarantine(spark, source_dir, new_run_dir(spark, "quarantine"))


def training_set_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the training table into a new folder; rows per set."""
    return publish_training_data(spark, source_dir, new_run_dir(spark, "training-data"))
