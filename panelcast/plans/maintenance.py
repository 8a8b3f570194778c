"""Incremental upkeep of stored tables instead of full rebuilds.

* The clean history is stored with a row for each player: the fetch applied last and the matches it
  gave. Merging a batch of fetches replaces only players with a later fetch in the batch and rewrites
  only their buckets. Rerunning a merge finds nothing later and changes nothing.
* The fact table is stored by gameweek, and a refresh replaces only the recent ones.
* Both change by snapshots, so a job that stops anywhere leaves the table as it was before, or
  as it is after.
* The training table is extended by the rows it lacks, with the split column relabelled against
  the new season length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.columns import time_split
from panelcast.operators.joins import join_small
from panelcast.operators.materialize import materialize
from panelcast.plans.fact import fact_table_frames
from panelcast.plans.features import PLAYER_WINDOW, TRAIN_SHARE, training_rows
from panelcast.plans.histories import HISTORY_COLUMNS, clean_histories, fetched_entries, latest_fetches
from panelcast.session import new_run_dir
from panelcast.sources import schemas
from panelcast.sources.csv import read_csv_table, write_csv_table
from panelcast.sources.snapshots import read_partitions, replace_partitions, stored_partitions
from panelcast.sources.store import read_table, write_table

# Players whose matches share a bucket of the history store.
PLAYERS_PER_BUCKET = 20_000
_MATCH = T.StructType([f for f in schemas.PLAYER_HISTORIES.fields if f.name != "player_id"])
STORED_PLAYER = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("matches", T.ArrayType(_MATCH)),
        T.StructField("buckets", T.IntegerType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


def _applied_fetches(summaries: DataFrame, raw_players: DataFrame | None) -> DataFrame:
    """(player_id, fetch_id, fetched_at) of each known player's latest fetch, or of everyone's."""
    latest = latest_fetches(summaries)
    if raw_players is not None:
        latest = latest.join(raw_players.select(F.col("id").alias("element")).distinct(), "element", "left_semi")
    return latest.select(F.col("element").alias("player_id"), "fetch_id", "fetched_at")


def _with_matches(applied: DataFrame, summaries: DataFrame, buckets: int) -> DataFrame:
    """The rows to store for these fetches."""
    ids = applied.select(F.col("player_id").alias("element"), "fetch_id")
    fetches = join_small(summaries.select("element", "fetch_id", "history"), ids, ["element", "fetch_id"], "left_semi")
    matches = clean_histories(fetched_entries(fetches)).groupBy("player_id")
    matches = matches.agg(F.collect_list(F.struct(*_MATCH.fieldNames())).alias("matches"))
    stored = applied.join(matches, "player_id", "left").withColumn("buckets", F.lit(buckets))
    return stored.withColumn("bucket", _bucket(buckets)).select(*STORED_PLAYER.fieldNames())


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("player_id"), F.lit(buckets)).cast("int")


def build_history_store(
    spark: SparkSession, summaries: DataFrame, raw_players: DataFrame | None, store: str, buckets: int | None = None
) -> str:
    """Store the clean history of `summaries` and each player's applied fetch under `store`, in place
    of what it held. Without a player list everyone fetched is stored. The number of buckets follows
    from that of the players and stays until a rebuild."""
    applied = materialize(_applied_fetches(summaries, raw_players))
    if buckets is None:
        buckets = 1 + (applied if raw_players is None else raw_players).count() // PLAYERS_PER_BUCKET
    replace_partitions(_with_matches(applied, summaries, buckets), store, "bucket")
    return store


def read_history_store(spark: SparkSession, store: str) -> DataFrame:
    """The clean history that the store holds."""
    stored = read_partitions(spark, store, STORED_PLAYER).select("player_id", F.explode("matches").alias("m"))
    return stored.select("player_id", "m.*").select(*HISTORY_COLUMNS)


def merge_fetch_batch_into(spark: SparkSession, store: str, batch: DataFrame, raw_players: DataFrame | None) -> int:
    """Merge a batch of raw fetches into the history store. A player's rows
    are replaced only when the batch holds a fetch later (fetched_at, then
    fetch_id) than the one applied. Returns the number of players replaced."""
    if not stored_partitions(spark, store):
        build_history_store(spark, batch, raw_players, store)
        return read_partitions(spark, store, STORED_PLAYER).count()
    stored = read_partitions(spark, store, STORED_PLAYER)
    buckets = stored.select("buckets").first()[0]
    before = stored.select("player_id", F.struct("fetched_at", "fetch_id").alias("before"))
    later = F.col("before").isNull() | (F.struct("fetched_at", "fetch_id") > F.col("before"))
    newer = _applied_fetches(batch, raw_players).join(before, "player_id", "left").where(later).drop("before")
    newer = materialize(newer)
    touched = sorted(r[0] for r in newer.select(_bucket(buckets)).distinct().collect())
    if touched:
        kept = read_partitions(spark, store, STORED_PLAYER, touched)
        kept = join_small(kept, newer.select("player_id"), "player_id", "left_anti")
        replace_partitions(kept.unionByName(_with_matches(newer, batch, buckets)), store, "bucket", touched)
    return newer.count()


def refresh_fact_partitions(spark: SparkSession, fact: DataFrame, table: str, from_gameweek: int) -> DataFrame:
    """Replace the stored fact rows of gameweeks >= ``from_gameweek`` by those of ``fact``. Older
    gameweeks' files stay as they are, and a gameweek without rows is no longer stored."""
    recent = fact.where(F.col("gameweek") >= from_gameweek)
    present = {r[0] for r in recent.select("gameweek").distinct().collect()}
    replaced = present | {g for g in stored_partitions(spark, table) if g is not None and g >= from_gameweek}
    replace_partitions(recent, table, "gameweek", sorted(replaced))
    return read_fact_partitions(spark, table)


def read_fact_partitions(spark: SparkSession, table: str) -> DataFrame:
    return read_partitions(spark, table, schemas.FACT_TABLE).select(*schemas.FACT_COLUMNS)


def append_latest_gameweek(
    spark: SparkSession, fact: DataFrame, stored_path: str, out_path: str, window: int = PLAYER_WINDOW
) -> DataFrame:
    """Extend the stored training table by every row of the fact table that it
    lacks, whichever gameweeks these are from, and relabel the split of all
    rows against the newest gameweek. Stored rows keep their features (they
    depend only on earlier gameweeks) and are not added twice. The result is
    written to the new folder ``out_path``."""
    fact = materialize(fact)
    g = fact.agg(F.max("gameweek")).first()[0]
    stored = read_table(spark, stored_path)
    columns = stored.columns
    rows = stored.drop("set")
    if g is not None:
        keys = ["player_id", "gameweek"]
        known = stored.select(*[F.col(key).alias(f"_{key}") for key in keys])
        same = F.col("player_id").eqNullSafe(F.col("_player_id")) & F.col("gameweek").eqNullSafe(F.col("_gameweek"))
        missing = training_rows(fact, window, max_gameweek=g).join(known, same, "left_anti")
        rows = rows.unionByName(missing.drop("set"))
    relabelled = rows.withColumn("set", time_split("gameweek", F.lit(g), window, TRAIN_SHARE)).select(*columns)
    write_table(relabelled, out_path)
    return read_table(spark, out_path)


# ------------------------------------------------------------ table queries

# Gameweeks from which the stored fact table is refreshed.
REFRESH_FROM_GAMEWEEK = 25


def gameweek_partition_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact table partitioned by gameweek, then refresh its recent
    gameweeks in place; returns the whole stored table afterwards."""
    table = new_run_dir(spark, "fact-partitions") + "/fact_table"
    replace_partitions(fact_table_frames(spark, source_dir), table, "gameweek")
    fact = materialize(fact_table_frames(spark, source_dir))
    return refresh_fact_partitions(spark, fact, table, REFRESH_FROM_GAMEWEEK)


def csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table exported as headed CSV and read back with its types."""
    path = new_run_dir(spark, "csv-export") + "/fact_table_csv"
    write_csv_table(fact_table_frames(spark, source_dir), path)
    return read_csv_table(spark, path, schemas.FACT_TABLE)
