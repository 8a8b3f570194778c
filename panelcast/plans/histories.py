"""The clean match history, built from the log of raw summary fetches.

Each fetch of a player holds the player's whole history up to that moment,
so only the latest fetch per player is used: greatest ``fetched_at``, ties
broken by greatest ``fetch_id``. The winners are found on three narrow
columns (one aggregate, combined map-side, so a player fetched far more
often than others costs no more than one row per partition in the shuffle).
Only then is the wide ``history`` column touched, by a semi-join against the
winners, which is broadcast when a count proves it small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import parse_decimal, parse_utc_timestamp
from panelcast.operators.dedup import keep_first, latest_per_key
from panelcast.operators.joins import join_small
from panelcast.sources import raw, schemas

HISTORY_COLUMNS = schemas.PLAYER_HISTORIES.fieldNames()


def latest_fetches(summaries: DataFrame) -> DataFrame:
    """(element, fetched_at, fetch_id) of each element's latest fetch."""
    return latest_per_key(summaries.select("element", "fetched_at", "fetch_id"), "element", ["fetched_at", "fetch_id"])


def latest_fetch_ids(summaries: DataFrame) -> DataFrame:
    """(element, fetch_id) of each element's latest fetch."""
    return latest_fetches(summaries).select("element", "fetch_id")


def latest_fetch_entries(summaries: DataFrame, known_ids: DataFrame | None = None) -> DataFrame:
    """Every history entry of each element's latest fetch, typed, with its
    0-based list position ``source_pos``. With ``known_ids`` (a one-column
    frame of ids) only those elements are kept. Exact copies of a winning
    fetch count once.

    The entries are hash-partitioned by player, which the keep-first window,
    the join with players and the per-player windows downstream all reuse."""
    winners = latest_fetch_ids(summaries)
    if known_ids is not None:
        ids = known_ids.select(F.col(known_ids.columns[0]).alias("element"))
        winners = winners.join(ids, "element", "left_semi")
    return fetched_entries(
        join_small(summaries.select("element", "fetch_id", "history"), winners, ["element", "fetch_id"], "left_semi")
    )


def fetched_entries(fetches: DataFrame) -> DataFrame:
    """Every history entry, typed and with its ``source_pos``, of fetches that
    hold one fetch per element and maybe copies of it."""
    # Rows equal in fetch_id are copies, so one row per element is kept
    # before the list is exploded. The aggregate combines copies map-side: a
    # fetch landed many times costs one row per partition in the shuffle, and
    # its hash partitioning by element is the one the per-player steps reuse.
    fetches = fetches.dropDuplicates(["element"])
    entries = fetches.select(
        F.col("element").alias("player_id"), F.posexplode("history").alias("source_pos", "e")
    )
    typed = []
    for f in schemas.RAW_HISTORY_ENTRY.fields:
        name = f.name
        if name == "element":
            continue
        src = F.col(f"e.{name}")
        if name in schemas.DECIMAL_TEXT_STATS:
            typed.append(parse_decimal(src).alias(name))
        elif name == "kickoff_time":
            typed.append(parse_utc_timestamp(src).alias(name))
        elif name == "round":
            typed.append(src.alias("gameweek"))
        else:
            typed.append(src.alias(name))
    return entries.select("player_id", F.col("source_pos").cast("long").alias("source_pos"), *typed)


def clean_histories(entries: DataFrame) -> DataFrame:
    """Played entries only (a home score exists), then the first entry in list
    order per (player_id, gameweek); NULL gameweek forms one group."""
    played = entries.where(F.col("team_h_score").isNotNull())
    return keep_first(played, ["player_id", "gameweek"], ["source_pos"]).select(*HISTORY_COLUMNS)


def player_histories_table(summaries: DataFrame, raw_players: DataFrame) -> DataFrame:
    """The clean history of the players known to the player list."""
    known = raw_players.select(F.col("id")).distinct()
    return clean_histories(latest_fetch_entries(summaries, known))


def quarantine_table(summaries: DataFrame, raw_players: DataFrame) -> DataFrame:
    """Every entry of the latest fetches that the clean history rejects, with
    the first reason that applies: ``unknown_player``, ``unplayed`` or
    ``duplicate_gameweek`` (an earlier played entry has the same round).
    Together with the clean history this accounts for each entry once.

    All three rules are evaluated on windows partitioned by player, so the
    entries are shuffled once."""
    known = raw_players.select(F.col("id").alias("player_id")).distinct().withColumn("_known", F.lit(True))
    entries = latest_fetch_entries(summaries)
    entries = join_small(entries, known, "player_id", "left")
    played = F.col("team_h_score").isNotNull()
    by_round = Window.partitionBy("player_id", "gameweek")
    first_played = F.min(F.when(played, F.col("source_pos"))).over(by_round)
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_player"))
        .when(~played, F.lit("unplayed"))
        .when(F.col("source_pos") > first_played, F.lit("duplicate_gameweek"))
    )
    flagged = entries.select(
        "player_id",
        "source_pos",
        "fixture",
        "gameweek",
        reason.alias("reason"),
    )
    return flagged.where(F.col("reason").isNotNull())


def player_histories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean match history from the raw tables in ``source_dir``."""
    return player_histories_table(raw.read_raw_summaries(spark, source_dir), raw.read_raw_players(spark, source_dir))


def quarantine_histories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected history entries of the latest fetches, with reasons."""
    return quarantine_table(raw.read_raw_summaries(spark, source_dir), raw.read_raw_players(spark, source_dir))
