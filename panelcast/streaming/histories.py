"""Keep the clean history current from the fetch log read as a stream.

Structured Streaming says which fetch files have landed (oldest files first);
the files of a micro-batch are then read as a table, so that each step reads
only the columns it needs, and merged into the history store with the same
rule as a batch merge: a player's rows change only for a fetch later than
the applied one. Replaying a batch after a stop therefore changes nothing,
and late-landing older fetches or repeated fetch ids are ignored. Progress
lives in the stream's checkpoint folder, so a restart resumes where the
last committed batch ended.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from panelcast.plans.maintenance import merge_fetch_batch_into, read_history_store
from panelcast.sources import schemas

#: Read as patterns in a path unless they are escaped.
GLOB_CHARACTERS = re.compile(r"[\\{}\[\]*?]")


def run_incremental_histories(
    spark: SparkSession,
    landing_dir: str,
    raw_players: DataFrame,
    store: str,
    checkpoint: str,
    files_per_batch: int = 4,
    available_now: bool = True,
    max_batches: int | None = None,
):
    """Start (or resume) the stream from ``landing_dir`` into ``store``.

    With ``available_now`` the query processes everything landed so far in
    batches of ``files_per_batch`` files and stops. ``max_batches`` stops the
    query after that many batches of this start (used to pause a run)."""
    players = raw_players.select("id").distinct().cache()

    def upsert(batch: DataFrame, batch_id: int) -> None:
        files = [GLOB_CHARACTERS.sub(r"\\\g<0>", unquote(row.file_path)) for row in batch.distinct().collect()]
        if files:
            fetches = spark.read.schema(schemas.RAW_PLAYER_SUMMARIES).parquet(*files)
            merge_fetch_batch_into(spark, store, fetches, players)

    stream = (
        spark.readStream.schema(schemas.RAW_PLAYER_SUMMARIES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
        .select("_metadata.file_path")
    )
    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if max_batches is None:
        query.awaitTermination()
        return query
    seen = 0
    while query.isActive and seen < max_batches:
        query.awaitTermination(0.2)
        seen = len([p for p in query.recentProgress if p.get("numInputRows", 0) > 0])
    query.stop()
    return query


def incremental_history_table(spark: SparkSession, store: str) -> DataFrame:
    """The maintained clean history."""
    return read_history_store(spark, store)
