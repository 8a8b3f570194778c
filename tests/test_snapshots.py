"""A table that changes by snapshots is whole after a stop at any write."""

import pytest
from builders import entry, frames, player, summary
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from panelcast.plans.histories import player_histories_table
from panelcast.plans.maintenance import build_history_store, merge_fetch_batch_into, read_history_store
from panelcast.sources.snapshots import read_partitions, replace_partitions


def rows(df):
    return sorted((r.player_id, r.gameweek, r.total_points) for r in df.collect())


@pytest.mark.parametrize("stop_at", [0, 1])
@pytest.mark.parametrize("stored", [False, True])
def test_merge_stopped_inside_a_write(spark, tmp_path, monkeypatch, stop_at, stored):
    fetches = [summary(1, 10, 0, [entry(1, 4)]), summary(2, 11, 0, [entry(1, 2)]), summary(3, 10, 9, [entry(1, 5), entry(2, 1)])]
    whole, players = frames(spark, fetches, [player(10), player(11)])
    store = str(tmp_path / "store")
    if stored:
        build_history_store(spark, whole.where("fetch_id < 3"), players, store, buckets=8)
    before = rows(read_history_store(spark, store))
    write, calls = DataFrameWriter.parquet, []

    def stopping(self, path, *args, **kwargs):
        calls.append(path)
        if len(calls) > stop_at:
            raise RuntimeError("stopped for the test")
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    with pytest.raises(RuntimeError, match="for the test"):
        merge_fetch_batch_into(spark, store, whole, players)
    monkeypatch.undo()
    assert rows(read_history_store(spark, store)) == before
    merge_fetch_batch_into(spark, store, whole, players)
    assert rows(read_history_store(spark, store)) == rows(player_histories_table(whole, players)) == [(10, 1, 5), (10, 2, 1), (11, 1, 2)]


def test_only_replaced_partitions_may_get_rows(spark, tmp_path):
    table = str(tmp_path / "t")
    df = spark.range(6).withColumn("part", F.when(F.col("id") < 5, F.col("id") % 2))
    replace_partitions(df, table, "part")
    assert read_partitions(spark, table, df.schema, [None]).count() == 1
    with pytest.raises(ValueError, match="outside"):
        replace_partitions(df, table, "part", [0])
    replace_partitions(df.where("part = 1").withColumn("id", F.lit(9).cast("long")), table, "part", [0, 1])
    assert sorted(r.id for r in read_partitions(spark, table, df.schema).collect()) == [5, 9, 9]
