"""Laws of the derived tables on the given tables."""

import os

import pytest
from pyspark.sql import functions as F

from panelcast.plans import fact, features, fixtures, histories, maintenance
from panelcast.sources.snapshots import replace_partitions, stored_partitions


def _src(data_root):
    return os.path.join(data_root, "odd")


def same_rows(a, b) -> bool:
    """Multiset equality of two frames (each computed once first)."""
    a, b = a.checkpoint(), b.checkpoint()
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fact_table_keys_unique_and_schema(spark, data_root):
    from panelcast.sources.schemas import FACT_TABLE

    df = fact.fact_table(spark, _src(data_root))
    assert df.schema == FACT_TABLE or [f.dataType for f in df.schema] == [f.dataType for f in FACT_TABLE]
    assert df.count() == df.select("player_id", "gameweek").distinct().count()


def test_training_keeps_fact_rows_and_future_does_not_leak(spark, data_root):
    src = _src(data_root)
    f = fact.fact_table_frames(spark, src)
    t = features.training_rows(f)
    assert t.count() == f.count()
    cut = 20
    changed = f.withColumn("total_points", F.when(F.col("gameweek") >= cut, F.lit(99)).otherwise(F.col("total_points")))
    t2 = features.training_rows(changed, max_gameweek=f.agg(F.max("gameweek")).first()[0])
    cols = [c for c in t.columns if c != "total_points"]
    before = t.where(F.col("gameweek") <= cut).select(*cols)
    after = t2.where(F.col("gameweek") <= cut).select(*cols)
    assert same_rows(before, after)


def test_quarantine_and_histories_cover_latest_fetches(spark, data_root):
    src = _src(data_root)
    from panelcast.sources import raw

    s = raw.read_raw_summaries(spark, src)
    entries = histories.latest_fetch_entries(s).select("player_id", "source_pos").distinct().count()
    kept = histories.player_histories(spark, src).count()
    rejected = histories.quarantine_histories(spark, src)
    assert rejected.count() == rejected.select("player_id", "source_pos").distinct().count()
    assert kept + rejected.count() == entries


def test_player_fixtures_pairs(spark, data_root):
    pf = fixtures.player_fixtures(spark, _src(data_root))
    assert pf.count() == pf.select("player_id", "fixture_id").distinct().count()
    assert pf.where(F.col("team_id") == F.col("opponent_team")).count() == 0


def test_csv_roundtrip_is_lossless(spark, data_root):
    src = _src(data_root)
    back = maintenance.csv_roundtrip(spark, src)
    orig = fact.fact_table(spark, src)
    assert back.schema == orig.schema
    assert same_rows(back, orig)


def test_csv_roundtrip_keeps_awkward_text(spark, tmp_path_factory):
    from panelcast.sources.csv import read_csv_table, write_csv_table

    rows = [("", None, ' a, "b"\nc ', "Zoë", 0.1, 1e-300), (None, "x\\\"y", "\\", "Ωμέγα", 2.0 / 3, None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, x double, y double")
    path = str(tmp_path_factory.mktemp("csv") / "t")
    write_csv_table(df, path)
    back = read_csv_table(spark, path, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


@pytest.mark.parametrize("emptied", [False, True])
def test_partition_refresh_leaves_old_partitions(spark, data_root, tmp_path, emptied):
    table = str(tmp_path / "fact")
    f = fact.fact_table_frames(spark, _src(data_root)).checkpoint()
    replace_partitions(f, table, "gameweek")
    before = stored_partitions(spark, table)
    last = f.agg(F.max("gameweek")).first()[0]
    now = f.where(F.col("gameweek").isNull() | (F.col("gameweek") != last)) if emptied else f
    out = maintenance.refresh_fact_partitions(spark, now, table, last - 1)
    assert same_rows(out, now)
    after = stored_partitions(spark, table)
    assert {g for g in before if before[g] == after.get(g)} == set(before) - {last - 1, last}
    assert (last in after) != emptied
