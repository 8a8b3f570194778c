"""Publishing jobs write a new current version of their table and report on
what was written."""

import os

import pytest

from panelcast.plans import fact, features, histories, ingest, publish
from panelcast.plans.histories import quarantine_histories
from panelcast.plans.ingest import next_gameweek_from
from panelcast.session import new_run_dir
from panelcast.sources.store import current_version, list_children, read_current


def test_second_publish_becomes_current_and_keeps_the_first(spark, data_root):
    src = os.path.join(data_root, "odd")
    root = new_run_dir(spark, "publish-test")
    first = publish.publish_players(spark, src, root).first()
    v1 = current_version(spark, f"{root}/players")
    second = publish.publish_players(spark, src, root).first()
    v2 = current_version(spark, f"{root}/players")
    assert v1 != v2 and v2 > v1
    assert [n for n in list_children(spark, f"{root}/players") if n.startswith("v-")] == [
        os.path.basename(v1),
        os.path.basename(v2),
    ]
    assert first.num_rows == second.num_rows == read_current(spark, f"{root}/players").count()


def test_reports_describe_the_written_tables(spark, data_root):
    src = os.path.join(data_root, "odd")
    root = new_run_dir(spark, "publish-test")
    fixtures = publish.publish_fixtures(spark, src, root).first()
    assert fixtures.num_rows == read_current(spark, f"{root}/fixtures").count()
    assert fixtures.next_gameweek == next_gameweek_from(spark, src).first()[0]
    hist = publish.publish_player_histories(spark, src, root).first()
    stored = read_current(spark, f"{root}/player_histories")
    assert hist.num_rows == stored.count()
    assert (hist.min_gameweek, hist.max_gameweek) == tuple(stored.selectExpr("min(gameweek)", "max(gameweek)").first())
    profile = publish.publish_fact_table(spark, src, root).collect()
    assert len(profile) == 48 and {r.num_cols for r in profile} == {48}
    assert {r.num_rows for r in profile} == {read_current(spark, f"{root}/fact_table").count()}
    sets = {r["set"]: r.num_rows for r in publish.publish_training_data(spark, src, root).collect()}
    assert sum(sets.values()) == read_current(spark, f"{root}/training_data").count()
    assert set(sets) <= {"cold_start", "train", "test", None}


def test_quarantine_counts_match_the_rejected_entries(spark, data_root):
    src = os.path.join(data_root, "odd")
    root = new_run_dir(spark, "publish-test")
    counts = {r.reason: r.num_rows for r in publish.publish_quarantine(spark, src, root).collect()}
    rejected = quarantine_histories(spark, src)
    want = {r.reason: r["count"] for r in rejected.groupBy("reason").count().collect()}
    assert counts == want
    assert read_current(spark, f"{root}/quarantine_histories").count() == rejected.count()


def test_team_and_statistics_reports(spark, data_root):
    src = os.path.join(data_root, "odd")
    root = new_run_dir(spark, "publish-test")
    teams = publish.publish_teams(spark, src, root).first()
    assert (teams.table_name, teams.num_rows) == ("teams", read_current(spark, f"{root}/teams").count())
    stats = publish.publish_player_stats(spark, src, root).first()
    stored = read_current(spark, f"{root}/player_stats")
    assert stats.num_rows == stored.count() and len(stored.columns) == 12
    assert (stats.min_gameweek, stats.max_gameweek) == tuple(stored.selectExpr("min(gameweek)", "max(gameweek)").first())


@pytest.mark.parametrize(
    ("stored", "built", "name"),
    [
        (publish.stored_players, ingest.ingest_players, "players"),
        (publish.stored_teams, ingest.ingest_teams, "teams"),
        (publish.stored_fixtures, ingest.ingest_fixtures, "fixtures"),
        (publish.stored_player_histories, histories.player_histories, "player_histories"),
        (publish.stored_quarantine, histories.quarantine_histories, "quarantine_histories"),
        (publish.stored_fact_table, fact.fact_table, "fact_table"),
        (publish.stored_player_stats, features.player_stats, "player_stats"),
        (publish.stored_training_data, features.training_data, "training_data"),
    ],
)
def test_stored_rows_equal_the_built_table(spark, data_root, stored, built, name):
    src = os.path.join(data_root, "odd")
    root = publish.tables_of(spark, src)
    before = current_version(spark, f"{root}/{name}")
    rows, want = stored(spark, src).checkpoint(), built(spark, src).checkpoint()
    assert rows.dtypes == want.dtypes
    assert rows.exceptAll(want).count() == 0 and want.exceptAll(rows).count() == 0
    assert current_version(spark, f"{root}/{name}") != before
    assert not read_current(spark, f"{root}/{name}_report").isEmpty()
