from builders import entry, frames, player, summary

from panelcast.plans.histories import player_histories_table, quarantine_table


def test_unplayed_dropped_before_keep_first(spark):
    fetch = summary(1, 10, 0, [entry(3, 0, score=None), entry(3, 6), entry(3, 9)])
    s, p = frames(spark, [fetch], [player(10)])
    rows = player_histories_table(s, p).collect()
    assert [(r.gameweek, r.total_points) for r in rows] == [(3, 6)]
    r = rows[0]
    assert r.influence == 1.5 and r.creativity is None and r.threat is None and r.ict_index == 0.47


def test_latest_fetch_wins_with_ties_on_fetch_id(spark):
    old = summary(5, 10, 0, [entry(1, 1)])
    late_landing_older = summary(4, 10, -5, [entry(1, 2)], landed_hours=100)
    tie_low = summary(6, 10, 10, [entry(1, 3)])
    tie_high = summary(7, 10, 10, [entry(1, 4), entry(2, 5)])
    copy = summary(7, 10, 10, [entry(1, 4), entry(2, 5)])
    s, p = frames(spark, [old, late_landing_older, tie_low, tie_high, copy], [player(10), player(10)])
    rows = sorted((r.gameweek, r.total_points) for r in player_histories_table(s, p).collect())
    assert rows == [(1, 4), (2, 5)]


def test_unknown_players_and_empty_lists(spark):
    s, p = frames(spark, [summary(1, 10, 0, []), summary(2, 99, 0, [entry(1, 1)]), summary(3, 11, 0, [entry(1, 2)])],
                  [player(10), player(11)])
    assert [(r.player_id, r.gameweek) for r in player_histories_table(s, p).collect()] == [(11, 1)]


def test_quarantine_accounts_for_every_entry_once(spark):
    fetch = summary(1, 10, 0, [entry(1, 1), entry(2, 0, score=None), entry(2, 5), entry(2, 7), entry(3, 1)])
    stranger = summary(2, 99, 0, [entry(1, 1), entry(2, 2)])
    s, p = frames(spark, [fetch, dict(fetch), stranger], [player(10)])
    kept = player_histories_table(s, p).count()
    q = sorted((r.player_id, r.source_pos, r.reason) for r in quarantine_table(s, p).collect())
    assert q == [(10, 1, "unplayed"), (10, 3, "duplicate_gameweek"), (99, 0, "unknown_player"),
                 (99, 1, "unknown_player")]
    assert kept + len(q) == 5 + 2


def test_many_copies_of_the_latest_fetch_count_once(spark):
    latest = summary(8, 10, 20, [entry(1, 4), entry(2, 0, score=None), entry(2, 5), entry(3, 6)])
    older = summary(3, 10, 0, [entry(1, 9)])
    other = summary(4, 11, 0, [entry(1, 2)])
    fetches = [dict(latest) for _ in range(300)] + [older, other]
    s, p = frames(spark, fetches, [player(10), player(11)])
    s = s.repartition(7)
    rows = sorted((r.player_id, r.gameweek, r.total_points) for r in player_histories_table(s, p).collect())
    assert rows == [(10, 1, 4), (10, 2, 5), (10, 3, 6), (11, 1, 2)]
    q = sorted((r.player_id, r.source_pos, r.reason) for r in quarantine_table(s, p).collect())
    assert q == [(10, 1, "unplayed")]


def test_merge_that_empties_a_bucket_leaves_no_rows_of_it(spark):
    from panelcast.plans.maintenance import build_history_store, merge_fetch_batch_into, read_history_store
    from panelcast.session import new_run_dir
    from panelcast.sources.snapshots import stored_partitions

    first = [summary(1, 10, 0, [entry(1, 4), entry(2, 5)]), summary(2, 11, 0, [entry(1, 2)])]
    s, p = frames(spark, first, [player(10), player(11)])
    store = new_run_dir(spark, "merge-test")
    build_history_store(spark, s, p, store, buckets=64)
    assert len(stored_partitions(spark, store)) == 2  # the players hash to different buckets
    batch, _ = frames(spark, [summary(3, 10, 5, []), summary(4, 11, 5, [entry(1, 3)])], [])
    assert merge_fetch_batch_into(spark, store, batch, p) == 2
    rows = sorted((r.player_id, r.gameweek, r.total_points) for r in read_history_store(spark, store).collect())
    assert rows == [(11, 1, 3)]
    assert merge_fetch_batch_into(spark, store, batch, p) == 0
    assert read_history_store(spark, store).count() == 1


def test_stream_batches_read_only_the_columns_that_a_step_needs(spark, monkeypatch):
    from panelcast.session import new_run_dir
    from panelcast.streaming import histories as stream

    run = new_run_dir(spark, "stream [columns] of 100%25")
    s, p = frames(spark, [summary(1, 10, 0, [entry(1, 4)]), summary(2, 10, 5, [entry(1, 5)])], [player(10)])
    s.coalesce(1).write.parquet(f"{run}/landing")
    merge, plans = stream.merge_fetch_batch_into, []

    def watched(spark, store, batch, players):
        plans.append(batch.select("element")._jdf.queryExecution().executedPlan().toString())
        return merge(spark, store, batch, players)

    monkeypatch.setattr(stream, "merge_fetch_batch_into", watched)
    landing = stream.GLOB_CHARACTERS.sub(r"\\\g<0>", f"{run}/landing")
    stream.run_incremental_histories(spark, landing, p, f"{run.replace('[', '').replace(']', '')}/store", f"{run}/progress")
    assert len(plans) == 1 and "ReadSchema: struct<element:bigint>" in plans[0]
    rows = stream.incremental_history_table(spark, f"{run.replace('[', '').replace(']', '')}/store").collect()
    assert [(r.player_id, r.total_points) for r in rows] == [(10, 5)]
