"""The clean history and its quarantine agree with a brute-force reading of
the rules on random fetch logs with copies, ties, unplayed entries, NULL
rounds and unknown players, however the log is partitioned."""

from builders import entry, frames, player, summary
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.plans.histories import player_histories_table, quarantine_table

# One history entry: (round or None, played, points).
entries = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 4)), st.booleans(), st.integers(0, 9)), max_size=5)
# One fetch: (fetch_id, element, hour fetched, entries, copies).
fetches = st.lists(
    st.tuples(st.integers(1, 12), st.integers(1, 4), st.integers(0, 3), entries, st.integers(1, 3)),
    min_size=1,
    max_size=8,
    unique_by=lambda f: f[0],
)


def brute_force(log, known):
    latest = {}
    for fid, el, hour, hist, _ in log:
        if el not in latest or (hour, fid) > latest[el][:2]:
            latest[el] = (hour, fid, hist)
    kept, rejected = {}, set()
    for el, (_, _, hist) in latest.items():
        first_played = {}
        for pos, (rnd, played, _) in enumerate(hist):
            if played and rnd not in first_played:
                first_played[rnd] = pos
        for pos, (rnd, played, pts) in enumerate(hist):
            if el not in known:
                rejected.add((el, pos, "unknown_player"))
            elif not played:
                rejected.add((el, pos, "unplayed"))
            elif first_played[rnd] < pos:
                rejected.add((el, pos, "duplicate_gameweek"))
            else:
                kept[(el, rnd)] = pts
    return kept, rejected


@settings(max_examples=15, deadline=None)
@given(fetches, st.sets(st.integers(1, 4), min_size=1), st.integers(1, 4))
def test_histories_and_quarantine_match_brute_force(spark, log, known, parts):
    rows = []
    for fid, el, hour, hist, copies in log:
        for _ in range(copies):
            history = [
                entry(r, pts, score=1 if played else None, fixture=i) for i, (r, played, pts) in enumerate(hist)
            ]
            rows.append(summary(fid, el, hour, history))
    s, p = frames(spark, rows, [player(k) for k in sorted(known)])
    s = s.repartition(parts)
    want_kept, want_rejected = brute_force(log, known)
    got_kept = {(r.player_id, r.gameweek): r.total_points for r in player_histories_table(s, p).collect()}
    got_rejected = {(r.player_id, r.source_pos, r.reason) for r in quarantine_table(s, p).collect()}
    assert got_kept == want_kept
    assert got_rejected == want_rejected
    assert len(quarantine_table(s, p).collect()) == len(want_rejected)
