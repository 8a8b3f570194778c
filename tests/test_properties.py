"""Rolling means and the previous-period shift do not depend on input order
or partitioning, and agree with a brute-force computation."""

from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.operators.rolling import from_previous_period, rolling_means

panels = st.lists(
    st.tuples(st.integers(1, 4), st.integers(1, 12), st.one_of(st.none(), st.integers(0, 20))),
    min_size=1,
    max_size=40,
    unique_by=lambda r: (r[0], r[1]),
)


def brute_force(rows, n):
    out = {}
    by_player = {}
    for p, g, v in rows:
        by_player.setdefault(p, []).append((g, v))
    for p, seq in by_player.items():
        seq.sort()
        for i, (g, _) in enumerate(seq):
            frame = [v for _, v in seq[max(0, i - n + 1): i + 1]]
            ok = len(frame) == n and all(v is not None for v in frame)
            out[(p, g)] = sum(frame) / n if ok else None
    return out


@settings(max_examples=15, deadline=None)
@given(panels, st.integers(1, 4), st.integers(1, 5))
def test_rolling_matches_brute_force(spark, rows, n, parts):
    df = spark.createDataFrame(rows, "player_id long, gameweek long, x long").repartition(parts)
    got = {(r.player_id, r.gameweek): r[f"x_rolling_previous_{n}"]
           for r in rolling_means(df, ["player_id"], "gameweek", ["x"], n).collect()}
    want = brute_force(rows, n)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert (got[k] is None and v is None) or abs(got[k] - v) < 1e-9


@settings(max_examples=15, deadline=None)
@given(panels, st.integers(1, 5))
def test_shift_equals_join_on_previous_gameweek(spark, rows, parts):
    df = spark.createDataFrame(rows, "player_id long, gameweek long, x long").repartition(parts)
    got = {(r.player_id, r.gameweek): r.x for r in from_previous_period(df, ["player_id"], "gameweek", ["x"]).collect()}
    values = {(p, g): v for p, g, v in rows}
    want = {(p, g): values.get((p, g - 1)) for p, g, _ in rows}
    assert got == want
