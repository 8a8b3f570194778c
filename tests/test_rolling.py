import pytest

from panelcast.operators.form import group_period_means
from panelcast.operators.rolling import from_previous_period, rolling_means
from panelcast.plans.features import team_form, with_team_form

# Points of two players; player 283 has no row at gameweek 8.
GOLDEN = {
    283: [(1, 12), (2, 2), (3, 8), (4, 3), (5, 10), (6, 3), (9, 5), (10, 2)],
    427: [(1, 2), (2, 8), (3, 6), (4, 10), (5, 5), (6, 9), (8, 10), (9, 6), (10, 7)],
}
EXPECTED_5 = {
    283: [None, None, None, None, 7.0, 5.2, 5.8, 4.6],
    427: [None, None, None, None, 6.2, 7.6, 8.0, 8.0, 7.4],
}


def _panel(spark):
    rows = [(p, g, pts) for p, seq in GOLDEN.items() for g, pts in seq]
    return spark.createDataFrame(rows, "player_id long, gameweek long, total_points long")


def _by_player(df, col):
    out = {}
    for r in df.orderBy("player_id", "gameweek").collect():
        out.setdefault(r["player_id"], []).append(r[col])
    return out


def test_rolling_previous_5_golden(spark):
    got = _by_player(rolling_means(_panel(spark).repartition(3), ["player_id"], "gameweek", ["total_points"], 5),
                     "total_points_rolling_previous_5")
    for p, want in EXPECTED_5.items():
        assert got[p] == pytest.approx(want)


def test_rolling_next_5_gives_null_for_last_four_rows(spark):
    got = _by_player(rolling_means(_panel(spark), ["player_id"], "gameweek", ["total_points"], 5, "next"),
                     "total_points_rolling_next_5")
    assert got[283] == pytest.approx([7.0, 5.2, 5.8, 4.6, None, None, None, None])


def test_rolling_counts_values_not_rows(spark):
    rows = [(1, g, v) for g, v in zip(range(1, 6), [2, 4, None, 8, 10])]
    df = spark.createDataFrame(rows, "player_id long, gameweek long, x long")
    prev = _by_player(rolling_means(df, ["player_id"], "gameweek", ["x"], 2), "x_rolling_previous_2")[1]
    nxt = _by_player(rolling_means(df, ["player_id"], "gameweek", ["x"], 2, "next"), "x_rolling_next_2")[1]
    assert prev == [None, 3.0, None, None, 9.0]
    assert nxt == [3.0, None, None, 9.0, None]


def test_shift_carries_nothing_across_a_gap(spark):
    form = rolling_means(_panel(spark), ["player_id"], "gameweek", ["total_points"], 1)
    shifted = from_previous_period(form, ["player_id"], "gameweek", ["total_points_rolling_previous_1"])
    got = _by_player(shifted, "total_points_rolling_previous_1")[283]
    assert got == [None, 12, 2, 8, 3, 10, None, 5]


def test_team_form_weighs_each_gameweek_once(spark):
    rows = [(1, 5, 9, 3, 2, 90), (1, 5, 9, 3, 4, 90), (2, 5, 9, 3, 9, 90), (2, 5, 9, 3, 100, 15)]
    fact = spark.createDataFrame(
        rows, "gameweek long, team_id long, opponent_team long, element_type long, total_points long, minutes long"
    )
    form = team_form(fact).where("side = 'by'").orderBy("gameweek").collect()
    assert [(r.mean_points, r.expanding_mean_points) for r in form] == [(3.0, 3.0), (9.0, 6.0)]
    look = spark.createDataFrame([(g, 5, 9, 3) for g in range(1, 5)], "gameweek long, team_id long, opponent_team long, element_type long")
    got = with_team_form(look, team_form(fact)).orderBy("gameweek").collect()
    assert [r.total_points_by_team_element for r in got] == [None, 3.0, 6.0, None]
    assert [r.total_points_against_team_element for r in got] == [None, 3.0, 6.0, None]


def test_group_means_drop_null_keys(spark):
    rows = [(1, None, 1, 5), (1, 2, 1, 7)]
    df = spark.createDataFrame(rows, "g long, t long, e long, v long")
    out = group_period_means(df, {"by": "t"}, ["e"], "g", "v").collect()
    assert [(r.team, r.mean_points) for r in out] == [(2, 7.0)]
