"""The chosen squad against trying every squad, on random players made up for the test."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from panelcast.plans import squad

SMALL = {1: 1, 2: 2, 3: 1}


def made_up(rng: np.random.Generator, n: int, teams: int) -> pd.DataFrame:
    return pd.DataFrame({
        "player_id": np.arange(n), "player_name": "A", "element_type": rng.integers(1, 4, n), "team": rng.integers(0, teams, n),
        "now_cost": rng.integers(1, 8, n), "expected_points": rng.integers(-2, 9, n).astype(float),
    })


def most_points(rows: pd.DataFrame, budget: int, per_team: int) -> float | None:
    found = [
        sum(p.expected_points for p in some)
        for some in combinations(list(rows.itertuples()), 4)
        if sorted(p.element_type for p in some) == [1, 2, 2, 3]
        and sum(p.now_cost for p in some) <= budget
        and max(sum(p.team == q.team for q in some) for p in some) <= per_team
    ]
    return max(found, default=None)


@pytest.mark.parametrize("per_team", [1, 2, 3])
def test_no_squad_has_more_points(per_team):
    rng = np.random.default_rng(per_team)
    for _ in range(150):
        rows = made_up(rng, int(rng.integers(3, 22)), int(rng.integers(1, 9)))
        budget = int(rng.integers(6, 20))
        got = squad.best_squad(rows, SMALL, budget, per_team)
        assert (got.expected_points.sum() if len(got) else None) == most_points(rows, budget, per_team)
        if len(got):
            assert sorted(got.element_type) == [1, 2, 2, 3] and got.player_id.is_unique
            assert got.now_cost.sum() <= budget and got.team.value_counts().max() <= per_team


def test_players_left_out_beforehand_are_not_needed(spark):
    rng = np.random.default_rng(9)
    rows = made_up(rng, 400, 12).assign(now_cost=rng.integers(1, 4, 400))
    kept = squad.contenders(spark.createDataFrame(rows, squad.COLUMNS), SMALL, 9, 2).toPandas()
    assert len(kept) < 150
    for budget in (4, 6, 9):
        a, b = (squad.best_squad(r, SMALL, budget, 2).expected_points.sum() for r in (rows, kept))
        assert a == b


def test_squad_of_the_given_tables_is_valid(spark, sf01):
    rows = squad.pick_squad(spark, sf01).toPandas()
    assert rows.element_type.value_counts().to_dict() == squad.POSITIONS and rows.player_id.is_unique
    assert rows.now_cost.sum() <= squad.BUDGET and rows.team.value_counts().max() <= squad.MOST_PER_TEAM


def test_forecasts_are_weighed_by_the_chance_of_playing(spark):
    players = spark.createDataFrame(
        [(1, "A", 1, 1, 50, 50.0), (2, "B", 1, 1, 50, None), (3, "C", 1, 1, 50, None), (4, "D", 1, 1, 50, None)],
        "player_id long, player_name string, element_type long, team long, now_cost long, chance_of_playing_next_round double",
    )
    forecasts = spark.createDataFrame(
        [(1, 5, 4.0), (1, 5, 4.0), (2, 5, -1.0), (3, 5, float("nan")), (4, 4, 9.0)], "player_id long, gameweek long, predicted_points double"
    )
    rows = squad.expected_points(players, forecasts).collect()
    assert sorted((r.player_id, r.expected_points) for r in rows) == [(1, 2.0), (2, -1.0)]
    assert squad.pick_squad_from(players, forecasts).count() == 0
    assert squad.pick_squad_from(players, forecasts.limit(0)).count() == 0
