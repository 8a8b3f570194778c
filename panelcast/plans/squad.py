"""The squad with the most forecast points that budget and squad rules allow.

Most players can't be in a best squad: enough others of their position are no dearer and forecast no
fewer points, so one of these could always take their place. Spark drops such players among those of
the same price, which leaves a number that depends on the prices and not on the players. What is left
is thinned out across prices and solved exactly, club by club.
"""

from __future__ import annotations

from bisect import insort
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators.joins import join_small
from panelcast.plans.ingest import players_table
from panelcast.sources import raw

#: Players per position (goalkeepers, defenders, midfielders, forwards).
POSITIONS = {1: 2, 2: 5, 3: 5, 4: 3}
BUDGET = 1000
MOST_PER_TEAM = 3

COLUMNS = "player_id long, player_name string, element_type long, team long, now_cost long, expected_points double"


def expected_points(players: DataFrame, forecasts: DataFrame) -> DataFrame:
    """The players with a finite forecast for the last gameweek in `forecasts`, and the points to expect.

    The forecast is weighed by the chance of playing, which is certain where it is missing."""
    last = forecasts.agg(F.max("gameweek")).first()[0]
    coming = forecasts.where(F.col("gameweek") == F.lit(last)).dropDuplicates(["player_id"])
    chance = F.coalesce("chance_of_playing_next_round", F.lit(100.0)) / 100
    rows = join_small(players, coming.select("player_id", "predicted_points"), "player_id")
    rows = rows.withColumn("expected_points", F.col("predicted_points") * chance)
    finite = F.abs("expected_points") < float("inf")  # NaN counts as greater
    return rows.where(finite).select("player_id", "player_name", "element_type", "team", "now_cost", "expected_points")


def _enough_teams(slots: int, squad: int, per_team: int) -> int:
    """Better players of this many teams always include one who may join: the others in the squad hold
    at most slots - 1 of them, and can fill at most (squad - 1) // per_team teams."""
    return slots + (squad - 1) // per_team


def contenders(
    players: DataFrame, positions: Mapping[int, int] = POSITIONS, budget: int = BUDGET, per_team: int = MOST_PER_TEAM
) -> DataFrame:
    """The players who, among those of their position and price, can be needed for a best squad."""
    squad = sum(positions.values())
    best_first = [F.desc("expected_points"), "player_id"]
    in_team = Window.partitionBy("element_type", "now_cost", "team").orderBy(*best_first)
    ahead = Window.partitionBy("element_type", "now_cost").orderBy(*best_first).rowsBetween(Window.unboundedPreceding, -1)
    most = F.lit(0)
    for position, slots in positions.items():
        most = F.when(F.col("element_type") == position, _enough_teams(slots, squad, per_team)).otherwise(most)
    return (
        players.where(F.col("element_type").isin(*positions) & (F.col("now_cost") <= budget))
        .withColumn("_in_team", F.row_number().over(in_team))
        .where(F.col("_in_team") <= per_team)
        .withColumn("_teams", F.coalesce(F.count_if(F.col("_in_team") == 1).over(ahead), F.lit(0)))
        .where(F.col("_teams") < most)
        .drop("_in_team", "_teams")
    )


def _undominated(rows: pd.DataFrame, positions: Mapping[int, int], per_team: int) -> Iterator[int]:
    """Row numbers left when no dearer player with fewer points is kept, by the rules of `contenders`."""
    squad = sum(positions.values())
    for position, of in rows.groupby("element_type"):
        enough = _enough_teams(positions[position], squad, per_team)
        in_team: dict[int, list[float]] = defaultdict(list)  # points, ascending
        leaders: list[float] = []  # each team's best, ascending
        for row in of.sort_values(["now_cost", "expected_points", "player_id"], ascending=[True, False, True]).itertuples():
            own, points = in_team[row.team], row.expected_points
            if (len(own) < per_team or own[-per_team] < points) and (len(leaders) < enough or leaders[-enough] < points):
                yield row.Index
            if not own or points > own[-1]:
                if own:
                    leaders.remove(own[-1])
                insort(leaders, points)
            insort(own, points)


def _choices(team: pd.DataFrame, places: list[int], per_team: int) -> list[tuple[tuple[int, ...], int, float, tuple[int, ...]]]:
    """Ways to take players of one team: number per position, cost, points and row numbers.

    Left out are those that cost no less than another with as many per position and no fewer points."""
    found = defaultdict(list)
    people = [(places.index(r.element_type), r.now_cost, r.expected_points, r.Index) for r in team.itertuples()]
    for size in range(1, per_team + 1):
        for some in combinations(people, size):
            taken = tuple(sum(p[0] == k for p in some) for k in range(len(places)))
            found[taken].append((sum(p[1] for p in some), -sum(p[2] for p in some), tuple(p[3] for p in some)))
    kept = []
    for taken, ways in found.items():
        best = np.inf
        for cost, loss, members in sorted(ways):
            if loss < best:
                best = loss
                kept.append((taken, cost, -loss, members))
    return kept


def best_squad(
    rows: pd.DataFrame, positions: Mapping[int, int] = POSITIONS, budget: int = BUDGET, per_team: int = MOST_PER_TEAM
) -> pd.DataFrame:
    """The rows of a best squad, none if there is no valid one.

    Team by team, the table `best` holds the most points for every number of players per position and
    every budget; what each team added is kept to read the squad back."""
    rows = rows.reset_index(drop=True)
    rows = rows.loc[list(_undominated(rows, positions, per_team))]
    places = list(positions)
    full = tuple(positions.values())
    best = np.full([n + 1 for n in full] + [budget + 1], -np.inf)
    best[(0,) * len(full)] = 0.0
    steps = []
    for _, team in rows.groupby("team"):
        choices = _choices(team, places, per_team)
        after, chosen = best.copy(), np.zeros(best.shape, np.int32)
        for number, (taken, cost, points, _) in enumerate(choices, 1):
            if cost > budget or any(t > n for t, n in zip(taken, full, strict=True)):
                continue
            to = tuple(slice(t, None) for t in (*taken, cost))
            before = tuple(slice(None, size - t) for size, t in zip(best.shape, (*taken, cost), strict=True))
            total = best[before] + points
            better = total > after[to]
            after[to][better] = total[better]
            chosen[to][better] = number
        best = after
        steps.append((choices, chosen))
    at = [*full, budget]
    members: list[int] = []
    if best[tuple(at)] > -np.inf:
        for choices, chosen in reversed(steps):
            if number := chosen[tuple(at)]:
                taken, cost, _, some = choices[number - 1]
                members += some
                at = [a - t for a, t in zip(at, (*taken, cost), strict=True)]
    return rows.loc[members]


def pick_squad_from(players: DataFrame, forecasts: DataFrame) -> DataFrame:
    """A best squad, a row per player; no rows if the players can't form one. Prices are 0 or more."""
    return contenders(expected_points(players, forecasts)).groupBy().applyInPandas(lambda rows: best_squad(rows), COLUMNS)


def pick_squad(spark: SparkSession, source_dir: str) -> DataFrame:
    """The squad for the last gameweek that other_predictions forecasts."""
    forecasts = spark.read.parquet(f"{source_dir}/other_predictions.parquet")
    return pick_squad_from(players_table(raw.read_raw_players(spark, source_dir)), forecasts)
