"""Match versions, history problems and carried form on hand-worked rows made up for the tests."""

import datetime as dt

from builders import T0, entry, frames, player, summary
from pyspark.sql import functions as F

from panelcast.plans import point_in_time, reconcile, seasons, versions
from panelcast.plans.features import PLAYER_FORM_STATS
from panelcast.plans.ingest import fixtures_table, players_table, teams_table
from panelcast.sources import schemas


def test_figures_that_return_start_a_new_version(spark):
    points = [2, 2, 5, 2]
    fetches = [summary(i, 10, 24 * 5 * i, [entry(1, p), entry(1, 99)], landed_hours=-i) for i, p in enumerate(points)]
    later = summary(8, 10, 900, [entry(1, 2), entry(1, 1) | {"fixture": None}, entry(2, None, score=None)])
    s, p = frames(spark, [*fetches[::-1], fetches[2], later, summary(9, 99, 0, [entry(1, 1)])], [player(10), player(10)])
    rows = sorted(versions.versions(versions.observations(s, p)).collect())
    times = [(T0 + dt.timedelta(days=5 * d)).replace(tzinfo=None) for d in (0, 2, 3)]
    assert [(r.version, r.total_points) for r in rows if r.fixture == 10] == [(1, 2), (2, 5), (3, 2)]
    assert [r.valid_from for r in rows if r.fixture == 10] == times
    assert [r.valid_to for r in rows if r.fixture == 10] == [*times[1:], None]


def fixture(number: int, day: int, score: int | None, finished: bool = True) -> dict:
    row = {f.name: None for f in schemas.RAW_FIXTURES.fields}
    return row | {"id": number, "event": number, "kickoff_time": f"2031-08-{day:02}T14:00:00Z", "started": finished, "finished": finished,
                  "team_h": 5, "team_a": 6, "team_h_score": score, "team_a_score": 0}


def test_first_problem_of_each_finished_match(spark):
    def match(number: int, day: int, score: int | None) -> dict:
        return entry(number, 1, score=score, fixture=number, kickoff_time=f"2031-08-{day:02}T14:00:00Z")

    history = [match(2, 10, 1), match(3, 11, None), match(5, 13, 2), match(6, 14, 1)]
    s, p = frames(spark, [summary(1, 10, 0, history), summary(2, 11, 0, [])], [player(10), player(11), player(12)])
    games = [fixture(1, 9, 1), fixture(2, 10, 1), fixture(3, 11, 1), fixture(4, 12, 1), fixture(5, 13, 1), fixture(6, 14, None), fixture(7, 15, 1, False)]
    clubs = [{"id": 5, "code": 308, "name": "A", "short_name": "AAA", "strength": 3}, {"id": 6, "code": 1, "name": "B", "short_name": "BBB", "strength": 3}]
    tables = spark.createDataFrame(clubs, schemas.RAW_TEAMS), spark.createDataFrame(games, schemas.RAW_FIXTURES)
    rows = reconcile.history_problems(players_table(p), teams_table(tables[0]), fixtures_table(tables[1]), s).collect()
    assert sorted((r.player_id, r.fixture_id, r.problem) for r in rows) == [
        (10, 3, "unscored"), (10, 4, "missing"), (10, 5, "score_differs"), (10, 6, "score_differs"),
    ]


def test_only_hashes_unique_in_both_seasons_link(spark):
    def rows(players: dict[int, int | None], weeks: range):
        data = [(p, h, 1, 3, 90, g, float(g)) for p, h in players.items() for g in weeks]
        df = spark.createDataFrame(data, "player_id long, player_names_hash long, effective_team_id long, element_type long, minutes long, gameweek long, total_points double")
        return df.withColumns({s: F.col("total_points") for s in PLAYER_FORM_STATS})

    last = rows({1: 100, 2: 200, 3: 200, 4: None, 5: 500}, range(1, 8))
    new = rows({11: 100, 12: 200, 14: None, 15: 500, 16: 500}, range(20, 22))
    got = {r.player_id: (r.last_player_id, r.bps_last_season, r.team_points_last_season) for r in seasons.carried_form(last, new).collect()}
    assert got == {11: (1, 5.0, 4.0)} | {p: (None, None, 4.0) for p in (12, 14, 15, 16)}
    short = seasons.carried_form(last.where("gameweek < 5"), new).where("player_id = 11").first()
    assert (short.last_player_id, short.bps_last_season) == (1, None)


def test_a_correction_that_landed_later_is_no_feature(spark):
    def fetch(number: int, day: int, points: dict[int, int]) -> dict:
        return summary(number, 10, 24 * day, [entry(g, p) for g, p in points.items()])

    # Gameweek g begins on day 10 g; the fetch on day 41 corrects gameweek 3 and the one on day 40 comes too late.
    fetches = [fetch(1, 35, {2: 1, 3: 5}), fetch(2, 40, {2: 1, 3: 7}), fetch(3, 41, {2: 1, 3: 8, 4: 2}), fetch(4, 52, {2: 1, 3: 8, 4: 2, 5: 6})]
    games = [fixture(g, 9, 1) | {"kickoff_time": (T0 + dt.timedelta(days=10 * g)).strftime("%Y-%m-%dT%H:%M:%SZ")} for g in range(1, 6)]
    s, p = frames(spark, [*fetches, fetches[0]], [player(10)])
    starts = point_in_time.first_kickoffs(fixtures_table(spark.createDataFrame(games, schemas.RAW_FIXTURES)))
    people = spark.createDataFrame([(10, 3, 5)], "player_id long, element_type long, team_id long")
    known = point_in_time.known_matches(s, people, starts)
    assert sorted((r.known_for, r.gameweek, r.total_points) for r in known.collect()) == [
        (4, 2, 1), (4, 3, 5), (5, 2, 1), (5, 3, 8), (5, 4, 2),
    ]
