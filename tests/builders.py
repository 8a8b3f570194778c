"""Small raw tables built inside tests."""

import datetime as dt

from panelcast.sources import schemas

T0 = dt.datetime(2031, 9, 1, 12, 0, tzinfo=dt.timezone.utc)


def entry(rnd, points, score=1, fixture=None, **extra):
    e = {f.name: None for f in schemas.RAW_HISTORY_ENTRY.fields}
    e.update(
        element=None, fixture=fixture if fixture is not None else rnd * 10, opponent_team=2,
        total_points=points, was_home=True, kickoff_time="2031-08-10T14:00:00Z",
        team_h_score=score, team_a_score=0 if score is not None else None, round=rnd,
        minutes=90, influence=" 1.5 ", creativity="", threat="x", ict_index="0.47",
    )
    e.update(extra)
    return e


def summary(fetch_id, element, hours, history, landed_hours=None):
    fetched = T0 + dt.timedelta(hours=hours)
    landed = T0 + dt.timedelta(hours=landed_hours if landed_hours is not None else hours)
    for e in history:
        e["element"] = element
    return {"fetch_id": fetch_id, "element": element, "fetched_at": fetched, "landed_at": landed,
            "fetcher": "sched-v3", "history": history}


def player(pid, team_code=308, first="Ada", second="Lovelace", element_type=3):
    return {"id": pid, "first_name": first, "second_name": second, "web_name": second, "element_type": element_type,
            "team": 5, "team_code": team_code, "now_cost": 50, "selected_by_percent": "1.5",
            "chance_of_playing_this_round": None, "chance_of_playing_next_round": 75, "status": "a",
            "news": "", "news_added": None}


def frames(spark, summaries, players):
    return (spark.createDataFrame(summaries, schemas.RAW_PLAYER_SUMMARIES),
            spark.createDataFrame(players, schemas.RAW_PLAYERS))
