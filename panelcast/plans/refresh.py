"""Rebuild every table and the model from the raw tables, in dependency order.

Each step writes its table to an attempt folder under the run folder and is
finished once the write committed. A resumed run skips finished steps and
reads their tables, so stopping at any step and running again gives the
same tables; an interrupted attempt is left aside, never overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.plans.fact import fact_table_frames, fact_table_from
from panelcast.plans.features import PLAYER_WINDOW, player_form, training_rows
from panelcast.plans.fixtures import next_gameweek_rows
from panelcast.plans.histories import player_histories_table
from panelcast.plans.ingest import fixtures_table, next_gameweek, players_table, teams_table
from panelcast.plans.model import (
    BoostingParams,
    current_model_path,
    load_model,
    model_store,
    predict,
    save_model,
    score,
    train_on,
    train_points_model,
)
from panelcast.session import new_run_dir
from panelcast.sources import raw
from panelcast.sources.store import (
    is_finished_table,
    list_children,
    read_current,
    read_table,
    write_table,
    write_version,
)

STEPS = ["players", "teams", "fixtures", "player_histories", "fact_table", "player_stats", "training_data"]
# Column holding the period of each table, for the size report.
PERIOD_COLUMN = {"fixtures": "event", "player_histories": "gameweek", "fact_table": "gameweek",
                 "player_stats": "gameweek", "training_data": "gameweek"}


def _finished(spark: SparkSession, run_dir: str, name: str) -> str | None:
    base = f"{run_dir}/{name}"
    for attempt in list_children(spark, base):
        if is_finished_table(spark, f"{base}/{attempt}"):
            return f"{base}/{attempt}"
    return None


def _step(spark: SparkSession, run_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    done = _finished(spark, run_dir, name)
    if done is None:
        done = write_table(build(), f"{run_dir}/{name}/attempt-{uuid.uuid4().hex[:12]}")
    return read_table(spark, done)


def _report(name: str, table: DataFrame) -> DataFrame:
    col = PERIOD_COLUMN.get(name)
    lo = F.min(col).cast("long") if col else F.lit(None).cast("long")
    hi = F.max(col).cast("long") if col else F.lit(None).cast("long")
    return table.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).cast("long").alias("num_rows"),
        F.lit(len(table.columns)).cast("long").alias("num_cols"),
        lo.alias("min_gameweek"),
        hi.alias("max_gameweek"),
    )


def refresh_all_into(
    spark: SparkSession, source_dir: str, run_dir: str, params: BoostingParams = BoostingParams()
) -> DataFrame:
    """Run every step into ``run_dir`` (resuming finished ones) and report
    each written table's size and gameweek range. The fitted model and its
    test score, and the next gameweek, are stored next to the tables."""
    raw_players = raw.read_raw_players(spark, source_dir)
    t = {}
    t["players"] = _step(spark, run_dir, "players", lambda: players_table(raw_players))
    t["teams"] = _step(spark, run_dir, "teams", lambda: teams_table(raw.read_raw_teams(spark, source_dir)))
    t["fixtures"] = _step(spark, run_dir, "fixtures", lambda: fixtures_table(raw.read_raw_fixtures(spark, source_dir)))
    t["player_histories"] = _step(
        spark,
        run_dir,
        "player_histories",
        lambda: player_histories_table(raw.read_raw_summaries(spark, source_dir), raw_players),
    )
    t["fact_table"] = _step(
        spark, run_dir, "fact_table", lambda: fact_table_from(t["players"], t["player_histories"], t["teams"])
    )
    t["player_stats"] = _step(spark, run_dir, "player_stats", lambda: player_form(t["fact_table"], PLAYER_WINDOW))
    t["training_data"] = _step(
        spark, run_dir, "training_data", lambda: training_rows(t["fact_table"], PLAYER_WINDOW)
    )
    _step(spark, run_dir, "next_gameweek", lambda: next_gameweek(t["fixtures"]))
    if _finished(spark, run_dir, "model_score") is None:
        trained = train_on(t["training_data"], params=params)
        path = save_model(trained.model, f"{run_dir}/model/attempt-{uuid.uuid4().hex[:12]}")
        _step(spark, run_dir, "model_score", lambda: score(trained).withColumn("model_path", F.lit(path)))
    report = None
    for name in STEPS:
        one = _report(name, t[name])
        report = one if report is None else report.unionByName(one)
    return report


def saved_model_path(spark: SparkSession, run_dir: str) -> str:
    """The model whose score the run recorded (a model is scored only after
    its save completed)."""
    return read_table(spark, _finished(spark, run_dir, "model_score")).first()["model_path"]


def predict_next_gameweek_into(spark: SparkSession, source_dir: str, run_dir: str) -> DataFrame:
    """Score the next gameweek of the raw tables, as they are now, with the
    model saved in ``run_dir``; a run without one is trained first."""
    if _finished(spark, run_dir, "model_score") is None:
        refresh_all_into(spark, source_dir, run_dir)
    return score_next_gameweek(spark, source_dir, saved_model_path(spark, run_dir), f"{run_dir}/predictions")


def score_next_gameweek(spark: SparkSession, source_dir: str, model_path: str, table_dir: str) -> DataFrame:
    """Predictions of a saved model for every player fixture of the next
    gameweek. They become the current version of the table in ``table_dir``,
    in place of the predictions before."""
    players = players_table(raw.read_raw_players(spark, source_dir))
    teams = teams_table(raw.read_raw_teams(spark, source_dir))
    fixtures = fixtures_table(raw.read_raw_fixtures(spark, source_dir))
    rows = next_gameweek_rows(players, teams, fixtures, fact_table_frames(spark, source_dir))
    scored = predict(load_model(model_path), rows)
    write_version(scored.select("player_id", "fixture_id", "gameweek", "predicted_points"), table_dir)
    return read_current(spark, table_dir)


# ------------------------------------------------------------ table queries


def refresh_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild everything into a new run folder and report table sizes."""
    return refresh_all_into(spark, source_dir, new_run_dir(spark, "refresh-all"))


def predict_next_gameweek(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predictions for every player fixture of the next gameweek, by the model that
    `train_points_model` saved for these tables; only where there is none is it run first."""
    store = model_store(spark, source_dir)
    if current_model_path(spark, store) is None:
        train_points_model(spark, source_dir)
    return score_next_gameweek(spark, source_dir, current_model_path(spark, store), f"{store}/predictions")
