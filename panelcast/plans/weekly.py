"""A season's stored tables and predictions, brought up to date week by week.

The first week fits the model and records it; later weeks only load it. The fetch log is read from
where the week before stopped, and merged into the stored histories, from which the other tables
follow. Every table is replaced by a new version once it is written whole, so a week that stopped
is simply run again, and a repeated week gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.plans.fact import fact_table_from
from panelcast.plans.features import PLAYER_WINDOW, player_form, training_rows
from panelcast.plans.fixtures import next_gameweek_rows
from panelcast.plans.ingest import fixtures_table, next_gameweek, players_table, teams_table
from panelcast.plans.maintenance import merge_fetch_batch_into, read_history_store
from panelcast.plans.model import (
    BoostingParams,
    current_model_path,
    load_model,
    predict_known,
    publish_model,
    train_on,
)
from panelcast.sources.store import current_version, read_current, write_version


def _unread(spark: SparkSession, summaries: DataFrame, season: str) -> DataFrame:
    """Fetches landed since the last finished week. Those of its last moment are read again."""
    if current_version(spark, f"{season}/read_until") is None:
        return summaries
    until = read_current(spark, f"{season}/read_until").first().landed_at
    return summaries if until is None else summaries.where(F.col("landed_at") >= F.lit(until))


def update_season(
    spark: SparkSession,
    summaries: DataFrame,
    raw_players: DataFrame,
    raw_teams: DataFrame,
    raw_fixtures: DataFrame,
    season: str,
    gameweek: int | None = None,
    params: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Bring all tables under the folder `season` up to date with the raw tables and predict
    `gameweek`, or the next one to be played.

    Trains a model on the train rows only if the season has none. A player whose match holds a
    category that the model never saw gets NULL. Returns the report, which is stored too: each
    table's name and number of rows, and the gameweek predicted.
    """

    def store(name: str, table: DataFrame) -> DataFrame:
        write_version(table, f"{season}/{name}")
        return read_current(spark, f"{season}/{name}")

    batch = _unread(spark, summaries, season)
    merge_fetch_batch_into(spark, f"{season}/fetched", batch, None)
    tables = {"players": store("players", players_table(raw_players)), "teams": store("teams", teams_table(raw_teams))}
    tables["fixtures"] = store("fixtures", fixtures_table(raw_fixtures))
    known = read_history_store(spark, f"{season}/fetched").join(tables["players"], "player_id", "left_semi")
    tables["player_histories"] = store("player_histories", known)
    fact = store("fact_table", fact_table_from(tables["players"], tables["player_histories"], tables["teams"]))
    tables["fact_table"] = fact
    tables["player_stats"] = store("player_stats", player_form(fact, PLAYER_WINDOW))
    tables["training_data"] = store("training_data", training_rows(fact, PLAYER_WINDOW))
    if current_model_path(spark, season) is None:
        publish_model(train_on(tables["training_data"], params=params).model, season)
    if gameweek is None:
        gameweek = next_gameweek(tables["fixtures"]).first()[0]
    rows = next_gameweek_rows(tables["players"], tables["teams"], tables["fixtures"], fact, gameweek)
    scored = predict_known(load_model(current_model_path(spark, season)), rows)
    tables["predictions"] = store("predictions", scored.select("player_id", "fixture_id", "gameweek", "predicted_points"))
    sizes = [(name, table.count(), gameweek) for name, table in tables.items()]
    report = store("report", spark.createDataFrame(sizes, "table_name string, num_rows long, gameweek long"))
    until = summaries.agg(F.max("landed_at").alias("landed_at"))
    store("read_until", until)
    return report


def predictions_with_points(predictions: DataFrame, histories: DataFrame) -> DataFrame:
    """Predictions next to the points that the players then scored, NULL where they have none."""
    scored = histories.select("player_id", "gameweek", F.col("fixture").alias("fixture_id"), "total_points")
    return predictions.join(scored, ["player_id", "gameweek", "fixture_id"], "left").select(
        "player_id", "fixture_id", "gameweek", "predicted_points", "total_points"
    )
