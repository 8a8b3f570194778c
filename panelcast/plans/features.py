"""Player form, team form, labels and the model's training table.

All features of a row at gameweek ``g`` come from rows before ``g``: player
form is the rolling mean at the player's row at exactly ``g - 1``, and team
form is the expanding mean of the group at ``g - 1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import label_weight, time_split
from panelcast.operators.form import group_period_means
from panelcast.operators.joins import join_small
from panelcast.operators.materialize import materialize
from panelcast.operators.rolling import from_previous_period, rolling_means, rolling_name
from panelcast.plans.fact import fact_table_frames

# The ten match statistics whose rolling means describe a player's form.
PLAYER_FORM_STATS = [
    "selected_by_percent",
    "total_points",
    "bps",
    "influence",
    "creativity",
    "threat",
    "expected_goal_involvements",
    "expected_goals_conceded",
    "value",
    "transfers_balance",
]

# Columns that describe the match a prediction is about.
CHARACTERISTICS = ["opponent_team", "was_home", "element_type", "team_id", "player_id", "gameweek"]

# Team form sides: the team whose players scored, and the opponent they scored against.
TEAM_SIDES = {"by": "team_id", "against": "opponent_team"}
TEAM_FORM_COLUMNS = {"against": "total_points_against_team_element", "by": "total_points_by_team_element"}

LABEL = "total_points"
PLAYER_WINDOW = 1
TRAIN_SHARE = 0.8
# Team form only counts appearances longer than this many minutes.
MIN_MINUTES = 15
BLEND_WINDOW = 5


def player_form(fact: DataFrame, n: int = PLAYER_WINDOW, direction: str = "previous") -> DataFrame:
    """Rolling means of the ten statistics per player, unshifted."""
    return rolling_means(fact, ["player_id"], "gameweek", PLAYER_FORM_STATS, n, direction)


def team_form(fact: DataFrame, min_minutes: int = MIN_MINUTES) -> DataFrame:
    """Mean points per (side, team, element_type, gameweek) over appearances
    longer than ``min_minutes``, and its expanding mean over gameweeks."""
    played = fact.where(F.col("minutes") > min_minutes)
    out = group_period_means(played, TEAM_SIDES, ["element_type"], "gameweek", "total_points")
    return out.select(
        "side",
        F.col("team").cast("long").alias("team"),
        "element_type",
        "gameweek",
        "mean_points",
        "expanding_mean_points",
    )


def _team_form_at_next_gameweek(form: DataFrame, side: str) -> DataFrame:
    """The side's expanding mean re-keyed from gameweek ``g`` to ``g + 1``."""
    team_col = TEAM_SIDES[side]
    return form.where(F.col("side") == side).select(
        F.col("team").alias(team_col),
        "element_type",
        (F.col("gameweek") + 1).alias("gameweek"),
        F.col("expanding_mean_points").alias(TEAM_FORM_COLUMNS[side]),
    )


def with_team_form(rows: DataFrame, form: DataFrame) -> DataFrame:
    """Attach last gameweek's team form of both sides. The form table has one
    row per team, position and gameweek, so it is small and broadcast after
    a size check; the rows keep their partitioning."""
    out = rows
    for side in ("against", "by"):
        shifted = _team_form_at_next_gameweek(form, side)
        out = join_small(out, shifted, [TEAM_SIDES[side], "element_type", "gameweek"], "left")
    return out


def training_rows(
    fact: DataFrame,
    window: int = PLAYER_WINDOW,
    train_share: float = TRAIN_SHARE,
    max_gameweek: int | None = None,
) -> DataFrame:
    """One row per fact row: characteristics, last gameweek's player form
    (window ``window``), the label, last gameweek's team form and the
    time split (``cold_start`` up to ``window``, then ``train`` up to
    ``train_share`` of the largest gameweek, then ``test``)."""
    fact = materialize(fact)
    stat_cols = [rolling_name(s, window) for s in PLAYER_FORM_STATS]
    keep = [c for c in CHARACTERISTICS if c not in ("player_id", "gameweek")] + [LABEL]
    form = rolling_means(fact, ["player_id"], "gameweek", PLAYER_FORM_STATS, window, keep=keep)
    shifted = from_previous_period(form, ["player_id"], "gameweek", stat_cols)
    rows = with_team_form(shifted, materialize(team_form(fact)))
    if max_gameweek is None:
        max_gameweek = fact.agg(F.max("gameweek")).first()[0]
    split = time_split("gameweek", F.lit(max_gameweek), window, train_share)
    return rows.select(
        *CHARACTERISTICS,
        *stat_cols,
        LABEL,
        *TEAM_FORM_COLUMNS.values(),
        split.alias("set"),
    )


def form_report(fact: DataFrame) -> DataFrame:
    """Each fact row's points next to the form that the player had in the gameweek before, NULL
    without a row there."""
    stats = [rolling_name(s, PLAYER_WINDOW) for s in PLAYER_FORM_STATS]
    form = rolling_means(fact, ["player_id"], "gameweek", PLAYER_FORM_STATS, PLAYER_WINDOW, keep=["player_name", LABEL])
    before = from_previous_period(form, ["player_id"], "gameweek", stats)
    return before.select("player_id", "player_name", "gameweek", *stats, LABEL)


def label_weights_for(fact: DataFrame) -> DataFrame:
    """One row per gameweek 1..G (G the largest gameweek) with its weight."""
    top = fact.agg(F.max("gameweek").alias("_g"))
    return top.select(F.explode(F.sequence(F.lit(1).cast("long"), F.col("_g"))).alias("gameweek")).select(
        "gameweek", label_weight("gameweek").alias("weight")
    )


def weighted_label_rows(fact: DataFrame, n: int = BLEND_WINDOW) -> DataFrame:
    """Current points blended with the mean of the current and next ``n - 1``
    rows, by the gameweek's weight; NULL when the forward mean is NULL."""
    ahead = rolling_name(LABEL, n, "next")
    rows = rolling_means(fact, ["player_id"], "gameweek", [LABEL], n, "next", keep=[LABEL])
    w = label_weight("gameweek")
    return rows.select(
        "player_id",
        "gameweek",
        LABEL,
        ahead,
        w.alias("weight"),
        (F.col(LABEL) * w + F.col(ahead) * (F.lit(1.0) - w)).alias("weighted_label"),
    )


# ------------------------------------------------------------ table queries


def player_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's rolling means of the ten statistics (window 1), unshifted."""
    return player_form(fact_table_frames(spark, source_dir), PLAYER_WINDOW)


def rolling_previous_5(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-row rolling means of the ten statistics, unshifted."""
    return player_form(fact_table_frames(spark, source_dir), 5)


def rolling_next_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forward-looking five-row means of the ten statistics."""
    return player_form(fact_table_frames(spark, source_dir), 5, "next")


def team_element_form(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team form per side, team, position and gameweek, unshifted."""
    return team_form(fact_table_frames(spark, source_dir))


def training_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """The model's training table with a one-row player form window."""
    return training_rows(fact_table_frames(spark, source_dir), PLAYER_WINDOW)


def training_data_window_5(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training table with a five-row player form window."""
    return training_rows(fact_table_frames(spark, source_dir), 5)


def label_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """The blended label's weight of each gameweek of the season so far."""
    return label_weights_for(fact_table_frames(spark, source_dir))


def weighted_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The blended label of every fact row."""
    return weighted_label_rows(fact_table_frames(spark, source_dir))


def player_form_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form before each gameweek and the points then scored, cold start included."""
    return form_report(fact_table_frames(spark, source_dir))
