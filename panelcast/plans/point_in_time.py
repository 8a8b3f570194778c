"""Training rows whose features use only what had landed before their gameweek began.

The usual training table takes every feature from the players' latest fetches. Late data and later
corrections are in there, although no forecast made at the time could have used them. Here each
gameweek has its own latest fetch per player: the latest of those that landed before its first
kick-off. The log is read once for all gameweeks, on narrow columns, and wide histories are only
read of the fetches that some gameweek uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import parse_decimal, time_split
from panelcast.operators.form import group_period_means
from panelcast.operators.joins import join_small
from panelcast.operators.materialize import materialize
from panelcast.operators.rolling import rolling_name
from panelcast.plans.fact import fact_table_from
from panelcast.plans.features import (
    CHARACTERISTICS,
    LABEL,
    MIN_MINUTES,
    PLAYER_FORM_STATS,
    PLAYER_WINDOW,
    TEAM_FORM_COLUMNS,
    TEAM_SIDES,
    TRAIN_SHARE,
    with_team_form,
)
from panelcast.plans.histories import player_histories_table
from panelcast.plans.ingest import fixtures_table, players_table, teams_table
from panelcast.sources import raw, schemas

# The ownership share is only known as of today, so it can't be a feature here.
STATS = [s for s in PLAYER_FORM_STATS if s != "selected_by_percent"]
ENTRY_FIELDS = ["round", "team_h_score", "opponent_team", "minutes", *STATS]


def first_kickoffs(fixtures: DataFrame) -> list[tuple[int, int]]:
    """The gameweeks with a known first kick-off, in order of that time; as many as a season has."""
    starts = fixtures.where("event IS NOT NULL").groupBy("event").agg(F.min("kickoff_time").alias("start"))
    # Microseconds since 1970, so that the session's time zone plays no part.
    rows = starts.where("start IS NOT NULL").select("event", F.unix_micros("start").alias("start")).collect()
    return sorted(((r.event, r.start) for r in rows), key=lambda row: (row[1], row[0]))


def fetches_by_gameweek(summaries: DataFrame, starts: list[tuple[int, int]]) -> DataFrame:
    """element, fetch_id and the gameweeks (`known_for`) before which it was the latest landed fetch.

    A fetch counts from the first start after it landed. One aggregate, combined map-side, leaves at
    most a row per element and start, however often an element was fetched."""
    times = F.array(*[F.lit(start).cast("long") for _, start in starts])
    gameweeks = F.array(*[F.lit(gameweek).cast("long") for gameweek, _ in starts])
    landed = F.unix_micros("landed_at")
    since = F.size(F.filter(times, lambda start: start <= landed))
    rank = F.struct("fetched_at", "fetch_id")
    best = (
        summaries.select("element", since.alias("since"), rank.alias("rank"))
        .where(F.col("since") < len(starts))
        .groupBy("element", "since")
        .agg(F.max("rank").alias("rank"))
    )
    order = Window.partitionBy("element").orderBy("since")
    until = F.lead("since", 1, len(starts)).over(order)
    return (
        best.select("element", "since", until.alias("until"), F.max("rank").over(order).alias("rank"))
        .select("element", "rank.fetch_id", F.slice(gameweeks, F.col("since") + 1, F.col("until") - F.col("since")).alias("known_for"))
        .groupBy("element", "fetch_id")
        .agg(F.flatten(F.collect_list("known_for")).alias("known_for"))
    )


def _typed(name: str) -> Column:
    return (parse_decimal(f"e.{name}") if name in schemas.DECIMAL_TEXT_STATS else F.col(f"e.{name}")).alias(name)


def known_matches(summaries: DataFrame, people: DataFrame, starts: list[tuple[int, int]]) -> DataFrame:
    """What was known when gameweek `known_for` began: a row per player and earlier gameweek.

    As in the clean history, only played matches count, and the first one listed for a gameweek.
    `people` has the columns player_id, element_type and team_id."""
    known = people.select(F.col("player_id").alias("element")).distinct()
    summaries = join_small(summaries, known, "element", "left_semi")
    used = materialize(fetches_by_gameweek(summaries, starts))
    entries = F.arrays_zip(*[F.col(f"history.{name}").alias(name) for name in ENTRY_FIELDS])
    played = F.filter(entries, lambda e: e["team_h_score"].isNotNull() & e["round"].isNotNull())
    fetched = join_small(summaries.select("element", "fetch_id", played.alias("played")), used, ["element", "fetch_id"])
    rounds = F.transform("played", lambda e: e["round"])
    first = F.filter("played", lambda e, i: F.array_position(rounds, e["round"]) == i + 1)
    rows = (
        fetched.dropDuplicates(["element", "fetch_id"])
        .select("element", first.alias("played"), F.explode("known_for").alias("known_for"))
        .select("element", "known_for", F.explode(F.filter("played", lambda e: e["round"] < F.col("known_for"))).alias("e"))
        .select(F.col("element").alias("player_id"), "known_for", F.col("e.round").alias("gameweek"),
                "e.opponent_team", "e.minutes", *map(_typed, STATS))
    )
    return join_small(rows, people, "player_id")


def point_in_time_rows(fact: DataFrame, known: DataFrame) -> DataFrame:
    """The rows, labels and sets of the usual training table, with features from `known` (see known_matches)."""
    fact, known = materialize(fact), materialize(known)
    before = known.where(F.col("gameweek") == F.col("known_for") - 1)
    form = before.select(
        "player_id", F.col("known_for").alias("gameweek"),
        *[F.col(s).cast("double").alias(rolling_name(s, PLAYER_WINDOW)) for s in STATS],
    )
    played = known.where(F.col("minutes") > MIN_MINUTES)
    teams = group_period_means(played, TEAM_SIDES, ["element_type", "known_for"], "gameweek", LABEL)
    teams = teams.where(F.col("gameweek") == F.col("known_for") - 1)
    rows = fact.select(*CHARACTERISTICS, LABEL).join(form, ["player_id", "gameweek"], "left")
    top = fact.agg(F.max("gameweek")).first()[0]
    return with_team_form(rows, materialize(teams)).select(
        *CHARACTERISTICS,
        *[rolling_name(s, PLAYER_WINDOW) for s in STATS],
        LABEL,
        *TEAM_FORM_COLUMNS.values(),
        time_split("gameweek", F.lit(top), PLAYER_WINDOW, TRAIN_SHARE).alias("set"),
    )


def point_in_time_training_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training table as it could have been built before each gameweek."""
    raw_players, summaries = raw.read_raw_players(spark, source_dir), raw.read_raw_summaries(spark, source_dir)
    players, teams = players_table(raw_players), teams_table(raw.read_raw_teams(spark, source_dir))
    fact = fact_table_from(players, player_histories_table(summaries, raw_players), teams)
    people = players.join(teams.select("team_code", "team_id"), "team_code").select("player_id", "element_type", "team_id")
    starts = first_kickoffs(fixtures_table(raw.read_raw_fixtures(spark, source_dir)))
    return point_in_time_rows(fact, known_matches(summaries, materialize(people), starts))
