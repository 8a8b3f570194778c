"""Players paired with their team's fixtures, and the rows to score for the
next gameweek."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.joins import join_small
from panelcast.operators.materialize import materialize
from panelcast.operators.rolling import rolling_name
from panelcast.plans.fact import fact_table_from
from panelcast.plans.features import PLAYER_FORM_STATS, PLAYER_WINDOW, player_form, team_form, with_team_form
from panelcast.plans.histories import player_histories_table
from panelcast.plans.ingest import fixtures_table, next_gameweek, players_table, teams_table
from panelcast.sources import raw

PLAYER_FIXTURE_COLUMNS = [
    "player_id",
    "team_id",
    "fixture_id",
    "gameweek",
    "kickoff_time",
    "was_home",
    "opponent_team",
    "started",
]


def fixture_sides(fixtures: DataFrame) -> DataFrame:
    """Each fixture as two rows, one per team, with venue and opponent. This
    turns "team is home or away" into an equi-join key."""
    sides = F.explode(
        F.array(
            F.struct(
                F.col("team_h").alias("team_id"), F.lit(True).alias("was_home"), F.col("team_a").alias("opponent_team")
            ),
            F.struct(
                F.col("team_a").alias("team_id"), F.lit(False).alias("was_home"), F.col("team_h").alias("opponent_team")
            ),
        )
    )
    return fixtures.select(
        F.col("id").alias("fixture_id"), F.col("event").alias("gameweek"), "kickoff_time", "started", sides.alias("s")
    ).select("fixture_id", "gameweek", "kickoff_time", "started", "s.*")


def player_fixtures_from(players: DataFrame, teams: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Every player with every fixture of their current team. The team list
    and the fixture sides are each broadcast after a size check."""
    roster = join_small(players.select("player_id", "team_code"), teams.select("team_code", "team_id"), "team_code")
    return join_small(roster, fixture_sides(fixtures), "team_id", "inner").select(*PLAYER_FIXTURE_COLUMNS)


def next_gameweek_rows(
    players: DataFrame, teams: DataFrame, fixtures: DataFrame, fact: DataFrame, gameweek: int | None = None
) -> DataFrame:
    """Feature rows for every player fixture of gameweek ``G``, the next one
    unless ``gameweek`` is given: the player's form at exactly ``G - 1`` and
    the team form at ``G - 1``. No rows when ``G`` is NULL."""
    g = next_gameweek(fixtures).first()[0] if gameweek is None else gameweek
    stat_cols = [rolling_name(s, PLAYER_WINDOW) for s in PLAYER_FORM_STATS]
    in_g = F.col("gameweek") == g if g is not None else F.lit(False)
    in_previous = F.col("gameweek") == g - 1 if g is not None else F.lit(False)
    upcoming = player_fixtures_from(players, teams, fixtures).where(in_g)
    upcoming = upcoming.join(players.select("player_id", "element_type"), "player_id", "inner")
    fact = materialize(fact)
    last = player_form(fact, PLAYER_WINDOW).where(in_previous).drop("gameweek")
    rows = upcoming.join(last, "player_id", "left")
    rows = with_team_form(rows, materialize(team_form(fact)))
    return rows.select(
        "player_id",
        "fixture_id",
        "gameweek",
        "opponent_team",
        "was_home",
        "element_type",
        "team_id",
        *stat_cols,
        "total_points_against_team_element",
        "total_points_by_team_element",
    )


def _dimensions(spark: SparkSession, source_dir: str):
    raw_players = raw.read_raw_players(spark, source_dir)
    return (
        raw_players,
        players_table(raw_players),
        teams_table(raw.read_raw_teams(spark, source_dir)),
        fixtures_table(raw.read_raw_fixtures(spark, source_dir)),
    )


# ------------------------------------------------------------ table queries


def player_fixtures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every player paired with every fixture of their current team."""
    _, players, teams, fixtures = _dimensions(spark, source_dir)
    return player_fixtures_from(players, teams, fixtures)


def next_gameweek_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature rows for scoring the next gameweek's player fixtures."""
    raw_players, players, teams, fixtures = _dimensions(spark, source_dir)
    histories = player_histories_table(raw.read_raw_summaries(spark, source_dir), raw_players)
    fact = fact_table_from(players, histories, teams)
    return next_gameweek_rows(players, teams, fixtures, fact)
