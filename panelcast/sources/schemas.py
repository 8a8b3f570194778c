"""Declared schemas of the raw tables and of the typed tables the jobs write.

Raw schemas use the names the source system sends (``id``, ``element``,
``round`` ...); quoted numbers are declared as strings and parsed by the jobs,
because declaring them as doubles would silently turn ``"1.5"`` into NULL in
some readers.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
D = T.DoubleType()
S = T.StringType()
B = T.BooleanType()
TS = T.TimestampType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_TEAMS = _struct(
    [("id", L), ("code", L), ("name", S), ("short_name", S), ("strength", L)]
)

RAW_FIXTURES = _struct(
    [
        ("id", L),
        ("code", L),
        ("event", L),
        ("kickoff_time", S),
        ("started", B),
        ("finished", B),
        ("provisional_start_time", B),
        ("minutes", L),
        ("team_h", L),
        ("team_a", L),
        ("team_h_score", L),
        ("team_a_score", L),
        ("team_h_difficulty", L),
        ("team_a_difficulty", L),
        ("pulse_id", L),
    ]
)

RAW_PLAYERS = _struct(
    [
        ("id", L),
        ("first_name", S),
        ("second_name", S),
        ("web_name", S),
        ("element_type", L),
        ("team", L),
        ("team_code", L),
        ("now_cost", L),
        ("selected_by_percent", S),
        ("chance_of_playing_this_round", L),
        ("chance_of_playing_next_round", L),
        ("status", S),
        ("news", S),
        ("news_added", TS),
    ]
)

# Match statistics carried as quoted decimals in the raw history entries.
DECIMAL_TEXT_STATS = [
    "influence",
    "creativity",
    "threat",
    "ict_index",
    "expected_goals",
    "expected_assists",
    "expected_goal_involvements",
    "expected_goals_conceded",
]

RAW_HISTORY_ENTRY = _struct(
    [
        ("element", L),
        ("fixture", L),
        ("opponent_team", L),
        ("total_points", L),
        ("was_home", B),
        ("kickoff_time", S),
        ("team_h_score", L),
        ("team_a_score", L),
        ("round", L),
        ("minutes", L),
        ("goals_scored", L),
        ("assists", L),
        ("clean_sheets", L),
        ("goals_conceded", L),
        ("own_goals", L),
        ("penalties_saved", L),
        ("penalties_missed", L),
        ("yellow_cards", L),
        ("red_cards", L),
        ("saves", L),
        ("bonus", L),
        ("bps", L),
    ]
    + [(c, S) for c in DECIMAL_TEXT_STATS]
    + [
        ("value", L),
        ("transfers_balance", L),
        ("selected", L),
        ("transfers_in", L),
        ("transfers_out", L),
    ]
)

RAW_PLAYER_SUMMARIES = _struct(
    [
        ("fetch_id", L),
        ("element", L),
        ("fetched_at", TS),
        ("landed_at", TS),
        ("fetcher", S),
        ("history", T.ArrayType(RAW_HISTORY_ENTRY, True)),
    ]
)

# ---------------------------------------------------------------- typed tables

PLAYERS = _struct(
    [
        ("player_id", L),
        ("first_name", S),
        ("second_name", S),
        ("player_name", S),
        ("element_type", L),
        ("team", L),
        ("team_code", L),
        ("now_cost", L),
        ("selected_by_percent", D),
        ("chance_of_playing_this_round", D),
        ("chance_of_playing_next_round", D),
        ("status", S),
        ("news", S),
        ("news_added", TS),
    ]
)

TEAMS = _struct(
    [
        ("team_id", L),
        ("team_code", L),
        ("team_name", S),
        ("team_name_short", S),
        ("strength", L),
    ]
)

FIXTURES = _struct(
    [(f.name, TS if f.name == "kickoff_time" else f.dataType) for f in RAW_FIXTURES.fields]
)

# One clean match per player and gameweek.
PLAYER_HISTORIES = _struct(
    [
        ("player_id", L),
        ("fixture", L),
        ("opponent_team", L),
        ("total_points", L),
        ("was_home", B),
        ("kickoff_time", TS),
        ("team_h_score", L),
        ("team_a_score", L),
        ("gameweek", L),
        ("minutes", L),
        ("goals_scored", L),
        ("assists", L),
        ("clean_sheets", L),
        ("goals_conceded", L),
        ("own_goals", L),
        ("penalties_saved", L),
        ("penalties_missed", L),
        ("yellow_cards", L),
        ("red_cards", L),
        ("saves", L),
        ("bonus", L),
        ("bps", L),
    ]
    + [(c, D) for c in DECIMAL_TEXT_STATS]
    + [
        ("value", L),
        ("transfers_balance", L),
        ("selected", L),
        ("transfers_in", L),
        ("transfers_out", L),
    ]
)

# The ten player columns carried into the fact table, in fact-table order.
FACT_PLAYER_COLUMNS = [
    "chance_of_playing_next_round",
    "chance_of_playing_this_round",
    "element_type",
    "first_name",
    "second_name",
    "player_id",
    "now_cost",
    "selected_by_percent",
    "team_code",
    "player_name",
]

FACT_TEAM_COLUMNS = ["team_id", "team_name", "team_name_short"]
FACT_DERIVED_COLUMNS = ["player_names_hash", "effective_team_id"]


def _fact_schema() -> T.StructType:
    types = {f.name: f.dataType for f in PLAYERS.fields}
    types.update({f.name: f.dataType for f in PLAYER_HISTORIES.fields})
    types.update({f.name: f.dataType for f in TEAMS.fields})
    types.update({c: L for c in FACT_DERIVED_COLUMNS})
    history_cols = [f.name for f in PLAYER_HISTORIES.fields if f.name not in ("player_id", "fixture")]
    names = FACT_PLAYER_COLUMNS + history_cols + FACT_TEAM_COLUMNS + FACT_DERIVED_COLUMNS
    return _struct([(n, types[n]) for n in names])


# The denormalised fact table: one row per player and played gameweek (48 columns).
FACT_TABLE = _fact_schema()
FACT_COLUMNS = FACT_TABLE.fieldNames()

# Columns of the fact table's expected schema checked by validation: every fact column
# except these four.
VALIDATION_EXCLUDED = ["second_name", "kickoff_time", "player_names_hash", "effective_team_id"]
VALIDATION_NULLABLE = [
    "team_h_score",
    "team_a_score",
    "chance_of_playing_next_round",
    "chance_of_playing_this_round",
]
