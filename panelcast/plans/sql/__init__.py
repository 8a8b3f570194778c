"""DuckDB SQL stating what several queries return, used to test them.

Each ``.sql`` file may name another file as ``$name``; it is inlined as a
subquery. Other ``$name`` slots are filled from keyword arguments.
"""

from __future__ import annotations

import string
from pathlib import Path

_HERE = Path(__file__).parent

# The ten statistics of player form, as in the feature tables.
FORM_STATS = [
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


def _raw(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def expected_sql(name: str, **params: str) -> str:
    """The SQL of ``name`` with every ``$slot`` filled."""
    template = string.Template(_raw(name))
    slots = {}
    for m in template.pattern.finditer(template.template):
        slot = m.group("named") or m.group("braced")
        if slot is None or slot in slots:
            continue
        if slot in params:
            slots[slot] = params[slot]
        else:
            slots[slot] = expected_sql(slot, **params)
    return template.substitute(slots)


def rolling_sql(n: int, direction: str = "previous", stats: list[str] | None = None) -> str:
    """Per-player rolling means over ``n`` rows, looking back or ahead."""
    stats = stats or FORM_STATS
    frame = f"{n - 1} PRECEDING AND CURRENT ROW" if direction == "previous" else f"CURRENT ROW AND {n - 1} FOLLOWING"
    means = ",\n       ".join(
        f"CASE WHEN count({s}) OVER w = {n} THEN avg({s}) OVER w END AS {s}_rolling_{direction}_{n}"
        for s in stats
    )
    return expected_sql("rolling_means", means=means, frame=frame)


def training_sql(window: int) -> str:
    """The training table with a ``window``-row player form."""
    return expected_sql(
        "training_data",
        player_rolling=rolling_sql(window),
        previous_columns=_previous_columns(window),
        window=str(window),
    )


def _previous_columns(window: int) -> str:
    return ",\n       ".join(f"ps.{s}_rolling_previous_{window}" for s in FORM_STATS)


def on_training_sql(name: str, window: int = 1) -> str:
    """SQL of ``name`` reading the training table with a ``window``-row
    player form."""
    return expected_sql(name, training_data=training_sql(window))


def next_gameweek_features_sql() -> str:
    """Feature rows of the next gameweek's player fixtures."""
    return expected_sql(
        "next_gameweek_features", player_rolling=rolling_sql(1), previous_columns=_previous_columns(1)
    )


def form_report_sql() -> str:
    """Each row's points next to the player's form one gameweek before."""
    return expected_sql("player_form_report", player_rolling=rolling_sql(1), previous_columns=_previous_columns(1))


def carry_over_sql() -> str:
    """Last season's closing form of the new season's players."""
    means = ",\n       ".join(f"CASE WHEN count({s}) = 5 THEN avg({s}) END AS {s}_last_season" for s in FORM_STATS)
    carried = ", ".join(f"c.{s}_last_season" for s in FORM_STATS)
    return expected_sql("carry_over_form", means=means, carried=carried)
