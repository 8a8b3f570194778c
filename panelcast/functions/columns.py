"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they run inside whole-stage code generation with no Python per row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Team codes of the clubs promoted into the season, mapped to the codes of the
# clubs they replace in the following season's numbering.
EFFECTIVE_TEAM_CODES: dict[int, int] = {91: 90, 54: 102, 17: 49}

DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# 2^(32*(7-i)) mod 10^8 for the eight 32-bit chunks of a SHA-256 digest.
_HASH_MODULUS = 100_000_000
_CHUNK_WEIGHTS = [pow(2, 32 * (7 - i), _HASH_MODULUS) for i in range(8)]


def parse_decimal(col: Column | str) -> Column:
    """Quoted decimal text to double: blanks around it are ignored; empty text
    and text that isn't a finite decimal number (``1.5d``, ``0x1p3``,
    ``Infinity``, ``NaN``) gives NULL."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    d = F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))
    return F.when(F.abs(d) < float("inf"), d)


def parse_utc_timestamp(col: Column | str) -> Column:
    """ISO-8601 text such as ``2031-08-10T14:00:00Z`` to a timestamp (the
    instant is kept; the session time zone only affects display)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c).try_cast("timestamp")


def name_hash(first: Column | str, second: Column | str) -> Column:
    """SHA-256 of the UTF-8 bytes of ``first || second`` read as an unsigned
    big-endian integer, modulo 10^8. NULL when either part is NULL.

    The 256-bit integer does not fit a long, so the hex digest is split into
    eight 32-bit chunks and reduced with precomputed chunk weights; every
    partial product is below 2^62, so the sum cannot overflow."""
    a = F.col(first) if isinstance(first, str) else first
    b = F.col(second) if isinstance(second, str) else second
    digest = F.sha2(F.concat(a, b), 256)
    total = F.lit(0).cast("long")
    for i, weight in enumerate(_CHUNK_WEIGHTS):
        chunk = F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
        total = total + chunk * F.lit(weight).cast("long")
    return F.when(digest.isNotNull(), F.pmod(total, F.lit(_HASH_MODULUS)))


def remap_codes(col: Column | str, mapping: Mapping[int, int]) -> Column:
    """Replace the mapped values of a column; other values pass through."""
    c = F.col(col) if isinstance(col, str) else col
    out = None
    for src, dst in mapping.items():
        out = (F.when(c == src, F.lit(dst)) if out is None else out.when(c == src, F.lit(dst)))
    return c if out is None else out.otherwise(c).cast("long")


def effective_team_id(team_code: Column | str) -> Column:
    return remap_codes(team_code, EFFECTIVE_TEAM_CODES)


def label_weight(gameweek: Column | str) -> Column:
    """Weight of the current points in the blended label, by gameweek.

    Gameweeks 1-4 rise linearly 0.5 -> 1; 5-9 and 22-26 rise linearly
    0.25 -> 1; 10-21 and 27-38 are 0.25. Outside 1-38 (or NULL) it is NULL."""
    g = (F.col(gameweek) if isinstance(gameweek, str) else gameweek).cast("double")
    return (
        F.when((g >= 1) & (g <= 4), F.lit(0.5) + (g - 1) * F.lit(0.5 / 3))
        .when((g >= 5) & (g <= 9), F.lit(0.25) + (g - 5) * F.lit(0.75 / 4))
        .when((g >= 22) & (g <= 26), F.lit(0.25) + (g - 22) * F.lit(0.75 / 4))
        .when((g >= 10) & (g <= 38), F.lit(0.25))
    )


def time_split(gameweek: Column | str, max_gameweek: Column, cold_start: int, train_share: float) -> Column:
    """Label a row ``cold_start`` (gameweek <= cold_start), ``train``
    (gameweek <= train_share * max_gameweek, in double precision) or
    ``test``; NULL gameweek gives NULL."""
    g = F.col(gameweek) if isinstance(gameweek, str) else gameweek
    cut = F.lit(float(train_share)).cast("double") * max_gameweek.cast("double")
    return (
        F.when(g.isNull(), F.lit(None).cast("string"))
        .when(g <= cold_start, F.lit("cold_start"))
        .when(g.cast("double") <= cut, F.lit("train"))
        .otherwise(F.lit("test"))
    )
