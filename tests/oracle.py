"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["players", "teams", "fixtures", "player_summaries"]


def duckdb_frame(sql: str, source_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) if not (isinstance(x, float) and math.isnan(x)) else None for x in rec))
    out.sort(key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))
    return out


def spark_rows(df, columns: list[str]) -> list[tuple]:
    recs = []
    for r in df.select(*columns).collect():
        recs.append(tuple(_norm(r[c]) for c in columns))
    recs.sort(key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))
    return recs


def assert_matches_sql(df, sql: str, source_dir: str) -> None:
    columns = df.columns
    expected = duckdb_frame(sql, source_dir)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    got = spark_rows(df, columns)
    want = rows_of(expected.astype(object).where(expected.notna(), None), columns)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
