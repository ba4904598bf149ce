"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("hh_base", "hh_services", "woman_base", "woman_anthro", "birth_history", "child_anthro",
          "member_anthro", "programme_rosters", "codebooks")


def duck(sf_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    return v


def rows_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def rows_duck(con, sql, columns):
    rel = con.sql(sql)
    names = [c for c in rel.columns]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=repr)


def assert_same(df, con, sql):
    left = rows_spark(df)
    right = rows_duck(con, sql, df.columns)
    assert len(left) == len(right), (len(left), len(right))
    diff = [(a, b) for a, b in zip(left, right) if a != b]
    assert not diff, diff[:5]
