"""Helpers to compare a Spark result with a DuckDB statement of the expected rows."""

from __future__ import annotations

import math

import duckdb

TABLES = (
    "requests", "busy_requests",
    "envelopes",
    "received_responses",
    "accounts",
    "applied_writes",
    "transfers",
    "attempts",
    "events",
    "customer",
)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalize(rows) -> list:
    return sorted((_norm(tuple(r)) for r in rows), key=_key)


def spark_rows(df) -> list:
    return normalize(df.collect())


def duck_rows(con, sql: str, columns: list[str]) -> list:
    rel = con.sql(sql)
    got = rel.columns
    idx = [got.index(c) for c in columns]
    return normalize([tuple(r[i] for i in idx) for r in rel.fetchall()])


def assert_same(spark_df, con, sql: str) -> None:
    cols = spark_df.columns
    left = spark_rows(spark_df)
    right = duck_rows(con, sql, cols)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs expected {len(right)}"
    diffs = [(a, b) for a, b in zip(left, right) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
