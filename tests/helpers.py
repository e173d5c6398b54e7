"""Comparison helpers for the tests."""

from __future__ import annotations

import collections
import datetime as dt

import duckdb

TABLES = ("text_log", "offset_commits", "output_log", "count_store")


def normalize(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc).isoformat()
    return value


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(normalize(v) for v in r) for r in rows)


def duckdb_on(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], collections.Counter]:
    res = con.execute(sql)
    return [d[0] for d in res.description], bag(res.fetchall())
