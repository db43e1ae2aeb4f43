"""Comparison helpers: rows as hashable multisets, DuckDB over a table folder."""

from __future__ import annotations

import collections
import datetime
import decimal
import os

import duckdb

TABLES = ("event_messages", "card_events", "event_scores", "rule_sets", "events")


def norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(v) for v in row) for row in rows)


def spark_rows(df) -> collections.Counter:
    return multiset(df.collect())


def duck(sql: str, folder: str) -> collections.Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return multiset(con.execute(sql).fetchall())
