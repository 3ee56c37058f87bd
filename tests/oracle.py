"""Run reference SQL in DuckDB and compare results with Spark rows as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = (
    "staging_transactions",
    "staging_currencies",
    "published_metrics",
    "drop_lines",
    "fetched_files",
    "topic_messages",
    "events",
    "nation",
)


def normalise(value):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value != 0 else "0"
    if isinstance(value, float):
        return format(decimal.Decimal(repr(value)).normalize(), "f")
    if isinstance(value, int) and not isinstance(value, bool):
        return str(value)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def compare(spark_rows, sql_rows) -> tuple[Counter, Counter]:
    """(rows only Spark returned, rows only the SQL returned)."""
    a, b = as_multiset(spark_rows), as_multiset(sql_rows)
    return a - b, b - a
