"""Order-free comparison of Spark results with DuckDB or hand-computed rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

TABLES = ["raw_messages", "processed_messages", "ledger", "bank_customers", "customer_signups", "load_runs"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def canonical(value):
    """A comparable, type-neutral form of one value."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(timespec="microseconds")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, Decimal):
        return format(value.normalize(), "f") if value != 0 else "0"
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def canonical_rows(rows) -> list[tuple]:
    return sorted((tuple(canonical(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return canonical_rows(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return canonical_rows(con.execute(sql).fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert a == e, f"row {i} differs:\n  got      {a}\n  expected {e}"
