"""The values that reach the warehouse's fact table, against plain Python."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

import python_decoder as ref
from helpers import assert_same_rows, canonical_rows, spark_rows
from ledgerline.plans import streams, warehouse
from ledgerline.schemas import FACT_COLUMNS, LABELLED, LENGTH_LIMITS, REQUIRED_COLUMNS, TRANSACTION
from test_fraud import python_suspicious

START, END = dt.datetime(2026, 2, 28, 22), dt.datetime(2026, 3, 1, 2)


def _to_millis(time: dt.datetime | None) -> dt.datetime | None:
    return time and time.replace(microsecond=time.microsecond // 1000 * 1000)


def _decoded(folder: str, table: str, names: list[str]) -> list[dict]:
    """The good messages of a topic, in the order of their positions."""
    rows = sorted(pq.read_table(f"{folder}/{table}.parquet").to_pylist(), key=lambda r: (r["partition"], r["offset"]))
    parsed = [(r, ref.parse(r["value"])) for r in rows]
    return [{"partition": r["partition"], "offset": r["offset"], **ref.decode(o, names)} for r, o in parsed if o is not None]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_amounts_times_and_missing_columns_take_warehouse_types(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = _decoded(folder, "processed_messages", LABELLED.fieldNames())
    for row in rows:
        row |= {"timestamp": _to_millis(row["timestamp"]), "source_platform": None}
    columns = ["partition", "offset", *FACT_COLUMNS, "source_platform"]
    expected = canonical_rows(tuple(row[c] for c in columns) for row in rows)
    assert_same_rows(spark_rows(warehouse.conform_warehouse(spark, folder).select(*columns)), expected)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_raw_messages_reach_the_fact_of_their_window(spark, request, tables):
    folder = request.getfixturevalue(tables)
    events = {}
    for row in pq.read_table(f"{folder}/ledger.parquet", columns=FACT_COLUMNS).to_pylist():
        events[row["event_id"]] = row | {"timestamp": row["timestamp"].replace(tzinfo=None)}
    customers = set(pq.read_table(f"{folder}/bank_customers.parquet")["customer_id"].to_pylist())
    stored = len(events)
    for row in _decoded(folder, "raw_messages", TRANSACTION.fieldNames()):
        row["fraud_status"] = "suspicious" if python_suspicious(row["event_id"]) else "clean"
        complete = all(row[c] is not None for c in REQUIRED_COLUMNS)
        fits = all(row.get(c) is None or len(row[c]) <= n for c, n in LENGTH_LIMITS.items())
        if complete and fits and row["customer_id"] in customers:
            events.setdefault(row["event_id"], row)
    assert len(events) > stored
    within = [row for row in events.values() if START <= row["timestamp"] < END]
    expected = canonical_rows(tuple({**row, "timestamp": _to_millis(row["timestamp"])}[c] for c in FACT_COLUMNS) for row in within)
    assert_same_rows(spark_rows(streams.raw_to_warehouse(spark, folder).select(*FACT_COLUMNS)), expected)
