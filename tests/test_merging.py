"""Whole-ledger loads window by window, merged warehouse files, and reports of rejects."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, canonical_rows, duck, duck_rows, spark_rows
from ledgerline.plans import compaction, ledger, loads, monitoring, warehouse
from ledgerline.schemas import DIMENSIONS, FACT_COLUMNS
from ledgerline.sources import storage
from ledgerline.sources.tables import read_table

def test_windows_are_loaded_apart_and_once(spark, sf0001, scratch):
    home = f"{scratch}/whole-per-window"
    tables = read_table(spark, sf0001, "ledger"), read_table(spark, sf0001, "bank_customers")
    for _ in range(2):
        loads.load_windows(spark, *tables, home)
        assert_same_rows(spark_rows(warehouse.stored_windows(spark, home)), duck_rows(duck(sf0001), warehouse.STORED_WINDOWS_SQL))


def test_merged_files_hold_the_same_rows(spark, sf0001, scratch, monkeypatch):
    home = f"{scratch}/merged"
    tables = read_table(spark, sf0001, "ledger"), read_table(spark, sf0001, "bank_customers")
    bounds = ["2026-02-01T00:00:00Z", "2026-02-25T00:00:00Z", "2026-03-05T00:00:00Z", "2026-03-10T00:00:00Z"]
    for start, end in zip(bounds, bounds[1:]):
        loads.refresh_star(spark, *tables, home, start, end)
    read = lambda: {t: spark_rows(loads.read_warehouse_table(spark, home, t)) for t in [*DIMENSIONS, "fact_txn_events"]}
    before = read()
    with monkeypatch.context() as patched:
        patched.setattr(storage, "_DONE", ".never")  # a stop before the merged table counts
        patched.setattr(compaction, "replace_table", lambda s, p, write: write(f"{p}.versions/00000001-stopped"))
        compaction.merge_table(spark, home, "dim_customer")
    assert read() == before

    report = compaction.merge_warehouse(spark, home).collect()
    assert read() == before
    assert {r["table_name"] for r in report} == {*DIMENSIONS, "fact_txn_events"}
    assert sorted(r["yyyymm"] for r in report if r["table_name"] == "fact_txn_events") == ["202602", "202603"]
    for r in report:
        assert r["rows_before"] == r["rows_after"] > 0
        assert r["files_before"] >= r["files_after"] == 1
    assert sum(r["files_before"] for r in report) > len(report)
    assert all(r["files_before"] == 1 for r in compaction.merge_warehouse(spark, home).collect())
    monkeypatch.setattr(compaction, "FILE_BYTES", 4096)
    assert all(r["rows_before"] == r["rows_after"] for r in compaction.merge_warehouse(spark, home).collect())

    later = loads.refresh_star(spark, *tables, home, "2026-03-01T00:00:00Z", "2026-04-01T00:00:00Z")
    fact = loads.read_warehouse_table(spark, home, "fact_txn_events").select(*FACT_COLUMNS)
    assert later.added["fact_txn_events"] > 0
    assert fact.count() == fact.select("event_id").distinct().count() == tables[0].count()


def test_rejects_by_hour_and_reason(spark, sf0001):
    arrived = {(r["partition"], r["offset"]): r["ms"] for r in read_table(spark, sf0001, "processed_messages").select(
        "partition", "offset", F.unix_micros("msg_time").alias("ms")).collect()}
    expected = Counter((arrived[r["partition"], r["offset"]] // 3_600_000_000, r["reject_reason"])
                       for r in ledger.ledger_rejects(spark, sf0001).collect())
    found = monitoring.reject_trend(spark, sf0001).withColumn("hour", F.unix_micros("hour") / 3_600_000_000)
    assert {(int(r["hour"]), r["reject_reason"]): r["rejects"] for r in found.collect()} == expected


@pytest.mark.parametrize("minutes", [30, 7])
def test_sessions_end_after_more_than_the_gap(spark, minutes):
    gap = minutes * 60
    # Made-up payment times of two customers, with gaps of exactly the limit and one second more.
    times = [0, gap, 2 * gap, 3 * gap + 1, 3 * gap + 1, 9 * gap, 9 * gap + 5]
    rows = [(c, t, "clean", None if t else "d", f"place {t}") for c in ("a", "b") for t in times]
    frame = spark.createDataFrame(rows, "customer_id string, s long, fraud_status string, device_id string, location string")
    found = monitoring.monitoring.customer_sessions(frame.withColumn("timestamp", F.timestamp_seconds("s")), minutes)
    seconds = found.select("customer_id", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "payments",
                           "devices", "locations")
    expected = [(0, 2 * gap, 3, 1, 3), (3 * gap + 1, 3 * gap + 1, 2, 0, 1), (9 * gap, 9 * gap + 5, 2, 0, 2)]
    assert_same_rows(spark_rows(seconds), canonical_rows((c, *e) for c in ("a", "b") for e in expected))
