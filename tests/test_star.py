"""Star schema laws: calendar, month partitions, repeatable loads and windows."""

from __future__ import annotations

import bisect
import datetime as dt
import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from helpers import spark_rows
from ledgerline.functions.timefns import month_key
from ledgerline.operators import monitoring, star
from ledgerline.operators import star
from ledgerline.plans import loads, warehouse
from ledgerline.schemas import LEDGER
from ledgerline.sources.storage import path_exists
from ledgerline.sources.tables import read_table


def test_calendar_laws(spark):
    y2025 = star.dim_time(spark, "2025-01-01", "2025-12-31")
    assert y2025.count() == 8760
    first = y2025.filter((F.col("full_date") == F.lit("2025-01-01").cast("date")) & (F.col("hour_of_day") == 0))
    row = first.collect()[0]
    assert (row["day_of_week"], row["month"], row["year"]) == ("3", "1", 2025)
    assert star.dim_time(spark, "2024-01-01", "2024-12-31").count() == 8784
    hours = {r[0] for r in y2025.select("hour_of_day").distinct().collect()}
    assert hours == set(range(24))
    months = {r[0] for r in y2025.select("month").distinct().collect()}
    assert months == {str(m) for m in range(1, 13)}


def test_seed_calendar_covers_whole_year_once(spark, sf001, scratch):
    path = f"{scratch}/calendar/dim_time"
    ledger = read_table(spark, sf001, "ledger")
    assert loads.seed_calendar(spark, ledger, path)
    assert not loads.seed_calendar(spark, ledger, path)
    stored = spark.read.parquet(path)
    assert stored.count() == 8760
    jan1 = stored.filter(F.col("full_date") == F.lit("2026-01-01").cast("date")).select("day_of_week").distinct()
    assert [r[0] for r in jan1.collect()] == ["4"]


def test_month_key_follows_the_time_zone(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 2, 28, 16, 59, 59, tzinfo=dt.timezone.utc),),
         (dt.datetime(2026, 2, 28, 17, 0, 0, tzinfo=dt.timezone.utc),),
         (dt.datetime(2025, 1, 31, 17, 0, 0, tzinfo=dt.timezone.utc),)], "ts timestamp")
    utc = [r[0] for r in df.select(month_key(F.col("ts"), "UTC")).collect()]
    bkk = [r[0] for r in df.select(month_key(F.col("ts"), "Asia/Bangkok")).collect()]
    assert utc == ["202602", "202602", "202501"]
    assert bkk == ["202602", "202603", "202502"]


def test_results_do_not_depend_on_session_zone(spark, sf001):
    before = spark_rows(warehouse.fact_month_partitions(spark, sf001))
    calendar_before = spark_rows(warehouse.dim_time(spark, sf001))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = spark_rows(warehouse.fact_month_partitions(spark, sf001))
        calendar_after = spark_rows(warehouse.dim_time(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
    assert calendar_before == calendar_after


def test_adjacent_slices_tile(spark, sf001):
    ledger = read_table(spark, sf001, "ledger")
    a, b, c = "2026-02-28T22:00:00Z", "2026-02-28T23:30:00Z", "2026-03-01T02:00:00Z"
    left = star.slice_window(ledger, a, b)
    right = star.slice_window(ledger, b, c)
    whole = star.slice_window(ledger, a, c)
    assert left.join(right, "event_id", "inner").count() == 0
    assert spark_rows(left.unionByName(right)) == spark_rows(whole)


def test_window_bounds_are_half_open(spark):
    rows = [(f"e{i}", dt.datetime(2026, 3, 1, 0, m, tzinfo=dt.timezone.utc)) for i, m in enumerate([0, 4, 5])]
    df = spark.createDataFrame(rows, "event_id string, timestamp timestamp")
    kept = {r[0] for r in star.slice_window(df, "2026-03-01T00:00:00Z", "2026-03-01T00:05:00Z").collect()}
    assert kept == {"e0", "e1"}
    windows = {r["event_id"]: r["window_start"] for r in monitoring.assign_windows(df).collect()}
    assert windows["e2"] == dt.datetime(2026, 3, 1, 0, 5)


def test_refresh_is_repeatable_and_partitioned_by_month(spark, sf001, scratch):
    wh = f"{scratch}/refresh"
    ledger, customers = read_table(spark, sf001, "ledger"), read_table(spark, sf001, "bank_customers")
    first = loads.refresh_star(spark, ledger, customers, wh, warehouse.WINDOW_START, warehouse.WINDOW_END)
    assert first.added["fact_txn_events"] > 0
    second = loads.refresh_star(spark, ledger, customers, wh, warehouse.WINDOW_START, warehouse.WINDOW_END)
    assert all(v == 0 for v in second.added.values())
    months = sorted(os.path.basename(p) for p in glob.glob(f"{wh}/fact_txn_events/yyyymm=*"))
    assert months == ["yyyymm=202602", "yyyymm=202603"]
    for folder in glob.glob(f"{wh}/fact_txn_events/yyyymm=*"):
        for f in glob.glob(f"{folder}/*.parquet"):
            ids = pq.read_table(f, columns=["event_id"]).column("event_id").to_pylist()
            assert ids == sorted(ids)


def test_empty_window_writes_nothing(spark, sf001, scratch):
    wh = f"{scratch}/empty-window"
    result = loads.refresh_star(spark, read_table(spark, sf001, "ledger"), read_table(spark, sf001, "bank_customers"),
                                wh, "2030-01-01T00:00:00Z", "2030-01-01T00:05:00Z")
    assert result.added == {}
    assert not path_exists(spark, wh)


def _txn(event_id, minute, location, device, customer="C1"):
    ts = dt.datetime(2026, 3, 1, 0, minute, tzinfo=dt.timezone.utc)
    row = {f.name: None for f in LEDGER.fields}
    row.update(event_id=event_id, timestamp=ts, customer_id=customer, location=location, device_id=device,
               ip_address=f"ip-{device}", fraud_status="clean", currency="USD", transaction_type="PURCHASE")
    return row


def test_dimension_keys_stay_unique_across_loads(spark, scratch):
    wh = f"{scratch}/unique-dims"
    rows = [_txn("a", 1, "L1", "d1"), _txn("b", 2, "L1", "d2"), _txn("c", 3, None, "d3"), _txn("d", 6, None, "d4"),
            _txn("e", 7, "L1 ", "d5")]
    ledger = spark.createDataFrame(rows, LEDGER)
    customers = spark.createDataFrame([("C1", "n", "e", None)], "customer_id string, name string, email string, "
                                                                   "created_at timestamp_ntz")
    loads.refresh_star(spark, ledger, customers, wh, "2026-03-01T00:00:00Z", "2026-03-01T00:05:00Z")
    loads.refresh_star(spark, ledger, customers, wh, "2026-03-01T00:05:00Z", "2026-03-01T00:10:00Z")
    loads.refresh_star(spark, ledger, customers, wh, "2026-03-01T00:00:00Z", "2026-03-01T00:10:00Z")
    locations = {(r["location"], r["device_id"]) for r in spark.read.parquet(f"{wh}/dim_location").collect()}
    assert locations == {("L1", "d1"), (None, "d3"), ("L1 ", "d5")}
    assert spark.read.parquet(f"{wh}/dim_customer").count() == 1
    assert spark.read.parquet(f"{wh}/fact_txn_events").count() == 5
    types = spark.read.parquet(f"{wh}/dim_transaction_type").collect()
    assert [r["source_platform"] for r in types] == [None]


def test_per_window_dimensions_keep_windows_apart(spark, sf001):
    rows = warehouse.dims_per_window(spark, sf001)
    assert rows.count() == rows.select("window_start", "location").distinct().count()
    starts = {r[0] for r in rows.select("window_start").distinct().collect()}
    assert all(s.minute % 5 == 0 and s.second == 0 for s in starts)


def test_per_window_loads_bring_the_fact_once(spark, sf001, scratch):
    wh = f"{scratch}/per-window"
    extract = warehouse.window_extract(spark, sf001)
    tables = {"fact_txn_events": star.fact_txn_events(extract), "dim_customer": star.dim_customer(extract)}
    start = "2026-03-01T00:00:00Z"
    first = loads.load_star(spark, tables, wh, dim_mode="per_window", window_start=start)
    again = loads.load_star(spark, tables, wh, dim_mode="per_window", window_start=start)
    assert first.added["fact_txn_events"] == extract.count() > 0
    assert set(again.added.values()) == {0}


def test_backfill_leaves_no_dangling_keys(spark, sf001):
    assert warehouse.fact_dim_integrity(spark, sf001).count() == 0


def test_backfill_twice_adds_nothing(spark, sf001, scratch):
    wh = f"{scratch}/backfill"
    args = (read_table(spark, sf001, "load_runs"), read_table(spark, sf001, "ledger"),
            read_table(spark, sf001, "bank_customers"), wh)
    first = loads.backfill_star(spark, *args)
    second = loads.backfill_star(spark, *args)
    assert first.added["fact_txn_events"] > 0
    assert all(v == 0 for v in second.added.values())


def test_backfill_dimensions_follow_run_order(spark, sf001):
    """A key keeps the attributes of the first run holding it, earliest event first."""
    runs = read_table(spark, sf001, "load_runs").filter("state = 'success' AND window_start < window_end").collect()
    ledger = read_table(spark, sf001, "ledger").select("event_id", "timestamp", "location", "ip_address").collect()
    runs.sort(key=lambda r: (r["started_at"] is not None, r["started_at"] or dt.datetime.min, r["run_id"]))
    rows = sorted(ledger, key=lambda r: (r["timestamp"], r["event_id"]))
    times = [r["timestamp"] for r in rows]
    expected = {}
    for run in runs:
        lo = bisect.bisect_left(times, run["window_start"])
        hi = bisect.bisect_left(times, run["window_end"])
        for r in rows[lo:hi]:
            expected.setdefault(r["location"], r["ip_address"])
    wh = warehouse.backfill(spark, sf001)
    actual = {r["location"]: r["ip_address"] for r in spark.read.parquet(f"{wh}/dim_location").collect()}
    assert actual == expected
