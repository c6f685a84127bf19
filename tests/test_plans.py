"""Physical plans: filters reach the scan, columns are pruned, no Python runs per row."""

from __future__ import annotations

import re

import pytest

from ledgerline.operators import star
from ledgerline.plans import ledger, messages, monitoring, warehouse
from ledgerline.plans.loads import fact_schema, refresh_star
from ledgerline.sources import keyindex
from ledgerline.sources.tables import read_table
from ledgerline.sources.topic import read_topic_from_offsets

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

READ_ONLY_JOBS = [
    warehouse.window_extract, warehouse.slice_window, warehouse.enrich_customers, warehouse.fact_txn_events,
    warehouse.dim_customer, warehouse.dim_fraud_status, warehouse.dim_location, warehouse.dim_transaction_type,
    warehouse.dim_time, warehouse.conform_warehouse, warehouse.fact_hours_missing_calendar,
    warehouse.fact_month_partitions, monitoring.assign_windows, monitoring.window_activity,
    monitoring.late_ledger_rows, monitoring.run_window_sizes, monitoring.missed_by_schedule,
    monitoring.run_window_coverage, monitoring.customer_activity, monitoring.shared_devices,
    messages.decode_records, messages.split_malformed, messages.flag_by_chance,
    messages.fraud_alerts, messages.encode_records, messages.fraud_flag_rate, messages.topic_partition_summary,
    messages.check_customer_fk, messages.orphan_customers, messages.duplicate_events, ledger.conform_ledger,
    ledger.check_constraints, ledger.insert_if_absent, ledger.ledger_outcomes, ledger.signup_conflicts,
    ledger.read_ledger_window,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_no_python_evaluation_and_no_cartesian_product(spark, sf0001, job):
    plan = plan_text(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, plan


def test_time_window_is_pushed_into_the_scan(spark, sf0001):
    plan = plan_text(warehouse.slice_window(spark, sf0001))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp," in plan
    assert "LessThan(timestamp," in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_text(monitoring.window_activity(spark, sf0001))
    assert "ReadSchema: struct<timestamp:timestamp,amount:decimal(19,4),currency:string,fraud_status:string>" in plan
    plan = plan_text(messages.topic_partition_summary(spark, sf0001))
    assert "value:binary" in plan and "customer_id" not in plan


def test_json_is_parsed_once_per_message(spark, sf0001):
    plan = plan_text(ledger.insert_if_absent(spark, sf0001))
    scan_filters = [line for line in plan.splitlines() if "FileScan" in line and "processed_messages" in line]
    assert scan_filters and all("DataFilters: []" in line for line in scan_filters)


def test_month_filter_prunes_fact_partitions(spark, sf0001, scratch):
    wh = f"{scratch}/pruning"
    refresh_star(spark, read_table(spark, sf0001, "ledger"), read_table(spark, sf0001, "bank_customers"), wh,
                 warehouse.WINDOW_START, warehouse.WINDOW_END)
    fact = spark.read.schema(fact_schema()).parquet(f"{wh}/fact_txn_events").filter("yyyymm = '202603'")
    plan = plan_text(fact)
    assert "PartitionFilters: [isnotnull(yyyymm" in plan and "202603" in plan


def test_dimension_aggregates_combine_before_the_shuffle(spark, sf0001):
    extract = warehouse.extract(spark, sf0001)
    plan = plan_text(star.dim_location(extract))
    assert "partial_min_by" in plan


def test_a_small_batch_reads_only_its_own_buckets_of_the_id_index(spark, sf001, scratch):
    ledger_rows = read_table(spark, sf001, "ledger")
    known = [r["event_id"] for r in ledger_rows.select("event_id").limit(3).collect()]
    wanted = spark.createDataFrame([(i,) for i in [*known, "new"]], "event_id string")
    index = f"{scratch}/plan-ids"
    found = keyindex.stored_keys(ledger_rows, index, wanted, "event_id")
    assert sorted(r["event_id"] for r in found.collect()) == sorted(known)
    plan = plan_text(found)
    assert "/keys" in plan and "ledger.parquet" not in plan
    buckets = re.search(r"PartitionFilters: \[[^]]*bucket#\d+ IN \(([\d,]+)\)", plan)
    assert len(buckets[1].split(",")) <= 4


def test_saved_offsets_reach_the_scan(spark, sf0001):
    raw = read_table(spark, sf0001, "raw_messages")
    resumed = read_topic_from_offsets(raw, spark.createDataFrame([(0, 70), (2, 90)], "partition int, saved_offset long"))
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    try:
        pushed = plan_text(resumed).partition("PushedFilters: ")[2].partition("ReadSchema")[0]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(offset,70)" in pushed and "GreaterThanOrEqual(offset,90)" in pushed
    expected = raw.collect()
    assert resumed.count() == sum(r["offset"] >= {0: 70, 2: 90}.get(r["partition"], 0) for r in expected)
