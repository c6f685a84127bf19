"""Jobs whose result plain SQL can state, compared with DuckDB on the same tables."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck, duck_rows, spark_rows
from ledgerline.plans import ledger, messages, monitoring, warehouse

CASES = [
    (warehouse.window_extract, warehouse.WINDOW_EXTRACT_SQL),
    (warehouse.slice_window, warehouse.SLICE_WINDOW_SQL),
    (warehouse.enrich_customers, warehouse.ENRICH_CUSTOMERS_SQL),
    (warehouse.fact_txn_events, warehouse.FACT_TXN_EVENTS_SQL),
    (warehouse.dim_customer, warehouse.DIM_CUSTOMER_SQL),
    (warehouse.dim_fraud_status, warehouse.DIM_FRAUD_STATUS_SQL),
    (warehouse.dim_location, warehouse.DIM_LOCATION_SQL),
    (warehouse.dim_transaction_type, warehouse.DIM_TRANSACTION_TYPE_SQL),
    (warehouse.dim_time, warehouse.DIM_TIME_SQL),
    (warehouse.seed_calendar, warehouse.SEED_CALENDAR_SQL),
    (warehouse.write_clustered, warehouse.WRITE_CLUSTERED_SQL),
    (warehouse.refresh_star_window, warehouse.FACT_TXN_EVENTS_SQL),
    (warehouse.refresh_star_by_arrival, warehouse.REFRESH_BY_ARRIVAL_SQL),
    (warehouse.load_star, warehouse.LOAD_STAR_SQL),
    (warehouse.dims_per_window, warehouse.DIMS_PER_WINDOW_SQL),
    (warehouse.rerun_window_late_rows, warehouse.RERUN_LATE_ROWS_SQL),
    (warehouse.backfill_star_runs, warehouse.BACKFILL_FACT_SQL),
    (warehouse.fact_month_partitions, warehouse.FACT_MONTH_PARTITIONS_SQL),
    (warehouse.fact_hours_missing_calendar, warehouse.FACT_HOURS_MISSING_CALENDAR_SQL),
    (monitoring.assign_windows, monitoring.ASSIGN_WINDOWS_SQL),
    (monitoring.window_activity, monitoring.WINDOW_ACTIVITY_SQL),
    (monitoring.late_ledger_rows, monitoring.LATE_LEDGER_ROWS_SQL),
    (monitoring.run_window_sizes, monitoring.RUN_WINDOW_SIZES_SQL),
    (monitoring.missed_by_schedule, monitoring.MISSED_BY_SCHEDULE_SQL),
    (monitoring.run_window_coverage, monitoring.RUN_WINDOW_COVERAGE_SQL),
    (monitoring.customer_activity, monitoring.CUSTOMER_ACTIVITY_SQL),
    (monitoring.shared_devices, monitoring.SHARED_DEVICES_SQL),
    (monitoring.customer_sessions, monitoring.CUSTOMER_SESSIONS_SQL),
    (monitoring.customer_amounts_by_currency, monitoring.CUSTOMER_AMOUNTS_SQL),
    (monitoring.payment_velocity, monitoring.PAYMENT_VELOCITY_SQL),
    (warehouse.customer_versions, warehouse.CUSTOMER_VERSIONS_SQL),
    (warehouse.weekday_hour_profile, warehouse.WEEKDAY_HOUR_PROFILE_SQL),
    (messages.read_topic, messages.READ_TOPIC_SQL),
    (messages.topic_partition_summary, messages.TOPIC_PARTITION_SUMMARY_SQL),
    (ledger.read_ledger_window, ledger.READ_LEDGER_WINDOW_SQL),
    (ledger.signup_conflicts, ledger.SIGNUP_CONFLICTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_plain_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    actual = spark_rows(job(spark, folder))
    expected = duck_rows(duck(folder), sql)
    assert_same_rows(actual, expected)
