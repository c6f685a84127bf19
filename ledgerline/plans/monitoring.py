"""Monitoring jobs over the ledger and the warehouse run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import history, monitoring
from ledgerline.plans.ledger import ledger_rejects
from ledgerline.sources.tables import read_table

# The span of event times the warehouse is expected to cover.
SPAN_START = "2026-02-16T00:00:00Z"
SPAN_END = "2026-03-18T00:00:00Z"


def assign_windows(spark: SparkSession, folder: str, every: str = monitoring.FIVE_MINUTES) -> DataFrame:
    """Each ledger event with its tumbling window."""
    windowed = monitoring.assign_windows(read_table(spark, folder, "ledger"), every)
    return windowed.select("event_id", "window_start", "window_end")


def window_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per 5-minute window and currency: transactions, suspicious, amount total."""
    return monitoring.window_activity(read_table(spark, folder, "ledger"))


def late_ledger_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows that arrived after their 5-minute window had ended."""
    return monitoring.late_ledger_rows(read_table(spark, folder, "ledger"))


def run_window_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: rows in its window now, rows seen when it started, late rows."""
    return monitoring.run_window_sizes(read_table(spark, folder, "load_runs"), read_table(spark, folder, "ledger"))


def missed_by_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows no successful run extracted, and whether a window held them."""
    return monitoring.missed_by_schedule(read_table(spark, folder, "load_runs"), read_table(spark, folder, "ledger"))


def run_window_coverage(spark: SparkSession, folder: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Stretches of the span that successful runs missed or covered twice or more."""
    return monitoring.run_window_coverage(read_table(spark, folder, "load_runs"), start, end)


def customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer of the ledger: activity, suspicious share, devices and places."""
    return monitoring.customer_activity(read_table(spark, folder, "ledger"))


def shared_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger devices that more than one customer used."""
    return monitoring.shared_devices(read_table(spark, folder, "ledger"))


def payment_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """What each payment's customer did just before it, as input for a fraud rule or model."""
    return history.payment_velocity(read_table(spark, folder, "ledger"))


def customer_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Each customer's payments in sessions, which end with half an hour without any."""
    return monitoring.customer_sessions(read_table(spark, folder, "ledger"), gap_minutes)


def customer_amounts_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Payments and exact totals for each customer and currency."""
    return monitoring.customer_amounts(read_table(spark, folder, "ledger"))


def reject_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Rejects of a load of the labelled topic, by arrival hour and reason."""
    return monitoring.reject_trend(ledger_rejects(spark, folder), read_table(spark, folder, "processed_messages"))


# ----------------------------------------- the same results in plain SQL (DuckDB)

# Each ledger event with its 5-minute window.
ASSIGN_WINDOWS_SQL = """
SELECT event_id, ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end
FROM (SELECT event_id, to_timestamp(floor(epoch("timestamp") / 300) * 300) AS ws FROM ledger)
"""

# Per 5-minute window and currency: transactions, suspicious ones, amount total.
WINDOW_ACTIVITY_SQL = """
SELECT to_timestamp(floor(epoch("timestamp") / 300) * 300) AS window_start, currency,
       count(*) AS transactions, count(*) FILTER (WHERE fraud_status = 'suspicious') AS suspicious,
       CAST(sum(amount) AS DECIMAL(29, 4)) AS amount_total
FROM ledger GROUP BY 1, 2
"""

# Ledger rows that arrived at or after the end of their window.
LATE_LEDGER_ROWS_SQL = """
WITH w AS (SELECT event_id, ingestion_timestamp,
                  to_timestamp(floor(epoch("timestamp") / 300) * 300) + INTERVAL 5 MINUTE AS window_end
           FROM ledger)
SELECT event_id, window_end, ingestion_timestamp,
       CAST(floor((epoch_us(ingestion_timestamp) - epoch_us(window_end)) / 1000000) AS BIGINT) AS lateness_seconds
FROM w WHERE ingestion_timestamp >= window_end
"""

# Per run: rows in its window now, rows that had arrived when it started, late rows.
RUN_WINDOW_SIZES_SQL = """
SELECT r.run_id, count(l.event_id) AS rows_now,
       count(l.event_id) FILTER (WHERE l.ingestion_timestamp <= r.started_at) AS rows_seen,
       count(l.event_id) - count(l.event_id) FILTER (WHERE l.ingestion_timestamp <= r.started_at) AS late_rows
FROM load_runs r LEFT JOIN ledger l
  ON l."timestamp" >= r.window_start AND l."timestamp" < r.window_end
GROUP BY r.run_id
"""

# Ledger rows seen by no successful run, and whether any such window held them.
MISSED_BY_SCHEDULE_SQL = """
WITH runs AS (SELECT * FROM load_runs WHERE state = 'success' AND window_start < window_end)
SELECT l.event_id, l."timestamp", l.ingestion_timestamp,
       EXISTS (SELECT 1 FROM runs r WHERE l."timestamp" >= r.window_start AND l."timestamp" < r.window_end) AS covered
FROM ledger l
WHERE NOT EXISTS (SELECT 1 FROM runs r
                  WHERE l."timestamp" >= r.window_start AND l."timestamp" < r.window_end
                    AND l.ingestion_timestamp <= r.started_at)
"""

# Maximal stretches of the span covered by successful runs other than once.
RUN_WINDOW_COVERAGE_SQL = """
WITH bounds AS (SELECT TIMESTAMPTZ '2026-02-16 00:00:00+00' AS lo, TIMESTAMPTZ '2026-03-18 00:00:00+00' AS hi),
r AS (SELECT greatest(window_start, lo) AS s, least(window_end, hi) AS e
      FROM load_runs, bounds WHERE state = 'success' AND window_start < window_end),
runs AS (SELECT * FROM r WHERE s < e),
pts AS (SELECT s AS b FROM runs UNION SELECT e FROM runs UNION SELECT lo FROM bounds UNION SELECT hi FROM bounds),
iv AS (SELECT b AS a, lead(b) OVER (ORDER BY b) AS z FROM pts),
cov AS (SELECT a, z, (SELECT count(*) FROM runs WHERE runs.s <= iv.a AND runs.e >= iv.z) AS cover
        FROM iv, bounds WHERE z IS NOT NULL AND a >= lo AND z <= hi),
marked AS (SELECT *, CASE WHEN cover = lag(cover) OVER (ORDER BY a) THEN 0 ELSE 1 END AS fresh FROM cov),
grouped AS (SELECT *, sum(fresh) OVER (ORDER BY a) AS g FROM marked)
SELECT min(a) AS interval_start, max(z) AS interval_end, CAST(any_value(cover) AS INTEGER) AS cover
FROM grouped GROUP BY g HAVING any_value(cover) <> 1
"""

# Per customer of the ledger: activity, suspicious ones, distinct devices and places.
CUSTOMER_ACTIVITY_SQL = """
SELECT customer_id, count(*) AS transactions, count(*) FILTER (WHERE fraud_status = 'suspicious') AS suspicious,
       count(DISTINCT device_id) AS devices, count(DISTINCT location) AS locations,
       min("timestamp") AS first_event, max("timestamp") AS last_event
FROM ledger WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

# Ledger devices used by two or more customers.
SHARED_DEVICES_SQL = """
SELECT device_id, count(DISTINCT customer_id) AS customers, count(*) AS transactions,
       min("timestamp") AS first_event, max("timestamp") AS last_event
FROM ledger WHERE device_id IS NOT NULL GROUP BY device_id HAVING count(DISTINCT customer_id) >= 2
"""

# Per customer, payments with no more than 30 minutes between one and the next.
CUSTOMER_SESSIONS_SQL = """
WITH gaps AS (
  SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY customer_id ORDER BY "timestamp") AS quiet FROM ledger
), numbered AS (
  SELECT *, sum(CASE WHEN quiet <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
            OVER (PARTITION BY customer_id ORDER BY "timestamp" RANGE UNBOUNDED PRECEDING) AS session
  FROM gaps
)
SELECT customer_id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS payments,
       count(*) FILTER (WHERE fraud_status = 'suspicious') AS suspicious,
       count(DISTINCT device_id) AS devices, count(DISTINCT location) AS locations
FROM numbered GROUP BY customer_id, session
"""

# Per customer and currency: payments and their exact total.
CUSTOMER_AMOUNTS_SQL = """
SELECT customer_id, currency, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(29, 4)) AS amount_total
FROM ledger GROUP BY customer_id, currency
"""

# Each payment against its customer's earlier ones; payments at the same instant are left out.
PAYMENT_VELOCITY_SQL = """
SELECT event_id,
       count(*) OVER (PARTITION BY customer_id ORDER BY "timestamp"
                      RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS payments_1h,
       CAST(coalesce(sum(amount) OVER (PARTITION BY customer_id, currency ORDER BY "timestamp"
                      RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW EXCLUDE GROUP), 0) AS DECIMAL(29, 4)) AS amount_24h,
       CAST(floor((epoch_us("timestamp") - epoch_us(max("timestamp") OVER (PARTITION BY customer_id ORDER BY "timestamp"
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP))) / 1000000) AS BIGINT) AS seconds_since_last,
       CASE WHEN device_id IS NOT NULL
            THEN "timestamp" = min("timestamp") OVER (PARTITION BY customer_id, device_id) END AS new_device
FROM ledger
"""
