"""Warehouse jobs: the windowed extract, the star tables, loads and checks.

The default windows are the ones the jobs are usually run with; every job
takes its window as parameters.
"""

from __future__ import annotations

import functools
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import monitoring, star
from ledgerline.plans import loads
from ledgerline.plans.compaction import merge_warehouse
from ledgerline.plans.corrections import store_customer_versions
from ledgerline.plans.ledger import conform_ledger as conformed_labelled
from ledgerline.schemas import DIM_TIME, DIMENSIONS, FACT_COLUMNS, LEDGER_COLUMNS, MONTH_COLUMN, WAREHOUSE
from ledgerline.sources.storage import current_version
from ledgerline.sources.tables import read_table
from ledgerline.workspace import run_folder

# The window most warehouse jobs refresh by default: across a month boundary.
WINDOW_START = "2026-02-28T22:00:00Z"
WINDOW_END = "2026-03-01T02:00:00Z"


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ledger")


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bank_customers")


def extract(spark: SparkSession, folder: str, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    return star.extract_window(_ledger(spark, folder), _customers(spark, folder), start, end)


def window_extract(spark: SparkSession, folder: str, start: str = "2026-03-01T00:00:00Z",
                   end: str = "2026-03-08T00:00:00Z") -> DataFrame:
    """Ledger rows of one week with the customer's name and e-mail."""
    return extract(spark, folder, start, end)


def slice_window(spark: SparkSession, folder: str, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Ledger rows with ``start <= timestamp < end``."""
    return star.slice_window(_ledger(spark, folder), start, end).select(*LEDGER_COLUMNS)


def enrich_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ledger with customer names and e-mails, unknown customers kept."""
    return star.enrich_customers(_ledger(spark, folder), _customers(spark, folder))


def fact_txn_events(spark: SparkSession, folder: str, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Fact rows of the window's extract."""
    return star.fact_txn_events(extract(spark, folder, start, end))


def conform_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled messages as ledger rows, coerced to the warehouse fact types."""
    rows = conformed_labelled(spark, folder)
    fact = star.conform_warehouse(rows, "fact_txn_events", extra=["partition", "offset"])
    return fact.withColumn("source_platform", F.lit(None).cast("string"))


def dim_customer(spark: SparkSession, folder: str, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    return star.dim_customer(extract(spark, folder, start, end))


def dim_fraud_status(spark: SparkSession, folder: str, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    return star.dim_fraud_status(extract(spark, folder, start, end))


def dim_location(spark: SparkSession, folder: str, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    return star.dim_location(extract(spark, folder, start, end))


def dim_transaction_type(spark: SparkSession, folder: str, start: str = WINDOW_START,
                         end: str = WINDOW_END) -> DataFrame:
    return star.dim_transaction_type(extract(spark, folder, start, end))


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly calendar over the UTC dates of the ledger's first and last event."""
    span = star.ledger_date_span(_ledger(spark, folder))
    return star.calendar_rows(span).select(*[f.name for f in DIM_TIME.fields])


def seed_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Seed an empty ``dim_time`` with the ledger's whole years; the table after."""
    path = f"{run_folder(spark, 'calendar')}/dim_time"
    loads.seed_calendar(spark, _ledger(spark, folder), path)
    return spark.read.schema(DIM_TIME).parquet(path)


def write_clustered(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Store the window's fact by month and sort key; the stored rows read back."""
    path = f"{run_folder(spark, 'clustered')}/fact_txn_events"
    fact = star.fact_txn_events(extract(spark, folder))
    loads.write_clustered(fact, path, ["event_id", "timestamp"], month_of="timestamp", tz=tz)
    return spark.read.schema(loads.fact_schema()).parquet(path).select(*FACT_COLUMNS, MONTH_COLUMN)


def _fact(spark: SparkSession, warehouse: str) -> DataFrame:
    return loads.read_warehouse_table(spark, warehouse, "fact_txn_events").select(*FACT_COLUMNS)


def load_star(spark: SparkSession, folder: str) -> DataFrame:
    """Load two overlapping windows, then the second again; the fact afterwards."""
    warehouse = run_folder(spark, "load-star")
    ledger, customers = _ledger(spark, folder), _customers(spark, folder)
    for start, end in [
        ("2026-02-28T20:00:00Z", "2026-02-28T23:00:00Z"),
        (WINDOW_START, WINDOW_END),
        (WINDOW_START, WINDOW_END),
    ]:
        loads.refresh_star(spark, ledger, customers, warehouse, start, end)
    return _fact(spark, warehouse)


def dims_per_window(spark: SparkSession, folder: str, start: str = "2026-03-01T00:00:00Z",
                    end: str = "2026-03-01T06:00:00Z", every: str = "5 minutes") -> DataFrame:
    """``dim_location`` of every 5-minute window of a range, kept apart per window.

    All windows are built in one pass: each extract row gets its window, and
    the dimension is grouped by (window, location).
    """
    warehouse = run_folder(spark, "dims-per-window")
    windowed = monitoring.assign_windows(extract(spark, folder, start, end), every)
    per_window = star.first_attributes(windowed, ["window_start", "location"], ["ip_address", "device_id"],
                                       star.EARLIEST)
    loads.load_star(spark, {"dim_location": per_window}, warehouse, dim_mode="per_window")
    path = loads.table_folder(warehouse, "dim_location_per_window")
    return spark.read.parquet(path).select("window_start", "location", "ip_address", "device_id")


def load_star_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole ledger window by window; every stored row of the five tables."""
    warehouse = run_folder(spark, "load-per-window")
    loads.load_windows(spark, _ledger(spark, folder), _customers(spark, folder), warehouse)
    return stored_windows(spark, warehouse)


def stored_windows(spark: SparkSession, warehouse: str) -> DataFrame:
    """The rows of a warehouse that was loaded window by window, in one shape: key and two details."""
    details = {
        "dim_customer": ("customer_id", "name", "email"),
        "dim_fraud_status": ("fraud_status", "fraud_detection_reason", None),
        "dim_location": ("location", "ip_address", "device_id"),
        "dim_transaction_type": ("transaction_type", "authentication_method", "is_international"),
        "fact_txn_events": ("event_id", "customer_id", "fraud_status"),
    }
    tables = []
    for name, columns in details.items():
        if name == "fact_txn_events":
            rows = monitoring.assign_windows(_fact(spark, warehouse))
        else:
            rows = spark.read.parquet(current_version(spark, loads.table_folder(warehouse, f"{name}_per_window")))
        texts = [(F.col(c) if c else F.lit(None)).cast("string") for c in columns]
        tables.append(rows.select(F.lit(name).alias("table_name"), "window_start",
                                  *[t.alias(a) for t, a in zip(texts, ("row_key", "detail_1", "detail_2"))]))
    return functools.reduce(DataFrame.unionByName, tables)


def compact_warehouse(spark: SparkSession, folder: str, parts: int = 3) -> DataFrame:
    """Load the ledger in several adjoining windows, then merge the files that leaves; rows and files of each part."""
    warehouse = run_folder(spark, "compact")
    ledger, customers = _ledger(spark, folder), _customers(spark, folder)
    first, last = ledger.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
    if first is not None:
        at = [first + (last + 1 - first) * i // parts for i in range(parts + 1)]
        bounds = [datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=m) for m in at]
        for start, end in zip(bounds, bounds[1:]):
            loads.refresh_star(spark, ledger, customers, warehouse, start, end)
    return merge_warehouse(spark, warehouse)


def customer_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Store every version of the customers' names and e-mails in the warehouse, with the payments made under each."""
    return store_customer_versions(
        spark, _customers(spark, folder), read_table(spark, folder, "customer_signups"), _ledger(spark, folder),
        run_folder(spark, "customer-versions"),
    )


def weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole ledger and the calendar; the usual load of each hour of the week."""
    warehouse = run_folder(spark, "weekday-hours")
    ledger = _ledger(spark, folder)
    loads.load_windows(spark, ledger, _customers(spark, folder), warehouse)
    calendar = loads.table_folder(warehouse, "dim_time")
    loads.seed_calendar(spark, ledger, calendar)
    return monitoring.weekday_hour_profile(_fact(spark, warehouse), spark.read.schema(DIM_TIME).parquet(calendar))


def refresh_star_window(spark: SparkSession, folder: str, start: str = WINDOW_START,
                        end: str = WINDOW_END) -> DataFrame:
    """Refresh an empty warehouse for one event-time window; the fact afterwards."""
    warehouse = run_folder(spark, "refresh")
    loads.refresh_star(spark, _ledger(spark, folder), _customers(spark, folder), warehouse, start, end)
    return _fact(spark, warehouse)


def refresh_star_by_arrival(spark: SparkSession, folder: str, start: str = "2026-03-01T00:00:00Z",
                            end: str = "2026-03-02T00:00:00Z") -> DataFrame:
    """Refresh for one arrival-time window: late rows load when they arrive."""
    warehouse = run_folder(spark, "refresh-arrival")
    loads.refresh_star(spark, _ledger(spark, folder), _customers(spark, folder), warehouse, start, end,
                       on="ingestion_timestamp")
    return _fact(spark, warehouse)


def rerun_window_late_rows(spark: SparkSession, folder: str, start: str = "2026-03-05T00:00:00Z",
                           end: str = "2026-03-06T00:00:00Z", first_run_at: str = "2026-03-06T00:01:00Z") -> DataFrame:
    """Run a window as of its scheduled start, then again; the rows the rerun added."""
    warehouse = run_folder(spark, "rerun")
    ledger, customers = _ledger(spark, folder), _customers(spark, folder)
    loads.refresh_star(spark, ledger, customers, warehouse, start, end, as_of=first_run_at)
    second = loads.refresh_star(spark, ledger, customers, warehouse, start, end)
    if second.fact_added is None:
        return spark.createDataFrame([], WAREHOUSE["fact_txn_events"][0])
    return second.fact_added


def backfill(spark: SparkSession, folder: str) -> str:
    """Backfill a new warehouse from the run log; its folder."""
    warehouse = run_folder(spark, "backfill")
    loads.backfill_star(
        spark, read_table(spark, folder, "load_runs"), _ledger(spark, folder), _customers(spark, folder), warehouse
    )
    return warehouse


def backfill_star_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every successful run of the run log; the fact afterwards."""
    return _fact(spark, backfill(spark, folder))


def fact_dim_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """After a backfill, fact rows whose dimension keys lack a dimension row."""
    warehouse = backfill(spark, folder)
    return dimension_gaps(spark, warehouse)


def dimension_gaps(spark: SparkSession, warehouse: str) -> DataFrame:
    """Fact rows of a warehouse with a key missing from its dimension (null-safe)."""
    fact = _fact(spark, warehouse).select("event_id", "customer_id", "location", "transaction_type", "fraud_status")
    missing = []
    for i, table in enumerate(DIMENSIONS):
        key = WAREHOUSE[table][1][0]
        marker = f"_has_{i}"
        keys = loads.read_warehouse_table(spark, warehouse, table).select(
            F.col(key).alias(f"_k{i}")
        ).distinct().withColumn(marker, F.lit(True))
        fact = fact.join(keys, fact[key].eqNullSafe(keys[f"_k{i}"]), "left").drop(f"_k{i}")
        missing.append(F.when(F.col(marker).isNull(), F.lit(table)))
    listed = F.concat_ws(",", *missing)
    return fact.select("event_id", listed.alias("missing")).filter(F.col("missing") != "")


def fact_hours_missing_calendar(spark: SparkSession, folder: str, calendar_start: str = "2025-01-01",
                                calendar_end: str = "2025-12-31") -> DataFrame:
    """UTC event hours of the ledger that a fixed-year calendar lacks."""
    calendar = star.dim_time(spark, calendar_start, calendar_end)
    return monitoring.hours_missing_calendar(_ledger(spark, folder), calendar)


def fact_month_partitions(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Per month partition of the ledger's events: count and time range."""
    return monitoring.fact_month_partitions(_ledger(spark, folder), tz)


# ----------------------------------------- the same results in plain SQL (DuckDB)
# Each statement states in plain SQL what the job of the same name returns
# with its default parameters, over the stored tables as views.

_EXTRACT_FILTER = """
  FROM ledger l LEFT JOIN bank_customers c ON l.customer_id = c.customer_id
  WHERE l."timestamp" >= TIMESTAMPTZ '2026-02-28 22:00:00+00'
    AND l."timestamp" < TIMESTAMPTZ '2026-03-01 02:00:00+00'
"""

_FACT_COLUMNS_SQL = """
  l.event_id, l.customer_id, l.amount, l.currency, l.transaction_type, l.location,
  l.fraud_status, date_trunc('millisecond', l."timestamp") AS "timestamp"
"""

# Ledger rows of the week from 1 March with the customer's name and e-mail.
WINDOW_EXTRACT_SQL = """
SELECT l.*, c.name, c.email
FROM ledger l LEFT JOIN bank_customers c ON l.customer_id = c.customer_id
WHERE l."timestamp" >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
  AND l."timestamp" < TIMESTAMPTZ '2026-03-08 00:00:00+00'
"""

# Ledger rows of the default window, unchanged.
SLICE_WINDOW_SQL = """
SELECT * FROM ledger
WHERE "timestamp" >= TIMESTAMPTZ '2026-02-28 22:00:00+00'
  AND "timestamp" < TIMESTAMPTZ '2026-03-01 02:00:00+00'
"""

# The whole ledger with customer name and e-mail.
ENRICH_CUSTOMERS_SQL = """
SELECT l.*, c.name, c.email
FROM ledger l LEFT JOIN bank_customers c ON l.customer_id = c.customer_id
"""

# Fact rows of the default window's extract.
FACT_TXN_EVENTS_SQL = "SELECT" + _FACT_COLUMNS_SQL + _EXTRACT_FILTER

# Customer dimension of the default window.
DIM_CUSTOMER_SQL = """
WITH x AS (SELECT l.*, c.name, c.email""" + _EXTRACT_FILTER + """)
SELECT customer_id, p.name, p.email FROM (
  SELECT customer_id, arg_min({'name': name, 'email': email}, row("timestamp", event_id)) AS p
  FROM x GROUP BY customer_id)
"""

# Fraud-status dimension of the default window.
DIM_FRAUD_STATUS_SQL = """
WITH x AS (SELECT l.*""" + _EXTRACT_FILTER + """)
SELECT fraud_status, p.r AS fraud_detection_reason FROM (
  SELECT fraud_status, arg_min({'r': fraud_detection_reason}, row("timestamp", event_id)) AS p
  FROM x GROUP BY fraud_status)
"""

# Location dimension of the default window.
DIM_LOCATION_SQL = """
WITH x AS (SELECT l.*""" + _EXTRACT_FILTER + """)
SELECT location, p.ip AS ip_address, p.dev AS device_id FROM (
  SELECT location, arg_min({'ip': ip_address, 'dev': device_id}, row("timestamp", event_id)) AS p
  FROM x GROUP BY location)
"""

# Transaction-type dimension of the default window.
DIM_TRANSACTION_TYPE_SQL = """
WITH x AS (SELECT l.*""" + _EXTRACT_FILTER + """)
SELECT transaction_type, p.am AS authentication_method, p.intl AS is_international,
       CAST(NULL AS VARCHAR) AS source_platform FROM (
  SELECT transaction_type,
         arg_min({'am': authentication_method, 'intl': is_international}, row("timestamp", event_id)) AS p
  FROM x GROUP BY transaction_type)
"""


def _calendar_sql(bounds: str) -> str:
    return """
WITH b AS (""" + bounds + """),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date FROM b)
SELECT full_date, CAST(isodow(full_date) AS VARCHAR) AS day_of_week, CAST(h AS INTEGER) AS hour_of_day,
       CAST(month(full_date) AS VARCHAR) AS month, CAST(year(full_date) AS INTEGER) AS year
FROM d, range(24) t(h)
"""


# Hourly calendar over the UTC dates of the first and last ledger event.
DIM_TIME_SQL = _calendar_sql(
    """SELECT CAST(CAST(min("timestamp" AT TIME ZONE 'UTC') AS DATE) AS TIMESTAMP) AS lo,
              CAST(CAST(max("timestamp" AT TIME ZONE 'UTC') AS DATE) AS TIMESTAMP) AS hi FROM ledger"""
)

# Hourly calendar over the whole UTC years of the ledger's events.
SEED_CALENDAR_SQL = _calendar_sql(
    """SELECT CAST(make_date(year(min("timestamp" AT TIME ZONE 'UTC')), 1, 1) AS TIMESTAMP) AS lo,
              CAST(make_date(year(max("timestamp" AT TIME ZONE 'UTC')), 12, 31) AS TIMESTAMP) AS hi FROM ledger"""
)

# The hourly calendar of 2025.
CALENDAR_2025_SQL = _calendar_sql("SELECT TIMESTAMP '2025-01-01' AS lo, TIMESTAMP '2025-12-31' AS hi")

# The default window's fact with its UTC month.
WRITE_CLUSTERED_SQL = (
    "SELECT" + _FACT_COLUMNS_SQL
    + """, strftime(l."timestamp" AT TIME ZONE 'UTC', '%Y%m') AS yyyymm""" + _EXTRACT_FILTER
)

# Fact rows of the events that arrived on 1 March, whatever their event time.
REFRESH_BY_ARRIVAL_SQL = "SELECT" + _FACT_COLUMNS_SQL + """
  FROM ledger l
  WHERE l.ingestion_timestamp >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
    AND l.ingestion_timestamp < TIMESTAMPTZ '2026-03-02 00:00:00+00'
"""

# Fact rows of both loaded windows, each event once.
LOAD_STAR_SQL = "SELECT" + _FACT_COLUMNS_SQL + """
  FROM ledger l
  WHERE l."timestamp" >= TIMESTAMPTZ '2026-02-28 20:00:00+00'
    AND l."timestamp" < TIMESTAMPTZ '2026-03-01 02:00:00+00'
"""

# Location dimension per 5-minute window of 1 March, 00:00 to 06:00.
DIMS_PER_WINDOW_SQL = """
WITH x AS (
  SELECT *, to_timestamp(floor(epoch("timestamp") / 300) * 300) AS window_start FROM ledger
  WHERE "timestamp" >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
    AND "timestamp" < TIMESTAMPTZ '2026-03-01 06:00:00+00')
SELECT window_start, location, p.ip AS ip_address, p.dev AS device_id FROM (
  SELECT window_start, location,
         arg_min({'ip': ip_address, 'dev': device_id}, row("timestamp", event_id)) AS p
  FROM x GROUP BY window_start, location)
"""

# Fact rows of 5 March that arrived after a run at 00:01 on 6 March began.
RERUN_LATE_ROWS_SQL = "SELECT" + _FACT_COLUMNS_SQL + """
  FROM ledger l
  WHERE l."timestamp" >= TIMESTAMPTZ '2026-03-05 00:00:00+00'
    AND l."timestamp" < TIMESTAMPTZ '2026-03-06 00:00:00+00'
    AND NOT coalesce(l.ingestion_timestamp <= TIMESTAMPTZ '2026-03-06 00:01:00+00', false)
"""

# Fact rows of every ledger event inside at least one successful run window.
BACKFILL_FACT_SQL = "SELECT" + _FACT_COLUMNS_SQL + """
  FROM ledger l
  WHERE EXISTS (SELECT 1 FROM load_runs r
                WHERE r.state = 'success' AND r.window_start < r.window_end
                  AND l."timestamp" >= r.window_start AND l."timestamp" < r.window_end)
"""

# Per UTC month of the ledger's events: count and time range.
FACT_MONTH_PARTITIONS_SQL = """
SELECT strftime("timestamp" AT TIME ZONE 'UTC', '%Y%m') AS yyyymm, count(*) AS events,
       min("timestamp") AS first_event, max("timestamp") AS last_event
FROM ledger GROUP BY 1
"""

# UTC event hours of the ledger absent from the 2025 calendar, with counts.
FACT_HOURS_MISSING_CALENDAR_SQL = """
WITH cal AS (""" + CALENDAR_2025_SQL + """),
h AS (SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS full_date,
             CAST(hour("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day, count(*) AS events
      FROM ledger GROUP BY 1, 2)
SELECT h.* FROM h ANTI JOIN cal USING (full_date, hour_of_day)
"""

# All rows of a ledger loaded window by window: a key, and details from the window's earliest event with it.
STORED_WINDOWS_SQL = """
WITH extract AS (
  SELECT l.*, c.name, c.email, to_timestamp(floor(epoch(l."timestamp") / 300) * 300) AS window_start
  FROM ledger l LEFT JOIN bank_customers c ON l.customer_id = c.customer_id
), rows AS (
  SELECT 'dim_customer' AS t, window_start, customer_id AS k, name AS a, email AS b, "timestamp" AS ts, event_id FROM extract
  UNION ALL SELECT 'dim_fraud_status', window_start, fraud_status, fraud_detection_reason, NULL, "timestamp", event_id FROM extract
  UNION ALL SELECT 'dim_location', window_start, location, ip_address, device_id, "timestamp", event_id FROM extract
  UNION ALL SELECT 'dim_transaction_type', window_start, transaction_type, authentication_method,
                   CAST(is_international AS VARCHAR), "timestamp", event_id FROM extract
  UNION ALL SELECT 'fact_txn_events', window_start, event_id, customer_id, fraud_status, "timestamp", event_id FROM extract
)
SELECT t, window_start, k, a, b FROM rows
QUALIFY row_number() OVER (PARTITION BY t, window_start, k ORDER BY ts, event_id) = 1
"""

# For each hour of the week between the ledger's first and last date: usual load and suspicious share.
WEEKDAY_HOUR_PROFILE_SQL = """
WITH events AS (
  SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS d, hour("timestamp" AT TIME ZONE 'UTC') AS h, fraud_status FROM ledger
), hours AS (
  SELECT CAST(x AS DATE) AS d, h FROM generate_series((SELECT min(d) FROM events), (SELECT max(d) FROM events), INTERVAL 1 DAY) s(x),
         range(24) r(h)
), counted AS (
  SELECT o.d, o.h, count(e.h) AS n, count(*) FILTER (WHERE fraud_status = 'suspicious') AS bad
  FROM hours o LEFT JOIN events e ON o.d = e.d AND o.h = e.h GROUP BY o.d, o.h
)
SELECT CAST(isodow(d) AS VARCHAR) AS day_of_week, CAST(h AS INTEGER) AS hour_of_day, count(*) AS days,
       CAST(sum(n) AS BIGINT) AS transactions, CAST(sum(bad) AS BIGINT) AS suspicious,
       sum(n) / count(*) AS per_day, CASE WHEN sum(n) > 0 THEN sum(bad) / sum(n) END AS suspicious_share
FROM counted GROUP BY 1, 2
"""

# Versions of each customer's details, with the payments made while each was in force.
CUSTOMER_VERSIONS_SQL = """
WITH offers AS (
  SELECT customer_id, received_at AS valid_from, name, email FROM customer_signups WHERE length(customer_id) <= 20
  QUALIFY row_number() OVER (PARTITION BY customer_id, received_at ORDER BY signup_id DESC) = 1
  UNION ALL SELECT customer_id, NULL, name, email FROM bank_customers
), compared AS (
  SELECT *, row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w OR email IS DISTINCT FROM lag(email) OVER w AS opens
  FROM offers WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
), versions AS (
  SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, valid_from, lead(valid_from) OVER w AS valid_to, name, email
  FROM compared WHERE opens WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT v.customer_id, version, valid_from, valid_to, v.name, v.email, count(event_id) AS payments
FROM versions v LEFT JOIN ledger l ON l.customer_id = v.customer_id
 AND (valid_from IS NULL OR l."timestamp" >= valid_from) AND (valid_to IS NULL OR l."timestamp" < valid_to)
GROUP BY ALL
"""
