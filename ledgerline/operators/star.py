"""The warehouse star schema: time slices of the ledger, the customer join,
the four dimensions, the calendar and the fact.

Dimension rows keep the attributes of the earliest event, by
``(timestamp, event_id)``, of each key; null keys form a row of their own.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.timefns import instant, month_key, truncate_to_millis, utc_date
from ledgerline.operators.keys import first_attributes
from ledgerline.schemas import (
    DIM_TIME,
    EXTRACT,
    FACT_COLUMNS,
    LEDGER_COLUMNS,
    MONTH_COLUMN,
    WAREHOUSE,
)

EARLIEST = ["timestamp", "event_id"]


def slice_window(txns: DataFrame, start, end, on: str = "timestamp") -> DataFrame:
    """Rows with ``start <= on < end``: half-open, so adjacent slices tile.

    The predicate is on the stored column, so it reaches the Parquet scan as
    a pushed filter and skips row groups by their min/max statistics.
    """
    col = F.col(on)
    return txns.filter((col >= F.lit(instant(start))) & (col < F.lit(instant(end))))


def enrich_customers(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``name`` and ``email`` by exact ``customer_id``; unknown customers stay.

    A left equi-join on the customer table's key, so no transaction is
    dropped or repeated (``customers`` must hold each id once, as the
    customer table does). Catalyst and adaptive execution choose between
    broadcast and sort-merge from the measured customer size, and the
    skew-join rule splits the partition of a hot customer.
    """
    people = customers.select("customer_id", "name", "email")
    joined = txns.join(people, on="customer_id", how="left")
    carried = [c for c in txns.columns if c not in LEDGER_COLUMNS]
    return joined.select(*carried, *LEDGER_COLUMNS, "name", "email")


def extract_window(ledger: DataFrame, customers: DataFrame, start, end, on: str = "timestamp",
                   as_of=None) -> DataFrame:
    """The warehouse extract: a ledger slice joined to customer details.

    ``as_of`` limits the slice to rows that had arrived by then, as a run
    started at that instant would have seen them.
    """
    sliced = slice_window(ledger, start, end, on)
    if on == "ingestion_timestamp":
        sliced = sliced.filter(F.col("ingestion_timestamp").isNotNull())
    if as_of is not None:
        sliced = sliced.filter(F.col("ingestion_timestamp") <= F.lit(instant(as_of)))
    return enrich_customers(sliced, customers).select(*[f.name for f in EXTRACT.fields])


def fact_txn_events(extract: DataFrame) -> DataFrame:
    """One fact row per extract row, time truncated to the millisecond."""
    return extract.select(
        *[truncate_to_millis(F.col(c)).alias(c) if c == "timestamp" else F.col(c) for c in FACT_COLUMNS]
    )


def conform_warehouse(df: DataFrame, table: str, extra: list[str] | None = None) -> DataFrame:
    """Coerce rows to a warehouse table's types.

    Amounts become ``decimal(19,4)``, times are truncated to milliseconds, and
    a column the input does not supply is null. ``extra`` columns (such as
    message positions) are kept in front.
    """
    schema = WAREHOUSE[table][0]
    present = set(df.columns)
    cols = [F.col(c) for c in (extra or []) if c in present]
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif field.name == "timestamp":
            cols.append(truncate_to_millis(F.col("timestamp").cast("timestamp")).alias("timestamp"))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def dim_customer(extract: DataFrame) -> DataFrame:
    """One row per customer in the extract, with name and e-mail."""
    return first_attributes(extract, "customer_id", ["name", "email"], EARLIEST)


def dim_fraud_status(extract: DataFrame) -> DataFrame:
    """One row per fraud status, with the reason of its earliest event."""
    return first_attributes(extract, "fraud_status", ["fraud_detection_reason"], EARLIEST)


def dim_location(extract: DataFrame) -> DataFrame:
    """One row per exact location text, with IP address and device of its earliest event."""
    return first_attributes(extract, "location", ["ip_address", "device_id"], EARLIEST)


def dim_transaction_type(extract: DataFrame) -> DataFrame:
    """One row per transaction type, with attributes of its earliest event.

    ``source_platform`` is null: the warehouse declares it but the extract
    never supplies it.
    """
    first = first_attributes(extract, "transaction_type", ["authentication_method", "is_international"], EARLIEST)
    return first.withColumn("source_platform", F.lit(None).cast("string"))


DIMENSION_BUILDERS = {
    "dim_customer": dim_customer,
    "dim_fraud_status": dim_fraud_status,
    "dim_location": dim_location,
    "dim_transaction_type": dim_transaction_type,
}


def star_tables(extract: DataFrame) -> dict[str, DataFrame]:
    """The four dimensions and the fact of one extract."""
    tables = {name: build(extract) for name, build in DIMENSION_BUILDERS.items()}
    tables["fact_txn_events"] = fact_txn_events(extract)
    return tables


def calendar_rows(bounds: DataFrame) -> DataFrame:
    """Hourly calendar rows for each inclusive ``start_date``..``end_date`` row.

    Two generators, no join: every date of the range, then hours 0 to 23.
    ``day_of_week`` is the ISO weekday as text (Monday ``1``), ``month`` the
    month number without a leading zero.
    """
    days = bounds.select(F.explode(F.sequence(F.col("start_date"), F.col("end_date"))).alias("full_date"))
    hours = days.select("full_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"))
    return hours.select(
        "full_date",
        (F.weekday("full_date") + 1).cast("string").alias("day_of_week"),
        F.col("hour_of_day").cast("int").alias("hour_of_day"),
        F.month("full_date").cast("string").alias("month"),
        F.year("full_date").cast("int").alias("year"),
    )


def dim_time(spark: SparkSession, start_date: date | str, end_date: date | str) -> DataFrame:
    """Hourly calendar for an inclusive date range."""
    bounds = spark.range(1).select(
        F.to_date(F.lit(str(start_date))).alias("start_date"),
        F.to_date(F.lit(str(end_date))).alias("end_date"),
    )
    return calendar_rows(bounds).select(*[f.name for f in DIM_TIME.fields])


def ledger_date_span(ledger: DataFrame, whole_years: bool = False) -> DataFrame:
    """One row: the UTC dates of the earliest and latest ledger timestamp.

    With ``whole_years`` the span widens to January 1 and December 31 of those
    years. Only ``min`` and ``max`` are computed, partially per partition.
    """
    span = ledger.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))
    lo, hi = utc_date(F.col("lo")), utc_date(F.col("hi"))
    if whole_years:
        lo = F.make_date(F.year(lo), F.lit(1), F.lit(1))
        hi = F.make_date(F.year(hi), F.lit(12), F.lit(31))
    return span.select(lo.alias("start_date"), hi.alias("end_date")).filter(
        F.col("start_date").isNotNull()
    )


def with_month(fact: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add the ``yyyymm`` month partition column of ``timestamp`` in ``tz``."""
    return fact.withColumn(MONTH_COLUMN, month_key(F.col("timestamp"), tz))


def window_bounds_text(start: datetime | str, end: datetime | str) -> tuple[str, str]:
    """ISO text of a window's bounds, for logs and run records."""
    return instant(start).isoformat(), instant(end).isoformat()
