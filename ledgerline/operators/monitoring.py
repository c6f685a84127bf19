"""Monitoring of the ledger, the topics and the warehouse run log.

Time windows of runs are matched to ledger rows through fixed time slots: a
run window is expanded into the slots it overlaps (a number bounded by the
window's length, not by the data), ledger rows get the slot of their time, and
the two meet in an equi-join on the slot. No cross or theta join is needed and
each ledger row meets only the runs that overlap its own slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.timefns import instant, month_key, utc_date, utc_hour
from ledgerline.operators.keys import first_per_key

FIVE_MINUTES = "5 minutes"
SLOT_MICROS = 5 * 60 * 1_000_000


def assign_windows(txns: DataFrame, every: str = FIVE_MINUTES, on: str = "timestamp") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window of ``on``.

    Windows are aligned to the epoch; an event on a boundary belongs to the
    window that starts there.
    """
    win = F.window(F.col(on), every)
    return txns.withColumn("window_start", win.start).withColumn("window_end", win.end)


def window_activity(ledger: DataFrame, every: str = FIVE_MINUTES) -> DataFrame:
    """Per window and currency: transactions, suspicious ones, exact amount total.

    A hash aggregate with a partial pass before the shuffle; amounts are never
    converted between currencies.
    """
    win = F.window(F.col("timestamp"), every)
    return (
        ledger.groupBy(win.start.alias("window_start"), F.col("currency"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count(F.when(F.col("fraud_status") == "suspicious", 1)).alias("suspicious"),
            F.sum("amount").alias("amount_total"),
        )
    )


def late_ledger_rows(ledger: DataFrame, every: str = FIVE_MINUTES) -> DataFrame:
    """Rows that arrived at or after the end of their event-time window."""
    windowed = assign_windows(ledger, every)
    late = windowed.filter(
        F.col("ingestion_timestamp").isNotNull() & (F.col("ingestion_timestamp") >= F.col("window_end"))
    )
    seconds = F.floor((F.unix_micros("ingestion_timestamp") - F.unix_micros("window_end")) / F.lit(1_000_000))
    return late.select("event_id", "window_end", "ingestion_timestamp", seconds.cast("bigint").alias("lateness_seconds"))


def fact_month_partitions(fact: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per ``yyyymm`` of ``timestamp`` in ``tz``: events and first and last time."""
    return fact.groupBy(month_key(F.col("timestamp"), tz).alias("yyyymm")).agg(
        F.count(F.lit(1)).alias("events"),
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
    )


def hours_missing_calendar(ledger: DataFrame, calendar: DataFrame) -> DataFrame:
    """UTC event hours of the ledger with no calendar row, with their counts.

    The ledger is first reduced to one row per hour, so the anti-join against
    the calendar handles hours, not events.
    """
    hours = ledger.groupBy(
        utc_date(F.col("timestamp")).alias("full_date"), utc_hour(F.col("timestamp")).cast("int").alias("hour_of_day")
    ).agg(F.count(F.lit(1)).alias("events"))
    return hours.join(calendar.select("full_date", "hour_of_day"), ["full_date", "hour_of_day"], "left_anti")


def topic_partition_summary(envelopes: DataFrame) -> DataFrame:
    """Per topic partition: count, offset range and gaps, nulls, arrival range."""
    summary = envelopes.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
        F.min("msg_time").alias("first_arrival"),
        F.max("msg_time").alias("last_arrival"),
    )
    missing = F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")
    return summary.select(
        "topic", "partition", "messages", "min_offset", "max_offset",
        missing.alias("missing_offsets"), "null_values", "null_keys", "first_arrival", "last_arrival",
    )


def flag_rate_by_day(labelled: DataFrame) -> DataFrame:
    """Per UTC day: distinct events, suspicious ones and their share.

    Each event id counts once, dated by its copy with the smallest
    ``(partition, offset)``.
    """
    firsts = first_per_key(
        labelled.filter(F.col("event_id").isNotNull() & F.col("timestamp").isNotNull()),
        ["event_id"], ["partition", "offset"],
    )
    daily = firsts.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("fraud_status") == "suspicious", 1)).alias("suspicious"),
    )
    return daily.withColumn("share", F.col("suspicious").cast("double") / F.col("events").cast("double"))


def duplicate_events(decoded: DataFrame, ledger: DataFrame) -> DataFrame:
    """Event ids seen twice or more in messages, or in a message and the ledger.

    Copies agree when ``amount``, ``customer_id`` and ``timestamp`` are equal,
    nulls included; that is tested by comparing the least and greatest struct of
    the three per id, so no group is ever collected.
    """
    facts = F.struct("amount", "customer_id", "timestamp")
    copies = decoded.filter(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("partition", "offset")).alias("_first"),
        F.min(facts).alias("_lo"),
        F.max(facts).alias("_hi"),
    )
    stored = ledger.select("event_id", F.struct("amount", "customer_id", "timestamp").alias("_stored"))
    joined = copies.join(stored, "event_id", "left")
    in_ledger = F.col("_stored").isNotNull()
    agree = F.col("_lo").eqNullSafe(F.col("_hi")) & (~in_ledger | F.col("_stored").eqNullSafe(F.col("_lo")))
    return joined.filter((F.col("copies") >= 2) | in_ledger).select(
        "event_id",
        "copies",
        in_ledger.alias("in_ledger"),
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        (~agree).alias("conflicting"),
    )


def orphan_customers(decoded: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer ids used by messages with no exact customer row.

    Messages are reduced to one row per customer id before the anti-join.
    """
    used = decoded.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
    )
    return used.join(customers.select("customer_id"), "customer_id", "left_anti")


def signup_conflicts(signups: DataFrame, customers: DataFrame) -> DataFrame:
    """Offered customer rows whose id exists, with which details differ."""
    stored = customers.select("customer_id", F.col("name").alias("_name"), F.col("email").alias("_email"))
    joined = signups.join(stored, "customer_id", "inner")
    return joined.select(
        "signup_id",
        "customer_id",
        (~F.col("name").eqNullSafe(F.col("_name"))).alias("name_differs"),
        (~F.col("email").eqNullSafe(F.col("_email"))).alias("email_differs"),
    )


# ---------------------------------------------------------------- run windows


def successful_runs(runs: DataFrame) -> DataFrame:
    """Runs that succeeded over a non-empty window (``window_start < window_end``)."""
    return runs.filter((F.col("state") == "success") & (F.col("window_start") < F.col("window_end")))


def _slot(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(SLOT_MICROS)).cast("bigint")


def run_slots(runs: DataFrame, start: str = "window_start", end: str = "window_end",
              closed_end: bool = False) -> DataFrame:
    """Each run once per time slot its window overlaps, as column ``slot``.

    The window is half-open; with ``closed_end`` the slot of the end instant is
    included too. Empty and inverted windows give no slot.
    """
    last = F.col(end) if closed_end else F.col(end) - F.expr("INTERVAL 1 MICROSECOND")
    valid = runs.filter(F.col(start) < F.col(end)) if not closed_end else runs.filter(F.col(start) <= F.col(end))
    return valid.withColumn("slot", F.explode(F.sequence(_slot(F.col(start)), _slot(last))))


def run_window_sizes(runs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per run: ledger rows in its window now, those that had arrived by its start, and the late rest."""
    slots = run_slots(runs).select("run_id", "window_start", "window_end", "started_at", "slot")
    rows = ledger.select("timestamp", "ingestion_timestamp", _slot(F.col("timestamp")).alias("slot"))
    pairs = rows.join(slots, "slot").filter(
        (F.col("timestamp") >= F.col("window_start")) & (F.col("timestamp") < F.col("window_end"))
    )
    seen = F.col("ingestion_timestamp").isNotNull() & F.col("started_at").isNotNull() & (
        F.col("ingestion_timestamp") <= F.col("started_at")
    )
    counts = pairs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows_now"), F.count(F.when(seen, 1)).alias("rows_seen")
    )
    out = runs.select("run_id").join(counts, "run_id", "left").fillna(0, ["rows_now", "rows_seen"])
    return out.select(
        "run_id",
        F.col("rows_now").cast("bigint").alias("rows_now"),
        F.col("rows_seen").cast("bigint").alias("rows_seen"),
        (F.col("rows_now") - F.col("rows_seen")).cast("bigint").alias("late_rows"),
    )


def missed_by_schedule(runs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger rows that no successful run extracted, and whether any window held them.

    Runs are grouped per slot into a short array (the runs overlapping five
    minutes); each ledger row meets the array of its slot and is tested with
    ``exists``, so ledger rows are never regrouped.
    """
    slots = run_slots(successful_runs(runs)).groupBy("slot").agg(
        F.collect_list(F.struct("window_start", "window_end", "started_at")).alias("_runs")
    )
    rows = ledger.select("event_id", "timestamp", "ingestion_timestamp", _slot(F.col("timestamp")).alias("slot"))
    joined = rows.join(slots, "slot", "left")
    runs_here = F.coalesce(F.col("_runs"), F.array())

    def holds(r: Column) -> Column:
        return (F.col("timestamp") >= r["window_start"]) & (F.col("timestamp") < r["window_end"])

    def saw(r: Column) -> Column:
        return holds(r) & F.coalesce(F.col("ingestion_timestamp") <= r["started_at"], F.lit(False))

    marked = joined.select(
        "event_id", "timestamp", "ingestion_timestamp",
        F.exists(runs_here, holds).alias("covered"),
        F.exists(runs_here, saw).alias("_seen"),
    )
    return marked.filter(~F.col("_seen")).drop("_seen")


def run_window_coverage(runs: DataFrame, span_start, span_end) -> DataFrame:
    """Maximal intervals of the span where successful runs cover other than once.

    Cover is a step function that changes only at window bounds. For each
    bound ``b`` the cover at ``b`` and just before ``b`` are counted through
    the slot join; a bound where they differ starts a new interval. The next
    change is found by a window per UTC day, and for the last change of a day
    from a table with one row per day.
    """
    lo, hi = F.lit(instant(span_start)), F.lit(instant(span_end))
    clipped = successful_runs(runs).select(
        F.greatest(F.col("window_start"), lo).alias("s"), F.least(F.col("window_end"), hi).alias("e")
    ).filter(F.col("s") < F.col("e"))
    points = (
        clipped.select(F.col("s").alias("b"))
        .union(clipped.select(F.col("e").alias("b")))
        .union(clipped.sparkSession.range(1).select(lo.alias("b")))
        .filter(F.col("b") < hi)
        .distinct()
        .withColumn("slot", _slot(F.col("b")))
    )
    slots = run_slots(clipped, "s", "e", closed_end=True)
    pairs = points.join(slots, "slot").groupBy("b").agg(
        F.count(F.when((F.col("s") <= F.col("b")) & (F.col("b") < F.col("e")), 1)).alias("cover"),
        F.count(F.when((F.col("s") < F.col("b")) & (F.col("b") <= F.col("e")), 1)).alias("cover_before"),
    )
    covered = points.join(pairs, "b", "left").fillna(0, ["cover", "cover_before"])
    changes = covered.filter((F.col("cover") != F.col("cover_before")) | (F.col("b") == lo)).select(
        "b", "cover", utc_date(F.col("b")).alias("day")
    )
    in_day = changes.withColumn("_next", F.lead("b").over(Window.partitionBy("day").orderBy("b")))
    first_of_day = changes.groupBy("day").agg(F.min("b").alias("_first"))
    next_day = first_of_day.withColumn("_next_day", F.lead("_first").over(Window.orderBy("day"))).select(
        "day", "_next_day"
    )
    ends = in_day.join(next_day, "day", "left")
    end = F.coalesce(F.col("_next"), F.col("_next_day"), hi)
    return ends.filter(F.col("cover") != 1).select(
        F.col("b").alias("interval_start"), end.alias("interval_end"), F.col("cover").cast("int").alias("cover")
    )


# ------------------------------------------------------------- fraud signals


def customer_activity(ledger: DataFrame) -> DataFrame:
    """Per customer: transactions, suspicious ones, distinct devices and places, time range.

    Distinct counts are exact. Spark splits them into a partial aggregate per
    (customer, device) and (customer, location) before the shuffle, so the
    rows of a hot customer are combined where they are read.
    """
    return ledger.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(F.col("fraud_status") == "suspicious", 1)).alias("suspicious"),
        F.countDistinct("device_id").alias("devices"),
        F.countDistinct("location").alias("locations"),
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
    )


def shared_devices(ledger: DataFrame) -> DataFrame:
    """Devices used by more than one customer, with customers, events and time range."""
    used = ledger.filter(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("transactions"),
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
    )
    return used.filter(F.col("customers") >= 2)


def customer_sessions(ledger: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Payments of each customer in sessions that end with more than ``gap_minutes`` without any.

    A session has no greatest length. Events are first folded into bursts, all
    events of a customer within one stretch of the gap's length; two events of a
    burst are never more than the gap apart. Only bursts are ordered: a customer
    has at most one for each stretch of time, however many payments they make.
    Devices and places are counted as distinct values, null left out.
    """
    gap = gap_minutes * 60 * 1_000_000
    micros = F.unix_micros("timestamp")
    events = ledger.select("customer_id", "timestamp", "fraud_status", "device_id", "location",
                           F.floor(micros / F.lit(gap)).alias("stretch"))
    bursts = events.groupBy("customer_id", "stretch").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("n"),
        F.count_if(F.col("fraud_status") == "suspicious").alias("bad"),
    )
    by_time = Window.partitionBy("customer_id").orderBy("stretch")
    quiet = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    opens = F.coalesce(quiet > gap, F.lit(True))
    numbered = bursts.withColumn("opens", opens).withColumn("session", F.sum(F.col("opens").cast("int")).over(by_time))
    sessions = numbered.groupBy("customer_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("n").alias("payments"), F.sum("bad").alias("suspicious"),
    )
    # Each different value of a burst counts once, and then once in its session.
    values = events.select("customer_id", "stretch", F.explode(F.array(
        F.struct(F.lit("device").alias("kind"), F.col("device_id").alias("value")),
        F.struct(F.lit("place").alias("kind"), F.col("location").alias("value")),
    )).alias("seen")).filter(F.col("seen.value").isNotNull()).distinct()
    seen = values.join(numbered.select("customer_id", "stretch", "session"), ["customer_id", "stretch"]).select(
        "customer_id", "session", "seen").distinct().groupBy("customer_id", "session").agg(
        F.count_if(F.col("seen.kind") == "device").alias("devices"),
        F.count_if(F.col("seen.kind") == "place").alias("locations"),
    )
    return sessions.join(seen, ["customer_id", "session"], "left").select(
        "customer_id", "session_start", "session_end", "payments", "suspicious",
        F.coalesce("devices", F.lit(0)).alias("devices"), F.coalesce("locations", F.lit(0)).alias("locations"),
    )


def customer_amounts(ledger: DataFrame) -> DataFrame:
    """Payments and their exact total for each customer and currency; nothing is converted."""
    return ledger.groupBy("customer_id", "currency").agg(
        F.count("*").alias("transactions"), F.sum("amount").cast("decimal(29,4)").alias("amount_total")
    )


def reject_trend(rejects: DataFrame, messages: DataFrame) -> DataFrame:
    """Rejects by the full UTC hour in which the message arrived, and by reason."""
    arrived = messages.select("topic", "partition", "offset", "msg_time")
    hour = F.timestamp_micros(F.floor(F.unix_micros("msg_time") / 3_600_000_000) * 3_600_000_000)
    return rejects.join(arrived, ["topic", "partition", "offset"]).groupBy(hour.alias("hour"), "reject_reason").agg(
        F.count("*").alias("rejects")
    )


def weekday_hour_profile(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """The usual load and suspicious share of each hour of the week.

    Only the calendar's dates from the first event's to the last one's count,
    with or without events. Events are counted by hour before they meet the
    calendar, so both sides of the join have a row for each hour at most.
    """
    hours = fact.groupBy(utc_date(F.col("timestamp")).alias("full_date"), utc_hour(F.col("timestamp")).alias("hour_of_day")).agg(
        F.count("*").alias("n"), F.count_if(F.col("fraud_status") == "suspicious").alias("bad")
    )
    first, last = hours.agg(F.min("full_date"), F.max("full_date")).first()
    dates = calendar.filter(F.col("full_date").between(first, last))
    total, suspicious, days = F.sum(F.coalesce("n", F.lit(0))), F.sum(F.coalesce("bad", F.lit(0))), F.count("*")
    return dates.join(hours, ["full_date", "hour_of_day"], "left").groupBy("day_of_week", "hour_of_day").agg(
        days.alias("days"), total.alias("transactions"), suspicious.alias("suspicious"),
        (total / days).alias("per_day"), F.try_divide(suspicious.cast("double"), total).alias("suspicious_share"),
    )
