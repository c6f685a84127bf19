"""Loading jobs: the ledger batch load, the warehouse load and its clustered
fact layout, the calendar seed, and windowed refreshes and backfills.

Parquet folders have no primary key, so every load is insert-if-absent
followed by an append, with one writer per table. Rows to add are counted by
an observation on their own write, or written to a passing folder when they
are needed again: a plan that anti-joins against its own target
would otherwise be recomputed after the write and come back empty. A retried
load then adds only what is missing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from ledgerline.functions.timefns import instant, month_key
from ledgerline.operators import records as rec
from ledgerline.operators import star
from ledgerline.operators.keys import absent_from, first_attributes, first_per_key
from ledgerline.operators.ledger import conform_ledger, constraint_failure, ledger_columns
from ledgerline.operators.monitoring import FIVE_MINUTES, assign_windows, run_slots, successful_runs
from ledgerline.schemas import (
    DIM_TIME,
    DIMENSIONS,
    FACT_COLUMNS,
    LABELLED,
    LEDGER,
    LEDGER_COLUMNS,
    MONTH_COLUMN,
    REJECTS,
    WAREHOUSE,
)
from ledgerline.sources.keyindex import stored_keys
from ledgerline.sources.storage import (
    current_version, data_files, path_exists, read_or_empty, replace_table, rows_of_files,
)
from ledgerline.workspace import passing_folder

# Loader outcomes, in the order they are tested; the first three are rejects.
OUTCOMES = ["malformed", "constraint", "unknown_customer", "duplicate", "loaded"]
REJECT_OUTCOMES = OUTCOMES[:3]
# Attributes that each dimension takes from the extract.
_ATTRIBUTES = {
    "dim_customer": ["name", "email"],
    "dim_fraud_status": ["fraud_detection_reason"],
    "dim_location": ["ip_address", "device_id"],
    "dim_transaction_type": ["authentication_method", "is_international"],
}
_EXTRACT_USED = list(dict.fromkeys([*FACT_COLUMNS, *(a for names in _ATTRIBUTES.values() for a in names)]))
_LABELLED_NAMES = [f.name for f in LABELLED.fields]


def _staged(df: DataFrame, path: str) -> DataFrame:
    """Compute ``df`` once into files, and read these."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _append_counted(new: DataFrame, target: str) -> int:
    """Append ``new`` to the table at ``target``; the number of rows written.

    The rows are counted by an observation on the write itself, so the count
    is of what was appended even when ``new`` is an anti-join against the
    target (which would come back empty if recomputed after the write). The
    target's files are listed when the write is planned and new files become
    visible only at commit, so a retried task sees the same target. Nothing
    is written when there are no rows.
    """
    if new.isEmpty():
        return 0
    seen = Observation("appended")
    rows = new.observe(seen, F.count(F.lit(1)).alias("rows"))
    rows.write.mode("append").parquet(current_version(new.sparkSession, target))
    return int(seen.get["rows"])


# ------------------------------------------------------------------ warehouse


def table_folder(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{table}"


def fact_schema() -> StructType:
    base = WAREHOUSE["fact_txn_events"][0]
    return StructType(base.fields + [StructField(MONTH_COLUMN, StringType())])


def write_clustered(df: DataFrame, path: str, sort_by: list[str], month_of: str | None = None,
                    tz: str = "UTC", mode: str = "append") -> None:
    """Write a table laid out for data skipping.

    With ``month_of`` the rows go to one folder per ``yyyymm`` of that column
    in ``tz``. Rows are range-partitioned on (month, sort key), so each task
    holds one contiguous key range and no month is funnelled into one task,
    then sorted within each file by the sort key.
    """
    out = df
    keys = list(sort_by)
    if month_of is not None:
        if MONTH_COLUMN not in out.columns:
            out = out.withColumn(MONTH_COLUMN, month_key(F.col(month_of), tz))
        keys = [MONTH_COLUMN] + keys
        out = out.repartitionByRange(*[F.col(k) for k in keys]).sortWithinPartitions(*keys)
        out.write.mode(mode).partitionBy(MONTH_COLUMN).parquet(path)
        return
    out.sortWithinPartitions(*keys).write.mode(mode).parquet(path)


def read_warehouse_table(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    schema = fact_schema() if table == "fact_txn_events" else WAREHOUSE[table][0]
    return read_or_empty(spark, table_folder(warehouse, table), schema)


@dataclass
class LoadResult:
    """Rows added per table by one load, and the fact rows it added.

    Counts come from the append itself (an observation on the write) or from
    rows materialised before it, never from recomputing against the target.
    """

    added: dict[str, int]
    fact_added: DataFrame | None


def _dimension_new_rows(spark: SparkSession, df: DataFrame, warehouse: str, table: str,
                        dim_mode: str, window_start=None) -> tuple[DataFrame, str, list[str]]:
    schema, keys, _ = WAREHOUSE[table]
    rows = star.conform_warehouse(df, table, extra=["window_start"])
    if dim_mode == "per_window":
        if "window_start" not in rows.columns:
            if window_start is None:
                raise ValueError("per_window mode needs window_start")
            rows = rows.withColumn("window_start", F.lit(instant(window_start)))
        target = table_folder(warehouse, f"{table}_per_window")
        keys = ["window_start"] + keys
        existing_schema = StructType([StructField("window_start", TimestampType())] + schema.fields)
        rows = rows.select("window_start", *[f.name for f in schema.fields])
    elif dim_mode == "unique":
        rows = rows.select(*[f.name for f in schema.fields])
        target = table_folder(warehouse, table)
        existing_schema = schema
    else:
        raise ValueError(f"unknown dim_mode {dim_mode!r}")
    existing = read_or_empty(spark, target, existing_schema)
    new = absent_from(rows, existing, keys, narrow=True)
    return new, target, keys


def load_star(spark: SparkSession, tables: dict[str, DataFrame], warehouse: str, dim_mode: str = "unique",
              window_start=None, tz: str = "UTC", unique_events: bool = False) -> LoadResult:
    """Append four dimensions, then the fact, adding no row twice.

    Dimensions are loaded first, so a visible fact row always has its
    dimension rows. A dimension key is compared null-safely and keeps the
    attributes of the first load that held it (``unique``), or one row per
    window and key (``per_window``). Fact rows are checked against the stored
    ``event_id`` of the months being loaded only; pass ``unique_events``
    when the fact input holds each event once, to skip its deduplication.
    A missing or empty input is skipped.
    """
    added: dict[str, int] = {}
    for table in DIMENSIONS:
        df = tables.get(table)
        if df is None:
            continue
        new, target, keys = _dimension_new_rows(spark, df, warehouse, table, dim_mode, window_start)
        added[table] = _append_counted(new.sortWithinPartitions(*keys), target)
    fact_added = None
    fact = tables.get("fact_txn_events")
    if fact is not None:
        fact_added, added["fact_txn_events"] = _load_fact(spark, fact, warehouse, tz, unique_events)
    return LoadResult(added, fact_added)


def _load_fact(spark: SparkSession, fact: DataFrame, warehouse: str, tz: str,
               unique_events: bool) -> tuple[DataFrame, int]:
    """Append the fact rows whose event the warehouse lacks; these rows, as stored, and their number."""
    rows = star.with_month(star.conform_warehouse(fact, "fact_txn_events"), tz)
    if not unique_events:
        rows = rows.dropDuplicates(["event_id"])
    before = data_files(read_warehouse_table(spark, warehouse, "fact_txn_events"))
    with passing_folder(spark, "fact-rows") as work:
        rows = _staged(rows, f"{work}/rows")
        months = [r[0] for r in rows.select(MONTH_COLUMN).distinct().collect()]
        existing = read_warehouse_table(spark, warehouse, "fact_txn_events").filter(F.col(MONTH_COLUMN).isin(months))
        new = _staged(absent_from(rows, existing, ["event_id"], narrow=True), f"{work}/new")
        count = new.count()
        if count:
            target = current_version(spark, table_folder(warehouse, "fact_txn_events"))
            write_clustered(new, target, ["event_id", "timestamp"], month_of="timestamp", tz=tz)
    stored = read_warehouse_table(spark, warehouse, "fact_txn_events")
    added = rows_of_files(stored, data_files(stored) - before) if count else stored.limit(0)
    return added.select(*FACT_COLUMNS), count


def seed_if_empty(spark: SparkSession, path: str, rows: DataFrame, sort_by: list[str] | None = None) -> bool:
    """Write ``rows`` to the table at ``path`` only if it holds no rows.

    The target is checked before any write; returns whether it was filled.
    """
    if path_exists(spark, path) and not spark.read.schema(rows.schema).parquet(path).isEmpty():
        return False
    out = rows.sortWithinPartitions(*sort_by) if sort_by else rows
    out.write.mode("append").parquet(path)
    return True


def seed_calendar(spark: SparkSession, ledger: DataFrame, path: str) -> bool:
    """Fill ``dim_time`` with whole years around the ledger's dates, if empty."""
    calendar = star.calendar_rows(star.ledger_date_span(ledger, whole_years=True))
    return seed_if_empty(spark, path, calendar.select(*[f.name for f in DIM_TIME.fields]),
                         WAREHOUSE["dim_time"][2])


def refresh_star(spark: SparkSession, ledger: DataFrame, customers: DataFrame, warehouse: str,
                 start, end, on: str = "timestamp", as_of=None, tz: str = "UTC",
                 dim_mode: str = "unique") -> LoadResult:
    """Refresh the warehouse for one window: extract, four dimensions, fact.

    The columns that the warehouse needs are extracted once, to a passing
    folder, and shared by the five tables. Repeating a window adds only ledger
    rows that arrived since; an empty window writes nothing. With the
    ``per_window`` mode the dimension rows are kept apart by window start.
    """
    extract = star.extract_window(ledger, customers, start, end, on=on, as_of=as_of)
    with passing_folder(spark, "window-extract") as work:
        extract = _staged(extract.select(*_EXTRACT_USED), f"{work}/extract")
        if extract.isEmpty():
            return LoadResult({}, None)
        # The ledger holds each event id once, so its slices need no deduplication.
        return load_star(spark, star.star_tables(extract), warehouse, dim_mode, start, tz, unique_events=True)


def load_windows(spark: SparkSession, ledger: DataFrame, customers: DataFrame, warehouse: str,
                 every: str = FIVE_MINUTES, tz: str = "UTC") -> LoadResult:
    """Load all windows of ``ledger`` as if each had been loaded alone, in one pass.

    Each window's dimension rows come from its own events and are stored apart
    from other windows'. The fact gets every event once. Loading any window
    again adds nothing.
    """
    extract = assign_windows(star.enrich_customers(ledger, customers), every)
    with passing_folder(spark, "window-extract") as work:
        extract = _staged(extract.select(*_EXTRACT_USED, "window_start"), f"{work}/extract")
        tables = {
            name: first_attributes(extract, ["window_start", *WAREHOUSE[name][1]], _ATTRIBUTES[name], star.EARLIEST)
            for name in DIMENSIONS
        } | {"fact_txn_events": star.fact_txn_events(extract)}
        result = load_star(spark, tables, warehouse, "per_window", tz=tz, unique_events=True)
    return result


def backfill_star(spark: SparkSession, runs: DataFrame, ledger: DataFrame, customers: DataFrame,
                  warehouse: str, tz: str = "UTC") -> LoadResult:
    """Replay every successful run of the run log as one set-based load.

    The result equals loading each run's window in ``(started_at, run_id)``
    order into a warehouse that keeps the first row per key: a fact row for
    every ledger event inside at least one run window, and per dimension key
    the attributes of its earliest event within the first run that held it.

    Runs are grouped per 5-minute slot into a short array sorted by run
    order; each ledger row meets the array of its slot and takes the first
    run whose window holds it. The least (first run, time, event id) per key
    then picks the same row as the replay would, so nothing loops over the
    runs, no row is paired with every run covering it, and each event stays
    one row.
    """
    ok = successful_runs(runs).select(
        "window_start", "window_end", F.struct("started_at", "run_id").alias("order")
    )
    by_slot = run_slots(ok).groupBy("slot").agg(
        F.array_sort(F.collect_list(F.struct("order", "window_start", "window_end"))).alias("_runs")
    )
    rows = ledger.withColumn("slot", F.floor(F.unix_micros("timestamp") / F.lit(5 * 60 * 1_000_000)).cast("bigint"))
    holding = F.filter(
        F.col("_runs"),
        lambda r: (F.col("timestamp") >= r["window_start"]) & (F.col("timestamp") < r["window_end"]),
    )
    first_run = F.element_at(holding, 1)["order"]
    covered = rows.join(by_slot, "slot", "inner").withColumn("_run_order", first_run).filter(
        F.col("_run_order").isNotNull()
    )
    extract = star.enrich_customers(covered.select(*LEDGER_COLUMNS, "_run_order"), customers)
    order = ["_run_order", "timestamp", "event_id"]
    with passing_folder(spark, "backfill-extract") as work:
        extract = _staged(extract.select(*_EXTRACT_USED, "_run_order"), f"{work}/extract")
        tables = {
            "dim_customer": first_attributes(extract, "customer_id", ["name", "email"], order),
            "dim_fraud_status": first_attributes(extract, "fraud_status", ["fraud_detection_reason"], order),
            "dim_location": first_attributes(extract, "location", ["ip_address", "device_id"], order),
            "dim_transaction_type": first_attributes(
                extract, "transaction_type", ["authentication_method", "is_international"], order
            ).withColumn("source_platform", F.lit(None).cast("string")),
            # One row per ledger event by construction, so no deduplication.
            "fact_txn_events": star.fact_txn_events(extract.drop("_run_order")),
        }
        return load_star(spark, tables, warehouse, "unique", tz=tz, unique_events=True)


# --------------------------------------------------------------------- ledger


def rule_checked(messages: DataFrame, customers: DataFrame, now=None) -> DataFrame:
    """Every labelled message with the first row rule it fails, as ``check``.

    ``check`` is ``malformed``, ``constraint``, ``unknown_customer``, or
    ``candidate`` for a message that passes every row rule. Ledger columns
    are filled for decodable messages. One pass over the messages: each is
    parsed once and classified by one expression. The payload is kept for
    messages that fail.

    ``customers`` may say in ``joined_at`` when a customer joined (null: before
    all messages). A customer is then known to messages that arrived at that
    time or later, whenever they are loaded.
    """
    dated = "joined_at" in customers.columns
    envelope = ["topic", "partition", "offset"] + ["msg_time"] * dated
    classified = rec.classify_records(messages, envelope)
    decodable = F.col("reject_reason").isNull()
    typed = classified.select(
        *envelope, F.col("_value").cast("string").alias("payload"),
        F.col("reject_reason").alias("_malformed"),
        *[F.when(decodable, expr).alias(name) for name, expr in zip(_LABELLED_NAMES, rec.typed_fields(LABELLED))],
    )
    conformed = conform_ledger(typed, now=now, carry=[*envelope, "payload", "_malformed"])
    joined_at = F.coalesce("joined_at", F.timestamp_seconds(F.lit(0))) if dated else F.lit(True)
    ids = customers.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.min(joined_at).alias("_known"))
    joined = conformed.withColumn("_rule", constraint_failure()).join(ids, "customer_id", "left")
    check = (
        F.when(F.col("_malformed").isNotNull(), F.lit("malformed"))
        .when(F.col("_rule").isNotNull(), F.lit("constraint"))
        .when(F.col("_known").isNull() | (F.col("_known") > F.col("msg_time") if dated else F.lit(False)),
              F.lit("unknown_customer"))
        .otherwise(F.lit("candidate"))
    )
    return joined.withColumn("check", check).select(
        "topic", "partition", "offset", F.when(F.col("check") != "candidate", F.col("payload")).alias("payload"),
        "check", *LEDGER_COLUMNS,
    )


def with_stored(checked: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Add ``stored``: whether a message's event id is among the different ``stored_ids``."""
    marked = checked.join(stored_ids.withColumn("_stored", F.lit(True)), "event_id", "left")
    return marked.withColumn("stored", F.coalesce(F.col("_stored"), F.lit(False))).drop("_stored")


def checked_messages(messages: DataFrame, ledger: DataFrame, customers: DataFrame, now=None) -> DataFrame:
    """``rule_checked`` messages with the ``stored`` flag against ``ledger``."""
    return with_stored(rule_checked(messages, customers, now), ledger.select("event_id").distinct())


def loaded_rows(checked: DataFrame) -> DataFrame:
    """The ledger rows a batch adds: per new event id, its first candidate copy.

    One ``min_by`` aggregate by event id, ordered by ``(partition, offset)``;
    it combines partially before the shuffle, so many copies of one event
    never meet in one task.
    """
    candidates = checked.filter(F.col("check") == "candidate")
    firsts = first_per_key(candidates.select("partition", "offset", "stored", *LEDGER_COLUMNS),
                           ["event_id"], ["partition", "offset"])
    return firsts.filter(~F.col("stored")).select("partition", "offset", *LEDGER_COLUMNS)


def outcome_counts(checked: DataFrame) -> DataFrame:
    """Messages per outcome, from one pass over the checked messages.

    Candidates are grouped by event id: a group whose id is not yet stored
    loads one message, and every other candidate is a ``duplicate``. Other
    checks are counted as they are. Both aggregates combine partially.
    """
    candidate = F.col("check") == "candidate"
    groups = checked.groupBy("check", F.when(candidate, F.col("event_id")).alias("_id")).agg(
        F.count(F.lit(1)).alias("_n"), F.max("stored").alias("_stored")
    )
    loads_one = (F.col("check") == "candidate") & ~F.col("_stored")
    split = groups.select(
        F.explode(F.array(
            F.struct(F.when(F.col("check") == "candidate", F.lit("duplicate")).otherwise(F.col("check")).alias("outcome"),
                     (F.col("_n") - F.when(loads_one, 1).otherwise(0)).alias("n")),
            F.struct(F.lit("loaded").alias("outcome"), F.when(loads_one, 1).otherwise(0).alias("n")),
        )).alias("_o")
    )
    counted = split.groupBy(F.col("_o.outcome").alias("outcome")).agg(F.sum("_o.n").cast("bigint").alias("messages"))
    return counted.filter(F.col("messages") > 0)


def reject_rows(checked: DataFrame) -> DataFrame:
    """Rows of the rejects table: position, payload and the failed check."""
    return checked.filter(F.col("check").isin(REJECT_OUTCOMES)).select(
        "topic", "partition", "offset", "payload", F.col("check").alias("reject_reason")
    )


@dataclass
class LedgerLoad:
    """What one ledger batch did: outcome counts, and the rows it added."""

    counts: dict[str, int]
    added: DataFrame


def append_ledger(spark: SparkSession, batch: DataFrame, ledger_path: str, customers: DataFrame,
                  rejects_path: str, history: DataFrame | None = None, now=None) -> LedgerLoad:
    """Insert one batch of labelled messages into the ledger, row by row.

    Rows failing a rule, or naming an unknown customer, go to the rejects
    table keyed by ``(topic, partition, offset)``; the rest of the batch is
    loaded, first copy per event id winning. ``history`` holds earlier ledger
    rows stored elsewhere, which count as existing. The checked batch is
    written once, with the payloads of rejects only, and removed at the end.
    Counts are taken before any append; an empty batch writes nothing.
    Appending the same batch again adds no row to either table.

    The cost follows the batch, not the ledger: an index of event ids beside
    the ledger is read for the batch's own ids, and stored rejects for its
    own offsets.
    """
    with passing_folder(spark, "ledger-batch") as work:
        ruled = _staged(rule_checked(batch, customers, now=now), f"{work}/ruled")
        wanted = _staged(ruled.filter(F.col("check") == "candidate").select("event_id").distinct(), f"{work}/ids")
        ledger = read_or_empty(spark, ledger_path, LEDGER)
        before = data_files(ledger)
        stored = stored_keys(ledger, f"{ledger_path.rstrip('/')}.ids", wanted, "event_id")
        if history is not None:
            stored = stored.union(stored_keys(history, f"{ledger_path.rstrip('/')}.history-ids", wanted, "event_id"))
        checked = _staged(with_stored(ruled, stored.distinct()), f"{work}/checked")
        counts = {r["outcome"]: r["messages"] for r in outcome_counts(checked).collect()}
        if counts.get("loaded"):
            loaded_rows(checked).select(*LEDGER_COLUMNS).write.mode("append").parquet(
                current_version(spark, ledger_path)
            )
        if any(counts.get(o) for o in REJECT_OUTCOMES):
            _append_rejects(spark, reject_rows(checked), rejects_path)
    ledger = read_or_empty(spark, ledger_path, LEDGER)
    return LedgerLoad(counts, rows_of_files(ledger, data_files(ledger) - before) if counts.get("loaded") else ledger.limit(0))


def _append_rejects(spark: SparkSession, rejects: DataFrame, path: str) -> None:
    """Append the rejects that the table at ``path`` lacks; only their range of offsets is read there."""
    first, last = rejects.agg(F.min("offset"), F.max("offset")).first()
    stored = read_or_empty(spark, path, REJECTS).filter(F.col("offset").between(first, last))
    _append_counted(absent_from(rejects, stored, ["topic", "partition", "offset"]), path)


def reload_rejects(spark: SparkSession, ledger_path: str, customers: DataFrame, rejects_path: str,
                   history: DataFrame | None = None, now=None) -> LedgerLoad:
    """Load the rejects of unknown customers who exist by now, and take them off the rejects table.

    They pass the same rules as a new batch, and of several copies of an event
    the first one is loaded. Copies of events that the ledger holds leave the
    table too. Rejects for other reasons, and of customers who are still
    missing, stay. The ledger is written first: after a stop in between, the
    next call finds the loaded events there and only clears the table.
    """
    rejects = read_or_empty(spark, rejects_path, REJECTS)
    waiting = rejects.filter(F.col("reject_reason") == "unknown_customer").select(
        "topic", "partition", "offset", F.col("payload").cast("binary").alias("value")
    )
    with passing_folder(spark, "reload-rejects") as work:
        position = ["topic", "partition", "offset"]
        passing = rule_checked(waiting, customers, now=now).filter(F.col("check") == "candidate").select(*position)
        passing = _staged(passing, f"{work}/passing")
        if passing.isEmpty():
            return LedgerLoad({}, read_or_empty(spark, ledger_path, LEDGER).limit(0))
        load = append_ledger(spark, waiting.join(passing, position, "left_semi"), ledger_path, customers, rejects_path,
                             history=history, now=now)
        left = rejects.join(passing, position, "left_anti")
        replace_table(spark, rejects_path, lambda path: left.write.parquet(path))
    return load


def ledger_table(spark: SparkSession, ledger_path: str, history: DataFrame | None = None) -> DataFrame:
    """The ledger as stored: earlier rows (``history``) plus the appended folder."""
    stored = read_or_empty(spark, ledger_path, LEDGER)
    return stored if history is None else ledger_columns(history).unionByName(stored)
