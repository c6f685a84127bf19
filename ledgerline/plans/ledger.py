"""Jobs of the ledger: its row rules, batch loads, rejects and customer seeding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import ledger as rules
from ledgerline.operators import monitoring
from ledgerline.operators.keys import absent_from, first_per_key
from ledgerline.plans import loads
from ledgerline.plans.messages import decoded_labelled
from ledgerline.schemas import CUSTOMER_ID_LIMIT, CUSTOMERS, DATED_CUSTOMERS, LEDGER, LEDGER_COLUMNS, REJECTS
from ledgerline.sources import catalog
from ledgerline.sources.jdbc import read_store_window
from ledgerline.sources.storage import current_version, read_or_empty
from ledgerline.sources.tables import read_messages, read_table, table_path
from ledgerline.workspace import run_folder

# Fixed ingestion time used when conforming rows outside a real load.
CONFORM_TIME = "2026-04-01T00:00:00Z"


def conform_ledger(spark: SparkSession, folder: str, now: str = CONFORM_TIME) -> DataFrame:
    """Decoded labelled messages as ledger rows, stamped with ``now``."""
    conformed = rules.conform_ledger(decoded_labelled(spark, folder), now=now)
    return conformed.select("partition", "offset", *LEDGER_COLUMNS)


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Each decoded labelled message, accepted or rejected by the ledger rules."""
    conformed = rules.conform_ledger(decoded_labelled(spark, folder), now=CONFORM_TIME)
    return rules.mark_constraints(conformed).select("partition", "offset", "event_id", "accepted", "reason")


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled messages a load would add: first copy per new event id."""
    conformed = rules.conform_ledger(decoded_labelled(spark, folder), now=CONFORM_TIME)
    accepted, _ = rules.check_constraints(conformed)
    known, _ = rules.check_customer_fk(accepted, read_table(spark, folder, "bank_customers"))
    chosen = rules.rows_to_insert(known.select("event_id", "partition", "offset"), read_table(spark, folder, "ledger"))
    return chosen.select("event_id", "partition", "offset")


def _load_labelled(spark: SparkSession, folder: str, job: str):
    """Load the whole labelled topic as one batch into a new ledger folder."""
    work = run_folder(spark, job)
    history = read_table(spark, folder, "ledger")
    result = loads.append_ledger(
        spark,
        read_messages(spark, folder, "processed_messages"),
        f"{work}/ledger",
        read_table(spark, folder, "bank_customers"),
        f"{work}/rejects",
        history=history,
    )
    return work, history, result


def append_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after loading the labelled topic as one batch."""
    work, history, _ = _load_labelled(spark, folder, "append-ledger")
    return loads.ledger_table(spark, f"{work}/ledger", history)


def ledger_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The rejects table a load of the labelled topic writes."""
    work, _, _ = _load_labelled(spark, folder, "ledger-rejects")
    return read_or_empty(spark, f"{work}/rejects", REJECTS)


def ledger_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """How many labelled messages end in each loader outcome."""
    checked = loads.checked_messages(
        read_messages(spark, folder, "processed_messages"),
        read_table(spark, folder, "ledger"),
        read_table(spark, folder, "bank_customers"),
        now=CONFORM_TIME,
    )
    return loads.outcome_counts(checked)


def seed_customers(spark: SparkSession, signups: DataFrame, customers_path: str,
                   existing: DataFrame | None = None) -> DataFrame:
    """Add offered customers whose id is new; return the rows added.

    Candidates need an id of at most 20 characters; per new id the offer with
    the smallest ``signup_id`` wins. Ids compare as exact text. Existing rows
    are never changed, and ``created_at`` is one load time for the run.
    """
    stored = read_or_empty(spark, customers_path, CUSTOMERS)
    if existing is not None:
        stored = stored.unionByName(existing.select(*[f.name for f in CUSTOMERS.fields]))
    candidates = signups.filter(
        F.col("customer_id").isNotNull() & (F.char_length("customer_id") <= CUSTOMER_ID_LIMIT)
    )
    firsts = first_per_key(candidates, ["customer_id"], ["signup_id"])
    new = absent_from(firsts, stored, ["customer_id"]).select(
        "customer_id", "name", "email", F.localtimestamp().alias("created_at")
    )
    new = new.checkpoint(eager=True)
    if not new.isEmpty():
        new.write.mode("append").parquet(customers_path)
    return new


def join_customers(spark: SparkSession, joining: DataFrame, customers_path: str,
                   existing: DataFrame | None = None) -> DataFrame:
    """Add customers who join (customer_id, name, email, joined_at) to the table; return it as it then stands.

    Ids of more than 20 characters are left out, and so are ids already there,
    in the table or in ``existing``. Of one id's rows the first to join wins.
    """
    stored = read_or_empty(spark, customers_path, DATED_CUSTOMERS)
    if existing is not None:
        stored = stored.unionByName(existing, allowMissingColumns=True)
    joins = joining.filter(F.char_length("customer_id") <= CUSTOMER_ID_LIMIT)
    firsts = first_per_key(joins.select("customer_id", "name", "email", "joined_at"), ["customer_id"],
                           ["joined_at", "name", "email"])
    new = absent_from(firsts, stored, ["customer_id"]).withColumn("created_at", F.col("joined_at").cast("timestamp_ntz"))
    rows = new.select(*[f.name for f in DATED_CUSTOMERS.fields])
    rows.write.mode("append").parquet(current_version(spark, customers_path))
    table = read_or_empty(spark, customers_path, DATED_CUSTOMERS)
    return table if existing is None else table.unionByName(existing, allowMissingColumns=True)


def reload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Load the labelled topic, let late customers join, and load their rejected payments; the rows that adds."""
    work, history, _ = _load_labelled(spark, folder, "reload-rejects")
    customers = join_customers(spark, read_table(spark, folder, "late_customers"), f"{work}/customers",
                               existing=read_table(spark, folder, "bank_customers"))
    return loads.reload_rejects(spark, f"{work}/ledger", customers.drop("joined_at"), f"{work}/rejects",
                                history=history).added


def seed_customer_table(spark: SparkSession, folder: str) -> DataFrame:
    """Seed customers from the offered signups; the rows added."""
    work = run_folder(spark, "seed-customers")
    return seed_customers(
        spark, read_table(spark, folder, "customer_signups"), f"{work}/customers",
        existing=read_table(spark, folder, "bank_customers"),
    )


def signup_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Offered customer rows that seeding skips, with which details differ."""
    return monitoring.signup_conflicts(
        read_table(spark, folder, "customer_signups"), read_table(spark, folder, "bank_customers")
    )


def read_ledger_window(spark: SparkSession, folder: str, start: str = "2026-03-10T00:00:00Z",
                       end: str = "2026-03-10T06:00:00Z", partitions: int = 8) -> DataFrame:
    """The ledger rows of one window, read from its store in parallel slices."""
    return read_store_window(
        spark, table_path(folder, "ledger"), "transactions", start, end, partitions, schema=LEDGER
    ).select(*LEDGER_COLUMNS)


def ensure_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the database and missing tables; list every table's columns.

    The stored ``bank_customers`` and ``ledger`` serve as the customers and
    transactions tables; the six warehouse tables are created when missing.
    """
    work = run_folder(spark, "catalog")
    database = "ledgerline_" + work.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{work}/db'")
    catalog.register_existing(spark, database, "bank_customers", table_path(folder, "bank_customers"))
    catalog.register_existing(spark, database, "ledger", table_path(folder, "ledger"))
    names = catalog.ensure_tables(spark, database, f"{work}/db", "bank_customers", "ledger")
    return catalog.describe_tables(spark, database, names)


# ----------------------------------------- the same results in plain SQL (DuckDB)

# Ledger rows of 10 March, 00:00 to 06:00.
READ_LEDGER_WINDOW_SQL = """
SELECT * FROM ledger
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-10 00:00:00+00'
  AND "timestamp" < TIMESTAMPTZ '2026-03-10 06:00:00+00'
"""

# Offered customer rows whose id exists, with which details differ.
SIGNUP_CONFLICTS_SQL = """
SELECT s.signup_id, s.customer_id, s.name IS DISTINCT FROM c.name AS name_differs,
       s.email IS DISTINCT FROM c.email AS email_differs
FROM customer_signups s JOIN bank_customers c ON s.customer_id = c.customer_id
"""
