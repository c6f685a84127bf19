"""Correcting what is stored: a warehouse that no longer matches its ledger, labels that no
replay would give, and customer details that changed since a payment was made.

Each table is written anew beside the old one and takes its place at once (see
``storage.replace_table``). A stop leaves every table either old or new, and a repeat finishes
the job. Tables that are right already are not written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import history, star
from ledgerline.operators.fraud import flag_by_chance
from ledgerline.plans.loads import read_warehouse_table, table_folder, write_clustered
from ledgerline.schemas import CUSTOMER_VERSIONS, DIMENSIONS, FACT_COLUMNS, LEDGER, LEDGER_COLUMNS, WAREHOUSE
from ledgerline.sources.staging import stage_parquet
from ledgerline.sources.storage import read_or_empty, replace_table
from ledgerline.workspace import run_folder

VERSIONS_TABLE = "dim_customer_versions"


def _replace_fact(spark: SparkSession, warehouse: str, fact: DataFrame, tz: str) -> None:
    replace_table(spark, table_folder(warehouse, "fact_txn_events"), lambda folder: write_clustered(
        fact.select(*FACT_COLUMNS), folder, WAREHOUSE["fact_txn_events"][2], month_of="timestamp", tz=tz))


def _replace_dimension(spark: SparkSession, warehouse: str, name: str, rows: DataFrame) -> None:
    schema, _, order = WAREHOUSE[name]
    replace_table(spark, table_folder(warehouse, name), lambda folder: write_clustered(
        rows.select(*schema.fieldNames()), folder, order))


def _miscounted(wanted: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Keys that the two frames do not both hold once, null being one key, with ``wanted`` and ``copies``.

    One aggregate over both; each side is combined before the shuffle, so a key that is repeated at large costs little.
    """
    sides = wanted.select(key, F.lit(1).alias("here"), F.lit(0).alias("there")).unionByName(
        stored.select(key, F.lit(0).alias("here"), F.lit(1).alias("there")))
    counts = sides.groupBy(key).agg(F.sum("here").alias("wanted"), F.sum("there").alias("copies"))
    return counts.filter((F.col("wanted") == 0) | (F.col("copies") != 1))


def repair_warehouse(spark: SparkSession, ledger: DataFrame, customers: DataFrame, warehouse: str,
                     tz: str = "UTC") -> DataFrame:
    """Make the warehouse match the ledger again; the events that were missing or repeated.

    Afterwards the fact holds every ledger event once and nothing else, and each dimension one
    row for each of its keys in the ledger, with the attributes of that key's earliest event.
    Dimensions come first, so that a fact row never lacks them. Returns ``event_id``,
    ``timestamp``, ``copies_before`` and ``copies_after``; the last is counted in the repaired fact.
    """
    extract = star.enrich_customers(ledger, customers)
    for name in DIMENSIONS:
        key = WAREHOUSE[name][1][0]
        wrong = _miscounted(ledger.select(key).distinct(), read_warehouse_table(spark, warehouse, name), key)
        if not wrong.isEmpty():
            _replace_dimension(spark, warehouse, name, star.DIMENSION_BUILDERS[name](extract))

    fact = star.fact_txn_events(ledger)
    wrong = stage_parquet(
        _miscounted(fact, read_warehouse_table(spark, warehouse, "fact_txn_events"), "event_id"),
        f"{run_folder(spark, 'repair')}/events",
    )
    if not wrong.isEmpty():
        _replace_fact(spark, warehouse, fact, tz)
    repaired = read_warehouse_table(spark, warehouse, "fact_txn_events")
    return repaired.join(wrong.filter(F.col("wanted") > 0), "event_id").groupBy("event_id").agg(
        F.min("timestamp").alias("timestamp"), F.first("copies").alias("copies_before"), F.count("*").alias("copies_after")
    )


def _differs(before: str, after: str):
    return ~F.col(before).eqNullSafe(F.col(after))


def relabel_history(spark: SparkSession, ledger_path: str, warehouse: str, probability: float, seed: int,
                    tz: str = "UTC") -> DataFrame:
    """Give stored payments the labels that a replay would give them, in warehouse and ledger; the changed events.

    A label depends on the event id alone, so the fact is labelled by itself, without a join.
    The ledger comes last: until it has its new labels, a repeat returns all changes again.
    Returns ``event_id``, ``old_status`` and the new ``fraud_status`` and ``fraud_detection_reason``.
    """
    stored = read_warehouse_table(spark, warehouse, "fact_txn_events").withColumn("old_status", F.col("fraud_status"))
    fact = flag_by_chance(stored, probability, seed)
    if not fact.filter(_differs("old_status", "fraud_status")).isEmpty():
        _replace_fact(spark, warehouse, fact, tz)
    statuses = fact.select("fraud_status", "fraud_detection_reason").distinct()
    kept = read_warehouse_table(spark, warehouse, "dim_fraud_status")
    if not statuses.exceptAll(kept).union(kept.exceptAll(statuses)).isEmpty():
        _replace_dimension(spark, warehouse, "dim_fraud_status", statuses)

    old = {"old_status": F.col("fraud_status"), "old_reason": F.col("fraud_detection_reason")}
    ledger = flag_by_chance(read_or_empty(spark, ledger_path, LEDGER).withColumns(old), probability, seed)
    changed = ledger.filter(_differs("old_status", "fraud_status") | _differs("old_reason", "fraud_detection_reason"))
    changes = stage_parquet(
        changed.select("event_id", "old_status", "fraud_status", "fraud_detection_reason"),
        f"{run_folder(spark, 'relabel')}/changes",
    )
    if not changes.isEmpty():
        replace_table(spark, ledger_path, lambda folder: ledger.select(*LEDGER_COLUMNS).write.parquet(folder))
    return changes


def store_customer_versions(spark: SparkSession, customers: DataFrame, offers: DataFrame, ledger: DataFrame,
                            warehouse: str) -> DataFrame:
    """Store every version of the customers' details as a dimension, with its payments; the stored rows."""
    versions = history.count_payments(history.customer_versions(customers, offers), ledger)
    path = table_folder(warehouse, VERSIONS_TABLE)
    replace_table(spark, path, lambda folder: write_clustered(versions, folder, ["customer_id", "version"]))
    return read_or_empty(spark, path, CUSTOMER_VERSIONS)
