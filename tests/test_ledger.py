"""Ledger rules, the customer reference, first-wins inserts and the batch load."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import python_decoder as ref
from helpers import assert_same_rows, canonical_rows, spark_rows
from ledgerline.operators import records as rec
from ledgerline.operators.ledger import conform_ledger, mark_constraints
from ledgerline.plans import ledger, loads, messages
from ledgerline.schemas import ENVELOPE_WITH_TIME, LABELLED, LENGTH_LIMITS, REQUIRED_COLUMNS
from ledgerline.sources import catalog
from ledgerline.sources.storage import path_exists
from ledgerline.sources.tables import read_table

NAMES = [f.name for f in LABELLED.fields]


def _decoded_labelled(folder):
    out = []
    for r in pq.read_table(f"{folder}/processed_messages.parquet").to_pylist():
        obj = ref.parse(r["value"])
        if obj is not None:
            out.append({"partition": r["partition"], "offset": r["offset"], **ref.decode(obj, NAMES)})
    return out


def _breaks_rule(row):
    if any(row[c] is None for c in REQUIRED_COLUMNS):
        return True
    return any(row[c] is not None and len(row[c]) > n for c, n in LENGTH_LIMITS.items())


def _customers(folder):
    return {r["customer_id"] for r in pq.read_table(f"{folder}/bank_customers.parquet").to_pylist()
            if r["customer_id"] is not None}


def _ledger_ids(folder):
    return {r["event_id"] for r in pq.read_table(f"{folder}/ledger.parquet", columns=["event_id"]).to_pylist()}


def _expected_outcomes(folder):
    """Outcome per labelled message, by the loader's rules, in plain Python."""
    customers, stored = _customers(folder), _ledger_ids(folder)
    decoded = {(r["partition"], r["offset"]): r for r in _decoded_labelled(folder)}
    outcome = {}
    first = {}
    for pos, r in decoded.items():
        if _breaks_rule(r):
            outcome[pos] = "constraint"
        elif r["customer_id"] not in customers:
            outcome[pos] = "unknown_customer"
        else:
            outcome[pos] = None
            if r["event_id"] not in first or pos < first[r["event_id"]]:
                first[r["event_id"]] = pos
    for pos, r in decoded.items():
        if outcome[pos] is None:
            dup = r["event_id"] in stored or first[r["event_id"]] != pos
            outcome[pos] = "duplicate" if dup else "loaded"
    for r in pq.read_table(f"{folder}/processed_messages.parquet").to_pylist():
        outcome.setdefault((r["partition"], r["offset"]), "malformed")
    return outcome


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_check_constraints_matches_rules(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = canonical_rows((r["partition"], r["offset"], not _breaks_rule(r)) for r in _decoded_labelled(folder))
    marked = ledger.check_constraints(spark, folder)
    assert_same_rows(spark_rows(marked.select("partition", "offset", "accepted")), expected)
    assert marked.filter(F.col("accepted") == F.col("reason").isNotNull()).count() == 0


def test_constraint_details(spark):
    # Rows made up for the test, one fault each.
    base = {n: "x" for n in NAMES}
    base.update(currency="usd", amount="5", timestamp="2026-03-01T00:00:00Z", is_international=True)

    def msg(**change):
        body = {**base, **change}
        return json.dumps(body).encode()

    values = [msg(), msg(currency="USDX"), msg(amount=None), msg(amount=1e15), msg(amount=-3),
              msg(currency=""), msg(location=None), msg(event_id="e" * 256), msg(fraud_status="s" * 21)]
    env = spark.createDataFrame([(None, v, "t", 0, i, None) for i, v in enumerate(values)], ENVELOPE_WITH_TIME)
    marked = mark_constraints(conform_ledger(rec.decode_records(env, LABELLED), now="2026-04-01T00:00:00Z"))
    accepted = {r["offset"]: r["accepted"] for r in marked.collect()}
    assert accepted == {0: True, 1: False, 2: False, 3: False, 4: True, 5: True, 6: True, 7: False, 8: False}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_customer_reference_is_exact(spark, request, tables):
    folder = request.getfixturevalue(tables)
    customers = _customers(folder)
    expected = canonical_rows((r["partition"], r["offset"], r["customer_id"], r["customer_id"] in customers)
                              for r in _decoded_labelled(folder))
    assert_same_rows(spark_rows(messages.check_customer_fk(spark, folder)), expected)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_outcomes_account_for_every_message(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = _expected_outcomes(folder)
    counts = {}
    for o in expected.values():
        counts[o] = counts.get(o, 0) + 1
    actual = {r["outcome"]: r["messages"] for r in ledger.ledger_outcomes(spark, folder).collect()}
    assert actual == counts
    assert sum(actual.values()) == read_table(spark, folder, "processed_messages").count()


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_insert_if_absent_picks_first_new_copy(spark, request, tables):
    folder = request.getfixturevalue(tables)
    outcome = _expected_outcomes(folder)
    decoded = {(r["partition"], r["offset"]): r for r in _decoded_labelled(folder)}
    expected = canonical_rows((decoded[p]["event_id"], *p) for p, o in outcome.items() if o == "loaded")
    assert_same_rows(spark_rows(ledger.insert_if_absent(spark, folder)), expected)


def test_append_ledger_loads_once_and_keeps_rejects_apart(spark, sf001, scratch):
    folder = sf001
    outcome = _expected_outcomes(folder)
    target, rejects = f"{scratch}/append/ledger", f"{scratch}/append/rejects"
    batch = read_table(spark, folder, "processed_messages")
    history = read_table(spark, folder, "ledger")
    customers = read_table(spark, folder, "bank_customers")
    first = loads.append_ledger(spark, batch, target, customers, rejects, history=history)
    loaded = sum(1 for o in outcome.values() if o == "loaded")
    assert first.counts.get("loaded") == loaded
    stored = spark.read.parquet(target)
    assert stored.count() == loaded
    assert stored.select("ingestion_timestamp").distinct().count() == 1
    assert stored.select("event_id").distinct().count() == loaded
    assert history.join(stored, "event_id", "left_semi").count() == 0
    bad = {p for p, o in outcome.items() if o in ("malformed", "constraint", "unknown_customer")}
    stored_rejects = spark.read.parquet(rejects)
    assert stored_rejects.count() == len(bad)
    assert {(r["partition"], r["offset"]) for r in stored_rejects.collect()} == bad
    second = loads.append_ledger(spark, batch, target, customers, rejects, history=history)
    assert second.counts.get("loaded", 0) == 0
    assert spark.read.parquet(target).count() == loaded
    assert spark.read.parquet(rejects).count() == len(bad)


def test_empty_batch_writes_nothing(spark, sf001, scratch):
    batch = read_table(spark, sf001, "processed_messages").filter(F.lit(False))
    target = f"{scratch}/empty/ledger"
    result = loads.append_ledger(spark, batch, target, read_table(spark, sf001, "bank_customers"),
                                 f"{scratch}/empty/rejects")
    assert result.counts == {}
    assert not path_exists(spark, target)


def test_ledger_rejects_job(spark, sf001):
    outcome = _expected_outcomes(sf001)
    rejects = ledger.ledger_rejects(spark, sf001)
    expected = canonical_rows((p[0], p[1], o) for p, o in outcome.items()
                              if o in ("malformed", "constraint", "unknown_customer"))
    assert_same_rows(spark_rows(rejects.select("partition", "offset", "reject_reason")), expected)


def test_append_ledger_job_returns_whole_ledger(spark, sf001):
    after = ledger.append_ledger(spark, sf001)
    loaded = sum(1 for o in _expected_outcomes(sf001).values() if o == "loaded")
    assert after.count() == read_table(spark, sf001, "ledger").count() + loaded
    assert after.select("event_id").distinct().count() == after.count()


def test_seed_customers_adds_new_ids_once(spark, sf001, scratch):
    signups = pq.read_table(f"{sf001}/customer_signups.parquet").to_pylist()
    existing = _customers(sf001)
    best = {}
    for s in signups:
        cid = s["customer_id"]
        if cid is None or len(cid) > 20 or cid in existing:
            continue
        if cid not in best or s["signup_id"] < best[cid]["signup_id"]:
            best[cid] = s
    target = f"{scratch}/seed/customers"
    added = ledger.seed_customers(spark, read_table(spark, sf001, "customer_signups"), target,
                                  existing=read_table(spark, sf001, "bank_customers"))
    expected = canonical_rows((c, s["name"], s["email"]) for c, s in best.items())
    assert_same_rows(spark_rows(added.select("customer_id", "name", "email")), expected)
    assert added.select("created_at").distinct().count() == 1
    again = ledger.seed_customers(spark, read_table(spark, sf001, "customer_signups"), target,
                                  existing=read_table(spark, sf001, "bank_customers"))
    assert again.count() == 0
    assert spark.read.parquet(target).count() == len(best)


def test_ensure_tables_creates_missing_and_keeps_existing(spark, sf001):
    listing = ledger.ensure_tables(spark, sf001)
    tables = {r["table_name"] for r in listing.collect()}
    assert tables == {"bank_customers", "ledger", "dim_customer", "dim_transaction_type", "dim_location",
                      "dim_fraud_status", "dim_time", "fact_txn_events"}
    fact = [r["column_name"] for r in listing.filter("table_name = 'fact_txn_events'").orderBy("ordinal").collect()]
    assert fact[-1] == "yyyymm" and fact[0] == "event_id"
    ledger_cols = [r["column_name"] for r in listing.filter("table_name = 'ledger'").orderBy("ordinal").collect()]
    assert len(ledger_cols) == 17


def test_ensure_tables_is_repeatable(spark, scratch):
    db = "ensure_twice"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{scratch}/ensure'")
    spark.sql(f"CREATE TABLE {db}.dim_time (x int) USING parquet LOCATION '{scratch}/ensure/dim_time'")
    spark.sql(f"INSERT INTO {db}.dim_time VALUES (1)")
    names = catalog.ensure_tables(spark, db, f"{scratch}/ensure")
    again = catalog.ensure_tables(spark, db, f"{scratch}/ensure")
    assert names == again
    assert spark.table(f"{db}.dim_time").columns == ["x"]
    assert spark.table(f"{db}.dim_time").count() == 1
    assert spark.table(f"{db}.fact_txn_events").columns[-1] == "yyyymm"


def test_column_order_of_input_does_not_matter(spark, sf001):
    decoded = messages.decoded_labelled(spark, sf001)
    shuffled = decoded.select(*reversed(decoded.columns))
    a = conform_ledger(decoded, now="2026-04-01T00:00:00Z")
    b = conform_ledger(shuffled, now="2026-04-01T00:00:00Z")
    assert a.columns == b.columns
    assert spark_rows(a) == spark_rows(b)


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_results_do_not_depend_on_shuffle_partitions(spark, sf001, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    baseline = {job.__name__: spark_rows(job(spark, sf001)) for job in (ledger.ledger_outcomes, ledger.insert_if_absent)}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        for job in (ledger.ledger_outcomes, ledger.insert_if_absent):
            assert spark_rows(job(spark, sf001)) == baseline[job.__name__]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
