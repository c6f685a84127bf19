"""Correcting stored tables, also after a stop, and what came before a payment."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from helpers import assert_same_rows, canonical_rows, spark_rows
from ledgerline.operators import history, star
from ledgerline.plans import corrections, loads, messages, streams
from ledgerline.schemas import DIMENSIONS, FACT_COLUMNS, WAREHOUSE
from ledgerline.sources.storage import read_or_empty
from ledgerline.sources.tables import read_table
from ledgerline.sources.topic import Topic
from ledgerline.streaming import devices


class Stop(Exception):
    """A job that ends before it is done."""


def _stop_after(monkeypatch, writes: int):
    """Let the corrections replace so many tables, then stop them."""
    replace, done = corrections.replace_table, []

    def some(*args):
        if len(done) == writes:
            raise Stop
        replace(*args)
        done.append(args)

    monkeypatch.setattr(corrections, "replace_table", some)


def _warehouse(spark, home: str) -> dict[str, list[tuple]]:
    read = {name: loads.read_warehouse_table(spark, home, name) for name in [*DIMENSIONS, "fact_txn_events"]}
    return {name: spark_rows(table.select(*WAREHOUSE[name][0].fieldNames())) for name, table in read.items()}


@pytest.mark.parametrize("writes", [0, 2, 4])
def test_repair_after_a_stop_leaves_every_event_once(spark, sf0001, scratch, monkeypatch, writes):
    home = f"{scratch}/repair-{writes}"
    ledger, customers = read_table(spark, sf0001, "ledger"), read_table(spark, sf0001, "bank_customers")
    tables = star.star_tables(star.enrich_customers(ledger, customers))
    # Made for the test: some events missing, some stored twice, one that the ledger lacks, and repeated dimension rows.
    draw = F.pmod(F.xxhash64("event_id"), F.lit(10))
    fact = tables["fact_txn_events"]
    spoilt = fact.filter(draw > 1).unionByName(fact.filter(draw > 7)).unionByName(
        fact.orderBy("event_id").limit(1).withColumn("event_id", F.lit("not in the ledger")))
    loads.write_clustered(spoilt, f"{home}/fact_txn_events", ["event_id"], month_of="timestamp")
    for name in DIMENSIONS:
        tables[name].union(tables[name]).write.parquet(f"{home}/{name}")

    with monkeypatch.context() as patched:
        _stop_after(patched, writes)
        with pytest.raises(Stop):
            corrections.repair_warehouse(spark, ledger, customers, home)
    found = corrections.repair_warehouse(spark, ledger, customers, home)
    copies = F.when(draw > 7, 2).when(draw < 2, 0)
    expected = fact.filter(copies.isNotNull()).select("event_id", "timestamp", copies, F.lit(1))
    assert_same_rows(spark_rows(found), spark_rows(expected))
    assert _warehouse(spark, home) == {name: spark_rows(table) for name, table in tables.items()}
    assert corrections.repair_warehouse(spark, ledger, customers, home).isEmpty()


@pytest.mark.parametrize("writes", [0, 1, 2])
def test_relabelling_after_a_stop_returns_all_changes(spark, sf0001, scratch, monkeypatch, writes):
    home = f"{scratch}/relabel-{writes}"
    before, customers = read_table(spark, sf0001, "ledger"), read_table(spark, sf0001, "bank_customers")
    # The reason of suspicious payments is made up here, so that the dimension changes too.
    before = before.withColumn("fraud_detection_reason", F.when(F.col("fraud_status") == "suspicious", "made up"))
    before.write.parquet(f"{home}/ledger")
    loads.load_star(spark, star.star_tables(star.enrich_customers(before, customers)), f"{home}/warehouse")

    with monkeypatch.context() as patched:
        _stop_after(patched, writes)
        with pytest.raises(Stop):
            corrections.relabel_history(spark, f"{home}/ledger", f"{home}/warehouse", 0.3, 7)
    changes = corrections.relabel_history(spark, f"{home}/ledger", f"{home}/warehouse", 0.3, 7)
    labelled = corrections.flag_by_chance(before, 0.3, 7)
    old = before.select("event_id", F.col("fraud_status").alias("old_status"), F.col("fraud_detection_reason").alias("old_reason"))
    changed = labelled.join(old, "event_id").filter(
        (F.col("old_status") != F.col("fraud_status")) | ~F.col("old_reason").eqNullSafe(F.col("fraud_detection_reason")))
    assert_same_rows(spark_rows(changes), spark_rows(changed.select(*changes.columns)))
    assert_same_rows(spark_rows(read_or_empty(spark, f"{home}/ledger", before.schema)), spark_rows(labelled))
    stored = _warehouse(spark, f"{home}/warehouse")
    assert_same_rows(stored["fact_txn_events"], spark_rows(star.fact_txn_events(labelled).select(*FACT_COLUMNS)))
    assert stored["dim_fraud_status"] == canonical_rows([("clean", None), ("suspicious", "Simulated: Random chance")])
    assert corrections.relabel_history(spark, f"{home}/ledger", f"{home}/warehouse", 0.3, 7).isEmpty()


def test_look_back_includes_its_bounds_and_leaves_out_the_same_instant(spark):
    # Made-up payments: seconds since the epoch (some before it), currency, amount and device.
    rows = [(s, c, a, d) for s, c, a, d in [
        (-90_000, "EUR", 1, "x"), (-3_600, "EUR", 2, "x"), (0, "EUR", 4, "y"), (0, "USD", 8, "y"), (0, "EUR", -16, None),
        (3_600, "EUR", 32, "x"), (3_601, "EUR", 64, "z"), (82_800, "EUR", 128, "y"), (86_400, "EUR", 256, "y"),
    ]]
    frame = spark.createDataFrame(
        [(str(i), "c", *row) for i, row in enumerate(rows)],
        "event_id string, customer_id string, s long, currency string, a long, device_id string",
    ).select("*", F.timestamp_seconds("s").alias("timestamp"), F.col("a").cast("decimal(19,4)").alias("amount"))
    expected = []
    for i, (s, c, _, d) in enumerate(rows):
        earlier = [r for r in rows if r[0] < s]
        expected.append((
            str(i), sum(r[0] >= s - 3_600 for r in earlier),
            str(sum(r[2] for r in earlier if r[0] >= s - 86_400 and r[1] == c)),
            s - max(r[0] for r in earlier) if earlier else None,
            None if d is None else all(r[3] != d for r in earlier),
        ))
    assert_same_rows(spark_rows(history.payment_velocity(frame)), canonical_rows(expected))


def test_new_devices_are_alerted_once(spark, sf0001, scratch, monkeypatch):
    folder = f"{scratch}/devices/raw"
    os.makedirs(folder)
    table = pq.read_table(f"{sf0001}/raw_messages.parquet").sort_by([("offset", "ascending"), ("partition", "ascending")])
    for i in range(3):
        start, end = i * table.num_rows // 3, (i + 1) * table.num_rows // 3
        pq.write_table(table.slice(start, end - start), f"{folder}/part-{i}.parquet")
    ledger = read_table(spark, sf0001, "ledger")
    ids = ["customer_id", "device_id"]
    known = {tuple(r) for r in ledger.select(*ids).collect()}
    decoded = messages.decoded_raw(spark, sf0001).select(*ids, "partition", "offset", "event_id").collect()
    first = {}
    for r in decoded:
        if None not in r[:2] and tuple(r[:2]) not in known:
            place = first.setdefault(tuple(r[:2]), {})
            place[r["partition"]] = min(place.get(r["partition"], (r["offset"], r["event_id"])), (r["offset"], r["event_id"]))

    whole = streams.new_device_alerts(spark, sf0001).collect()
    source, alerts, checkpoint = Topic("raw", path=folder), f"{scratch}/devices/alerts", f"{scratch}/devices/checkpoint"
    write = devices.write_batch

    def stop_in_second(rows, path, batch):
        if batch.endswith("-1"):
            raise Stop
        write(rows, path, batch)

    with monkeypatch.context() as patched:
        patched.setattr(devices, "write_batch", stop_in_second)
        with pytest.raises(StreamingQueryException):
            devices.stream_new_devices(spark, source, ledger, alerts, checkpoint, max_files=1).awaitTermination()
    grown = ledger.unionByName(messages.decoded_raw(spark, sf0001), allowMissingColumns=True)  # the loader was faster
    for _ in range(2):
        devices.stream_new_devices(spark, source, grown, alerts, checkpoint, max_files=1).awaitTermination()
    for found in (whole, read_or_empty(spark, alerts, devices.DEVICE_ALERTS).collect()):
        assert len(found) == len(first) > 0
        for r in found:
            assert first[r["customer_id"], r["device_id"]][r["partition"]] == (r["offset"], r["event_id"])
            assert r["known_devices"] == len({d for c, d in known if c == r["customer_id"] and d is not None})
