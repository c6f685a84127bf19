"""Tables that change safely: the id index, replaced tables, reloaded rejects and joining customers."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck, duck_rows, spark_rows
from ledgerline.plans import ledger, loads, streams
from ledgerline.schemas import LEDGER, LEDGER_COLUMNS, REJECTS
from ledgerline.sources import keyindex, storage
from ledgerline.sources.tables import read_table
from ledgerline.sources.topic import Topic

STORED_COLUMNS = [c for c in LEDGER_COLUMNS if c != "ingestion_timestamp"]
POSITION = ["topic", "partition", "offset"]


def _frame(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "event_id string")


def _found(table, index, wanted):
    return sorted(r["event_id"] for r in keyindex.stored_keys(table, index, wanted, "event_id").collect())


def test_index_follows_its_table(spark, scratch):
    path, index = f"{scratch}/indexed/table", f"{scratch}/indexed/ids"
    read = lambda: spark.read.parquet(path)
    _frame(spark, "a", "b", None).write.parquet(path)
    wanted = _frame(spark, "a", "c", "x")
    assert _found(read(), index, wanted) == ["a"]
    # Rows that were written by a load that stopped before it could index them.
    _frame(spark, "c", "d").write.mode("append").parquet(path)
    assert _found(read(), index, wanted) == ["a", "c"]
    assert keyindex.take_in(read(), index, "event_id") == 0
    keyindex.merge_index(spark, index, "event_id")
    _frame(spark, "x").write.mode("append").parquet(path)
    assert _found(read(), index, wanted) == ["a", "c", "x"]
    assert _found(_frame(spark, "a", "a"), index, wanted) == ["a"]


def test_a_table_is_replaced_as_a_whole_or_not_at_all(spark, scratch):
    path = f"{scratch}/replaced/table"
    read = lambda: sorted(r["event_id"] for r in storage.read_or_empty(spark, path, _frame(spark, "x").schema).collect())
    _frame(spark, "a", "b").write.parquet(path)

    def stops_midway(folder):
        _frame(spark, "b").write.parquet(folder)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        storage.replace_table(spark, path, stops_midway)
    assert read() == ["a", "b"]
    for _ in range(2):
        storage.replace_table(spark, path, lambda folder: _frame(spark, "b").write.parquet(folder))
        assert read() == ["b"]
    _frame(spark, "c").write.mode("append").parquet(storage.current_version(spark, path))
    assert read() == ["b", "c"]


def test_ten_loads_leave_no_staging_files(spark, sf0001, scratch):
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("ledgerline.local.workdir")
    staged = lambda: {n for n in os.listdir(f"{root.removeprefix('file:')}/ledgerline")} if os.path.isdir(f"{root}/ledgerline") else set()
    before = staged()
    batch = read_table(spark, sf0001, "processed_messages")
    customers = read_table(spark, sf0001, "bank_customers")
    for i in range(10):
        loads.append_ledger(spark, batch.where(F.col("offset") % 10 == i), f"{scratch}/ten/ledger", customers, f"{scratch}/ten/rejects")
    assert staged() == before


def _first_load(spark, folder, work):
    """The labelled topic loaded as one batch, and the customers once the late ones have joined."""
    customers, history = read_table(spark, folder, "bank_customers"), read_table(spark, folder, "ledger")
    loads.append_ledger(spark, read_table(spark, folder, "processed_messages"), f"{work}/ledger", customers,
                        f"{work}/rejects", history=history)
    joined = ledger.join_customers(spark, read_table(spark, folder, "late_customers"), f"{work}/customers", existing=customers)
    return history, joined.drop("joined_at")


@pytest.mark.parametrize("stop", [None, "before the ledger", "after the ledger"])
def test_reload_loads_each_waiting_payment_once(spark, sf001, scratch, monkeypatch, stop):
    work = f"{scratch}/reload-{stop}".replace(" ", "-")
    history, customers = _first_load(spark, sf001, work)
    rejects = lambda: storage.read_or_empty(spark, f"{work}/rejects", REJECTS)
    stored = lambda: storage.read_or_empty(spark, f"{work}/ledger", LEDGER)
    first, old = stored().select("event_id").collect(), rejects().collect()
    args = (spark, f"{work}/ledger", customers, f"{work}/rejects", history)
    if stop:
        step = "replace_table" if stop == "after the ledger" else "append_ledger"
        with monkeypatch.context() as patched:
            patched.setattr(loads, step, lambda *a, **k: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                loads.reload_rejects(*args)
        assert len(rejects().collect()) == len(old)
    loads.reload_rejects(*args)

    # All messages at once against all customers: what the first load lacks must have been added.
    whole = loads.checked_messages(read_table(spark, sf001, "processed_messages"), history, customers)
    expected = loads.loaded_rows(whole).select(*STORED_COLUMNS).join(
        spark.createDataFrame(first, "event_id string"), "event_id", "left_anti").select(*STORED_COLUMNS)
    added = stored().join(spark.createDataFrame(first, "event_id string"), "event_id", "left_anti")
    assert added.count() > 0
    assert_same_rows(spark_rows(added.select(*STORED_COLUMNS)), spark_rows(expected))
    still = loads.reject_rows(whole)
    assert_same_rows(spark_rows(rejects()), spark_rows(still))
    assert len(old) > still.count()
    assert loads.reload_rejects(*args).added.isEmpty()
    assert_same_rows(spark_rows(rejects()), spark_rows(still))


JOINED_PAYMENTS = """
WITH joined AS (
  SELECT customer_id, TIMESTAMPTZ '1970-01-01 00:00:00+00' AS since FROM bank_customers
  UNION ALL
  SELECT customer_id, joined_at FROM late_customers
  WHERE length(customer_id) <= 20 AND customer_id NOT IN (SELECT customer_id FROM bank_customers)
)
SELECT DISTINCT p.event_id FROM passing p JOIN joined j ON p.customer_id = j.customer_id AND j.since <= p.msg_time
WHERE p.event_id NOT IN (SELECT event_id FROM ledger)
"""


def test_payments_count_from_the_time_their_customer_joined(spark, sf001, scratch):
    parts = f"{scratch}/joining/topic"
    os.makedirs(parts)
    table = pq.read_table(f"{sf001}/processed_messages.parquet").sort_by([("msg_time", "ascending")])
    for i in range(3):
        pq.write_table(table.slice(i * (table.num_rows // 3 + 1), table.num_rows // 3 + 1), f"{parts}/part-{i}.parquet")
    one = streams.load_as_customers_join(spark, sf001)
    three = streams.load_as_customers_join(spark, sf001, max_files=1, source=Topic("payments.labelled", path=parts))

    # Messages that keep every rule but that of the customer, from the row rules alone.
    everyone = spark.createDataFrame([(None,)], "customer_id string").limit(0)
    ruled = loads.rule_checked(read_table(spark, sf001, "processed_messages"), everyone).where("check = 'unknown_customer'")
    passing = ruled.join(read_table(spark, sf001, "processed_messages").select(*POSITION, "msg_time"), POSITION)
    con = duck(sf001)
    con.execute(f"CREATE VIEW late_customers AS SELECT * FROM read_parquet('{sf001}/late_customers.parquet')")
    rows = passing.select("event_id", "customer_id", "msg_time").toPandas()
    con.register("messages", pa.Table.from_pandas(rows))
    con.execute("CREATE VIEW passing AS SELECT event_id, customer_id, msg_time::TIMESTAMP AT TIME ZONE 'UTC' AS msg_time FROM messages")
    expected = duck_rows(con, JOINED_PAYMENTS)
    assert_same_rows(spark_rows(one.select("event_id")), expected)
    assert_same_rows(spark_rows(three.select("event_id")), expected)
    plain = streams.load_ledger_stream(spark, sf001).select("event_id")
    assert plain.join(one, "event_id", "left_anti").isEmpty() and plain.count() < one.count()
