"""Streaming jobs equal their batch counterparts, across batch sizes and restarts."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from helpers import assert_same_rows, canonical_rows, spark_rows
from ledgerline.operators import fraud
from ledgerline.operators.keys import running_place
from ledgerline.plans import loads, messages, streams
from ledgerline.schemas import ENVELOPE_WITH_TIME, LEDGER_COLUMNS
from ledgerline.sources.tables import read_table
from ledgerline.sources.topic import Topic, file_topic
from ledgerline.streaming import labeller
from ledgerline.streaming.labeller import label_records, stream_flagging
from ledgerline.streaming.loader import stream_to_ledger


def _topic_parts(source: str, parts: int) -> list[pa.Table]:
    """A stored topic cut into ``parts`` slices in offset order, as later arrivals."""
    table = pq.read_table(source).sort_by([("offset", "ascending"), ("partition", "ascending")])
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def _split_topic(source: str, target: str, parts: int) -> None:
    """Write a stored topic as ``parts`` files of a topic folder."""
    for i, part in enumerate(_topic_parts(source, parts)):
        pq.write_table(part, f"{target}/part-{i:03d}.parquet")


def test_labeller_stream_equals_batch_labelling(spark, sf001):
    streamed = streams.label_raw_stream(spark, sf001)
    decoded = messages.decoded_raw(spark, sf001)
    batch = fraud.flag_by_chance(decoded, 0.1, 42)
    expected = spark_rows(batch.select("partition", "offset", "customer_id", "event_id", "fraud_status",
                                       "fraud_detection_reason"))
    actual = spark_rows(streamed.select("partition", "offset", "key", "event_id", "fraud_status",
                                        "fraud_detection_reason"))
    assert_same_rows(actual, expected)


def test_labeller_restart_adds_no_message_twice(spark, sf001, scratch):
    source_dir = f"{scratch}/restart/raw"
    os.makedirs(source_dir)
    parts = _topic_parts(f"{sf001}/raw_messages.parquet", 3)
    for i, part in enumerate(parts[:2]):
        pq.write_table(part, f"{source_dir}/part-{i:03d}.parquet")
    sink = file_topic(f"{scratch}/restart", "labelled")
    source = Topic("raw", path=source_dir)
    stream_flagging(spark, source, sink, f"{scratch}/restart/rejects", 0.1, 42, f"{scratch}/restart/ck").awaitTermination()
    first = spark.read.parquet(sink.path).count()
    pq.write_table(parts[2], f"{source_dir}/part-002.parquet")
    stream_flagging(spark, source, sink, f"{scratch}/restart/rejects", 0.1, 42, f"{scratch}/restart/ck").awaitTermination()
    out = spark.read.schema(ENVELOPE_WITH_TIME).parquet(sink.path)
    good = messages.decoded_raw(spark, sf001).count()
    assert 0 < first < good
    assert out.count() == good
    assert out.select("partition", "offset").distinct().count() == good
    rejects = spark.read.parquet(f"{scratch}/restart/rejects")
    total = read_table(spark, sf001, "raw_messages").count()
    assert rejects.count() == total - good


def test_loader_stream_equals_one_batch_load(spark, sf001, scratch):
    source_dir = f"{scratch}/loader/labelled"
    os.makedirs(source_dir)
    _split_topic(f"{sf001}/processed_messages.parquet", source_dir, 4)
    customers = read_table(spark, sf001, "bank_customers")
    history = read_table(spark, sf001, "ledger")
    q = stream_to_ledger(spark, Topic("labelled", path=source_dir), f"{scratch}/loader/ledger", customers,
                         f"{scratch}/loader/rejects", f"{scratch}/loader/ck", history=history, max_files=1)
    q.awaitTermination()
    streamed = spark.read.parquet(f"{scratch}/loader/ledger")
    batch = loads.append_ledger(spark, read_table(spark, sf001, "processed_messages"), f"{scratch}/loader/one",
                                customers, f"{scratch}/loader/one_rejects", history=history)
    cols = [c for c in LEDGER_COLUMNS if c != "ingestion_timestamp"]
    assert_same_rows(spark_rows(streamed.select(*cols)), spark_rows(batch.added.select(*cols)))
    assert spark.read.parquet(f"{scratch}/loader/rejects").count() == spark.read.parquet(
        f"{scratch}/loader/one_rejects").count()
    again = stream_to_ledger(spark, Topic("labelled", path=source_dir), f"{scratch}/loader/ledger", customers,
                             f"{scratch}/loader/rejects", f"{scratch}/loader/ck2", history=history)
    again.awaitTermination()
    assert spark.read.parquet(f"{scratch}/loader/ledger").count() == streamed.count()


def test_alert_feed_equals_batch_alerts(spark, sf001):
    assert_same_rows(spark_rows(streams.stream_fraud_alerts(spark, sf001)),
                     spark_rows(messages.fraud_alerts(spark, sf001)))


def test_chained_jobs_account_for_every_raw_message(spark, sf001):
    added = streams.label_and_load_raw(spark, sf001)
    raw = read_table(spark, sf001, "raw_messages")
    labelled, rejects, _ = label_records(raw, 0.1, 42)
    checked = loads.checked_messages(labelled.withColumn("topic", F.lit("payments.labelled")),
                                     read_table(spark, sf001, "ledger"), read_table(spark, sf001, "bank_customers"))
    loaded = loads.loaded_rows(checked)
    outcomes = checked
    cols = [c for c in LEDGER_COLUMNS if c != "ingestion_timestamp"]
    assert_same_rows(spark_rows(added.select(*cols)), spark_rows(loaded.select(*cols)))
    assert rejects.count() + outcomes.count() == raw.count()
    suspicious = added.filter("fraud_status = 'suspicious'").count()
    assert 0 < suspicious < added.count()


def test_republished_topic_keeps_keys_and_values(spark, sf001):
    out = streams.write_topic(spark, sf001)
    src = read_table(spark, sf001, "processed_messages").select("key", "value")
    assert_same_rows(spark_rows(out), spark_rows(src))


def test_loader_on_an_interval_stops_and_resumes_without_repeats(spark, sf001, scratch):
    source_dir = f"{scratch}/interval/labelled"
    os.makedirs(source_dir)
    parts = _topic_parts(f"{sf001}/processed_messages.parquet", 3)
    pq.write_table(parts[0], f"{source_dir}/part-000.parquet")
    customers = read_table(spark, sf001, "bank_customers")
    history = read_table(spark, sf001, "ledger")
    args = (spark, Topic("labelled", path=source_dir), f"{scratch}/interval/ledger", customers,
            f"{scratch}/interval/rejects", f"{scratch}/interval/ck")
    q = stream_to_ledger(*args, history=history, interval="1 second", max_files=1)
    q.processAllAvailable()
    pq.write_table(parts[1], f"{source_dir}/part-001.parquet")
    q.processAllAvailable()
    q.stop()
    pq.write_table(parts[2], f"{source_dir}/part-002.parquet")
    resumed = stream_to_ledger(*args, history=history)
    resumed.awaitTermination()
    streamed = spark.read.parquet(f"{scratch}/interval/ledger")
    batch = loads.append_ledger(spark, read_table(spark, sf001, "processed_messages"), f"{scratch}/interval/one",
                                customers, f"{scratch}/interval/one_rejects", history=history)
    cols = [c for c in LEDGER_COLUMNS if c != "ingestion_timestamp"]
    assert_same_rows(spark_rows(streamed.select(*cols)), spark_rows(batch.added.select(*cols)))
    assert streamed.select("event_id").distinct().count() == streamed.count()


def test_a_repeated_labeller_batch_adds_nothing_and_parses_once(spark, sf0001, scratch, monkeypatch):
    sink = file_topic(f"{scratch}/repeated", "labelled")
    paths = [sink.path, f"{scratch}/repeated/rejects", f"{scratch}/repeated/alerts"]
    parsed = []
    label = labeller.labelled_rows
    monkeypatch.setattr(labeller, "labelled_rows", lambda *a: parsed.append(1) or label(*a))

    def run(checkpoint):
        stream_flagging(spark, messages.raw_topic(sf0001), sink, paths[1], 0.1, 42, f"{scratch}/repeated/{checkpoint}",
                        alerts=paths[2]).awaitTermination()
        return [spark.read.parquet(p).count() for p in paths]

    # The second output fails in the first run, after the topic was written.
    write = labeller.write_batch
    monkeypatch.setattr(labeller, "write_batch", lambda *a: 1 / 0)
    with pytest.raises(StreamingQueryException):
        run("ck")
    monkeypatch.setattr(labeller, "write_batch", write)
    good, bad, alerts = run("ck")
    assert len(parsed) == 2
    assert good == messages.decoded_raw(spark, sf0001).count()
    assert good + bad == read_table(spark, sf0001, "raw_messages").count()
    assert alerts == spark.read.parquet(sink.path).where("cast(value as string) like '%\"suspicious\"%'").count() > 0
    assert run("ck") == [good, bad, alerts]
    # Another checkpoint is another stream, whose first batch is not taken for the one that is there.
    assert run("other") == [2 * good, 2 * bad, 2 * alerts]


@pytest.mark.parametrize("files", [1, 4])
def test_customers_payments_keep_their_order(spark, sf001, scratch, files):
    source_dir = f"{scratch}/order-{files}/raw"
    os.makedirs(source_dir)
    _split_topic(f"{sf001}/raw_messages.parquet", source_dir, files)
    placed = streams.labelled_topic_order(spark, sf001, partitions=5, max_files=1, source=Topic("raw", path=source_dir))
    ranks, expected = {}, []
    good = messages.decoded_raw(spark, sf001).where("customer_id is not null")
    for r in good.select("partition", "offset", "customer_id").orderBy("partition", "offset").collect():
        key = (r["customer_id"], r["partition"])
        ranks[key] = ranks.get(key, 0) + 1
        expected.append((r["partition"], r["offset"], r["customer_id"], ranks[key]))
    assert_same_rows(spark_rows(placed), canonical_rows(expected))


def test_places_count_on_over_stretches(spark):
    rows = spark.createDataFrame([(i % 3, 7 * i) for i in range(60)], "k int, n long")
    for stretch in (10, 1000):
        placed = running_place(rows, ["k"], "n", "place", stretch).collect()
        assert all(r["place"] == r["n"] // 21 + 1 for r in placed)
