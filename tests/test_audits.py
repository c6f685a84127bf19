"""Audits of the labelled topic, and first-row-per-key, against plain Python."""

from __future__ import annotations

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

import python_decoder as ref
from helpers import assert_same_rows, canonical_rows, spark_rows
from ledgerline.operators.keys import absent_from, first_per_key, insert_if_absent
from ledgerline.plans import messages
from ledgerline.schemas import LABELLED
from ledgerline.sources.topic import Topic, read_topic

NAMES = [f.name for f in LABELLED.fields]


def _decoded(folder):
    rows = []
    for r in pq.read_table(f"{folder}/processed_messages.parquet").to_pylist():
        obj = ref.parse(r["value"])
        if obj is not None:
            rows.append({"partition": r["partition"], "offset": r["offset"], **ref.decode(obj, NAMES)})
    return rows


def test_duplicate_events_match_python(spark, sf001):
    ledger = {r["event_id"]: r for r in pq.read_table(f"{sf001}/ledger.parquet").to_pylist()}
    groups = {}
    for r in _decoded(sf001):
        if r["event_id"] is not None:
            groups.setdefault(r["event_id"], []).append(r)
    expected = []
    for eid, copies in groups.items():
        stored = ledger.get(eid)
        if len(copies) < 2 and stored is None:
            continue
        facts = {(c["amount"], c["customer_id"], c["timestamp"]) for c in copies}
        if stored is not None:
            facts.add((stored["amount"], stored["customer_id"], stored["timestamp"].replace(tzinfo=None)))
        first = min((c["partition"], c["offset"]) for c in copies)
        expected.append((eid, len(copies), stored is not None, first[0], first[1], len(facts) > 1))
    actual = spark_rows(messages.duplicate_events(spark, sf001))
    assert_same_rows(actual, canonical_rows(expected))


def test_orphan_customers_match_python(spark, sf001):
    known = {r["customer_id"] for r in pq.read_table(f"{sf001}/bank_customers.parquet").to_pylist()}
    stats = {}
    for r in _decoded(sf001):
        cid = r["customer_id"]
        if cid is None or cid in known:
            continue
        n, lo, hi = stats.get(cid, (0, None, None))
        ts = r["timestamp"]
        lo = ts if lo is None or (ts is not None and ts < lo) else lo
        hi = ts if hi is None or (ts is not None and ts > hi) else hi
        stats[cid] = (n + 1, lo, hi)
    expected = canonical_rows((c, n, lo, hi) for c, (n, lo, hi) in stats.items())
    assert_same_rows(spark_rows(messages.orphan_customers(spark, sf001)), expected)


def test_topic_read_as_stream_equals_batch(spark, sf001, scratch):
    source = messages.raw_topic(sf001)
    stream = read_topic(spark, source, "earliest", stream=True)
    q = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/topic-stream/ck") \
        .trigger(availableNow=True).start(f"{scratch}/topic-stream/out")
    q.awaitTermination()
    streamed = spark.read.parquet(f"{scratch}/topic-stream/out").select("key", "value", "topic", "partition", "offset")
    assert_same_rows(spark_rows(streamed), spark_rows(messages.read_topic(spark, sf001)))
    assert messages.read_topic(spark, sf001, "latest").count() == 0
    assert read_topic(spark, Topic("t", path=source.path), "latest").count() == 0


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None, "hot"]), st.integers(0, 3), st.integers(0, 40), st.integers(0, 9)),
    min_size=0, max_size=40, unique_by=lambda t: (t[1], t[2]),
)


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, existing=st.lists(st.sampled_from(["a", "b", None, "zzz"]), max_size=3))
def test_first_per_key_and_insert_if_absent_match_python(spark, rows, existing):
    schema = "k string, partition int, offset bigint, v int"
    df = spark.createDataFrame(rows, schema)
    best = {}
    for k, p, o, v in rows:
        if k not in best or (p, o) < best[k][1:3]:
            best[k] = (k, p, o, v)
    assert spark_rows(first_per_key(df, ["k"], ["partition", "offset"])) == canonical_rows(best.values())
    old = spark.createDataFrame([(k,) for k in existing], "k string")
    added = insert_if_absent(df, old, ["k"], ["partition", "offset"])
    expected = [r for k, r in best.items() if k not in set(existing)]
    assert spark_rows(added) == canonical_rows(expected)
    for narrow in (False, True):
        probed = absent_from(df, old, ["k"], narrow=narrow)
        assert spark_rows(probed) == canonical_rows(r for r in rows if r[0] not in set(existing))
