"""Decoding, malformed-message detection and encoding, against a plain-Python decoder."""

from __future__ import annotations

import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import python_decoder as ref
from helpers import assert_same_rows, canonical_rows, spark_rows
from ledgerline.functions.timefns import month_key, parse_instant, utc_date, utc_hour
from ledgerline.operators import records as rec
from ledgerline.plans import messages
from ledgerline.schemas import ENVELOPE_WITH_TIME, LABELLED, TRANSACTION

TRANSACTION_NAMES = [f.name for f in TRANSACTION.fields]
LABELLED_NAMES = [f.name for f in LABELLED.fields]


def _messages(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _expected_decoded(rows, names):
    out = []
    for r in rows:
        obj = ref.parse(r["value"])
        if obj is None:
            continue
        fields = ref.decode(obj, names)
        out.append((r["partition"], r["offset"], *[fields[n] for n in names]))
    return canonical_rows(out)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_decode_records_matches_python_decoder(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = _expected_decoded(_messages(folder, "raw_messages"), TRANSACTION_NAMES)
    actual = spark_rows(messages.decode_records(spark, folder).select("partition", "offset", *TRANSACTION_NAMES))
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_labelled_decode_matches_python_decoder(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = _expected_decoded(_messages(folder, "processed_messages"), LABELLED_NAMES)
    actual = spark_rows(messages.decoded_labelled(spark, folder).select("partition", "offset", *LABELLED_NAMES))
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_split_malformed_flags_exactly_the_bad_messages(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = _messages(folder, "raw_messages")
    expected = canonical_rows((r["topic"], r["partition"], r["offset"], ref.parse(r["value"]) is None) for r in rows)
    flags = messages.split_malformed(spark, folder)
    actual = spark_rows(flags.select("topic", "partition", "offset", "malformed"))
    assert_same_rows(actual, expected)
    assert flags.filter(F.col("malformed") & F.col("reason").isNull()).count() == 0
    assert flags.filter(~F.col("malformed") & F.col("reason").isNotNull()).count() == 0


def _envelope(spark, values):
    rows = [(None, v, "t", 0, i, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE_WITH_TIME)


# Message values made up for the test: each bad one sits between good ones.
EDGE_VALUES = [
    b'{"event_id": "a", "amount": 1.23455}',
    None,
    b'{"event_id": "b", "amount": "12.5"}',
    b"",
    b'{"event_id": "c", "amount": 123456789012345.6789}',
    b"{bad",
    b'{"event_id": "d", "amount": 999999999999999.99995}',
    b"[]",
    b'{"event_id": "e", "amount": "n/a", "is_international": "true"}',
    b"5",
    b'{"event_id": "f", "amount": -0.00005, "currency": 5}',
    b'"text"',
    b'{"event_id": "g", "timestamp": "2026-03-01T10:00:00.250+01:00"}',
    b"null",
    b'{"event_id": "h", "timestamp": "2026-03-01T10:00:00"}',
    b"{'event_id': 'x'}",
    b'{"event_id": "i", "channel_meta": {"x": [1, 2]}, "location": "caf\\u00e9 \xe6\x9d\xb1\xe4\xba\xac  "}',
    b'{"event_id": "y"} trailing',
    b'{"event_id": "j", "amount": 1e15}',
    b'{"event_id": "z"}],[{"b": 2}',
    b'{"event_id": "k", "amount": 5}',
    b'\xff\xfe{"event_id": "w"}',
    b'  {"event_id": "l"}  ',
    b'{"event_id": "v"},0]x',
]


def test_edge_values_decode_like_python(spark):
    df = _envelope(spark, EDGE_VALUES)
    good, rejects = rec.split_malformed(df, TRANSACTION)
    expected = _expected_decoded([{"value": v, "partition": 0, "offset": i} for i, v in enumerate(EDGE_VALUES)],
                                 TRANSACTION_NAMES)
    assert_same_rows(spark_rows(good.select("partition", "offset", *TRANSACTION_NAMES)), expected)
    assert rejects.count() == 12
    amounts = {r["event_id"]: r["amount"] for r in good.collect()}
    assert amounts["a"] == Decimal("1.2346")
    assert amounts["b"] == Decimal("12.5000")
    assert amounts["c"] == Decimal("123456789012345.6789")
    assert amounts["d"] is None and amounts["e"] is None and amounts["j"] is None
    assert amounts["f"] == Decimal("-0.0001")
    assert amounts["k"] == Decimal("5.0000")


def test_rejects_keep_position_and_payload(spark):
    _, rejects = rec.split_malformed(_envelope(spark, EDGE_VALUES), TRANSACTION)
    by_offset = {r["offset"]: r for r in rejects.collect()}
    assert by_offset[1]["payload"] is None and by_offset[1]["reject_reason"] == "null value"
    assert by_offset[3]["reject_reason"] == "empty value"
    assert by_offset[5]["payload"] == "{bad"
    assert by_offset[21]["reject_reason"] == "invalid utf-8"
    assert by_offset[7]["reject_reason"] == "not a json object"


def test_encode_round_trips_every_field(spark, sf001):
    decoded = messages.decoded_labelled(spark, sf001)
    encoded = messages.encode_records(spark, sf001)
    originals = {(r["partition"], r["offset"]): r for r in decoded.collect()}
    for row in encoded.collect():
        src = originals[(row["partition"], row["offset"])]
        obj = json.loads(row["value"], parse_float=Decimal, parse_int=Decimal)
        assert set(obj) == set(LABELLED_NAMES)
        assert row["key"] == src["customer_id"]
        again = ref.decode(obj, LABELLED_NAMES)
        for name in LABELLED_NAMES:
            assert again[name] == src[name], (name, again[name], src[name])


def test_times_do_not_depend_on_the_session_zone(spark):
    # Around both clock changes of New York in 2026, where local hours are skipped or repeated.
    texts = ["2026-03-08T02:30:00Z", "2026-03-08T07:30:00.000250Z", "2026-11-01T05:30:00Z", "2026-11-01T06:30:00Z",
             "2026-12-01T00:15:00Z", "1969-12-31T23:59:59.500000Z"]
    rows = spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = parse_instant(F.col("text"))
        found = rows.select("text", rec.iso_utc_text(ts), utc_hour(ts), month_key(ts), utc_date(ts).cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for text, encoded, hour, month, day in found[:-1]:
        assert (encoded, hour, month, day) == (text, int(text[11:13]), text[:7].replace("-", ""), text[:10])
    assert tuple(found[-1]) == (None,) * 5
