"""The repeatable draw, labels, alerts and the daily flag rate."""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import functions as F

from helpers import assert_same_rows, canonical_rows, spark_rows
from ledgerline.functions.draw import draw_threshold
from ledgerline.operators import fraud
from ledgerline.plans import messages


def python_suspicious(event_id, seed=42, p=0.1):
    if event_id is None:
        return False
    digest = hashlib.md5(f"{seed}:{event_id}".encode("utf-8")).hexdigest()
    return int(digest[:8], 16) < math.floor(p * 2**32)


def test_threshold_is_floor_of_p_times_two_to_32():
    assert draw_threshold(0.1) == 429496729
    assert draw_threshold(0.0) == 0
    assert draw_threshold(1.0) == 2**32


def test_labels_follow_the_md5_draw(spark, sf001):
    labelled = messages.flag_by_chance(spark, sf001).collect()
    assert labelled
    for r in labelled:
        hit = python_suspicious(r["event_id"])
        assert r["fraud_status"] == ("suspicious" if hit else "clean")
        assert r["fraud_detection_reason"] == ("Simulated: Random chance" if hit else None)


def test_labels_do_not_depend_on_partitioning(spark, sf001):
    decoded = messages.decoded_labelled(spark, sf001)
    one = spark_rows(fraud.flag_by_chance(decoded.repartition(1), 0.1, 42).select("partition", "offset", "fraud_status"))
    many = spark_rows(fraud.flag_by_chance(decoded.repartition(7, "event_id"), 0.1, 42)
                      .select("partition", "offset", "fraud_status"))
    assert one == many


def test_probability_zero_and_one(spark, sf001):
    decoded = messages.decoded_labelled(spark, sf001)
    none = fraud.flag_by_chance(decoded, 0.0, 42)
    assert none.filter(F.col("fraud_status") != "clean").count() == 0
    assert none.filter(F.col("fraud_detection_reason").isNotNull()).count() == 0
    every = fraud.flag_by_chance(decoded, 1.0, 42)
    assert every.filter(F.col("event_id").isNotNull() & (F.col("fraud_status") != "suspicious")).count() == 0


def test_alerts_are_the_suspicious_good_messages(spark, sf001):
    alerts = messages.fraud_alerts(spark, sf001)
    decoded = messages.decoded_raw(spark, sf001).collect()
    expected = canonical_rows((r["partition"], r["offset"], r["event_id"]) for r in decoded
                              if python_suspicious(r["event_id"]))
    assert_same_rows(spark_rows(alerts.select("partition", "offset", "event_id")), expected)
    for r in alerts.collect():
        assert r["message"].startswith(f"FRAUD DETECTED (Simulated): Event ID {r['event_id']}, Amount ")
        customer = r["customer_id"] if r["customer_id"] is not None else "null"
        assert r["message"].endswith(f", Customer {customer}")


def test_daily_flag_rate_is_exact_and_within_tolerance(spark, sf001):
    decoded = messages.decoded_raw(spark, sf001).collect()
    firsts = {}
    for r in decoded:
        if r["event_id"] is None or r["timestamp"] is None:
            continue
        pos = (r["partition"], r["offset"])
        if r["event_id"] not in firsts or pos < firsts[r["event_id"]][0]:
            firsts[r["event_id"]] = (pos, r["timestamp"].date())
    per_day = {}
    for eid, (_, day) in firsts.items():
        events, hits = per_day.get(day, (0, 0))
        per_day[day] = (events + 1, hits + python_suspicious(eid))
    rates = {r["day"]: r for r in messages.fraud_flag_rate(spark, sf001).collect()}
    assert set(rates) == set(per_day)
    for day, (events, hits) in per_day.items():
        row = rates[day]
        assert (row["events"], row["suspicious"]) == (events, hits)
        assert abs(row["share"] - hits / events) < 1e-12
        assert abs(hits - 0.1 * events) <= 4 * math.sqrt(events * 0.1 * 0.9) + 1
