"""Sources: bounded reads split into exact slices, staging, workspace folders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.timefns import parse_instant
from ledgerline.sources.jdbc import range_predicates, read_jdbc, split_bounds
from ledgerline.sources.staging import stage_parquet
from ledgerline.sources.topic import Topic, read_topic
from ledgerline.workspace import run_folder

UTC = dt.timezone.utc


def test_split_bounds_tile_the_window():
    parts = split_bounds("2026-03-10T00:00:00Z", "2026-03-10T06:00:00Z", 8)
    assert len(parts) == 8
    assert parts[0][0] == dt.datetime(2026, 3, 10, tzinfo=UTC)
    assert parts[-1][1] == dt.datetime(2026, 3, 10, 6, tzinfo=UTC)
    for (_, end), (start, _) in zip(parts, parts[1:]):
        assert end == start
    assert split_bounds("2026-03-10T00:00:00Z", "2026-03-10T00:00:00Z", 4) == [
        (dt.datetime(2026, 3, 10, tzinfo=UTC), dt.datetime(2026, 3, 10, tzinfo=UTC))
    ]


def test_range_predicates_are_half_open():
    preds = range_predicates("ts", "2026-03-10T00:00:00Z", "2026-03-10T06:00:00Z", 2)
    assert preds == [
        "ts >= TIMESTAMP '2026-03-10 00:00:00.000000' AND ts < TIMESTAMP '2026-03-10 03:00:00.000000'",
        "ts >= TIMESTAMP '2026-03-10 03:00:00.000000' AND ts < TIMESTAMP '2026-03-10 06:00:00.000000'",
    ]


def test_staging_overwrites_and_keeps_types(spark):
    path = run_folder(spark, "staging-test") + "/frame"
    old = spark.createDataFrame([(1, "x")], "a int, b string")
    old.write.parquet(path)
    new = spark.createDataFrame(
        [(dt.datetime(2026, 3, 1, 0, 0, 0, 123456, tzinfo=UTC), "1.2345", None)],
        "t timestamp, d string, n string",
    ).selectExpr("t", "CAST(d AS DECIMAL(19,4)) AS d", "n")
    back = stage_parquet(new, path)
    assert back.schema == new.schema
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in new.collect()]


def test_run_folders_are_new_each_time(spark):
    assert run_folder(spark, "job") != run_folder(spark, "job")


class _RecordingReader:
    """Stands in for a DataFrame reader and records the options it is given."""

    def __init__(self):
        self.options = {}
        self.source = None

    def format(self, name):
        self.source = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self


def test_kafka_reader_subscribes_from_saved_offsets():
    from ledgerline.sources.topic import Topic, _kafka_reader

    topic = Topic("payments.raw", bootstrap_servers="broker:9092", options={"kafka.security.protocol": "SSL"})
    reader = _kafka_reader(_RecordingReader(), topic, {0: 42, 3: 7})
    assert reader.source == "kafka"
    assert reader.options["subscribe"] == "payments.raw"
    assert reader.options["kafka.bootstrap.servers"] == "broker:9092"
    assert reader.options["startingOffsets"] == '{"payments.raw": {"0": 42, "3": 7}}'
    assert reader.options["kafka.security.protocol"] == "SSL"
    latest = _kafka_reader(_RecordingReader(), topic, "latest")
    assert latest.options["startingOffsets"] == "latest"


def test_file_topic_stream_path_globs_a_single_file():
    from ledgerline.sources.topic import _stream_path

    assert _stream_path("/data/raw_messages.parquet") == "/data/raw_messages.parque[t]"
    assert _stream_path("/data/topic") == "/data/topic"


class _RecordingStore:
    """Stands in for a session whose JDBC reader gives three fixed rows."""

    def __init__(self, spark):
        hours = [(dt.datetime(2026, 3, 10, h, tzinfo=UTC),) for h in (1, 2, 3)]
        self.rows = spark.createDataFrame(hours, "timestamp timestamp")
        self.read, self.asked = self, {}

    def jdbc(self, url, table, **asked):
        self.asked = asked
        return self.rows


def test_jdbc_reads_apply_a_single_bound(spark):
    store = _RecordingStore(spark)
    assert read_jdbc(store, "jdbc:x", "t", start="2026-03-10T02:00:00Z").count() == 2
    assert read_jdbc(store, "jdbc:x", "t", end="2026-03-10T02:00:00Z").count() == 1
    assert store.asked["properties"]["fetchsize"] == "10000"
    with pytest.raises(ValueError):
        read_jdbc(store, "jdbc:x", "t", start="2026-03-10T02:00:00Z", partitions=2)


def test_latest_finds_no_stored_messages_on_kafka(spark):
    assert read_topic(spark, Topic("t", bootstrap_servers="nowhere:1"), "latest").isEmpty()


def test_instants_need_a_zone_but_not_seconds_or_minutes_of_it(spark):
    texts = ["2026-03-01T10:00:00+01", "2026-03-01T10:00Z", "2026-03-01T10:00:00.5+01:00", "2026-03-01T10:00:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_millis(parse_instant(F.col("t")))).collect()
    noon = 1772359200000  # 2026-03-01T10:00:00Z
    assert [r[0] for r in rows] == [noon - 3600000, noon, noon - 3599500, None]
