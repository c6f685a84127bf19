"""Keyed message topics: Kafka, or a folder of Parquet envelope files.

A topic is described by ``Topic``. With ``bootstrap_servers`` it is a Kafka
topic read with Spark's Kafka source (subscribe + starting offsets) and
written with ``acks=all``. Without, it is a file transport: a folder (or one
file) of Parquet rows with the envelope columns ``key, value, topic,
partition, offset`` and ``msg_time``. The file transport serves tests and
offline replays; its stream reads use Spark's file source, whose checkpoint
records which files were consumed.
"""

from __future__ import annotations

import functools
import json
import posixpath
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.schemas import ENVELOPE, ENVELOPE_WITH_TIME
from ledgerline.sources.storage import write_batch

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]
_KAFKA_DELIVERY = {"kafka.acks": "all", "kafka.retries": "5"}


@dataclass(frozen=True)
class Topic:
    """Where a topic lives: a Kafka topic, or a Parquet folder or file.

    ``partitions`` is the number of a Kafka topic's partitions. It is needed to start
    from saved offsets when some partitions have none yet.
    """

    name: str
    path: str | None = None
    bootstrap_servers: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    partitions: int | None = None

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None


def _stream_path(path: str) -> str:
    """A path the file stream source accepts: a single file becomes a glob of itself."""
    if path.endswith(".parquet") and not path.endswith("/"):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def _kafka_reader(reader, topic: Topic, starting: str | dict):
    if isinstance(starting, dict):
        # Kafka wants an offset for every partition; -2 stands for the earliest.
        offsets = dict.fromkeys(range(topic.partitions or 0), -2) | starting
        starting = json.dumps({topic.name: {str(p): o for p, o in sorted(offsets.items())}})
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", topic.bootstrap_servers)
        .option("subscribe", topic.name)
        .option("startingOffsets", starting)
    )
    for k, v in topic.options.items():
        reader = reader.option(k, v)
    return reader


def _kafka_envelope(df: DataFrame) -> DataFrame:
    return df.select(*ENVELOPE_COLUMNS, F.col("timestamp").alias("msg_time"))


def read_topic(spark: SparkSession, source: Topic, starting: str | dict[int, int] = "earliest",
               stream: bool = False, max_files_per_trigger: int | None = None,
               spread: bool = True) -> DataFrame:
    """Envelope rows of a topic, from ``earliest``, ``latest`` or saved offsets by partition.

    As a batch, ``latest`` finds no new messages and returns no rows. As a
    stream the file transport always starts at the earliest file; its
    checkpoint then resumes where the last run stopped. With ``spread``,
    stream batches go to at least as many tasks as the cluster has cores
    (Kafka's ``minPartitions``); turn it off for jobs that do not decode.
    """
    cores = spark.sparkContext.defaultParallelism
    if source.is_kafka:
        if stream:
            reader = _kafka_reader(spark.readStream, source, starting)
            if spread:
                reader = reader.option("minPartitions", str(cores))
            return _kafka_envelope(reader.load())
        if starting == "latest":  # Kafka's batch reader does not start there
            return spark.createDataFrame([], ENVELOPE_WITH_TIME)
        return _kafka_envelope(_kafka_reader(spark.read, source, starting).option("endingOffsets", "latest").load())
    if stream:
        reader = spark.readStream.schema(ENVELOPE_WITH_TIME)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # A file of the transport is read by one task; spread each batch so
        # decoding uses every core. Kafka splits offset ranges instead.
        rows = reader.parquet(_stream_path(source.path))
        return rows.repartition(cores) if spread else rows
    rows = spark.read.schema(ENVELOPE_WITH_TIME).parquet(source.path)
    if isinstance(starting, dict):
        return rows.filter(_from_offsets(starting))
    return rows.filter(F.lit(False)) if starting == "latest" else rows


def read_topic_from_offsets(envelopes: DataFrame, saved: DataFrame) -> DataFrame:
    """Messages at or after each partition's saved offset.

    ``saved`` has ``partition, saved_offset``; a partition without a saved
    offset starts at its earliest message.
    """
    starts = {row["partition"]: row["saved_offset"] for row in saved.collect()}
    return envelopes.filter(_from_offsets(starts)).select(*ENVELOPE_COLUMNS)


def _from_offsets(starts: dict[int, int]) -> Column:
    """Whether a message is at or after its partition's start; files of older messages are skipped by this filter."""
    rest = ~F.col("partition").isin(sorted(starts))
    after = [(F.col("partition") == p) & (F.col("offset") >= o) for p, o in sorted(starts.items()) if o is not None]
    return functools.reduce(Column.__or__, after, rest)


def write_topic(records: DataFrame, sink: Topic, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish ``key, value`` records to a topic, from a streaming frame.

    Kafka writes with ``acks=all`` and retries, and the checkpoint records
    each batch only after the producer has flushed it, so a batch that failed
    half-way is published again and may repeat messages. The file transport
    writes through Spark's file sink, whose commit log makes a restarted
    write add no message twice.
    """
    trigger = trigger or {"availableNow": True}
    if sink.is_kafka:
        writer = (
            records.selectExpr("CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value")
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", sink.bootstrap_servers)
            .option("topic", sink.name)
            .options(**_KAFKA_DELIVERY)
            .option("checkpointLocation", checkpoint)
        )
        for k, v in sink.options.items():
            writer = writer.option(k, v)
        return writer.trigger(**trigger).start()
    rows = records.withColumn("topic", F.lit(sink.name)) if "topic" not in records.columns else records
    return (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start(sink.path)
    )


# Raw partitions that fit into an offset of place_by_key.
_RAW_PARTITIONS = 1024


def place_by_key(messages: DataFrame, partitions: int) -> DataFrame:
    """Give each message the place that it takes in a topic of so many ``partitions``.

    All messages of a key go to one partition. Offsets there rise with the raw offset and
    have gaps, as a broker's may. They follow from the raw position alone, so they do not
    depend on batches or restarts, and nothing is sorted. The raw position moves to
    ``raw_partition`` and ``raw_offset``. Raw topics may have up to 1,024 partitions.
    """
    raw = messages.withColumnsRenamed({"partition": "raw_partition", "offset": "raw_offset"})
    return raw.withColumns({
        "partition": F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"),
        "offset": F.col("raw_offset") * _RAW_PARTITIONS + F.col("raw_partition"),
    })


def publish_batch(messages: DataFrame, sink: Topic, batch: str) -> None:
    """Publish one batch of a stream to a topic; see ``write_topic`` for what each transport promises."""
    if sink.is_kafka:
        writer = messages.select("key", "value").write.format("kafka").options(**_KAFKA_DELIVERY, **sink.options)
        writer.option("kafka.bootstrap.servers", sink.bootstrap_servers).option("topic", sink.name).save()
    else:
        write_batch(messages.withColumn("topic", F.lit(sink.name)), sink.path, batch)


def file_topic(folder: str, name: str) -> Topic:
    """A file-transport topic stored under ``folder``."""
    return Topic(name=name, path=posixpath.join(folder, name))
