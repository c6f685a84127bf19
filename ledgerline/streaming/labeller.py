"""Streaming labeller: raw topic in, labelled topic out, bad messages aside.

One query serves all outputs. Each micro-batch is decoded and labelled once; the labelled
topic, the rejects and the optional alert feed are then written from that. A batch that is
repeated after a stop leaves out the outputs it had already written, so files get every
message once. Kafka may get the messages of a repeated batch again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators import fraud
from ledgerline.operators import records as rec
from ledgerline.schemas import LABELLED, POSITION, TRANSACTION
from ledgerline.sources.staging import stage_parquet
from ledgerline.sources.storage import stream_name, write_batch
from ledgerline.sources.topic import Topic, place_by_key, publish_batch, read_topic
from ledgerline.workspace import passing_folder

# Envelope columns a labelled record keeps from its raw message. With the
# file transport the record keeps the raw message's position, unless it is
# laid out by key; Kafka assigns new ones.
CARRIED = ["topic", "partition", "offset", "msg_time"]


def label_records(records: DataFrame, probability: float, seed: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Labelled messages, rejects and labelled rows of an envelope frame."""
    return split_labelled(labelled_rows(records, probability, seed))


def labelled_rows(records: DataFrame, probability: float, seed: int) -> DataFrame:
    """Every message, parsed once: its typed fields and label, or its payload and ``reject_reason``."""
    classified = rec.classify_records(records, CARRIED)
    failed = F.col("reject_reason").isNotNull()
    payload = F.when(failed, F.col("_value").cast("string")).alias("payload")
    carried = [c for c in CARRIED if c in records.columns]
    rows = classified.select(*carried, "reject_reason", payload, *rec.typed_fields(TRANSACTION))
    return fraud.flag_by_chance(rows, probability, seed)


def split_labelled(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The outputs of ``labelled_rows``: messages to publish, rejects, and the rows that were labelled."""
    flagged = rows.filter(F.col("reject_reason").isNull()).drop("reject_reason", "payload")
    encoded = rec.encode_records(flagged, "customer_id", LABELLED, ["partition", "offset", "msg_time"])
    rejects = rows.filter(F.col("reject_reason").isNotNull()).select(
        *[c for c in POSITION if c in rows.columns], "payload", "reject_reason"
    )
    return rec.as_message_bytes(encoded), rejects, flagged


def stream_flagging(spark: SparkSession, source: Topic, sink: Topic, rejects: str, probability: float,
                    seed: int, checkpoint: str, alerts: str | None = None, trigger: dict | None = None,
                    partitions: int | None = None, max_files: int | None = None) -> StreamingQuery:
    """Start the labeller.

    ``trigger`` defaults to ``availableNow``: drain what is there, then stop.
    With ``partitions``, a topic kept as files is laid out as a broker would:
    all messages of a customer in one of so many partitions, in the order in
    which they came (see ``place_by_key``).
    """
    # Splitting a Kafka partition over tasks would publish its messages out of order.
    records = read_topic(spark, source, "earliest", stream=True, spread=not source.is_kafka, max_files_per_trigger=max_files)

    stream = stream_name(spark, checkpoint)

    def label_batch(batch: DataFrame, batch_id: int) -> None:
        name = f"{stream}-{batch_id}"
        with passing_folder(batch.sparkSession, "label-batch") as work:
            rows = stage_parquet(labelled_rows(batch, probability, seed), f"{work}/rows")
            messages, bad, flagged = split_labelled(rows)
            if partitions is not None and not sink.is_kafka:
                messages = place_by_key(messages, partitions)
            publish_batch(messages, sink, name)
            write_batch(bad, rejects, name)
            if alerts is not None:
                write_batch(fraud.fraud_alerts(flagged), alerts, name)

    return (
        records.writeStream.queryName("labeller")
        .foreachBatch(label_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def stream_alerts(spark: SparkSession, source: Topic, alerts: str, probability: float, seed: int,
                  checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """The alert feed alone: suspicious transactions of the raw topic."""
    records = read_topic(spark, source, "earliest", stream=True, spread=not source.is_kafka)
    _, _, flagged = label_records(records, probability, seed)
    return (
        fraud.fraud_alerts(flagged).writeStream.format("parquet")
        .queryName("fraud-alert-feed")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start(alerts)
    )
