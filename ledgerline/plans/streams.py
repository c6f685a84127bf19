"""Streaming jobs run to completion over the stored topics.

Each job drains its topic with an ``availableNow`` trigger into a new run
folder and returns what its sink holds afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import records as rec
from ledgerline.operators.keys import running_place
from ledgerline.plans import loads
from ledgerline.plans.ledger import join_customers
from ledgerline.plans.messages import PROBABILITY, SEED, labelled_topic, raw_topic
from ledgerline.plans.warehouse import WINDOW_END, WINDOW_START
from ledgerline.schemas import DATED_CUSTOMERS, DEVICE_ALERTS, ENVELOPE_WITH_TIME, FACT_COLUMNS, LABELLED, LEDGER
from ledgerline.sources.storage import read_or_empty
from ledgerline.sources.tables import read_table
from ledgerline.sources.topic import Topic, file_topic, read_topic, write_topic as publish
from ledgerline.streaming.devices import stream_new_devices
from ledgerline.streaming.labeller import stream_alerts, stream_flagging
from ledgerline.streaming.loader import stream_to_ledger
from ledgerline.workspace import run_folder


def _finish(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def run_labeller(spark: SparkSession, folder: str, work: str, probability: float = PROBABILITY,
                 seed: int = SEED, alerts: bool = False) -> Topic:
    """Label the raw topic into a labelled topic under ``work``; the topic."""
    sink = file_topic(work, "payments.labelled")
    _finish(stream_flagging(
        spark, raw_topic(folder), sink, f"{work}/labeller_rejects", probability, seed, f"{work}/checkpoints/labeller",
        alerts=f"{work}/alerts" if alerts else None,
    ))
    return sink


def run_loader(spark: SparkSession, folder: str, work: str, source: Topic) -> DataFrame:
    """Load a labelled topic into a ledger folder under ``work``; the rows added."""
    history = read_table(spark, folder, "ledger")
    _finish(stream_to_ledger(
        spark, source, f"{work}/ledger", read_table(spark, folder, "bank_customers"), f"{work}/loader_rejects",
        f"{work}/checkpoints/loader", history=history,
    ))
    return read_or_empty(spark, f"{work}/ledger", LEDGER)


def label_raw_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled topic the streaming labeller publishes from the raw topic."""
    work = run_folder(spark, "label-stream")
    topic = run_labeller(spark, folder, work)
    published = spark.read.schema(ENVELOPE_WITH_TIME).parquet(topic.path)
    fields = rec.decode_records(published, LABELLED, ["partition", "offset", "key", "value"])
    return fields.select(
        "partition", "offset", F.col("key").cast("string").alias("key"),
        "event_id", "fraud_status", "fraud_detection_reason", F.col("value").cast("string").alias("value"),
    )


def labelled_topic_order(spark: SparkSession, folder: str, partitions: int = 12, max_files: int | None = None,
                         source: Topic | None = None) -> DataFrame:
    """Label the raw topic into one laid out by customer, and show each message's place among its customer's."""
    work = run_folder(spark, "labelled-order")
    sink = file_topic(work, "payments.labelled")
    _finish(stream_flagging(
        spark, source or raw_topic(folder), sink, f"{work}/labeller_rejects", PROBABILITY, SEED, f"{work}/checkpoints",
        partitions=partitions, max_files=max_files,
    ))
    stored = spark.read.parquet(sink.path).filter(F.col("key").isNotNull())
    named = stored.select("raw_partition", "raw_offset", F.col("key").cast("string").alias("customer_id"), "offset")
    return running_place(named, ["customer_id", "raw_partition"], "offset", "place").select(
        F.col("raw_partition").alias("partition"), F.col("raw_offset").alias("offset"), "customer_id", "place"
    )


def load_ledger_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger rows the streaming loader adds from the labelled topic."""
    work = run_folder(spark, "load-stream")
    return run_loader(spark, folder, work, labelled_topic(folder))


def load_as_customers_join(spark: SparkSession, folder: str, max_files: int | None = None,
                           source: Topic | None = None) -> DataFrame:
    """The ledger rows that the loader adds while late customers join the customer table.

    Before each batch, the customers who joined up to its last arrival enter the
    table. Each message is held against the customers as of its own arrival.
    """
    work = run_folder(spark, "load-as-customers-join")
    late = read_table(spark, folder, "late_customers")
    existing = read_table(spark, folder, "bank_customers")

    def admit(batch: DataFrame) -> None:
        latest = batch.agg(F.max("msg_time")).first()[0]
        if latest is not None:
            join_customers(spark, late.filter(F.col("joined_at") <= latest), f"{work}/customers", existing=existing)

    _finish(stream_to_ledger(
        spark, source or labelled_topic(folder), f"{work}/ledger",
        lambda: read_or_empty(spark, f"{work}/customers", DATED_CUSTOMERS).unionByName(existing, allowMissingColumns=True),
        f"{work}/loader_rejects", f"{work}/checkpoints/loader", history=read_table(spark, folder, "ledger"),
        max_files=max_files, before_batch=admit,
    ))
    return read_or_empty(spark, f"{work}/ledger", LEDGER)


def label_and_load_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Labeller and loader chained through a new labelled topic; the rows added."""
    work = run_folder(spark, "label-and-load")
    topic = run_labeller(spark, folder, work)
    return run_loader(spark, folder, work, topic)


def stream_fraud_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The streaming alert feed over the raw topic, read back from its sink."""
    work = run_folder(spark, "alert-feed")
    _finish(stream_alerts(spark, raw_topic(folder), f"{work}/alerts", PROBABILITY, SEED, f"{work}/checkpoints/alerts"))
    return spark.read.parquet(f"{work}/alerts").select(
        "partition", "offset", "event_id", F.col("amount").cast("decimal(19,4)").alias("amount"),
        "customer_id", "message",
    )


def new_device_alerts(spark: SparkSession, folder: str, max_files: int | None = None, source: Topic | None = None) -> DataFrame:
    """The alerts raised for devices that are new to their customer, read back from their table."""
    work = run_folder(spark, "new-devices")
    _finish(stream_new_devices(
        spark, source or raw_topic(folder), read_table(spark, folder, "ledger"), f"{work}/alerts", f"{work}/checkpoint",
        max_files=max_files,
    ))
    return read_or_empty(spark, f"{work}/alerts", DEVICE_ALERTS)


def write_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Republish the labelled topic to a new topic; its messages read back."""
    work = run_folder(spark, "republish")
    sink = file_topic(work, "payments.republished")
    records = read_topic(spark, labelled_topic(folder), "earliest", stream=True, spread=False)
    _finish(publish(records.select("key", "value", "partition", "offset", "msg_time"), sink, f"{work}/checkpoints/topic"))
    return spark.read.schema(ENVELOPE_WITH_TIME).parquet(sink.path).select("key", "value")


def raw_to_warehouse(spark: SparkSession, folder: str, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Label the raw topic, load the ledger, refresh one window; the fact."""
    work = run_folder(spark, "raw-to-warehouse")
    topic = run_labeller(spark, folder, work)
    run_loader(spark, folder, work, topic)
    ledger = loads.ledger_table(spark, f"{work}/ledger", read_table(spark, folder, "ledger"))
    warehouse = f"{work}/warehouse"
    loads.refresh_star(spark, ledger, read_table(spark, folder, "bank_customers"), warehouse, start, end)
    return loads.read_warehouse_table(spark, warehouse, "fact_txn_events").select(*FACT_COLUMNS)
