"""Live alerts for payments from a device that is new to the customer.

A device is known when the ledger held it for that customer as the stream first started, or
when an alert was raised for it since. The ledger's devices are kept beside the checkpoint,
so that a ledger which grows with the same payments does not silence a stream that lags behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerline.operators import records as rec
from ledgerline.operators.keys import absent_from, first_per_key
from ledgerline.schemas import DEVICE_ALERTS, TRANSACTION
from ledgerline.sources.staging import stage_parquet
from ledgerline.sources.storage import current_version, read_or_empty, replace_table, stream_name, write_batch
from ledgerline.sources.topic import Topic, read_topic
from ledgerline.workspace import passing_folder

PAIR = ["customer_id", "device_id"]
_READ = StructType([f for f in TRANSACTION.fields if f.name in ["event_id", *PAIR]])


def _kept(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """``rows`` as they were when this was first asked for at ``path``."""
    if current_version(spark, path) == path:
        replace_table(spark, path, rows.write.parquet)
    return read_or_empty(spark, path, rows.schema)


def stream_new_devices(spark: SparkSession, source: Topic, ledger: DataFrame, alerts: str, checkpoint: str,
                       trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Start the alert feed: one row in ``alerts`` for each customer and device seen together for the first time.

    Both ids are compared as exact text, and messages that lack one raise nothing. An alert
    names the first message with the pair and the number of devices the ledger knew of the customer.
    """
    both = F.col("customer_id").isNotNull() & F.col("device_id").isNotNull()
    known = _kept(spark, f"{checkpoint}.known/devices", ledger.filter(both).select(*PAIR).distinct())
    numbers = _kept(spark, f"{checkpoint}.known/numbers", known.groupBy("customer_id").agg(F.count("*").alias("known_devices")))
    stream = stream_name(spark, checkpoint)

    def alert(batch: DataFrame, batch_id: int) -> None:
        named = rec.decode_records(batch, _READ, ["partition", "offset"]).filter(both)
        with passing_folder(spark, "device-batch") as work:
            pairs = stage_parquet(first_per_key(named, PAIR, ["partition", "offset"]), f"{work}/pairs")
            unknown = absent_from(pairs, known, PAIR, narrow=True)
            fresh = absent_from(unknown, read_or_empty(spark, alerts, DEVICE_ALERTS), PAIR, narrow=True)
            numbered = fresh.join(numbers, "customer_id", "left").fillna(0, ["known_devices"])
            write_batch(numbered.select(*DEVICE_ALERTS.fieldNames()), alerts, f"{stream}-{batch_id}")

    return (
        read_topic(spark, source, "earliest", stream=True, max_files_per_trigger=max_files)
        .writeStream.queryName("new-devices")
        .foreachBatch(alert)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
