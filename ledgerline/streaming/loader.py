"""Streaming ledger loader: labelled topic in, ledger rows and rejects out.

Each micro-batch is loaded by ``append_ledger`` inside ``foreachBatch``:
rules per row, rejects apart, first copy per event id, insert-if-absent
against the whole ledger. The load is idempotent, so a batch replayed after a
crash adds nothing. Batches flush on the trigger interval, are capped by
``max_offsets`` (Kafka) or ``max_files`` (file transport), and
``availableNow`` drains the topic and stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline.plans.loads import append_ledger
from ledgerline.sources.topic import Topic, read_topic


Frame = DataFrame | Callable[[], DataFrame]


def _current(frame: Frame | None) -> DataFrame | None:
    return frame() if callable(frame) else frame


def stream_to_ledger(spark: SparkSession, source: Topic, ledger: str, customers: Frame, rejects: str,
                     checkpoint: str,
                     history: Frame | None = None, interval: str | None = None,
                     max_offsets: int | None = None, max_files: int | None = None,
                     before_batch: Callable[[DataFrame], None] | None = None) -> StreamingQuery:
    """Start the loader; returns its streaming query.

    ``history`` holds ledger rows stored elsewhere that count as existing. For a
    loader that keeps running, pass ``customers`` and ``history`` as functions that
    read them: they are called for every batch, so customers who join later are
    known. A frame keeps the files it had when it was made. Customers with a ``joined_at``
    are known to the messages that arrived at that time or later, so batch sizes and
    restarts do not change what is loaded. ``before_batch`` is called with each batch first.
    Without ``interval`` the query drains the topic and stops.
    """
    if max_offsets is not None and source.is_kafka:
        source = Topic(source.name, source.path, source.bootstrap_servers,
                       {**source.options, "maxOffsetsPerTrigger": str(max_offsets)}, source.partitions)
    records = read_topic(spark, source, "earliest", stream=True, max_files_per_trigger=max_files)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        if before_batch is not None:
            before_batch(batch)
        append_ledger(batch.sparkSession, batch, ledger, _current(customers), rejects, history=_current(history))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        records.writeStream.queryName("ledger-loader")
        .foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
