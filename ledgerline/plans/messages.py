"""Jobs over the message topics: reading, decoding, labelling and encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import fraud, monitoring
from ledgerline.operators import records as rec
from ledgerline.operators.ledger import mark_known_customers
from ledgerline.schemas import LABELLED, TRANSACTION
from ledgerline.sources import topic as topics
from ledgerline.sources.tables import read_messages, read_table, table_path
from ledgerline.sources.topic import ENVELOPE_COLUMNS, Topic

SEED = 42
PROBABILITY = 0.1


def raw_topic(folder: str) -> Topic:
    return Topic(name="payments.raw", path=table_path(folder, "raw_messages"))


def labelled_topic(folder: str) -> Topic:
    return Topic(name="payments.labelled", path=table_path(folder, "processed_messages"))


def decoded_raw(spark: SparkSession, folder: str) -> DataFrame:
    return rec.decode_records(read_messages(spark, folder, "raw_messages"), TRANSACTION)


def decoded_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded labelled messages, fraud fields read as text like the rest."""
    return rec.decode_records(read_messages(spark, folder, "processed_messages"), LABELLED)


def read_topic(spark: SparkSession, folder: str, starting: str = "earliest") -> DataFrame:
    """The raw topic as envelope rows, null keys and values kept."""
    return topics.read_topic(spark, raw_topic(folder), starting).select(*ENVELOPE_COLUMNS)


def read_topic_resumed(spark: SparkSession, folder: str, saved: DataFrame) -> DataFrame:
    """The raw topic from saved per-partition offsets onward."""
    return topics.read_topic_from_offsets(read_table(spark, folder, "raw_messages"), saved)


def decode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transactions of the raw topic; malformed messages give no row."""
    return decoded_raw(spark, folder).drop("topic")


def split_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw message, flagged malformed or not, with the reason."""
    return rec.malformed_flags(read_messages(spark, folder, "raw_messages"))


def flag_by_chance(spark: SparkSession, folder: str, probability: float = PROBABILITY, seed: int = SEED) -> DataFrame:
    """Decoded labelled messages relabelled by the repeatable draw."""
    flagged = fraud.flag_by_chance(decoded_labelled(spark, folder), probability, seed)
    return flagged.select("partition", "offset", "event_id", "fraud_status", "fraud_detection_reason")


def fraud_alerts(spark: SparkSession, folder: str, probability: float = PROBABILITY, seed: int = SEED) -> DataFrame:
    """One alert per suspicious raw message, repeats included."""
    flagged = fraud.flag_by_chance(decoded_raw(spark, folder), probability, seed)
    return fraud.fraud_alerts(flagged)


def encode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded labelled messages re-encoded as key and JSON value text."""
    return rec.encode_records(decoded_labelled(spark, folder), "customer_id", LABELLED, ["partition", "offset"])


def fraud_flag_rate(spark: SparkSession, folder: str, probability: float = PROBABILITY, seed: int = SEED) -> DataFrame:
    """Per UTC day, the share of distinct raw events the draw marks suspicious."""
    flagged = fraud.flag_by_chance(decoded_raw(spark, folder), probability, seed)
    return monitoring.flag_rate_by_day(flagged)


def topic_partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition of both topics: counts, offset range and gaps, arrivals."""
    both = read_table(spark, folder, "raw_messages").unionByName(read_table(spark, folder, "processed_messages"))
    return monitoring.topic_partition_summary(both)


def check_customer_fk(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each decoded labelled message names a stored customer."""
    marked = mark_known_customers(decoded_labelled(spark, folder), read_table(spark, folder, "bank_customers"))
    return marked.select("partition", "offset", "customer_id", "known")


def orphan_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids of labelled messages without a customer row."""
    return monitoring.orphan_customers(decoded_labelled(spark, folder), read_table(spark, folder, "bank_customers"))


def duplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids repeated in labelled messages or already in the ledger."""
    return monitoring.duplicate_events(decoded_labelled(spark, folder), read_table(spark, folder, "ledger"))


# ----------------------------------------- the same results in plain SQL (DuckDB)

# The raw topic's envelope rows as stored.
READ_TOPIC_SQL = 'SELECT key, value, topic, partition, "offset" FROM raw_messages'

# Per topic partition of both topics: counts, offset range and gaps, arrivals.
TOPIC_PARTITION_SUMMARY_SQL = """
WITH m AS (SELECT * FROM raw_messages UNION ALL SELECT * FROM processed_messages)
SELECT topic, partition, count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       count(*) FILTER (WHERE value IS NULL) AS null_values, count(*) FILTER (WHERE key IS NULL) AS null_keys,
       min(msg_time) AS first_arrival, max(msg_time) AS last_arrival
FROM m GROUP BY topic, partition
"""
