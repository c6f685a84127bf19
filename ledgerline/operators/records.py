"""Message codecs: decode JSON values to typed rows, set malformed messages
aside, and encode rows back to key and value pairs.

Envelope columns (``topic``, ``partition``, ``offset``) travel with every row
when present, so rejects and first-wins can refer to a message's position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType, TimestampType

from ledgerline.functions.jsonfields import (
    json_field_amount,
    json_field_boolean,
    json_field_text,
    json_field_timestamp,
    malformed_reason,
    parsed_object,
)
from ledgerline.functions.timefns import wall_clock
from ledgerline.schemas import AMOUNT, LABELLED, POSITION, TRANSACTION

_PARSED = "_parsed"
_REASON = "reject_reason"

# JSON rendering of timestamps in encoded messages: ISO 8601 in UTC with a Z
# suffix, with microseconds only when the instant has a fraction of a second.


def _carried(df: DataFrame, carry: list[str]) -> list[str]:
    return [c for c in carry if c in df.columns]


def classify_records(records: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Every message with its parse and ``reject_reason`` (null when decodable).

    ``carry`` lists columns kept beside the parse; by default the position
    columns and ``value``.
    """
    keep = _carried(records, carry if carry is not None else POSITION + ["value"])
    parsed = parsed_object(F.col("value"))
    # A one-row generator makes the parse a barrier: filters on fields read
    # from it stay above it instead of being pushed into the scan with the
    # parse inlined into every condition, so each message is parsed once.
    staged = records.select(
        *keep, F.inline(F.array(F.struct(F.col("value").alias("_value"), parsed.alias(_PARSED))))
    )
    return staged.withColumn(_REASON, malformed_reason(F.col("_value"), F.col(_PARSED)))


def _field_expr(name: str, data_type) -> Column:
    parsed = F.col(_PARSED)
    if data_type == AMOUNT:
        return json_field_amount(parsed, name).alias(name)
    if isinstance(data_type, TimestampType):
        return json_field_timestamp(parsed, name).alias(name)
    if isinstance(data_type, BooleanType):
        return json_field_boolean(parsed, name).alias(name)
    return json_field_text(parsed, name).alias(name)


def typed_fields(schema: StructType) -> list[Column]:
    """Expressions reading each schema field from the parse, by exact name."""
    return [_field_expr(f.name, f.dataType) for f in schema.fields]


def decode_classified(classified: DataFrame, schema: StructType = TRANSACTION,
                      carry: list[str] | None = None) -> DataFrame:
    """Typed rows of the decodable messages of a ``classify_records`` frame."""
    keep = _carried(classified, carry if carry is not None else POSITION)
    good = classified.filter(F.col(_REASON).isNull())
    return good.select(*keep, *typed_fields(schema))


def decode_records(records: DataFrame, schema: StructType = TRANSACTION,
                   carry: list[str] | None = None) -> DataFrame:
    """Typed transaction rows from UTF-8 JSON message values.

    Malformed messages give no row. Fields are bound by name: unknown keys are
    dropped and absent or wrongly typed fields are null. Use ``LABELLED`` as
    the schema for the labelled topic.
    """
    keep = _carried(records, carry if carry is not None else POSITION)
    return decode_classified(classify_records(records, keep), schema, keep)


def split_malformed(records: DataFrame, schema: StructType = TRANSACTION,
                    carry: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Decoded rows, and the rejects table of the malformed messages.

    Rejects have ``topic, partition, offset, payload, reject_reason``; the
    payload is the value as text, null for a null value.
    """
    keep = _carried(records, carry if carry is not None else POSITION)
    classified = classify_records(records, keep)
    good = decode_classified(classified, schema, keep)
    rejects = classified.filter(F.col(_REASON).isNotNull()).select(
        *[c for c in POSITION if c in keep],
        F.col("_value").cast("string").alias("payload"),
        F.col(_REASON),
    )
    return good, rejects


def malformed_flags(records: DataFrame) -> DataFrame:
    """One row per message: its position, ``malformed`` and the ``reason``."""
    classified = classify_records(records, POSITION)
    return classified.select(
        *POSITION,
        F.col(_REASON).isNotNull().alias("malformed"),
        F.col(_REASON).alias("reason"),
    )


def encode_records(txns: DataFrame, key: str = "customer_id", schema: StructType = LABELLED,
                   carry: list[str] | None = None) -> DataFrame:
    """Key and JSON value pairs, as text, keyed by ``key``.

    Every schema field appears in the JSON, nulls as JSON null; timestamps are
    ISO 8601 UTC text and amounts JSON numbers.
    """
    keep = _carried(txns, carry if carry is not None else POSITION)
    body = F.struct(*[_json_ready(f.name, f.dataType) for f in schema.fields])
    value = F.to_json(body, {"ignoreNullFields": "false"})
    return txns.select(*keep, F.col(key).alias("key"), value.alias("value"))


def iso_utc_text(ts: Column) -> Column:
    """An instant as ISO 8601 UTC text, independent of the session zone."""
    date_and_time = F.replace(F.substring_index(wall_clock(ts).cast("string"), ".", 1), F.lit(" "), F.lit("T"))
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros == 0, "").otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.concat(date_and_time, fraction, F.lit("Z"))


def _json_ready(name: str, data_type) -> Column:
    if isinstance(data_type, TimestampType):
        return iso_utc_text(F.col(name)).alias(name)
    return F.col(name)


def as_message_bytes(encoded: DataFrame) -> DataFrame:
    """Cast text key and value to the binary columns a topic sink takes."""
    return encoded.withColumn("key", F.col("key").cast("binary")).withColumn(
        "value", F.col("value").cast("binary")
    )
