"""Strict JSON decoding of message values with built-in Spark expressions.

A value is accepted only when it is valid UTF-8 and exactly one strict JSON
object (double quotes only, nothing after it). Spark's parser stops after the
first complete value, so the text is parsed inside a wrapper with a fixed
sentinel, ``[s,"<sentinel>"]``: the message is one complete strict value
exactly when the wrapper parses to two elements and the second is the
sentinel. Any text after the value either breaks the parse or displaces the
sentinel. One parse per message serves the check and every field.

Fields are read from the variant by exact name. A text field must be a JSON
string and a flag a JSON boolean; anything else becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.timefns import parse_instant
from ledgerline.schemas import AMOUNT

# JSON whitespace before the opening brace of an object.
_OBJECT_START = r"^[ \t\r\n]*\{"
# Closing element appended to every message before parsing.
SENTINEL = "ledgerline-end-of-message-5f0c2a9e41d7"


def _text(value: Column) -> Column:
    return value.cast("string")


def parsed_object(value: Column) -> Column:
    """The message parsed inside ``[...,"<sentinel>"]`` as a variant.

    Fields are ``$[0].name``. Null when the wrapped text is not strict JSON
    (single quotes, truncation, repeated keys). Use with ``malformed_reason``.
    """
    wrapped = F.concat(F.lit("["), _text(value), F.lit(f',"{SENTINEL}"]'))
    return F.try_parse_json(wrapped)


def malformed_reason(value: Column, parsed: Column) -> Column:
    """Why a message value is not one strict JSON object, or null when it is.

    ``parsed`` must be ``parsed_object(value)``, computed once per row.
    """
    complete = (
        parsed.isNotNull()
        & (F.try_variant_get(parsed, "$[1]", "string") == F.lit(SENTINEL))
        & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    )
    return (
        F.when(value.isNull(), F.lit("null value"))
        .when(F.length(value) == 0, F.lit("empty value"))
        .when(~F.is_valid_utf8(value), F.lit("invalid utf-8"))
        .when(~F.coalesce(complete, F.lit(False)), F.lit("invalid json"))
        .when(~_text(value).rlike(_OBJECT_START), F.lit("not a json object"))
    )


def _field(parsed: Column, name: str) -> Column:
    return F.try_variant_get(parsed, f"$[0].{name}", "variant")


def _is_type(field: Column, type_name: str) -> Column:
    return F.schema_of_variant(field) == F.lit(type_name)


def json_field_text(parsed: Column, name: str) -> Column:
    """A JSON string field as exact text; absent, null or non-string gives null."""
    field = _field(parsed, name)
    return F.when(_is_type(field, "STRING"), F.try_variant_get(field, "$", "string"))


def json_field_boolean(parsed: Column, name: str) -> Column:
    """A JSON true or false; anything else gives null."""
    field = _field(parsed, name)
    return F.when(_is_type(field, "BOOLEAN"), F.try_variant_get(field, "$", "boolean"))


def json_field_amount(parsed: Column, name: str = "amount") -> Column:
    """A JSON number, or a string holding a decimal number, as decimal(19,4).

    The decimal text is rounded half away from zero to 4 places; a value whose
    rounded magnitude reaches 10^15 does not fit and gives null.
    """
    field = _field(parsed, name)
    return F.try_variant_get(field, "$", "string").try_cast(AMOUNT.simpleString())


def json_field_timestamp(parsed: Column, name: str = "timestamp") -> Column:
    """ISO 8601 text with ``Z`` or an offset, as an instant; otherwise null."""
    return parse_instant(json_field_text(parsed, name))
