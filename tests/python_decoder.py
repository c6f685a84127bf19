"""A plain-Python decoder of message values, written from the decoding rules.

It is slow and runs on the driver over small test tables only; the tests use
it as an independent statement of what the Spark decoder must return.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

TEXT_FIELDS = [
    "event_id", "customer_id", "currency", "from_account", "to_account", "transaction_type",
    "device_id", "ip_address", "location", "authentication_method", "source_platform",
]
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:\d{2})?)$")
LIMIT = Decimal(10) ** 15


class _Duplicate(ValueError):
    pass


def _no_constants(name):
    raise ValueError(f"not strict JSON: {name}")


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Duplicate("repeated key")
    return dict(pairs)


def parse(value: bytes | None):
    """The decoded object, or None when the message is malformed."""
    if value is None or len(value) == 0:
        return None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None
    try:
        obj = json.loads(text, parse_float=Decimal, parse_int=Decimal, parse_constant=_no_constants,
                         object_pairs_hook=_pairs)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def amount(raw) -> Decimal | None:
    if isinstance(raw, bool) or raw is None:
        return None
    if isinstance(raw, Decimal):
        number = raw
    elif isinstance(raw, str):
        try:
            number = Decimal(raw.strip())
        except InvalidOperation:
            return None
        if not number.is_finite():
            return None
    else:
        return None
    rounded = number.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return rounded if abs(rounded) < LIMIT else None


def timestamp(raw) -> dt.datetime | None:
    if not isinstance(raw, str) or not ISO.match(raw):
        return None
    text = raw.replace("Z", "+00:00")
    main, _, rest = text.partition(".")
    if rest:
        digits = re.match(r"\d+", rest).group(0)
        zone = rest[len(digits):]
        text = f"{main}.{(digits + '000000')[:6]}{zone}"
    try:
        parsed = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    return parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)


def decode(obj: dict, fields: list[str]) -> dict:
    out = {}
    for name in fields:
        raw = obj.get(name)
        if name == "amount":
            out[name] = amount(raw)
        elif name == "timestamp":
            out[name] = timestamp(raw)
        elif name == "is_international":
            out[name] = raw if isinstance(raw, bool) else None
        else:
            out[name] = raw if isinstance(raw, str) else None
    return out
