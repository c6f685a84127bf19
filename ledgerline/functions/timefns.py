"""Time arithmetic that gives the same answer in every session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 instants with a zone designator, Z or +HH:MM, then +HH alone; seconds and fraction are optional.
ISO_INSTANTS = ["yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]]XXX", "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]]X"]


def parse_instant(text: Column) -> Column:
    """Parse ISO 8601 text that carries ``Z`` or an offset; null otherwise."""
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(form)) for form in ISO_INSTANTS])


def instant(value: str | datetime) -> datetime:
    """A window bound as an aware UTC datetime, from ISO text or a datetime."""
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    text = value.strip().replace("Z", "+00:00")
    parsed = datetime.fromisoformat(text)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=timezone.utc)
    return parsed.astimezone(timezone.utc)


def wall_clock(ts: Column, tz: str = "UTC") -> Column:
    """The local date and time of an instant in ``tz``, as timestamp_ntz.

    It is counted from the epoch. Casts between the two timestamp types would go
    through the session zone, whose clock changes skip or repeat an hour.
    """
    utc = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.unix_micros(ts) * F.lit(timedelta(microseconds=1))
    return utc if tz == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def utc_date(ts: Column) -> Column:
    return F.to_date(wall_clock(ts, "UTC"))


def utc_hour(ts: Column) -> Column:
    return F.hour(wall_clock(ts, "UTC"))


def month_key(ts: Column, tz: str = "UTC") -> Column:
    """Year and month of an instant in ``tz`` as six digits, e.g. ``202602``."""
    local = wall_clock(ts, tz)
    return F.lpad((F.year(local) * 100 + F.month(local)).cast("string"), 6, "0")


def truncate_to_millis(ts: Column) -> Column:
    """Drop the microseconds of an instant (rounding down)."""
    return F.timestamp_millis(F.unix_millis(ts))
