"""The repeatable random draw behind the fraud label.

The draw of a row is the first 8 hex digits of md5 over the UTF-8 text
``'<seed>:' + event_id``, read as an unsigned 32-bit integer. A row is drawn
when that number is below ``floor(p * 2^32)``. The draw depends only on the
seed and the event id, so it repeats across runs, replays and partitionings.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw_value(event_id: Column, seed: int) -> Column:
    """The unsigned 32-bit draw of each event id (null for a null id)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), event_id))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def draw_threshold(probability: float) -> int:
    if not 0.0 <= probability <= 1.0:
        raise ValueError(f"probability must lie in [0, 1], got {probability}")
    return math.floor(probability * 2**32)


def draw_below(event_id: Column, seed: int, probability: float) -> Column:
    """True when the row's draw falls below the threshold; false for a null id."""
    hit = draw_value(event_id, seed) < F.lit(draw_threshold(probability))
    return F.coalesce(hit, F.lit(False))
