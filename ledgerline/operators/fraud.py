"""Fraud labelling by a repeatable weighted draw, and alerts for flagged rows.

There is no fraud model: a row is marked suspicious with probability ``p``.
The draw is a hash of seed and event id (see ``ledgerline.functions.draw``), so
a replay, a resent copy or another partitioning gives the same label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.draw import draw_below

SUSPICIOUS = "suspicious"
CLEAN = "clean"
# Reason text stored with every suspicious label.
CHANCE_REASON = "Simulated: Random chance"
# Prefix of an alert line; the event id, amount and customer follow.
ALERT_PREFIX = "FRAUD DETECTED (Simulated): Event ID "


def flag_by_chance(txns: DataFrame, probability: float, seed: int) -> DataFrame:
    """Set ``fraud_status`` and ``fraud_detection_reason`` from the draw.

    Any label already on the rows is replaced. A null event id is clean.
    """
    hit = draw_below(F.col("event_id"), seed, probability)
    return txns.withColumns(
        {
            "fraud_status": F.when(hit, F.lit(SUSPICIOUS)).otherwise(F.lit(CLEAN)),
            "fraud_detection_reason": F.when(hit, F.lit(CHANCE_REASON)).otherwise(
                F.lit(None).cast("string")
            ),
        }
    )


def fraud_alerts(flagged: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One alert per suspicious row: event id, amount, customer and a message."""
    keep = [c for c in (carry if carry is not None else ["partition", "offset"]) if c in flagged.columns]
    message = F.format_string(
        ALERT_PREFIX + "%s, Amount %s, Customer %s",
        F.col("event_id"),
        F.col("amount").cast("string"),
        F.col("customer_id"),
    )
    return flagged.filter(F.col("fraud_status") == SUSPICIOUS).select(
        *keep, "event_id", "amount", "customer_id", message.alias("message")
    )
