"""Ledger rules: conform rows to ledger types, check the column rules and the
customer reference, and pick the rows a batch adds.

The ledger is insert-only and keyed by ``event_id``. The rules are applied row
by row: a failing row is set aside with a reason and never affects another.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.timefns import instant
from ledgerline.operators.keys import insert_if_absent as _insert_if_absent
from ledgerline.schemas import AMOUNT, LABELLED, LEDGER, LENGTH_LIMITS, REQUIRED_COLUMNS

POSITION_ORDER = ["partition", "offset"]


def _coerced(name: str, data_type, present: set[str]) -> Column:
    if name not in present:
        return F.lit(None).cast(data_type).alias(name)
    return F.col(name).try_cast(data_type.simpleString()).alias(name)


def conform_ledger(txns: DataFrame, now: datetime | str | None = None,
                   carry: list[str] | None = None) -> DataFrame:
    """The 17 ledger columns in ledger order, bound by name and coerced.

    A column the input lacks is null; a value that does not convert is null.
    ``ingestion_timestamp`` is ``now`` when given, else the query's time.
    """
    present = set(txns.columns)
    keep = [c for c in (carry if carry is not None else ["topic", "partition", "offset"]) if c in present]
    stamp = F.lit(instant(now)) if now is not None else F.current_timestamp()
    return txns.select(
        *keep,
        *[_coerced(f.name, f.dataType, present) for f in LABELLED.fields],
        stamp.alias("ingestion_timestamp"),
    )


def constraint_failure(amount_type=AMOUNT) -> Column:
    """The first ledger rule a row breaks, or null when it keeps all of them.

    Required columns must be present, text must fit its length limit in code
    points, and the amount must fit ``decimal(19,4)``. Values are not checked
    against lists, so any currency of up to three characters is accepted.
    """
    reason = None
    for name in REQUIRED_COLUMNS:
        value = F.col(name).try_cast(amount_type.simpleString()) if name == "amount" else F.col(name)
        test = value.isNull()
        label = F.lit(f"{name} is required")
        reason = F.when(test, label) if reason is None else reason.when(test, label)
    for name, limit in LENGTH_LIMITS.items():
        reason = reason.when(F.char_length(F.col(name)) > limit, F.lit(f"{name} longer than {limit}"))
    return reason


def check_constraints(txns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that keep every ledger rule, and the rest with ``reject_reason``."""
    marked = txns.withColumn("reject_reason", constraint_failure())
    good = marked.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    bad = marked.filter(F.col("reject_reason").isNotNull())
    return good, bad


def mark_constraints(txns: DataFrame) -> DataFrame:
    """Add ``accepted`` and ``reason`` (null when accepted) to every row."""
    return txns.withColumn("reason", constraint_failure()).withColumn(
        "accepted", F.col("reason").isNull()
    )


def _customer_ids(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()


def mark_known_customers(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``known``: the customer id equals, exactly, a stored customer's id.

    The join shuffles both sides on ``customer_id``; adaptive execution splits
    the partition of a hot customer, and broadcasts the customers only when
    their measured size is under the session's broadcast threshold.
    """
    ids = _customer_ids(customers).withColumn("_known", F.lit(True))
    joined = txns.join(ids, on="customer_id", how="left")
    return joined.withColumn("known", F.coalesce(F.col("_known"), F.lit(False))).drop("_known")


def check_customer_fk(txns: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose customer exists, and the orphans, by semi and anti join."""
    ids = _customer_ids(customers)
    return (
        txns.join(ids, on="customer_id", how="left_semi"),
        txns.join(ids, on="customer_id", how="left_anti"),
    )


def rows_to_insert(candidates: DataFrame, ledger: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Accepted rows to append: first copy per ``event_id``, absent from the ledger."""
    return _insert_if_absent(candidates, ledger.select("event_id"), ["event_id"], order or POSITION_ORDER)


def ledger_columns(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER.fields])
