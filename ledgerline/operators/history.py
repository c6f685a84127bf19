"""What came before a payment, and which customer details were in force when it was made.

One customer may hold any share of the payments. Their payments are therefore ordered within
stretches of time only, and whole stretches enter as one row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.schemas import CUSTOMER_ID_LIMIT, CUSTOMER_VERSIONS

HOUR = 3_600_000_000  # microseconds
DAY = 24 * HOUR


def _stretch(at: Column, length: int) -> Column:
    """The start of the stretch of time that ``at`` lies in, both in microseconds."""
    return at - F.pmod(at, F.lit(length))


def payment_velocity(ledger: DataFrame) -> DataFrame:
    """For every payment, what its customer did strictly before it.

    ``payments_1h`` and ``amount_24h`` count earlier payments up to exactly one hour and 24
    hours back, the amount in the payment's own currency. ``new_device`` is null for a
    payment without a device.

    A look-back of whole hours covers the payment's own hour up to it, the whole hours
    before, and the rest of the hour in which it begins. That rest is the hour's total less
    what came too early, so each payment appears again one hour and 24 hours later to be
    taken off. No task orders more than an hour of a customer's payments, with those moved into it.
    """
    at = F.col("at")
    payments = ledger.select(
        "event_id", "customer_id", "currency", "device_id", "amount", F.unix_micros("timestamp").alias("at")
    ).withColumn("hour", _stretch(at, HOUR))
    here, hour_on, day_on = (F.col("moved") == by for by in (0, HOUR, DAY))
    moved = payments.withColumn("moved", F.explode(F.array(*[F.lit(by) for by in (0, HOUR, DAY)]))).select(
        "customer_id", "currency", "moved", (at + F.col("moved")).alias("at"), (F.col("hour") + F.col("moved")).alias("hour"),
        "amount", *[F.when(here, F.col(c)).alias(c) for c in ("event_id", "device_id")],
    )
    of_customer = Window.partitionBy("customer_id", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    of_currency = Window.partitionBy("customer_id", "hour", "currency").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    within = moved.select(
        "*",
        F.sum(F.when(here, 1).when(hour_on, -1)).over(of_customer).alias("count_within"),
        F.max(F.when(here, at)).over(of_customer).alias("last_within"),
        F.sum(F.when(here, F.col("amount")).when(day_on, -F.col("amount"))).over(of_currency).alias("amount_within"),
    ).filter(here)

    by_hour = Window.partitionBy("customer_id").orderBy("hour")
    hours = payments.groupBy("customer_id", "hour").agg(F.count("*").alias("n"), F.max("at").alias("last")).select(
        "customer_id", "hour", F.sum("n").over(by_hour.rangeBetween(-HOUR, -HOUR)).alias("count_before"),
        F.lag("last").over(by_hour).alias("last_before"),
    )
    money_by_hour = Window.partitionBy("customer_id", "currency").orderBy("hour").rangeBetween(-DAY, -HOUR)
    # A payment's own hour may hold no earlier payment of its currency, but it has a row here.
    money = payments.groupBy("customer_id", "currency", "hour").agg(F.sum("amount").alias("total")).select(
        "customer_id", "currency", "hour", F.sum("total").over(money_by_hour).alias("amount_before")
    )
    devices = payments.filter(F.col("device_id").isNotNull()).groupBy("customer_id", "device_id").agg(F.min("at").alias("first_at"))

    nothing = F.lit(0)
    last = F.coalesce("last_within", "last_before")
    return (
        within.join(hours, ["customer_id", "hour"], "left")
        .join(money, ["customer_id", "hour", "currency"], "left")
        .join(devices, ["customer_id", "device_id"], "left")
        .select(
            "event_id",
            (F.coalesce("count_within", nothing) + F.coalesce("count_before", nothing)).alias("payments_1h"),
            (F.coalesce("amount_within", nothing) + F.coalesce("amount_before", nothing)).cast("decimal(29,4)").alias("amount_24h"),
            F.floor((at - last) / 1_000_000).alias("seconds_since_last"),
            F.when(F.col("device_id").isNotNull(), at == F.col("first_at")).alias("new_device"),
        )
    )


def customer_versions(customers: DataFrame, offers: DataFrame) -> DataFrame:
    """Every version of a customer's name and e-mail, with the time for which it holds.

    The customer table gives the first version, in force since ever (``valid_from`` null). Each
    offer replaces both values when it is received, nulls included; of offers received at
    once the one with the largest ``signup_id`` counts, and one that changes nothing opens no
    version. Offers without a customer id, or with one that the customer table cannot hold, are left out.
    """
    first = customers.select("customer_id", F.lit(None).cast("timestamp").alias("valid_from"), "name", "email")
    fitting = offers.filter(F.char_length("customer_id") <= CUSTOMER_ID_LIMIT)
    later = fitting.groupBy("customer_id", F.col("received_at").alias("valid_from")).agg(
        F.max_by(F.struct("name", "email"), "signup_id").alias("details")
    ).select("customer_id", "valid_from", "details.name", "details.email")
    by_time = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("valid_from"))
    details = F.struct("name", "email")
    changes = first.unionByName(later).withColumn("same", details.eqNullSafe(F.lag(details).over(by_time))).filter(~F.col("same"))
    return changes.select(
        "customer_id", F.row_number().over(by_time).alias("version"), "valid_from",
        F.lead("valid_from").over(by_time).alias("valid_to"), "name", "email",
    )


def count_payments(versions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Versions with ``payments``, the number of their customer's payments while they were in force.

    A version's payments are those before it ends less those before it begins. Whole days
    enter these counts as one row each; only the payments of days on which a version begins are ordered.
    """
    begins = versions.filter(F.col("valid_from").isNotNull()).select(
        "customer_id", "version", F.unix_micros("valid_from").alias("at")
    ).withColumn("day", _stretch(F.col("at"), DAY))
    paid = ledger.select("customer_id", F.unix_micros("timestamp").alias("at")).withColumn("day", _stretch(F.col("at"), DAY))
    totals = paid.groupBy("customer_id", "day").agg(F.count("*").alias("n"))

    marks = begins.select("customer_id", "day").distinct().withColumn("n", F.lit(0).cast("long"))
    by_day = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = totals.unionByName(marks).groupBy("customer_id", "day").agg(F.sum("n").alias("n")).select(
        "customer_id", "day", F.sum("n").over(by_day).alias("days_before")
    )
    near = paid.join(marks.select("customer_id", "day"), ["customer_id", "day"], "left_semi")
    in_day = Window.partitionBy("customer_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    within = near.unionByName(begins, allowMissingColumns=True).withColumn(
        "day_before", F.count_if(F.col("version").isNull()).over(in_day)
    ).filter(F.col("version").isNotNull())
    before = within.join(days, ["customer_id", "day"]).select(
        "customer_id", "version", (F.col("day_before") + F.coalesce("days_before", F.lit(0))).alias("before")
    )
    whole = totals.groupBy("customer_id").agg(F.sum("n").alias("whole"))
    by_version = Window.partitionBy("customer_id").orderBy("version")
    until = F.coalesce(F.lead("before").over(by_version), "whole", F.lit(0))
    return versions.join(before, ["customer_id", "version"], "left").join(whole, "customer_id", "left").withColumn(
        "before", F.coalesce("before", F.lit(0))
    ).withColumn("payments", until - F.col("before")).select(*CUSTOMER_VERSIONS.fieldNames())
