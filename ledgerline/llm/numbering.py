"""Gapless row numbers inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, group: str, out: str, blocks: int = 4096) -> DataFrame:
    """``rows`` with ``out``: 0, 1, 2, ... inside each ``group``, repeatable from run to run.

    A group may hold any share of the rows. It is cut into ``blocks`` by a hash
    of the whole row; rows are numbered inside their block, and a running total
    over the blocks gives each block its first number. Rows that are equal in
    every column are counted before the shuffle and share one run of numbers.
    The totals, at most ``blocks`` rows per group, are the only thing that is
    ordered across blocks. Null is a group of its own. Keep ``rows`` narrow:
    every column takes part in the shuffle.
    """
    columns = rows.columns
    block = F.pmod(F.xxhash64(*columns), F.lit(blocks))
    totals = rows.groupBy(F.col(group).alias("_group"), block.alias("_block")).agg(F.count("*").alias("_size"))
    before = Window.partitionBy("_group").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select("_group", "_block", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first"))

    runs = rows.groupBy(*columns).agg(F.count("*").alias("_copies")).withColumn("_in", block)
    within = (
        Window.partitionBy(group, "_in").orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = runs.withColumn("_before", F.coalesce(F.sum("_copies").over(within), F.lit(0)))
    start = F.col("_first") + F.col("_before")
    return placed.join(
        firsts, placed[group].eqNullSafe(firsts["_group"]) & (placed["_in"] == firsts["_block"])
    ).select(*columns, F.explode(F.sequence(start, start + F.col("_copies") - 1)).alias(out))
