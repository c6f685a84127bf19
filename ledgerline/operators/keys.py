"""Key-based row selection: first row per key, and insert-if-absent.

These stand in for a primary key and ``ON CONFLICT DO NOTHING`` on tables that
have neither (Parquet folders). Null keys compare as equal to each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the smallest ``order`` for every key (null keys grouped).

    One aggregate keeps, per key, the whole row with the least ``order``
    (``min_by`` of a struct). It combines partially before the shuffle, so a
    hot key is reduced to one row per input partition and never sorted whole
    in one task, and the input is read once. ``order`` should be unique
    within a key.
    """
    rest = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order]))
    firsts = df.groupBy(*keys).agg(picked.alias("_first"))
    return firsts.select(*[F.col(k) for k in keys], *[F.col(f"_first.{c}").alias(c) for c in rest]).select(
        *df.columns
    )


def first_attributes(df: DataFrame, key: str | list[str], attributes: list[str], order: list[str]) -> DataFrame:
    """One row per key with the attributes of its smallest ``order`` row.

    ``min_by`` over a struct aggregates partially before the shuffle, so a hot
    key costs one partial row per input partition, not all of its rows.
    Null keys form a group of their own.
    """
    keys = [key] if isinstance(key, str) else list(key)
    picked = F.min_by(F.struct(*[F.col(a) for a in attributes]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(picked.alias("_first")).select(
        *keys, *[F.col(f"_first.{a}").alias(a) for a in attributes]
    )


def _conjunction(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


def absent_from(new: DataFrame, existing: DataFrame, keys: list[str], narrow: bool = False) -> DataFrame:
    """Rows of ``new`` whose key (null-safe) is not in ``existing``.

    ``narrow`` first cuts a large ``existing`` down to the keys of ``new`` by a
    semi-join. When ``new`` is read from small files, Spark broadcasts its keys,
    so the stored table is scanned but not shuffled.
    """
    stored = existing.select(*keys)
    if narrow:
        wanted = new.select(*keys).distinct().alias("_wanted")
        condition = _conjunction([stored[k].eqNullSafe(F.col(f"_wanted.{k}")) for k in keys])
        stored = stored.join(wanted, condition, "left_semi")
    left = new.alias("_new")
    other = stored.alias("_old")
    condition = _conjunction([F.col(f"_new.{k}").eqNullSafe(F.col(f"_old.{k}")) for k in keys])
    return left.join(other, condition, "left_anti")


def insert_if_absent(new: DataFrame, existing: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The rows to add so each key is stored once, first arrival winning.

    Within ``new`` the row with the smallest ``order`` wins; a key already in
    ``existing`` is never added again, and existing rows are never updated.
    """
    return absent_from(first_per_key(new, keys, order), existing, keys)


def running_place(rows: DataFrame, keys: list[str], order: str, out: str, stretch: int = 1 << 30) -> DataFrame:
    """Number the rows of each key from 1 by ``order``, a whole number that differs within the key.

    A key may hold any share of the rows. Its rows are numbered in stretches of
    ``order``, and the rows of earlier stretches are added from their counts, so
    no task sorts more than one stretch of a key. Keys must not be null.
    """
    cut = rows.withColumn("_stretch", F.floor(F.col(order) / stretch))
    earlier = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = cut.groupBy(*keys, "_stretch").agg(F.count("*").alias("_rows"))
    before = counts.select(*keys, "_stretch", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*keys, "_stretch").orderBy(order))
    return cut.withColumn("_within", within).join(before, [*keys, "_stretch"]).select(
        *rows.columns, (F.col("_before") + F.col("_within")).alias(out)
    )
