"""Bounded, parallel reads of a relational table over JDBC.

The window ``[start, end)`` is cut into half-open sub-ranges, one predicate
per read partition. Sub-ranges tile the window exactly, so no boundary row is
read twice or lost, and the database filters each slice itself.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.timefns import instant


def split_bounds(start, end, partitions: int) -> list[tuple[datetime, datetime]]:
    """``partitions`` consecutive half-open sub-ranges covering ``[start, end)``."""
    lo, hi = instant(start), instant(end)
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    if hi <= lo:
        return [(lo, hi)]
    step = (hi - lo) / partitions
    cuts = [lo + step * i for i in range(partitions)] + [hi]
    return [(cuts[i], cuts[i + 1]) for i in range(partitions)]


def _sql_time(t: datetime) -> str:
    return t.strftime("%Y-%m-%d %H:%M:%S.%f")


def range_predicates(column: str, start, end, partitions: int) -> list[str]:
    """SQL predicates, one per read partition, on UTC timestamp literals."""
    return [
        f"{column} >= TIMESTAMP '{_sql_time(a)}' AND {column} < TIMESTAMP '{_sql_time(b)}'"
        for a, b in split_bounds(start, end, partitions)
    ]


def read_jdbc(spark: SparkSession, url: str, table: str, start=None, end=None, partitions: int = 1,
              column: str = "timestamp", properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` over JDBC, optionally bounded to ``start <= column < end``.

    With both bounds the read is split into ``partitions`` parallel range queries;
    more than one needs both. The bounds that are given are also kept as filters on
    the result, so the rows do not depend on how the read was split.
    """
    if partitions > 1 and (start is None or end is None):
        raise ValueError("a read in several partitions needs start and end")
    # Without a fetch size, some drivers hold a task's whole result in memory.
    props = {"fetchsize": "10000"} | dict(properties or {})
    if url.startswith("jdbc:postgresql"):
        props.setdefault("sessionInitStatement", "SET TIME ZONE 'UTC'")
    if start is None or end is None:
        frame = spark.read.jdbc(url, table, properties=props)
    else:
        ranges = range_predicates(column, start, end, partitions)
        frame = spark.read.jdbc(url, table, predicates=ranges, properties=props)
    if start is not None:
        frame = frame.filter(F.col(column) >= F.lit(instant(start)))
    if end is not None:
        frame = frame.filter(F.col(column) < F.lit(instant(end)))
    return frame


def read_store_window(spark: SparkSession, store: str, table: str, start, end, partitions: int = 1,
                      column: str = "timestamp", schema=None) -> DataFrame:
    """A time-bounded read of a table from a JDBC URL or a Parquet path.

    A ``jdbc:`` store is read with ``read_jdbc``. Any other store is a Parquet
    table, where the window filter is pushed into the scan and row groups
    outside the window are skipped by their statistics; its read is already
    split by file ranges, so ``partitions`` applies to JDBC stores only.
    """
    if store.startswith("jdbc:"):
        return read_jdbc(spark, store, table, start, end, partitions, column)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    frame = reader.parquet(store)
    return frame.filter((F.col(column) >= F.lit(instant(start))) & (F.col(column) < F.lit(instant(end))))
