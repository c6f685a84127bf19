"""Merging the small files that many loads leave in the warehouse.

Every load appends a few files to each table. The merged table is written beside the old
one and takes its place at once (see ``storage.replace_table``), so a stop midway leaves
the old files in force. Loads and reads go on with the merged table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.loads import read_warehouse_table, table_folder
from ledgerline.schemas import DIMENSIONS, MONTH_COLUMN, WAREHOUSE
from ledgerline.sources.storage import file_sizes, replace_table

# Most bytes of old files that are merged into one.
FILE_BYTES = 128 << 20

REPORT = "table_name string, yyyymm string, rows_before long, rows_after long, files_before long, files_after long"


def _month(file: str) -> str | None:
    """The month that a file of the fact belongs to; null for a dimension."""
    return next((p.partition("=")[2] for p in file.split("/") if p.startswith(f"{MONTH_COLUMN}=")), None)


def _parts(table: DataFrame) -> dict[str | None, tuple[int, int]]:
    """Files and bytes of each month; a dimension is one part."""
    parts: dict[str | None, tuple[int, int]] = {}
    for file, size in file_sizes(table).items():
        files, total = parts.get(_month(file), (0, 0))
        parts[_month(file)] = (files + 1, total + size)
    return parts


def _rows(table: DataFrame, by_month: bool) -> dict[str | None, int]:
    month = F.col(MONTH_COLUMN).cast("string") if by_month else F.lit(None).cast("string")
    return {row[0]: row[1] for row in table.groupBy(month.alias("month")).count().collect()}


def merge_table(spark: SparkSession, warehouse: str, name: str) -> list[tuple]:
    """Merge the files of one table; rows and files of each of its parts before and after.

    The fact is merged month by month and keeps its order. A table whose files
    are merged already is left as it is.
    """
    fact = name == "fact_txn_events"
    table = read_warehouse_table(spark, warehouse, name)
    parts = _parts(table)
    wanted = {part: -(-size // FILE_BYTES) for part, (_, size) in parts.items()}
    rows = _rows(table, fact)

    def write(folder: str) -> None:
        for part, files in sorted(wanted.items(), key=str):
            some = table.filter(F.col(MONTH_COLUMN) == part).drop(MONTH_COLUMN) if fact else table
            keys = WAREHOUSE[name][2]
            merged = some.repartitionByRange(files, *keys) if files > 1 else some.coalesce(1)
            merged.sortWithinPartitions(*keys).write.parquet(f"{folder}/{MONTH_COLUMN}={part}" if fact else folder)

    if any(parts[part][0] > files for part, files in wanted.items()):
        replace_table(spark, table_folder(warehouse, name), write)
    after = read_warehouse_table(spark, warehouse, name)
    rows_after, parts_after = _rows(after, fact), _parts(after)
    return [(name, part, rows.get(part, 0), rows_after.get(part, 0), parts[part][0], parts_after[part][0]) for part in parts]


def merge_warehouse(spark: SparkSession, warehouse: str) -> DataFrame:
    """Merge the files of the four dimensions and of each month of the fact; one row for each."""
    report = [row for name in [*DIMENSIONS, "fact_txn_events"] for row in merge_table(spark, warehouse, name)]
    return spark.createDataFrame(report, REPORT)
