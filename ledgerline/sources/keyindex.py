"""An index of the keys that a stored table holds, so that a small load need not read the table.

The keys lie in one folder for each hash bucket. A load reads the buckets of its own keys
alone. The index follows the table: it notes which of the table's files it has taken in,
and takes in new ones before it answers. So a stop at any point, before or after the
table was written, is made good by the next load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ledgerline.sources.storage import current_version, data_files, read_or_empty, replace_table, rows_of_files

BUCKETS = 256
_FILES = StructType([StructField("file", StringType())])


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int").alias("bucket")


def _keys(spark: SparkSession, index: str, key: str) -> DataFrame:
    schema = StructType([StructField(key, StringType()), StructField("bucket", IntegerType())])
    return read_or_empty(spark, f"{index}/keys", schema)


def take_in(table: DataFrame, index: str, key: str) -> int:
    """Add the keys of the table's files that the index does not know yet; their number.

    A stop before the files are noted adds their keys again next time, which changes no answer.
    """
    spark = table.sparkSession
    known = {row["file"] for row in read_or_empty(spark, f"{index}/files", _FILES).collect()}
    new = data_files(table) - known
    if new:
        rows = rows_of_files(table, new) if known else table
        rows.select(key, _bucket(key)).repartition("bucket").write.mode("append").partitionBy("bucket").parquet(
            current_version(spark, f"{index}/keys")
        )
        noted = spark.createDataFrame([(name,) for name in sorted(new)], _FILES)
        noted.coalesce(1).write.mode("append").parquet(current_version(spark, f"{index}/files"))
    return len(new)


def stored_keys(table: DataFrame, index: str, wanted: DataFrame, key: str) -> DataFrame:
    """The different keys of ``wanted`` that the stored ``table`` holds.

    ``table`` is read from files as a whole, without a filter. A frame that has no files
    is looked through directly. Keep ``wanted`` in files, so that Spark knows its size
    when it chooses how to join.
    """
    if not table.inputFiles():
        return table.select(key).join(wanted, key, "left_semi").distinct()
    take_in(table, index, key)
    buckets = sorted(row["bucket"] for row in wanted.select(_bucket(key)).distinct().collect())
    keys = _keys(table.sparkSession, index, key).where(F.col("bucket").isin(buckets))
    return keys.select(key).join(wanted, key, "left_semi").distinct()


def merge_index(spark: SparkSession, index: str, key: str) -> None:
    """Merge the files that many small loads leave in the index: one for each bucket."""
    keys = _keys(spark, index, key)
    replace_table(spark, f"{index}/keys", lambda path: keys.distinct().repartition("bucket").write.partitionBy("bucket").parquet(path))
    files = read_or_empty(spark, f"{index}/files", _FILES)
    replace_table(spark, f"{index}/files", lambda path: files.distinct().coalesce(1).write.parquet(path))
