"""Reading the stored tables of a folder, each with its explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.schemas import CUSTOMERS, ENVELOPE_WITH_TIME, LATE_CUSTOMERS, LEDGER, LOAD_RUNS, SIGNUPS

# Stored table name -> schema, for the tables a folder of this project holds.
TABLE_SCHEMAS: dict[str, StructType] = {
    "raw_messages": ENVELOPE_WITH_TIME,
    "processed_messages": ENVELOPE_WITH_TIME,
    "ledger": LEDGER,
    "bank_customers": CUSTOMERS,
    "customer_signups": SIGNUPS,
    "load_runs": LOAD_RUNS,
    "late_customers": LATE_CUSTOMERS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored Parquet table, bound to its schema by column name."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


def read_messages(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored topic about to be decoded, spread over the cores (see ``spread``)."""
    return spread(read_table(spark, folder, name))


def spread(scan: DataFrame) -> DataFrame:
    """Redistribute a file scan that yields fewer splits than there are cores.

    Decoding JSON is CPU-bound and row-local; a topic stored as a few large
    row groups would otherwise be decoded by a few tasks. A scan of many
    files already has enough splits and is returned unchanged, so on a large
    cluster this adds no shuffle. Call it on a plain scan only: counting the
    splits plans the scan but runs nothing.
    """
    if scan.isStreaming:
        return scan
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() >= cores:
        return scan
    return scan.repartition(cores)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
