"""The table catalog: the operational tables and the six warehouse tables.

``ensure_tables`` creates what is missing and leaves every existing table as
it is, schema and rows included, so it is safe to run before every job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from ledgerline.schemas import CUSTOMERS, LEDGER, MONTH_COLUMN, WAREHOUSE, ddl

# Warehouse tables in the order they are created and listed.
WAREHOUSE_ORDER = [
    "dim_customer",
    "dim_transaction_type",
    "dim_location",
    "dim_fraud_status",
    "dim_time",
    "fact_txn_events",
]


def table_schemas(customers_table: str = "customers", transactions_table: str = "transactions") -> dict[str, tuple[StructType, list[str]]]:
    """Table name -> (schema, partition columns), operational tables first."""
    specs: dict[str, tuple[StructType, list[str]]] = {
        customers_table: (CUSTOMERS, []),
        transactions_table: (LEDGER, []),
    }
    for name in WAREHOUSE_ORDER:
        schema = WAREHOUSE[name][0]
        if name == "fact_txn_events":
            schema = StructType(schema.fields + [StructField(MONTH_COLUMN, CUSTOMERS["customer_id"].dataType)])
            specs[name] = (schema, [MONTH_COLUMN])
        else:
            specs[name] = (schema, [])
    return specs


def register_existing(spark: SparkSession, database: str, name: str, path: str) -> None:
    """Register stored Parquet data as a catalog table, if the name is free."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` USING parquet LOCATION '{path}'")


def ensure_tables(spark: SparkSession, database: str, location: str,
                  customers_table: str = "customers", transactions_table: str = "transactions") -> list[str]:
    """Create the database and every missing table; return the table names.

    Each table is ``CREATE TABLE IF NOT EXISTS`` with its explicit schema, as a
    Parquet table under ``location``; the fact is partitioned by ``yyyymm``.
    A table that already exists keeps its schema and rows.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    names = []
    for name, (schema, partitions) in table_schemas(customers_table, transactions_table).items():
        names.append(name)
        if spark.catalog.tableExists(f"`{database}`.`{name}`"):
            continue
        partitioned = f" PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({ddl(schema)}) USING parquet"
            f"{partitioned} LOCATION '{location.rstrip('/')}/{name}'"
        )
    return names


def describe_tables(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """One row per table and column: ``table_name, ordinal, column_name, data_type``."""
    rows = []
    for name in names:
        for ordinal, f in enumerate(spark.table(f"`{database}`.`{name}`").schema.fields, start=1):
            rows.append((name, ordinal, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string")
