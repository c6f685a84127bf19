"""Staging folders: overwrite with a frame, then read it back with its schema."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stage_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet folder ``path`` with ``df`` and read it back.

    The read uses the frame's own schema, so decimals, microsecond timestamps
    and nulls come back unchanged, and nothing of an older content remains.
    The returned frame reads the written files, which also cuts the lineage.
    """
    schema = df.schema
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)
