"""Sharding by weighted rendezvous hashing.

Every record draws a number for each shard from a hash of its key and the shard,
and goes to the shard with the least draw. A shard's draws depend on nothing but
the key, so one more shard takes records only into itself, and a removed one
gives up only its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.numbering import number_rows
from ledgerline.sources.tables import read_table


def _draw(key: str, shard: int, weight: float) -> Column:
    """An exponential draw of rate ``weight``: the least of several is shard i's with chance w_i / sum(w)."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), F.col(key)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return F.struct((-F.ln(uniform) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard"))


def shard_of(key: str, weights: list[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, of a record with this key.

    Shards receive records in proportion to their weights; a weight of 0 shuts a
    shard. Records with equal keys, and all with a null key, share a shard.
    """
    draws = [_draw(key, i, w) for i, w in enumerate(weights) if w > 0]
    if not draws or min(weights) < 0:
        raise ValueError("weights must not be negative, and one must be above 0")
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(records: DataFrame, key: str, weights: list[float], out: str = "shard") -> DataFrame:
    """``records`` with the column ``out``; nothing is shuffled."""
    return records.withColumn(out, shard_of(key, weights))


def shard_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Place every document in one of equal shards and give it a slot there.

    ``slot`` counts from 0 without gaps in each shard, ``size`` is the text's
    UTF-8 length plus one separator (a null text has length 0), and
    ``grown_shard`` is where the document goes if a shard is added.
    """
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")
    )
    placed = assign_shards(documents, "doc_id", [1.0] * shards)
    placed = assign_shards(placed, "doc_id", [1.0] * (shards + 1), "grown_shard")
    return number_rows(placed, "shard", "slot").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
