"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table, bucketed and sorted by digest, with one row for
every distinct text seen so far. A new batch is reduced to its distinct digests,
which a sort-merge anti-join holds against the index without moving the index;
what is new is appended. Later batches thus find the texts of earlier ones.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.storage import path_exists
from ledgerline.sources.tables import read_table
from ledgerline.workspace import run_folder

# Space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = [" ", "\t", "\n", "\x0b", "\x0c", "\r"]


def text_digest(text: str = "text") -> Column:
    """SHA-256, in hex, of a text without its white space; a null text counts as empty."""
    bare = F.coalesce(F.col(text), F.lit(""))
    for character in WHITESPACE:
        bare = F.replace(bare, F.lit(character), F.lit(""))
    return F.sha2(bare, 256)


def open_index(spark: SparkSession, path: str, buckets: int | None = None) -> str:
    """Declare the index stored at ``path``, new or old, and return its table name.

    The number of ``buckets`` is fixed when the index is first made, by default as the
    session's number of shuffle partitions, and is kept beside the index. An old index
    is opened with its own number; asking for another is an error.
    """
    layout = f"{path.rstrip('/')}.layout"
    if path_exists(spark, layout):
        made_with = spark.read.parquet(layout).first()["buckets"]
        if buckets not in (None, made_with):
            raise ValueError(f"the index has {made_with} buckets, not {buckets}")
        buckets = made_with
    else:
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(layout)
    table = f"digest_index_{hashlib.md5(path.encode()).hexdigest()[:16]}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (digest STRING, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
    )
    return table


def deduplicate(documents: DataFrame, index_path: str, buckets: int | None = None) -> DataFrame:
    """Decide for each of ``documents`` (doc_id, text) whether it stays, and extend the index.

    Of equal texts, white space aside, the one with the most characters stays,
    then the one with the smallest doc_id, unless an earlier batch brought the
    text in. Returns doc_id, text_sha256, keep_id (the document that stands for
    the text in the index), group_size (copies in this batch) and kept. A batch
    that is repeated after a failure gets the same answers. Null and empty texts
    are equal. Repeated rows with one doc_id get one answer, and
    ``drop_copies`` leaves one of them; a row without a doc_id stays only where
    no copy has one.
    """
    spark = documents.sparkSession
    work = run_folder(spark, "exact-dedup")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    length = F.char_length(F.coalesce("text", F.lit("")))
    digests = stored(documents.select("doc_id", length.alias("n"), text_digest().alias("digest")), "digests")
    best = F.struct(-F.col("n"), F.col("doc_id").isNull(), F.col("doc_id"))
    texts = digests.groupBy("digest").agg(F.min_by("doc_id", best).alias("keep_id"), F.count("*").alias("copies"))

    index = open_index(spark, index_path, buckets)
    new = stored(texts.join(spark.table(index), "digest", "left_anti"), "new")
    new.select("digest", "keep_id").repartition("digest").write.insertInto(index)
    answers = texts.drop("keep_id").join(spark.table(index), "digest")
    # Stored, so that the join below shuffles both sides and a text with many copies can be split.
    answers = stored(answers, "answers")
    spark.sql(f"DROP TABLE {index}")  # the declaration only: its files stay
    return digests.join(answers, "digest").select(
        "doc_id",
        F.col("digest").alias("text_sha256"),
        "keep_id",
        F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
    )


def drop_copies(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``documents`` that ``decisions`` keeps, one for each text, with all their columns."""
    kept = decisions.where("kept").select(F.col("doc_id").alias("id"), F.col("text_sha256").alias("digest"))
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_digest().alias("digest"))
    same = (rows["digest"] == kept["digest"]) & rows["id"].eqNullSafe(kept["id"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["digest", "id"]).select("row.*")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Decide on every stored document, starting from an empty index."""
    return deduplicate(read_table(spark, folder, "documents"), f"{run_folder(spark, 'digest-index')}/index")
