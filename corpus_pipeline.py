"""From raw documents to token ids: the corpus operators one after another.

Each stage takes the documents that the last one kept, written to the shared folder in
between, so a lost executor or a failed stage costs that stage alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import bpe, exact, mixing, nearduplicates, toxicity
from ledgerline.sources.tables import read_table
from ledgerline.workspace import run_folder


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Leave out what the severity model calls toxic; it learns from the folder's labels."""
    model = toxicity.fit(documents, read_table(spark, folder, "labels"))
    return documents.where(~model.score("text")["toxic"])


def drop_exact_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Leave one document of each text."""
    index = f"{run_folder(spark, 'digest-index')}/index"
    return exact.drop_copies(documents, exact.deduplicate(documents, index))


def drop_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Leave one document of each group of near copies."""
    return nearduplicates.drop_near_copies(documents)


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Put all documents in the order that mixes their sources evenly."""
    return mixing.in_mixed_order(documents)


def encode(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Turn each document into token ids, with digests that prove the round trip, in the mixed order."""
    return bpe.encode_and_check(documents, order=["turn", "place"], as_stored=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; the result is the last stage's."""
    work = run_folder(spark, "corpus-pipeline")
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, documents, folder).write.parquet(f"{work}/{name}")
        documents = spark.read.parquet(f"{work}/{name}")
    return documents
