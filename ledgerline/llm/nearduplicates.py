"""Near-duplicate documents, by a multi-index Hamming join of MinHash signatures.

The indexed part of a signature is one short number for each of ``CHUNKS * WIDTH`` hash
functions, cut into chunks. Two signatures that differ in fewer than ``2 * CHUNKS`` places have a
chunk with at most one difference, so each chunk is indexed once for every place that may
differ, and all such pairs meet under a common key. Candidates are then confirmed on their
full shingle sets.

No key's documents are paired with each other outright. They first meet the first document
under the key; only those that are not of its group by then are held against the others.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.sources.tables import read_table
from ledgerline.workspace import run_folder

SHINGLE_WORDS = 5
# Documents are linked when the shared shingles are at least this many hundredths of all.
SIMILARITY = 75
CHUNKS, WIDTH, BITS = 6, 4, 16
# Each of these hash functions also gives four bits. Linked documents differ in those of 15 functions
# on average, and in those of more than 32 about once in a million pairs.
FUNCTIONS, PLANES, MOST_DIFFERING = 64, 4, 32

_random = np.random.default_rng(5)
_FACTORS = _random.integers(1, 2**63, (FUNCTIONS, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 2**63, (FUNCTIONS, 1), np.uint64)


def _mix(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    mixed = (a ^ b) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct runs of five words.

    A to Z are lowered, and words end at ASCII white space. A text of fewer words is
    one shingle; a null text, or one without words, has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = _mix(runs, hashed[i : i + len(runs)])
    return np.unique(runs)


def index_keys(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index keys of a document's signature, and four numbers with one bit each for each hash function."""
    parts = [(runs[i : i + 2048] * _FACTORS + _OFFSETS).min(axis=1) for i in range(0, len(runs), 2048)]
    least = np.min(parts, axis=0) >> np.uint64(64 - BITS)
    chunks = least[: CHUNKS * WIDTH].reshape(CHUNKS, WIDTH)
    keys = []
    for differing in range(WIDTH):
        key = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(WIDTH) + np.uint64(differing + 1)
        for place in range(WIDTH):
            if place != differing:
                key = _mix(key, chunks[:, place])
        keys.append(key)
    planes = [np.packbits((least >> np.uint64(i) & np.uint64(1)).astype(np.uint8)) for i in range(PLANES)]
    return np.concatenate(keys).view(np.int64), np.concatenate(planes).view(np.int64)


def parity_sketch(runs: np.ndarray) -> np.ndarray:
    """256 bits: whether an odd number of a set's hashes start with each byte.

    A shingle that only one of two sets has flips one bit, so two sketches never
    differ in more bits than the sets do in shingles.
    """
    counts = np.bincount((runs >> np.uint64(56)).astype(np.int64), minlength=256)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _signatures(documents: DataFrame) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                runs = shingles(text)
                name = xxhash.xxh3_128_digest(runs.tobytes()) if len(runs) else None
                rows.append((len(runs), name, *((*index_keys(runs), parity_sketch(runs)) if len(runs) else (None,) * 3)))
            sizes, names, keys, bits, sketches = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(sizes, pa.int64()),
                    pa.array(names, pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                    pa.array(bits, pa.list_(pa.int64())),
                    pa.array(sketches, pa.list_(pa.int64())),
                ],
                ["doc_id", "size", "shingle_set", "keys", "bits", "sketch"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, size long, shingle_set binary, keys array<long>, bits array<long>, sketch array<long>"
    )


def _may_link(a: str, b: str) -> Column:
    """Whether sizes and signatures of two rows allow a link."""
    sizes = 100 * F.least(f"{a}.size", f"{b}.size") >= SIMILARITY * F.greatest(f"{a}.size", f"{b}.size")
    planes = [F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i]) for i in range(PLANES)]
    return sizes & (F.bit_count(functools.reduce(Column.bitwiseOR, planes)) <= MOST_DIFFERING)


def _sketches_allow(a: str, b: str) -> Column:
    """Whether the sketches of two rows differ in no more bits than linked sets may in shingles.

    This never turns away a link. It spares documents that only share a common
    passage from being compared text by text.
    """
    differing = sum(F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(4))
    sizes = F.col(f"{a}.size") + F.col(f"{b}.size")
    return (100 + SIMILARITY) * differing <= (100 - SIMILARITY) * sizes


def _confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets: dict[int, np.ndarray] = {}
            linked = []
            for a, b, text_a, text_b in zip(*(batch[c].to_pylist() for c in ("a", "b", "text_a", "text_b"))):
                for node, text in ((a, text_a), (b, text_b)):
                    if node not in sets:
                        sets[node] = shingles(text)
                common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                linked.append(100 * common >= SIMILARITY * (len(sets[a]) + len(sets[b]) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def group(documents: DataFrame) -> DataFrame:
    """Group ``documents`` (doc_id, text) that a chain of links joins.

    One row per row: doc_id, n_shingles, component_id (the smallest doc_id of the
    group) and kept (whether this is that document). Texts with equal shingle sets
    count as one. Documents without words, and rows without a doc_id, are groups of
    their own. Rows with one doc_id should be copies of each other.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "near-duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = stored(_signatures(documents), "signatures")
    grouped = signed.where("shingle_set is not null and doc_id is not null")
    sets = grouped.groupBy("shingle_set").agg(F.min(F.struct("doc_id", "size", "bits", "keys", "sketch")).alias("first"))
    sets = stored(sets.select("shingle_set", "first.*"), "sets")

    keyed = sets.select(F.explode("keys").alias("key"), "doc_id", "size", "bits")
    heads = keyed.groupBy("key").agg(F.min(F.struct("doc_id", "size", "bits")).alias("head"), F.count("*").alias("n"))
    shared = stored(keyed.join(heads.where("n > 1").drop("n"), "key"), "shared")
    crowd = shared.select("doc_id").distinct()
    texts = stored(documents.select("doc_id", "text").join(crowd, "doc_id").dropDuplicates(["doc_id"]), "texts")

    member = shared.withColumn("self", F.struct("doc_id", "size", "bits"))
    with_head = member.where((F.col("doc_id") != F.col("head.doc_id")) & _may_link("self", "head"))
    pairs = with_head.select(F.col("head.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = stored(_confirm(pairs, texts), "links-to-heads")

    found = stored(components(links), "found")
    placed = (
        shared.select("key", "doc_id", "size", "bits", F.col("head.doc_id").alias("head"))
        .join(found.toDF("doc_id", "of"), "doc_id", "left")
        .join(found.toDF("head", "of_head"), "head", "left")
        .join(sets.select("doc_id", "sketch", "keys"), "doc_id")
        .withColumns({"of": F.coalesce("of", "doc_id"), "of_head": F.coalesce("of_head", "head")})
    )
    placed = stored(placed, "placed")
    apart = placed.where("of != of_head").alias("x")
    others = placed.alias("y")
    # Two documents that are both apart meet twice; the one with the smaller id speaks. Documents with
    # several keys in common are compared under the smallest one alone.
    meet = (
        (F.col("x.key") == F.col("y.key"))
        & (F.col("x.of") != F.col("y.of"))
        & ((F.col("y.of") == F.col("y.of_head")) | (F.col("x.doc_id") < F.col("y.doc_id")))
        & (F.col("y.doc_id") != F.col("x.head"))
        & _may_link("x", "y")
        & _sketches_allow("x", "y")
        & (F.col("x.key") == F.array_min(F.array_intersect("x.keys", "y.keys")))
    )
    rest = apart.join(others, meet).select(
        F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")
    )
    links = links.unionByName(_confirm(rest, texts))
    whole = stored(components(links), "components")

    named = sets.select("shingle_set", "doc_id").join(whole.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    named = stored(named.select("shingle_set", F.coalesce("component", "doc_id").alias("component")), "named")
    alone = signed.where("shingle_set is null or doc_id is null").withColumn("component", F.col("doc_id"))
    every = grouped.join(named, "shingle_set").select("doc_id", "size", "component").unionByName(
        alone.select("doc_id", "size", "component")
    )
    return every.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("component").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"),
    )


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row left of each group, all columns kept."""
    kept = group(documents).where("kept and doc_id is not null").select(F.col("doc_id").alias("id")).distinct()
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
    one_each = rows.join(kept, "id", "left_semi").dropDuplicates(["id"]).select("row.*")
    return one_each.unionByName(documents.where("doc_id is null"))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate groups of all stored documents."""
    return group(read_table(spark, folder, "documents"))
