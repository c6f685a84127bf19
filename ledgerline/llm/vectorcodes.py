"""Product quantization: vectors as one short code for each of their parts.

Every part position has a codebook, learnt by Lloyd's rounds. From the second round on,
most entries of a codebook stay where they are. A part whose own entry did not move
keeps its stored distance, and only the entries that moved can beat it; the other parts
look at all entries again. Components are whole numbers, so distances and ties are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_table
from ledgerline.workspace import run_folder

PARTS, ENTRIES, ROUNDS = 4, 256, 4
# Components are multiplied by this and rounded down.
SCALE = 1024
# Rows compared with a codebook at once.
ROWS = 4096


def _is_whole(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False)) & (F.size(vector) > 0)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest of the nearest entries to each row, and its squared distance."""
    found, least = np.empty(len(rows), np.int64), np.empty(len(rows))
    for at in range(0, len(rows), ROWS):
        part = rows[at : at + ROWS]
        distances = (part**2).sum(axis=1)[:, None] - 2 * part @ entries.T + (entries**2).sum(axis=1)
        found[at : at + ROWS] = distances.argmin(axis=1)
        least[at : at + ROWS] = distances.min(axis=1)
    return found, least


def reassign(rows: np.ndarray, entries: np.ndarray, moved: np.ndarray, assigned: np.ndarray, distance: np.ndarray):
    """New entries and distances of ``rows``, given the old ones and which entries ``moved`` since."""
    assigned, distance = assigned.copy(), distance.copy()
    again = moved[assigned]
    assigned[again], distance[again] = _nearest(rows[again], entries)
    active, still = np.flatnonzero(moved), np.flatnonzero(~again)
    if len(active) and len(still):
        other, other_distance = _nearest(rows[still], entries[active])
        other = active[other]
        closer = (other_distance < distance[still]) | ((other_distance == distance[still]) & (other < assigned[still]))
        assigned[still[closer]], distance[still[closer]] = other[closer], other_distance[closer]
    return assigned, distance


def compress(vectors: DataFrame, keep: Sequence[str] = (), parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks from all ``vectors`` (vec_id, embedding) and code them.

    Returns a frame of vec_id, the columns ``keep``, codes (one entry number for each
    part) and distances (squared, by part), and the codebooks as an array [part, entry,
    component]. The first codebooks are the parts of the ``entries`` vectors with the
    smallest vec_ids. Vectors that are null or empty, or hold a null or a number that
    is not finite, are left out, and so are those of another length than the first one.
    Repeated rows are coded each. A length that ``parts`` does not divide is an error,
    and so are components too large for exact distances.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "vector-codes")
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    whole = vectors.where(_is_whole(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), F.struct(F.lit(0).alias("_"), *keep).alias("kept"), scaled.alias("vector")
    )
    first = whole.select("vec_id", "vector").orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    length = len(first[0]["vector"]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    whole = whole.where(F.size("vector") == length)
    start = np.array([r["vector"] for r in first if len(r["vector"]) == length]).reshape(-1, parts, length // parts)
    books = start.transpose(1, 0, 2)
    kept_type = whole.schema["kept"].dataType.simpleString()
    schema = f"vec_id long, kept {kept_type}, vector array<double>, codes array<int>, distances array<double>"

    def assign(state: DataFrame, books: np.ndarray, moved: np.ndarray | None) -> DataFrame:
        sent = spark.sparkContext.broadcast((books, moved))

        def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            books, moved = sent.value
            for batch in batches:
                if not len(batch):
                    continue
                rows = _matrix(batch["vector"]).reshape(len(batch), parts, -1)
                if 4 * rows.shape[2] * np.abs(rows).max() ** 2 >= 2**53:
                    raise ValueError("components are too large for exact distances")
                if moved is None:
                    found = [_nearest(rows[:, p], books[p]) for p in range(parts)]
                else:
                    codes, distances = _matrix(batch["codes"]).astype(np.int64), _matrix(batch["distances"])
                    found = [reassign(rows[:, p], books[p], moved[p], codes[:, p], distances[:, p]) for p in range(parts)]
                codes, distances = (np.stack(x, axis=1).ravel() for x in zip(*found))
                ends = np.arange(0, len(codes) + 1, parts, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["kept"], batch["vector"],
                     pa.ListArray.from_arrays(ends, pa.array(codes, pa.int32())), pa.ListArray.from_arrays(ends, distances)],
                    names=["vec_id", "kept", "vector", "codes", "distances"],
                )

        return state.mapInArrow(code, schema)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums and counts of the components that each entry was given in this task."""
        total = np.zeros((parts, entries, length // parts + 1))
        for batch in batches:
            if len(batch):
                rows = _matrix(batch["vector"]).reshape(len(batch), parts, -1)
                codes = _matrix(batch["codes"]).astype(np.int64)
                for p in range(parts):
                    np.add.at(total[p], codes[:, p], np.insert(rows[:, p], 0, 1, axis=1))
        slot = np.flatnonzero(total[:, :, 0].ravel())
        lists = total.reshape(parts * entries, -1)[slot]
        place = np.tile(np.arange(lists.shape[1]), len(slot))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(slot, lists.shape[1]), pa.int32()), pa.array(place, pa.int32()),
             pa.array(lists.ravel().astype(np.int64))],
            names=["slot", "place", "total"],
        )

    state, moved = whole, None
    for turn in range(rounds + 1):
        assign(state, books, moved).write.parquet(f"{folder}/round-{turn}")
        state = spark.read.parquet(f"{folder}/round-{turn}")
        if turn == rounds:
            break
        # As many rows as the codebooks have components come back, whatever the number of vectors.
        given = state.mapInArrow(sums, "slot int, place int, total long").groupBy("slot", "place").agg(F.sum("total"))
        total = np.zeros((parts * entries, length // parts + 1), np.int64)
        for slot, place, value in given.collect():
            total[slot, place] = value
        total = total.reshape(parts, entries, -1)[:, : books.shape[1]]
        used = total[:, :, :1] > 0
        means = np.where(used, total[:, :, 1:] // np.maximum(total[:, :, :1], 1), books)
        moved, books = (means != books).any(axis=2), means.astype(np.float64)
    return state.select("vec_id", *[F.col("kept")[c].alias(c) for c in keep], "codes", "distances"), books


def code_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all stored vectors, with their errors, those of their label, and a digest of the codebooks."""
    coded, books = compress(read_table(spark, folder, "embeddings"), keep=["label"])
    error = F.aggregate("distances", F.lit(0.0), lambda a, x: a + x).cast("long")
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    rows = coded.select("vec_id", code.alias("code"), error.alias("error"), "label")
    # The sums are stored, so that a label of many vectors can be split in the join.
    path = f"{run_folder(spark, 'label-errors')}/sums"
    rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).write.parquet(path)
    digest = hashlib.sha256(",".join(map(str, books.astype(np.int64).ravel().tolist())).encode()).hexdigest()
    return rows.join(spark.read.parquet(path), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
