"""Log-probabilities of documents under a hierarchical Pitman-Yor word model.

A word's context is the ending of the word before it: its last three letters, then two,
one and none (see ``seating``). Documents are split once, in blocks. A block keeps its
documents as numbers into its list of different words in context and sends only that list
away. All blocks' entries of a word meet in one part, where the word takes its seats.
Sweeps over the parts are tied together by the restaurants' totals alone, whose number is
fixed. Probabilities, averaged over the last sweeps, go back to the blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.packing import pack, unpack, unpack_all
from ledgerline.llm.seating import LEVELS, SHIFTS, Seating, Totals, Tree
from ledgerline.sources.tables import read_table
from ledgerline.workspace import run_folder

# One document in so many is held out from training.
FOLDS = 10
# Sweeps over all seats, and how many of the last ones are averaged.
SWEEPS, AVERAGED = 3, 2
BLOCK_BYTES = 16 << 20
# Bytes of text whose words are held as Python objects at once; a longer text is split alone.
PIECE_BYTES = 1 << 20
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
# The end of a text counts as a word. No word is a space.
END = b" "


def _endings(data: np.ndarray, last: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Context numbers of the words that end at ``last``: a whole byte, then five bits of two more."""
    second = np.where(sizes > 1, data[last - 1] & 31, 0).astype(np.uint32)
    third = np.where(sizes > 2, data[last - 2] & 31, 0).astype(np.uint32)
    return data[last].astype(np.uint32) << 10 | second << 5 | third


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and context of every word and text end, and their number in each text."""
    joined = END.join([t.lower() for t in texts]) + END
    data = np.frombuffer(joined, np.uint8)
    space = SPACES[data]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    last = np.flatnonzero(~space[:-1] & space[1:])
    of = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
    counts = np.bincount(of, minlength=len(texts)) + 1
    hashes = np.full(len(starts) + len(texts), xxhash.xxh3_64_intdigest(END), np.uint64)
    endings = np.full(len(hashes), END[0] << 10, np.uint32)
    at = np.arange(len(starts)) + of
    hashes[at] = np.fromiter(map(xxhash.xxh3_64_intdigest, joined.split()), np.uint64, len(starts))
    endings[at] = _endings(data, last, last - starts + 1)
    return hashes, np.concatenate([[END[0] << 10], endings[:-1]]).astype(np.uint32), counts


def _block(name: int, ids: list[int | None], pieces: list[tuple], parts: int) -> Iterator[pa.RecordBatch]:
    """A block's documents, whose ``tokens`` are in ``pieces``, and its lists of words in context, one for each part."""
    hashes, contexts, counts = map(np.concatenate, zip(*pieces))
    held_out = np.array([i is not None and zlib.crc32(str(i).encode()) % FOLDS == 0 for i in ids])
    mixed = (hashes + contexts * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
    coded = pa.array(mixed ^ (mixed >> np.uint64(32))).dictionary_encode()
    number = coded.indices.to_numpy()
    some = np.empty(len(coded.dictionary), np.int64)
    some[number] = np.arange(len(number))
    trained = np.bincount(number, ~np.repeat(held_out, counts), len(some)).astype(np.int64)
    part = (hashes[some] % np.uint64(parts)).astype(np.int32)
    order = np.lexsort((contexts[some], hashes[some], part))
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))

    texts = [pack(x) for x in np.split(rank[number], np.cumsum(counts)[:-1])]
    yield _rows(block=[name] * len(ids), doc_id=ids, held_out=held_out, tokens=texts)
    some, part = some[order], part[order]
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    lists = {"words": [], "repeats": [], "contexts": [], "trained": []}
    for pick, last in zip(np.split(some, cuts[1:]), np.split(trained[order], cuts[1:])):
        first = np.flatnonzero(np.concatenate([[True], hashes[pick][1:] != hashes[pick][:-1]]))
        lists["words"].append(hashes[pick][first].tobytes())
        lists["repeats"].append(pack(np.diff(first, append=len(pick))))
        lists["contexts"].append(pack(contexts[pick]))
        lists["trained"].append(pack(last))
    yield _rows(block=[name] * len(cuts), part=part[cuts], **lists)


SPLIT = pa.schema([
    ("block", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("tokens", pa.binary()),
    ("part", pa.int32()), ("words", pa.binary()), ("repeats", pa.binary()), ("contexts", pa.binary()),
    ("trained", pa.binary()),
])


def _rows(**columns) -> pa.RecordBatch:
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in SPLIT], schema=SPLIT
    )


def _split(documents: DataFrame, parts: int) -> DataFrame:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, pieces, size, texts, waiting = [], [], 0, [], 0
        names = np.random.default_rng()  # both kinds of rows are written together, so any new name will do
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc_id)
                texts.append(text.as_py())
                waiting += len(texts[-1])
                if waiting >= PIECE_BYTES:
                    pieces.append(tokens(texts))
                    size, texts, waiting = size + waiting, [], 0
                if size >= BLOCK_BYTES:
                    yield from _block(int(names.integers(2**63)), ids, pieces, parts)
                    ids, pieces, size = [], [], 0
        if texts:
            pieces.append(tokens(texts))
        if ids:
            yield from _block(int(names.integers(2**63)), ids, pieces, parts)

    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    return documents.select(F.col("doc_id").cast("long"), text).mapInArrow(
        split, "block long, doc_id long, held_out boolean, tokens binary, part int, words binary, repeats binary, "
               "contexts binary, trained binary"
    )


def _merge(lists: pa.Table) -> pa.Table:
    """All blocks' lists of one part as one, and where each block's entries are in it."""
    repeats = [unpack(r) for r in lists["repeats"].to_pylist()]
    words = np.concatenate([np.repeat(np.frombuffer(w, np.uint64), r) for w, r in zip(lists["words"].to_pylist(), repeats)])
    contexts, trained = (unpack_all(lists[c].to_pylist()) for c in ("contexts", "trained"))
    order = np.lexsort((contexts, words))
    new_word = np.concatenate([[True], words[order][1:] != words[order][:-1]])
    new = new_word | np.concatenate([[True], contexts[order][1:] != contexts[order][:-1]])
    place = np.empty(len(order), np.uint32)
    place[order] = np.cumsum(new) - 1
    counts = np.add.reduceat(trained[order], np.flatnonzero(new), dtype=np.int64)
    word = np.cumsum(new_word)[new] - 1
    by_word = np.bincount(word, counts)
    cuts = np.cumsum([r.sum() for r in repeats])[:-1]
    return pa.table({
        "part": lists["part"][:1],
        "known": pa.array([np.count_nonzero(by_word)], pa.int64()),
        "total": pa.array([int(counts.sum())], pa.int64()),
        "word": pa.array([pack(word)], pa.binary()),
        "contexts": pa.array([pack(contexts[order][new])], pa.binary()),
        "counts": pa.array([pack(counts, "<i8")], pa.binary()),
        "blocks": pa.array([lists["block"].to_pylist()], pa.list_(pa.int64())),
        "places": pa.array([[pack(p) for p in np.split(place, cuts)]], pa.list_(pa.binary())),
    })


def _seatings(row: dict, kinds: int, history: list[Totals]) -> Iterator[Seating]:
    """The seating of a part's words at first, and after each sweep that ``history`` has the totals for.

    Draws depend on the part and the sweep only, so a lost task repeats them.
    """
    word, contexts, counts = unpack(row["word"]), unpack(row["contexts"]), unpack(row["counts"], "<i8")
    seating = Seating(Tree.of(word, contexts), counts, kinds)
    yield seating
    for sweep, totals in enumerate(history):
        seating.reseat(totals, np.random.default_rng((sweep, row["part"])))
        yield seating


def _train(merged: DataFrame, kinds: int) -> list[Totals]:
    """The restaurants' totals at first and after each sweep."""
    spark = merged.sparkSession
    history: list[Totals] = []
    for _ in range(SWEEPS + 1):
        sent = spark.sparkContext.broadcast(history)

        def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = [np.zeros((2, 1 << (SHIFTS[-1] - s)), np.int64) for s in SHIFTS]
            for batch in batches:
                for row in batch.to_pylist():
                    *_, seating = _seatings(row, kinds, sent.value)
                    for total, more in zip(sums, seating.totals()):
                        total += more.astype(np.int64)
            for level, total in enumerate(sums):
                used = np.flatnonzero(total[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(used), level), pa.int32()), pa.array(used, pa.int32()),
                     pa.array(total[0][used]), pa.array(total[1][used])],
                    names=["level", "restaurant", "customers", "tables"],
                )

        seats = merged.select("part", "word", "contexts", "counts").mapInArrow(
            seat, "level int, restaurant int, customers long, tables long"
        )
        totals = [np.zeros((2, 1 << (SHIFTS[-1] - s)), np.int64) for s in SHIFTS]
        # At most as many rows as there are contexts, whatever the number of documents.
        for level, restaurant, *sums in seats.groupBy("level", "restaurant").agg(F.sum("customers"), F.sum("tables")).collect():
            totals[level][:, restaurant] = sums
        history.append(totals)
    return history


def score(documents: DataFrame) -> DataFrame:
    """Log10 probabilities of ``documents`` (doc_id, text), learnt from nine in ten of them.

    Returns doc_id, held_out (whether training left the document out, which its doc_id
    decides), n_tokens (words and the end), n_known (tokens that training has),
    train_tokens, base_score (by smoothed word counts alone) and score (by the model). A
    null or empty text is an end alone. Repeated rows are scored each, and train each; a
    row without a doc_id trains. Perplexity is 10 ** (-score / n_tokens).
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "language-model")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # A part is handled whole, so their number follows the one that the session sets for the data.
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    split = stored(_split(documents, parts), "split")
    lists = split.where("part is not null").select("block", "part", "words", "repeats", "contexts", "trained")
    merged = stored(lists.groupBy("part").applyInArrow(
        _merge, "part int, known long, total long, word binary, contexts binary, counts binary, blocks array<long>, "
                "places array<binary>"
    ), "merged")
    known, total = merged.agg(F.coalesce(F.sum("known"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    history = spark.sparkContext.broadcast(_train(merged, known + 1))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chances = 0
                for sweep, seating in enumerate(_seatings(row, known + 1, history.value[:-1])):
                    if sweep > SWEEPS - AVERAGED:
                        chances += seating.probabilities(history.value[sweep])[0] / AVERAGED
                logs = np.log10(chances).astype(np.float32)
                word = unpack(row["word"])
                counts = np.bincount(word, unpack(row["counts"], "<i8"))[word]
                places = [unpack(p) for p in row["places"]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["blocks"], pa.int64()), pa.array([row["part"]] * len(places), pa.int32()),
                     pa.array([pack(logs[p], "<f4") for p in places], pa.binary()),
                     pa.array([pack(counts[p], "<i8") for p in places], pa.binary())],
                    names=["block", "part", "logs", "counts"],
                )

    def put_together(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("part")
        logs = unpack_all(answers["logs"].to_pylist(), "<f4").astype(np.float64)
        counts = unpack_all(answers["counts"].to_pylist(), "<i8")
        base = np.log10((counts + 0.1) / (total + 0.1 * (known + 1)))
        rows = [unpack(t) for t in texts["tokens"].to_pylist()]
        return pa.table({
            "doc_id": texts["doc_id"],
            "held_out": texts["held_out"],
            "n_tokens": pa.array([len(r) for r in rows], pa.int64()),
            "n_known": pa.array([np.count_nonzero(counts[r]) for r in rows], pa.int64()),
            "train_tokens": pa.array([total] * len(rows), pa.int64()),
            "base_score": pa.array([base[r].sum() for r in rows], pa.float64()),
            "score": pa.array([logs[r].sum() for r in rows], pa.float64()),
        })

    answers = merged.select("part", "word", "contexts", "counts", "blocks", "places").mapInArrow(
        answer, "block long, part int, logs binary, counts binary"
    )
    texts = split.where("part is null").select("block", "doc_id", "held_out", "tokens")
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        put_together,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all stored documents under a model of nine in ten of them."""
    return score(read_table(spark, folder, "documents"))
