"""Removing byte strings that an earlier document already has.

Every 50-byte string of a document is named by the least hash of the 16-byte strings in
it. Neighbouring strings mostly share that name, so a document falls into short runs, and
equal strings have equal names wherever they are. Names and digests of the runs are compared
first: a run that an earlier document has as a whole goes at once. Only runs that share their
name with a different run of another document are then dealt to shards with their bytes. Each
shard sorts the suffixes of its runs, refining those that tie by the ranks of what follows, which
brings equal strings together, and removes all but those of the first document. Whatever repeats
inside a few MB of documents is settled there, so a passage that most documents share reaches its
shard once for every few MB, not once for every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_table

LENGTH, NAME_BYTES = 50, 16
PIECE_BYTES = 2 << 20
# What is listed of a run: its name, digest, document and number. Seven bytes of a digest tell
# runs of one name apart; with a million different ones a mix-up has odds of 1 in 100,000.
LISTED_COLUMNS = {"names": 4, "digests": 7, "docs": 8, "runs": 4}
# A run: its name, document, first string and number of strings; then its bytes.
RUN_COLUMNS = {"names": 4, "docs": 8, "starts": 4, "counts": 4, "bytes": 1}


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number, in byte order; zeros follow the end."""
    words = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for size in (1, 2, 4):
        words[:-size] = (words[:-size] << np.uint64(8 * size)) | words[size:]
    return words[: len(data)]


def _hashes(data: np.ndarray) -> np.ndarray:
    """A hash of each ``NAME_BYTES``-byte string of ``data``."""
    words = _words(data)
    hashed = (words[:-8] * np.uint64(0x9E3779B97F4A7C15)) ^ (words[8:] * np.uint64(0xC2B2AE3D27D4EB4F))
    return ((hashed ^ (hashed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93))[: len(data) - NAME_BYTES + 1]


def _names(hashes: np.ndarray) -> np.ndarray:
    """The name of each ``LENGTH``-byte string of the data that has these ``_hashes``."""
    least = hashes
    wanted, size = LENGTH - NAME_BYTES + 1, 1
    while size < wanted:
        step = min(size, wanted - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    return least


def tied_suffixes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``starts`` share their first ``LENGTH`` bytes with another, and their ranks.

    Suffixes are ranked by eight bytes. Those that still tie are refined by the rank of
    the next eight; equal strings have equal ranks in the end.
    """
    eight = np.unique(_words(data), return_inverse=True)[1].astype(np.uint64)
    tied, ranks = np.arange(len(starts)), eight[starts]
    for offset in (*range(8, LENGTH - 8, 8), LENGTH - 8):
        refined = (ranks << np.uint64(32)) | eight[starts[tied] + offset]
        _, group, size = np.unique(refined, return_inverse=True, return_counts=True)
        again = size[group] > 1
        tied, ranks = tied[again], group[again].astype(np.uint64)
    return tied, ranks.astype(np.int64)


def _slices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions in all the slices, one slice after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def _runs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name, first string and number of strings of each run of equally named strings."""
    name = _names(hashes)
    opens = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]]))
    return name[opens], opens, np.diff(np.append(opens, len(name)))


def _digests(hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A digest of all bytes of each run: its hashes, weighted by 1, 3, 5 and so on, summed up."""
    sums = np.zeros((2, len(hashes) + 1), np.uint64)
    np.cumsum(hashes, out=sums[0, 1:])
    np.cumsum(hashes * np.arange(1, 2 * len(hashes), 2, dtype=np.uint64), out=sums[1, 1:])
    plain, weighted = sums[:, starts + counts + LENGTH - NAME_BYTES] - sums[:, starts]
    mixed = weighted - plain * (2 * starts).astype(np.uint64)
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(8)


def _of_several(name: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether each name is that of several documents."""
    _, first, group = np.unique(name, return_index=True, return_inverse=True)
    differs = np.zeros(len(first), bool)
    differs[group[doc != doc[first][group]]] = True
    return differs[group]


def _copies(name: np.ndarray, digest: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether a smaller document of these has the same run, by name and digest."""
    order = np.lexsort((doc, digest, name))
    name, digest, doc = name[order], digest[order], doc[order]
    opens = np.append(True, (name[1:] != name[:-1]) | (digest[1:] != digest[:-1]))[: len(name)]
    copy = np.empty(len(name), bool)
    copy[order] = doc > doc[opens][np.cumsum(opens) - 1]
    return copy


def _dealt(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard and the places that have it."""
    order = np.argsort(shard, kind="stable")
    dealt, first = np.unique(shard[order], return_index=True)
    return zip(dealt.tolist(), np.split(order, first[1:]))


def _pack(values: np.ndarray, size: int) -> bytes:
    """The low ``size`` bytes of ``values``, with equal bytes side by side, as the shuffle compresses them well."""
    return values.astype("<i8" if size > 1 else "u1").view("u1").reshape(len(values), -1)[:, :size].T.tobytes()


def _read(table: pa.Table, column: str, size: int) -> np.ndarray:
    """The packed values of a column's rows, one row after another."""
    parts = [np.frombuffer(b, "u1").reshape(size, -1).T for b in table[column].to_pylist()]
    if size == 1:
        return np.concatenate([np.zeros((0, 1), "u1"), *parts]).ravel()
    values = np.zeros((sum(map(len, parts)), 8), "u1")
    np.concatenate([np.zeros((0, size), "u1"), *parts], out=values[:, :size])
    return values.view("<i8").ravel()


def _marks(run: np.ndarray, digest: np.ndarray) -> np.ndarray:
    """The marks of runs that are copies; 31 bits of the digest tell texts of one doc_id apart."""
    return (run.astype(np.int64) << 32) | ((digest.astype(np.int64) & (2**31 - 1)) << 1) | 1


def compare_names(listed: pa.Table) -> pa.Table:
    """The marks of one shard's runs that may repeat, by doc_id; see ``shared_runs``.

    Entries without names are runs already known to be copies.
    """
    known = pa.compute.equal(pa.compute.binary_length(listed["names"]), 0)
    found, sure = listed.filter(pa.compute.invert(known)), listed.filter(known)
    name, digest, doc, run = (_read(found, column, size) for column, size in LISTED_COLUMNS.items())
    copy = _copies(name, digest, doc)
    first = np.flatnonzero(~copy)
    first = first[_of_several(name[first], doc[first])]
    marks = _marks(run[copy], digest[copy]), _marks(_read(sure, "runs", 4), _read(sure, "digests", 7)), run[first] << 32
    return pa.table({
        "doc_id": np.concatenate([doc[copy], _read(sure, "docs", 8), doc[first]]), "mark": np.concatenate(marks),
    })


def _stretches(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The stretches of documents from ``start`` to ``end``, joined where each begins inside the last."""
    opens = np.ones(len(owner), bool)
    opens[1:] = (owner[1:] != owner[:-1]) | (start[1:] < start[:-1]) | (start[1:] > end[:-1])
    closes = np.append(opens[1:], True)[: len(opens)]
    return np.stack([owner[opens], start[opens], end[closes]], axis=1)


def _compare(
    name: np.ndarray, doc: np.ndarray, start: np.ndarray, count: np.ndarray, data: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Whether all of each run is in earlier documents of these, and the stretches that are.

    Stretches have three columns: doc_id, start and end.
    """
    count, start = count.astype(np.int64), start.astype(np.int64)
    at = np.cumsum(count + LENGTH - 1) - count - LENGTH + 1
    whole = np.zeros(len(name), bool)
    several = np.flatnonzero(_of_several(name, doc))
    if not len(several):
        return whole, np.zeros((0, 3), np.int64)
    doc, start, count, at = doc[several], start[several], count[several], at[several]
    # Most runs are whole copies of an earlier one. Only the others have to be sorted.
    content, known = data.tobytes(), {}
    order = np.argsort(doc, kind="stable")
    same = np.empty(len(doc), np.int64)
    ends = at + count + LENGTH - 1
    same[order] = [known.setdefault(content[a:b], i) for i, a, b in zip(order.tolist(), at[order].tolist(), ends[order].tolist())]
    copy = doc[same] < doc
    size = count[~copy]
    data = data[_slices(at[~copy], size + LENGTH - 1)]
    tied, ranks = tied_suffixes(data, _slices(np.cumsum(size + LENGTH - 1) - size - LENGTH + 1, size))
    owner = np.repeat(doc[~copy], size)
    first = np.full(ranks.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, ranks, owner[tied])
    earlier = np.zeros(len(owner), bool)
    earlier[tied] = first[ranks] < owner[tied]
    owner, place, gone = np.repeat(doc, count), _slices(start, count), np.repeat(copy, count)
    gone[~gone] = earlier
    whole[several] = np.logical_and.reduceat(gone, np.cumsum(count) - count)
    owner, place = owner[gone], place[gone]
    return whole, _stretches(owner, place, place + LENGTH)


def repeated_strings(runs: pa.Table) -> pa.Table:
    """The stretches of one shard's runs that an earlier document has: doc_id, start, end."""
    _, found = _compare(*(_read(runs, column, size) for column, size in RUN_COLUMNS.items()))
    found = np.concatenate([found, _read(runs, "found", 8).reshape(-1, 3)])
    return pa.table(dict(zip(("doc_id", "start", "end"), found.T.copy())))


def _shard_of(name: np.ndarray, shards: int) -> np.ndarray:
    return (name % np.uint64(shards)).astype(np.int32)


def _short(name: np.ndarray) -> np.ndarray:
    """What tells the names of a shard apart."""
    return name >> np.uint64(20)


def _any_shard(doc: int, shards: int) -> int:
    """A shard for what is already known of a piece that begins with ``doc``; any will do."""
    return int(doc) * 0x9E3779B1 % 2**32 * shards >> 32


def shared_runs(documents: DataFrame, shards: int) -> DataFrame:
    """The runs of ``documents`` that may repeat: doc_id and mark.

    The upper half of a mark is the run's number in the text. An odd mark is that of a
    copy, a run that an earlier document has as a whole. The other runs share their name
    with a different one of another document, and only their bytes can tell what repeats.
    """

    def list_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            name, digest = (np.concatenate([f[k] for f in found]) for k in (1, 2))
            doc = np.repeat(np.array([f[0] for f in found], "<i8"), [len(f[1]) for f in found])
            run = np.concatenate([np.arange(len(f[1])) for f in found])
            copy = _copies(name, digest, doc)
            first = np.flatnonzero(~copy)
            listed = []
            for shard, p in _dealt(_shard_of(name[first], shards)):
                p = first[p]
                listed.append((shard, *map(_pack, (_short(name[p]), digest[p], doc[p], run[p]), LISTED_COLUMNS.values())))
            if copy.any():
                listed.append((_any_shard(doc[0], shards), b"", *map(_pack, (digest[copy], doc[copy], run[copy]), (7, 8, 4))))
            kinds = pa.int32(), *[pa.binary()] * len(LISTED_COLUMNS)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*listed), kinds)], ["shard", *LISTED_COLUMNS])

        found, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                if doc_id is not None and len(data) >= LENGTH:
                    hashes = _hashes(data)
                    name, start, count = _runs(hashes)
                    found.append((doc_id, name, _digests(hashes, start, count)))
                    size += len(data)
                if size >= PIECE_BYTES:
                    yield rows(found)
                    found, size = [], 0
        if found:
            yield rows(found)

    listed = documents.select("doc_id", "text").mapInArrow(
        list_names, ", ".join(["shard int", *(f"{c} binary" for c in LISTED_COLUMNS)])
    )
    return listed.groupBy("shard").applyInArrow(compare_names, "doc_id long, mark long")


def find_repeats(documents: DataFrame, shards: int | None = None) -> DataFrame:
    """doc_id, start and end, in bytes, of what documents with a smaller doc_id already have.

    Rows may overlap. ``shards`` bounds the memory of a task: a shard holds at most four
    times the corpus over their number, and only what may repeat. Rows without a doc_id
    are passed over.
    """
    spark = documents.sparkSession
    shards = shards or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    documents = documents.select("doc_id", "text")

    def deal_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: list[tuple[np.ndarray, ...]], gone: list[np.ndarray]) -> pa.RecordBatch:
            name, doc, start, count, data = map(np.concatenate, zip(*found))
            whole, more = _compare(name, doc, start, count, data)
            gone = np.concatenate([*gone, more])
            at = np.cumsum(count + LENGTH - 1) - count - LENGTH + 1
            left = np.flatnonzero(~whole)
            dealt = []
            for shard, p in _dealt(_shard_of(name[left], shards)) if len(left) else ():
                p = left[p]
                values = _short(name[p]), doc[p], start[p], count[p], data[_slices(at[p], count[p] + LENGTH - 1)]
                dealt.append((shard, *map(_pack, values, RUN_COLUMNS.values()), b""))
            if len(gone):
                dealt.append((_any_shard(gone[0, 0], shards), *[b""] * len(RUN_COLUMNS), _pack(gone.ravel(), 8)))
            kinds = pa.int32(), *[pa.binary()] * (len(RUN_COLUMNS) + 1)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*dealt), kinds)], ["shard", *RUN_COLUMNS, "found"])

        found, gone, size = [], [], 0
        for batch in batches:
            for doc_id, text, marks in zip(batch["doc_id"].to_pylist(), batch["text"], batch["marks"]):
                if not marks.is_valid:
                    continue
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                if len(data) < LENGTH:
                    continue
                hashes = _hashes(data)
                name, start, count = _runs(hashes)
                marks = np.unique(marks.values.to_numpy())
                marks = marks[marks >> 32 < len(name)]
                copy, chosen = marks[marks & 1 == 1], marks[marks & 1 == 0] >> 32
                run = copy >> 32
                copy = run[copy == _marks(run, _digests(hashes, start[run], count[run]))]
                gone.append(_stretches(np.full(len(copy), doc_id), start[copy], (start + count)[copy] + LENGTH - 1))
                name, start, count = name[chosen], start[chosen], count[chosen]
                found.append((name, np.full(len(name), doc_id, "<i8"), start, count, data[_slices(start, count + LENGTH - 1)]))
                size += len(found[-1][-1]) + gone[-1].nbytes
                if size >= PIECE_BYTES:
                    yield rows(found, gone)
                    found, gone, size = [], [], 0
        if size:
            yield rows(found, gone)

    chosen = shared_runs(documents, shards).groupBy("doc_id").agg(F.collect_list("mark").alias("marks"))
    # The same shuffle of the texts serves this join and that which cuts the strings out.
    runs = documents.join(chosen, "doc_id", "left").select("doc_id", "text", "marks").mapInArrow(
        deal_runs, ", ".join(["shard int", *(f"{c} binary" for c in RUN_COLUMNS), "found binary"])
    )
    return runs.groupBy("shard").applyInArrow(repeated_strings, "doc_id long, start long, end long")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text) without the strings that smaller doc_ids already have.

    Returns doc_id, n_bytes, n_removed, n_spans (stretches removed) and kept, the bytes
    that are left. Texts are judged as they came in, not by what is left of others. Null
    counts as empty; texts under 50 bytes stay whole.
    """
    spans = find_repeats(documents).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                data, left, at, spans = (text or "").encode(), [], 0, 0
                for span in found or []:
                    if span["start"] > at or not spans:
                        left.append(data[at : span["start"]])
                        spans += 1
                    at = max(at, span["end"])
                left.append(data[at:])
                kept = b"".join(left)
                rows.append((len(data), len(data) - len(kept), spans, kept))
            sizes, removed, spans, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return documents.select("doc_id", "text").join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def remove_document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from each stored document, with a digest of what is left."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
