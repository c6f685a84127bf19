"""Fill-in-the-middle training texts: cut a text in three, and put the middle last.

A model that reads left to right learns to fill gaps from such texts. Cuts lie between
lines. Each batch of texts is moved as one run of bytes: differences at the cuts add up
to the distance that every byte travels, and one numpy assignment puts all bytes in
place. The way back reads the markers of an output and gathers the bytes again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from ledgerline.sources.tables import read_table

# Prefix, suffix and middle follow these markers, of equal length. A text that holds one stays plain.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)
# Bytes that are handled at once, and bytes whose distances are held at once.
PIECE_BYTES, WINDOW = 8 << 20, 1 << 20


def _pieces(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of ``texts`` (binary): first and last row, their bytes, and where each text ends in these."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PIECE_BYTES, "right")) - 1)
        yield at, to, data[offsets[at] : offsets[to]], offsets[at + 1 : to + 1] - offsets[at]
        at = to


def _places(starts: np.ndarray, distances: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Where ``size`` bytes go if those from each of the sorted ``starts`` on travel its distance."""
    steps, moved = np.diff(distances, prepend=0), 0
    for at in range(0, size, WINDOW):
        to = min(at + WINDOW, size)
        here = slice(*np.searchsorted(starts, (at, to)))
        change = np.zeros(to - at, np.int64)
        np.add.at(change, starts[here] - at, steps[here])
        change[0] += moved
        travelled = np.cumsum(change)
        moved = travelled[-1]
        yield slice(at, to), np.arange(at, to) + travelled


def _marks(data: np.ndarray, marker: bytes) -> np.ndarray:
    """Where ``marker`` starts in ``data``."""
    found = np.flatnonzero(data[: len(data) - MARK + 1] == marker[0]) if len(data) >= MARK else np.zeros(0, np.int64)
    for i in range(1, MARK):
        found = found[data[found + i] == marker[i]]
    return found


def _draws(doc_ids: list[int | None], seed: int) -> np.ndarray:
    """Four 32-bit numbers for each document, from the seed and its id alone."""
    digests = b"".join(hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()[:16] for doc_id in doc_ids)
    return np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.int64)


def _transform(data: np.ndarray, ends: np.ndarray, draws: np.ndarray, rate: int, suffix_first: int):
    """Lines, form, prefix and middle lengths in characters, and output of each text."""
    begins = np.concatenate([[0], ends[:-1]])
    breaks = np.flatnonzero(data == ord("\n"))
    first, after = np.searchsorted(breaks, begins), np.searchsorted(breaks, ends)
    filled = ends > begins
    open_end = filled.copy()
    open_end[filled] = data[ends[filled] - 1] != ord("\n")
    lines = after - first + open_end

    plain = ~filled | (draws[:, 2] % 100 >= rate)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        at = _marks(data, marker)
        of = np.searchsorted(ends, at, "right")
        plain[of[at + MARK <= ends[of]]] = True
    spm = ~plain & (draws[:, 3] % 100 < suffix_first)

    def cut(after_lines: np.ndarray) -> np.ndarray:
        last = np.concatenate([breaks, [0]])[np.minimum(first + after_lines - 1, len(breaks))] + 1
        return np.where(after_lines == 0, begins, np.where(after_lines == lines, ends, last))

    lots = draws[:, :2] % (lines[:, None] + 1)
    one, two = cut(lots.min(axis=1)), cut(lots.max(axis=1))
    one, two = np.where(plain, ends, one), np.where(plain, ends, two)
    prefix, middle, suffix = one - begins, two - one, ends - two

    out_ends = np.cumsum(ends - begins + np.where(plain, 0, 3 * MARK))
    out = np.empty(out_ends[-1], np.uint8)
    start = np.concatenate([[0], out_ends[:-1]])
    to_prefix = start + np.where(plain, 0, np.where(spm, suffix + 2 * MARK, MARK))
    to_suffix = start + np.where(spm, MARK, prefix + 2 * MARK)
    to_middle = out_ends - middle
    starts = np.stack([begins, one, two], axis=1).ravel()
    targets = np.stack([to_prefix, to_middle, to_suffix], axis=1).ravel()
    for rows, places in _places(starts, targets - starts, len(data)):
        out[places] = data[rows]
    for marker, target in ((PREFIX, to_prefix), (SUFFIX, to_suffix), (MIDDLE, to_middle)):
        for i, byte in enumerate(marker):
            out[target[~plain] - MARK + i] = byte

    leads = (data & 0xC0) != 0x80
    count = lambda a, b: [None if p else np.count_nonzero(leads[x:y]) for p, x, y in zip(plain, a.tolist(), b.tolist())]
    return lines, np.where(plain, "plain", np.where(spm, "spm", "psm")), count(begins, one), count(one, two), out, out_ends


def _restore(data: np.ndarray, ends: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts, end to end, that outputs of these forms were made of, and where each ends."""
    begins = np.concatenate([[0], ends[:-1]])
    plain, spm = forms == "plain", forms == "spm"

    def content(marker: bytes) -> np.ndarray:
        at = np.concatenate([_marks(data, marker), [0]])
        return at[np.minimum(np.searchsorted(at[:-1], begins), len(at) - 1)] + MARK

    of_prefix, of_suffix, of_middle = (np.where(plain, begins, content(m)) for m in (PREFIX, SUFFIX, MIDDLE))
    prefix = np.where(plain, ends - begins, np.where(spm, of_middle, of_suffix) - MARK - of_prefix)
    suffix = np.where(plain, 0, np.where(spm, of_prefix, of_middle) - MARK - of_suffix)
    middle = np.where(plain, 0, ends - of_middle)
    text_ends = np.cumsum(prefix + middle + suffix)
    text = np.empty(text_ends[-1], np.uint8)
    start = text_ends - prefix - middle - suffix
    starts = np.stack([start, start + prefix, start + prefix + middle], axis=1).ravel()
    sources = np.stack([of_prefix, of_middle, of_suffix], axis=1).ravel()
    for rows, places in _places(starts, sources - starts, len(text)):
        text[rows] = data[places]
    return text, text_ends


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def fill_in_middle(documents: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """Turn ``documents`` (doc_id, text) into fill-in-the-middle texts.

    Returns doc_id, n (lines), form, prefix_chars, middle_chars and output. ``rate`` in
    100 texts are cut, at two places drawn from the seed and the doc_id. Of these,
    ``suffix_first`` in 100 have the form ``spm``: suffix, prefix, middle; the others
    ``psm``. The rest is ``plain``, with null lengths: empty texts, those that hold a
    marker, and those the rate leaves out. A null text counts as empty, a null doc_id
    draws as one id, and repeated rows are turned the same way.
    """

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, ends in _pieces(batch["text"]):
                doc_ids = batch["doc_id"].slice(at, to - at)
                lines, forms, prefix, middle, out, out_ends = _transform(
                    data, ends, _draws(doc_ids.to_pylist(), seed), rate, suffix_first
                )
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(lines, pa.int64()), pa.array(forms), pa.array(prefix, pa.int64()),
                     pa.array(middle, pa.int64()), _binary(out, out_ends)],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    turned = texts.mapInArrow(
        turn, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"
    )
    return turned.withColumn("output", F.col("output").cast("string"))


def restore(turned: DataFrame) -> DataFrame:
    """``turned`` with the column ``restored``: the text that its ``output`` and ``form`` stand for."""
    schema = StructType([*turned.schema.fields, StructField("restored", BinaryType())])

    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = np.array(batch["form"].to_pylist())
            for at, to, data, ends in _pieces(batch["output"].cast(pa.binary())):
                part = batch.slice(at, to - at)
                restored = _binary(*_restore(data, ends, forms[at:to]))
                yield pa.RecordBatch.from_arrays([*part.columns, restored], names=[*part.schema.names, "restored"])

    return turned.mapInArrow(back, schema).withColumn("restored", F.col("restored").cast("string"))


def turn_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fill-in-the-middle form of all stored documents, with digests that prove the round trip."""
    return restore(fill_in_middle(read_table(spark, folder, "documents"))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )
