"""Byte-level BPE encoding that runs the merges once for each distinct word.

Documents are split into words block by block. A block keeps its documents as
numbers into its list of distinct words and sends only that list away. All blocks'
copies of a word meet in one task, which encodes it once; the token ids go back to
the blocks, which put their documents together by position. A shuffle thus carries
numbers and short word lists, never a row for every word of the corpus.
"""

from __future__ import annotations

import functools
import hashlib
import unicodedata
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from ledgerline.llm.vocabulary import encoding, read_ranks, token_bytes
from ledgerline.sources.tables import read_table
from ledgerline.workspace import run_folder

BLOCK_BYTES = 10 << 20
PIECE_BYTES = 2 << 20
WORD_GROUPS = 1024
# Between words in a list: a byte that UTF-8 never has.
SEPARATOR = b"\xff"

LETTER, NUMBER, SPACE = 1, 2, 3
# Unicode's White_Space, which the split pattern means by \s.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]


@functools.cache
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.array([kinds.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)], np.uint8)
    classes[WHITE_SPACE] = SPACE
    return classes


def word_starts(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where words start in texts laid end to end.

    ``codes`` are code points and ``first`` marks the first one of each text. The
    words are the matches of the vocabulary's split pattern.
    """
    kind = _classes()[codes]
    starts = first.copy()
    starts[1:] |= kind[1:] != kind[:-1]
    # White space before a word: its last character stands alone, and a space joins the word.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~first[1:])
    starts[last] = True
    starts[last[codes[last] == 32] + 1] = False
    # An apostrophe that starts a word takes a contraction's letters, and no more.
    end = np.concatenate([first[1:], [True]])
    quotes = np.flatnonzero(starts & (codes == 39))
    for letters in CONTRACTIONS:
        found = quotes[quotes + len(letters) < len(codes)]
        for i, letter in enumerate(letters):
            found = found[~end[found + i] & (codes[found + i + 1] == ord(letter))]
        starts[found + 1] = False
        after = found + len(letters) + 1
        starts[after[after < len(codes)]] = True
    return starts


def _pieces(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The words of ``texts`` and their number in each text, some MB at a time."""
    sizes = np.cumsum(pa.compute.binary_length(texts).to_numpy())
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + PIECE_BYTES, "right")))
        piece = texts.slice(at, to - at).to_pylist()
        data = "".join(piece).encode()
        if data:
            codes = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
            lengths = np.array([len(t) for t in piece])
            ends = np.cumsum(lengths)
            first = np.zeros(len(codes), bool)
            first[(ends - lengths)[lengths > 0]] = True
            starts = word_starts(codes, first)
            in_bytes = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)[starts]
            offsets = np.append(in_bytes, len(data)).astype(np.int32)
            before = np.concatenate([[0], np.cumsum(starts)])
            words = pa.Array.from_buffers(pa.binary(), len(in_bytes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            yield words, before[ends] - before[ends - lengths]
        else:
            yield pa.array([], pa.binary()), np.zeros(len(piece), np.int64)
        at = to


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, list[bytes], np.ndarray, np.ndarray]]:
    """Name, doc_ids, distinct words, word numbers and words per document of each block.

    The name comes from the content, so a block that is made again has the same.
    """

    def block(ids: list[pa.Array], texts: list[pa.Array]):
        ids, texts = pa.concat_arrays(ids), pa.concat_arrays(texts)
        words, counts = zip(*_pieces(texts))
        coded = pa.chunked_array(words, pa.binary()).dictionary_encode()
        distinct = coded.chunk(0).dictionary.to_pylist() if coded.num_chunks else []
        numbers = np.concatenate([c.indices.to_numpy() for c in coded.chunks]).astype(np.uint32)
        counts = np.concatenate(counts)
        name = hashlib.md5(repr(ids.to_pylist()).encode() + counts.tobytes() + numbers.tobytes())
        name.update(SEPARATOR.join(distinct))
        return int.from_bytes(name.digest()[:8], "big", signed=True), ids, distinct, numbers, counts

    ids, texts, size = [], [], 0
    for batch in batches:
        text = batch["text"].fill_null("")
        ends = np.cumsum(pa.compute.binary_length(text).to_numpy())
        at = 0
        while at < len(text):
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + BLOCK_BYTES - size, "right")))
            ids.append(batch["doc_id"].slice(at, to - at))
            texts.append(text.slice(at, to - at))
            size += int(ends[to - 1] - done)
            at = to
            if size >= BLOCK_BYTES or at < len(text):
                yield block(ids, texts)
                ids, texts, size = [], [], 0
    if ids:
        yield block(ids, texts)


def _pack(numbers: np.ndarray) -> bytes:
    """Four-byte numbers with equal bytes side by side, which compress well."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def encode(documents: DataFrame, ranks_path: str | None = None, order: Sequence[str] = (),
           as_stored: bool = False) -> DataFrame:
    """Token ids of ``documents`` (doc_id, text): doc_id and ids, an array.

    The ids are those that tiktoken gives with the same ranks, the vocabulary's
    split pattern and no special tokens. Null and empty texts have no ids.
    Repeated rows are encoded each. Blocks come out in no order of their own; with
    ``order``, the names of columns, the result has these too and is sorted by them.

    The documents are read twice, and both times the rows must come in the same order.
    ``as_stored`` says that they do, as files do; otherwise they are written to the
    shared folder first.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(ranks_path, "byte_bpe_multi_50k.tiktoken"))
    # The columns to sort by travel inside the id.
    documents = documents.select(F.struct("doc_id", *order).alias("doc_id") if order else "doc_id", "text")
    id_type = documents.schema["doc_id"].dataType.simpleString() if order else "long"
    if not as_stored:
        path = f"{run_folder(documents.sparkSession, 'byte-bpe')}/documents"
        documents.write.parquet(path)
        documents = documents.sparkSession.read.parquet(path)

    def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, ids, _, numbers, counts in _blocks(batches):
            parts = np.split(numbers, np.cumsum(counts)[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(ids), pa.int64()), ids, pa.array([_pack(p) for p in parts], pa.binary())],
                names=["block", "doc_id", "words"],
            )

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, _, distinct, _, _ in _blocks(batches):
            group = np.array([zlib.crc32(w) % WORD_GROUPS for w in distinct], np.int32)
            order = np.argsort(group, kind="stable")
            groups, at = np.unique(group[order], return_index=True)
            parts = np.split(order, at[1:]) if len(order) else []
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([name] * len(parts), pa.int64()),
                    pa.array(groups, pa.int32()),
                    pa.array([_pack(p) for p in parts], pa.binary()),
                    pa.array([SEPARATOR.join([distinct[i] for i in p]) for p in parts], pa.binary()),
                ],
                names=["block", "word_group", "numbers", "words"],
            )

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks.value, r"(?s:.+)")  # a word is one piece
        group, known = None, {}
        for batch in batches:
            ids, sizes = [], []
            for of, words in zip(batch["word_group"].to_pylist(), batch["words"].to_pylist()):
                if of != group:
                    group, known = of, {}
                words = words.split(SEPARATOR)
                new = [w for w in words if w not in known]
                known.update(zip(new, encoder.encode_ordinary_batch([w.decode() for w in new], num_threads=1)))
                found = [known[w] for w in words]
                sizes.append(_pack(np.array([len(f) for f in found])))
                ids.append(_pack(np.array([i for f in found for i in f])))
            yield pa.RecordBatch.from_arrays(
                [batch["block"], batch["numbers"], pa.array(sizes, pa.binary()), pa.array(ids, pa.binary())],
                names=["block", "numbers", "sizes", "ids"],
            )

    def put_together(texts: pa.Table, words: pa.Table) -> pa.Table:
        join = lambda column: np.concatenate([np.zeros(0, np.uint32), *map(_unpack, words[column].to_pylist())])
        numbers, sizes, ids = join("numbers"), join("sizes").astype(np.int64), join("ids")
        begin, length = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
        begin[numbers], length[numbers] = np.cumsum(sizes) - sizes, sizes
        encoded = []
        for text in texts["words"].to_pylist():
            text = _unpack(text)
            counts = length[text]
            ends = np.cumsum(counts)
            encoded.append(ids[np.repeat(begin[text] - ends + counts, counts) + np.arange(counts.sum())])
        offsets = np.concatenate([[0], np.cumsum([len(e) for e in encoded])])
        values = pa.array(np.concatenate(encoded), pa.int32())
        return pa.table({"doc_id": texts["doc_id"], "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)})

    texts = documents.mapInArrow(number_words, f"block long, doc_id {id_type}, words binary")
    lists = documents.mapInArrow(list_words, "block long, word_group int, numbers binary, words binary")
    encoded = (
        lists.repartition("word_group")
        .sortWithinPartitions("word_group")
        .mapInArrow(encode_words, "block long, numbers binary, sizes binary, ids binary")
    )
    whole = (
        texts.groupBy("block")
        .cogroup(encoded.groupBy("block"))
        .applyInArrow(put_together, f"doc_id {id_type}, ids array<int>")
    )
    if not order:
        return whole
    return whole.select("doc_id.*", "ids").repartitionByRange(*order).sortWithinPartitions(*order)


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``encoded`` with the column ``decoded``, the bytes that the token ``ids`` stand for."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path, "byte_bpe_multi_50k.tiktoken"))

    def join_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(ranks.value)
        for batch in batches:
            # One document at a time: a batch of ids as Python numbers would take hundreds of MB.
            texts = [b"".join([table[i] for i in ids.values.to_numpy().tolist()] if ids.is_valid else []) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"]
            )

    return encoded.mapInArrow(join_bytes, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))


def encode_and_check(documents: DataFrame, ranks_path: str | None = None, order: Sequence[str] = (),
                     as_stored: bool = False) -> DataFrame:
    """Encode ``documents`` and decode the result: doc_id, n_tokens, two digests and ids.

    ``order`` and ``as_stored`` are those of ``encode``; the columns to sort by come last.

    ``ids_sha256`` is over the decimal ids joined by commas, ``decoded_sha256`` over
    the decoded bytes; the latter equals the digest of the document's own text.
    """
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decode(encode(documents, ranks_path, order, as_stored), ranks_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
        *order,
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all stored documents, and digests that prove the ids and the round trip."""
    return encode_and_check(read_table(spark, folder, "documents"), as_stored=True).drop("ids")
