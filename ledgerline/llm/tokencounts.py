"""Token counts of the sections of a document, from one encoding of the whole.

Encoding sections apart would split words and white space differently from the
text a model is trained on. So a document is encoded once, the byte span of every
token is laid over the spans of the sections, and each token counts in one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.bpe import word_starts
from ledgerline.llm.vocabulary import encoding, read_ranks, token_bytes
from ledgerline.sources.tables import read_table

RULES = ("start", "end", "most")
# The encoder's own splitting fails on some hundred thousand white-space characters in a row.
LONG_TEXT = 100_000
COLUMNS = "doc_id long, section int, start_byte long, n_bytes long, n_tokens long"


def attribute(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str) -> np.ndarray:
    """The section of each token span; section i reaches from ``bounds[i]`` to ``bounds[i + 1]``.

    ``start`` gives a token that crosses a boundary to the section of its first
    byte, ``end`` to that of its last, and ``most`` to the section with the most
    of its bytes, the earliest of equals.
    """
    first = np.searchsorted(bounds, starts, "right") - 1
    last = np.searchsorted(bounds, ends - 1, "right") - 1
    if rule == "start":
        return first
    if rule == "end":
        return last
    chosen = first.copy()
    for i in np.flatnonzero(first != last):
        parts = np.arange(first[i], last[i] + 1)
        shares = np.minimum(bounds[parts + 1], ends[i]) - np.maximum(bounds[parts], starts[i])
        chosen[i] = parts[np.argmax(shares)]
    return chosen


def line_bounds(text: bytes) -> np.ndarray:
    """Bounds of the lines, each with its line break; an empty text is one empty line."""
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.unique(np.concatenate([[0], breaks, [len(text)]])) if text else np.array([0, 0])


def encode(text: str, encoder: tiktoken.Encoding, of_words: tiktoken.Encoding) -> list[int]:
    """Token ids of a text of any length; ``of_words`` takes a whole word as one piece."""
    if len(text) < LONG_TEXT:
        return encoder.encode_ordinary(text)
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    starts = np.flatnonzero(word_starts(codes, np.arange(len(codes)) == 0)).tolist()
    return [i for a, b in zip(starts, [*starts[1:], len(text)]) for i in of_words.encode_ordinary(text[a:b])]


def count_tokens(documents: DataFrame, rule: str = "start", ranks_path: str | None = None) -> DataFrame:
    """Tokens of every line of ``documents`` (doc_id, text), the line being the section.

    One row per line: doc_id, section (from 0), start_byte, n_bytes and n_tokens.
    The counts of a document add up to its own. A null or empty text is one
    empty section without tokens. Nothing is shuffled.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(ranks_path, "byte_bpe_50k.tiktoken"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = encoding(ranks.value), encoding(ranks.value, r"(?s:.+)")
        table = token_bytes(ranks.value)
        sizes = np.array([len(table.get(i, b"")) for i in range(max(table) + 1)])
        for batch in batches:
            ids, columns = batch["doc_id"].to_pylist(), []
            for doc_id, text in zip(ids, batch["text"]):
                text = text.as_py() or ""
                bounds = line_bounds(text.encode())
                ends = np.cumsum(sizes[encode(text, *encoders)]) if text else np.zeros(0, np.int64)
                starts = np.concatenate([[0], ends[:-1]]) if text else ends
                tokens = np.bincount(attribute(starts, ends, bounds, rule), minlength=len(bounds) - 1)
                columns.append((doc_id, bounds, tokens))
            lines = [len(tokens) for _, _, tokens in columns]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()).take(pa.array(np.repeat(np.arange(len(ids)), lines))),
                    pa.array(np.concatenate([np.arange(n) for n in lines]), pa.int32()),
                    pa.array(np.concatenate([bounds[:-1] for _, bounds, _ in columns]), pa.int64()),
                    pa.array(np.concatenate([np.diff(bounds) for _, bounds, _ in columns]), pa.int64()),
                    pa.array(np.concatenate([tokens for _, _, tokens in columns]), pa.int64()),
                ],
                names=["doc_id", "section", "start_byte", "n_bytes", "n_tokens"],
            )

    return documents.select("doc_id", "text").mapInArrow(count, COLUMNS)


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every line of the stored documents."""
    return count_tokens(read_table(spark, folder, "documents"))
