"""Byte-level BPE vocabularies in the tiktoken format: one base64 token and its rank on each line."""

from __future__ import annotations

import base64
import functools
import os

import tiktoken

# How these vocabularies split a text into the pieces that are encoded on their own.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(path: str | None, name: str) -> bytes:
    """The rank file ``path``, or ``name`` in the folder that TOKENIZER_DIR names; read on the driver."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=4)
def token_ranks(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@functools.lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """An encoder without special tokens, made once in each Python process."""
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=token_ranks(ranks), special_tokens={})


@functools.lru_cache(maxsize=4)
def token_bytes(ranks: bytes) -> dict[int, bytes]:
    """The bytes that each token id stands for."""
    return {rank: token for token, rank in token_ranks(ranks).items()}
