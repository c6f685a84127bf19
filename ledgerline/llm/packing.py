"""Arrays of numbers as compact binary values of a row."""

from __future__ import annotations

import numpy as np


def pack(numbers: np.ndarray, kind: str = "<u4") -> bytes:
    """Numbers of one ``kind`` with equal bytes side by side, which compress well."""
    numbers = numbers.astype(kind)
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T).tobytes()


def unpack(data: bytes, kind: str = "<u4") -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def unpack_all(values: list[bytes], kind: str = "<u4") -> np.ndarray:
    """The numbers of all ``values``, one after another."""
    return np.concatenate([np.zeros(0, kind), *(unpack(v, kind) for v in values)])
