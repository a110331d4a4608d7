"""Byte ranges of a batch of texts: gathering them, and finding the different ones."""

from __future__ import annotations

from typing import Any

import numpy as np
import pyarrow as pa


def gather(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges of ``values`` side by side, and where each begins (one more entry for the end)."""
    at = np.concatenate([[0], np.cumsum(length)]).astype(np.int64)
    return values[np.arange(at[-1]) + np.repeat(start - at[:-1], length)], at


def distinct(data: np.ndarray, at: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The different ones among neighbouring ranges, and the number of each range's value there."""
    ranges = pa.Array.from_buffers(pa.large_binary(), len(at) - 1,
                                   [None, pa.py_buffer(np.ascontiguousarray(at, np.int64)), pa.py_buffer(data)])
    coded = ranges.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy()


class Remembered:
    """Results by key, the most recently used ones, in about ``most`` bytes."""

    def __init__(self, most: int = 48 << 20):
        self.half = most // 2
        self.used = 0
        self.recent: dict[bytes, tuple[int, Any]] = {}
        self.older: dict[bytes, tuple[int, Any]] = {}

    def get(self, key: bytes) -> Any:
        """The result for ``key``, or None."""
        if (found := self.recent.get(key)) is None:
            if (found := self.older.get(key)) is None:
                return None
            self.put(key, found[1], found[0])
        return found[1]

    def put(self, key: bytes, value: Any, size: int) -> None:
        """``size`` is about what ``value`` takes in bytes."""
        if self.used > self.half:
            self.older, self.recent, self.used = self.recent, {}, 0
        self.recent[key] = size, value
        self.used += len(key) + size + 200  # the objects around them
