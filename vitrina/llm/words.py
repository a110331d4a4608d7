"""Words and shingles of whole Arrow batches of texts, in numpy.

A word is a run of letters, digits or non-ASCII characters, with A-Z lower-cased.  All
functions work on the bytes of a batch at once, so the cost per text is small and memory is
a small multiple of the batch, whatever the lengths of its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# 1 for bytes that belong to words once A-Z are lower-cased: 0-9, a-z and all non-ASCII bytes.
_IS_WORD = np.zeros(256, np.bool_)
_IS_WORD[0x30:0x3A] = _IS_WORD[0x41:0x5B] = _IS_WORD[0x61:0x7B] = _IS_WORD[0x80:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SHORT = 24  # bytes of a word that are hashed position by position


@dataclass
class Words:
    """Words of a batch in order: byte ranges, hashes and the first word of each text."""

    data: np.ndarray  # lower-cased bytes of all texts
    start: np.ndarray  # first byte of each word
    stop: np.ndarray  # byte after each word
    hash: np.ndarray  # 64-bit hash of each word
    first: np.ndarray  # per text, the number of its first word; one more entry for the end

    def text(self, k: int) -> str:
        return self.data[self.start[k]:self.stop[k]].tobytes().decode("utf-8", "replace")


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins (one more entry for the end).  Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def text_slices(batches: Iterator[pa.RecordBatch], text: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``most`` bytes of text; a longer text is a part of its own."""
    for batch in batches:
        _, at = text_bytes(batch.column(text))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(at, at[begin] + most, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the result."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_ranges(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of each byte range, the same wherever the range stands.

    The first bytes are taken one position at a time for all words together; what the few
    long runs (such as base64) have beyond them is taken word by word.
    """
    length = stop - start
    out = length.astype(np.uint64)
    live = np.arange(len(start))
    for at in range(_SHORT):
        live = live[length[live] > at]
        if not len(live):
            break
        out[live] = (out[live] ^ data[start[live] + at]) * _BASE
        out[live] ^= out[live] >> np.uint64(29)
    for k in live[length[live] > _SHORT]:
        tail = data[start[k] + _SHORT:stop[k]].astype(np.uint64) + np.uint64(1)
        power = np.multiply.accumulate(np.full(len(tail), _BASE))
        out[k:k + 1] = (out[k:k + 1] ^ np.add.reduce(mix(tail) * power)) * _BASE
    return mix(out)


def words_of(column: pa.Array | pa.ChunkedArray) -> Words:
    data, at = text_bytes(column)
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _IS_WORD[data]
    change = np.diff(inside)
    # A word also ends where its text ends.
    start, stop = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    cuts = np.unique(at[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    if len(cuts):
        start, stop = np.sort(np.concatenate([start, cuts])), np.sort(np.concatenate([stop, cuts]))
    return Words(data, start, stop, hash_ranges(data, start, stop), np.searchsorted(start, at))


def shingles_of(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, and where each text's runs begin.

    A text of fewer than ``n`` words, but at least one, has its whole self as its only run.
    """
    count = np.diff(words.first)
    runs = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    total = int(first[-1])
    # Word number of each run's first word.
    begin = np.arange(total) + np.repeat(words.first[:-1] - first[:-1], runs)
    end = np.repeat(words.first[1:], runs)
    out = np.zeros(total, np.uint64)
    padded = np.concatenate([words.hash, np.zeros(n, np.uint64)])
    for k in range(n):
        word = padded[begin + k]
        if k:
            word = np.where(begin + k < end, word, np.uint64(k))
        out = (out ^ word) * _BASE
        out ^= out >> np.uint64(31)
    return mix(out), first
