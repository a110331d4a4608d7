"""What an edit changed: the shortest list of removals and insertions of words.

Texts are cut into pieces, each a word with the blanks after it, so that joining them gives the
text back.  The pieces that two versions share are a longest common subsequence.  It is found
with one bit per piece: a row of the usual table is a single long integer, which an addition
and three logical operations bring to the next row.  Where the rows would take too much memory
the later version is halved, the earlier one cut where both halves together share most, and
each half solved alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

BLANKS = " \t\n\r"
_PIECE = re.compile(f"[{BLANKS}]+|[^{BLANKS}]+[{BLANKS}]*")


def pieces(text: str | None) -> list[str]:
    """``text`` cut before every non-blank character that follows a blank; null is empty."""
    return _PIECE.findall(text or "")


def _rows(a: list, b: list) -> Iterator[int]:
    """The table's row before any piece of ``b`` and after each: bit ``k`` is 0 where piece ``k``
    of ``a`` adds to what is shared."""
    places: dict = {}
    for k, piece in enumerate(a):
        places[piece] = places.get(piece, 0) | 1 << k
    row = every = (1 << len(a)) - 1
    yield row
    for piece in b:
        match = row & places.get(piece, 0)
        row = ((row + match) | (row - match)) & every
        yield row


def _shared_with_starts(a: list, b: list) -> np.ndarray:
    """How many pieces ``b`` shares with the first 0, 1, ... pieces of ``a``."""
    for row in _rows(a, b):
        pass
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(a) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.append(0, np.cumsum(bits[:len(a)] == 0))


def shared(a: list, b: list, most_bits: int = 1 << 30) -> list[tuple[int, int]]:
    """The places in ``a`` and ``b`` of a longest common subsequence; its table takes at most
    ``most_bits``."""
    start, end = 0, 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    head = [(k, k) for k in range(start)]
    tail = [(len(a) - k, len(b) - k) for k in range(end, 0, -1)]
    a, b = a[start:len(a) - end], b[start:len(b) - end]
    if len(b) > 1 and len(a) * len(b) > most_bits:
        half = len(b) // 2
        cut = int(np.argmax(_shared_with_starts(a, b[:half]) + _shared_with_starts(a[::-1], b[half:][::-1])[::-1]))
        inner = shared(a[:cut], b[:half], most_bits) + [
            (i + cut, j + half) for i, j in shared(a[cut:], b[half:], most_bits)]
    else:
        rows, inner, i, j = list(_rows(a, b)), [], len(a), len(b)
        while i and j:
            if rows[j] >> (i - 1) & 1:
                i -= 1
            else:
                j -= 1
                if rows[j] >> (i - 1) & 1:
                    i -= 1
                    inner.append((i, j))
        inner.reverse()
    return head + [(i + start, j + start) for i, j in inner] + tail


def changes(before: list[str], after: list[str]) -> list[dict]:
    """The edit with the fewest pieces removed and added, from left to right: ``position``, the
    number of pieces of ``before`` ahead of the change, and the pieces ``removed`` and ``added``."""
    found, i, j = [], 0, 0
    for m, n in [*shared(before, after), (len(before), len(after))]:
        if m > i or n > j:
            found.append({"position": i, "removed": before[i:m], "added": after[j:n]})
        i, j = m + 1, n + 1
    return found
