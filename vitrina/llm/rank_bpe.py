"""Byte-level BPE by a file of ranks, with vectorised splitting instead of a regular expression.

The vocabulary's split pattern is

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Its matches are found for a whole batch of texts at once.  Each character has a class, which
also says what the pattern looks ahead for.  A class is a function from the state before the
character (what the match under way may still take) to the state after it.  Composing
functions is associative, and the pattern has only a few dozen compositions, so a scan over a
table of products gives the state at every character, and with it every boundary.

The slices between boundaries are merged pair by pair, each different slice once: workers
remember recent ones.  The ends of all tokens are kept as byte offsets, from which texts are
decoded.

Defined cases: a null or empty text has no ids and decodes to nothing; repeated rows are
encoded alike; special tokens written in a text are plain text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from vitrina.llm.ranges import Remembered, distinct, gather
from vitrina.llm.words import text_bytes, text_slices

# Classes of characters.  White space before white space or the end is a gap; before anything
# else it is a lead, a blank being one that the next match takes along.  An apostrophe that
# one of the endings follows is short ('s) or long ('re).
LETTER, NUMBER, OTHER, SHORT, LONG, BLANK, LEAD, GAP = range(8)
# States: the match is complete, or goes on with the named characters.
CLOSED, LETTERS, NUMBERS, OTHERS, GAPS, ANY, ONE_LETTER, TWO_LETTERS = range(8)

_OPENS = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, SHORT: ONE_LETTER, LONG: TWO_LETTERS,
          BLANK: ANY, LEAD: CLOSED, GAP: GAPS}
_CONTINUES = {(LETTERS, LETTER): LETTERS, (NUMBERS, NUMBER): NUMBERS, (GAPS, GAP): GAPS,
              (ANY, LETTER): LETTERS, (ANY, NUMBER): NUMBERS,
              **{(state, sign): OTHERS for state in (OTHERS, ANY) for sign in (OTHER, SHORT, LONG)},
              (TWO_LETTERS, LETTER): ONE_LETTER, (ONE_LETTER, LETTER): CLOSED}
_SHORT_ENDINGS = ("s", "t", "m", "d")
_LONG_ENDINGS = ("re", "ve", "ll")
_FIRST = 8  # added to the class of a text's first character, which always opens a match


def _compositions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each class's function, the product of each two functions, and each one's state from CLOSED."""
    singles = [tuple(_CONTINUES.get((state, sign), _OPENS[sign]) for state in range(8)) for sign in range(8)]
    singles += [(_OPENS[sign],) * 8 for sign in range(8)]
    known = {f: k for k, f in enumerate(dict.fromkeys(singles))}
    for f in (queue := list(known)):
        for g in singles:
            product = tuple(g[state] for state in f)
            if product not in known:
                known[product] = len(known)
                queue.append(product)
    products = np.array([[known[tuple(g[state] for state in f)] for g in known] for f in known], np.uint8)
    return np.array([known[f] for f in singles], np.uint8), products, np.array([f[CLOSED] for f in known], np.uint8)


_FUNCTION, _PRODUCT, _STATE = _compositions()
_STARTS = np.array([[sign >= _FIRST or (state, sign) not in _CONTINUES for sign in range(16)] for state in range(8)])


def scan(functions: np.ndarray, steps: int = 128) -> np.ndarray:
    """The product of each function with all before it.  Blocks advance side by side, then
    their totals are scanned the same way and applied to every block's rows."""
    n = len(functions)
    if n <= 1:
        return functions
    grid = np.zeros(-(-n // steps) * steps, np.uint8)
    grid[:n] = functions
    grid = np.ascontiguousarray(grid.reshape(-1, steps).T)
    for k in range(1, steps):
        grid[k] = _PRODUCT[grid[k - 1], grid[k]]
    if grid.shape[1] > 1:
        before = scan(grid[-1], steps)[:-1]
        for row in grid:
            row[1:] = _PRODUCT[before, row[1:]]
    return grid.T.reshape(-1)[:n]


@lru_cache(1)
def character_classes() -> np.ndarray:
    """The class of every code point.  Letters, numbers and white space are those of the
    tokenizer library's own Unicode version."""
    points = np.delete(np.arange(0x110000), np.s_[0xD800:0xE000])
    text = points.astype("<u4").tobytes().decode("utf-32-le")
    plain = {bytes([b]): b for b in range(256)}
    classes = np.full(0x110000, OTHER, np.uint8)
    for pattern, sign in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", LEAD)):
        found = bytes(tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=plain, special_tokens={})
                      .encode_ordinary(text)).decode()
        classes[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = sign
    return classes


def split(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The byte offsets at which matches of the pattern begin in texts that begin ``at`` these
    offsets of ``data`` (UTF-8), with the end of the data last."""
    begins = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    classes = character_classes()[points]
    first = np.searchsorted(begins, np.unique(at[:-1][np.diff(at) > 0]))
    # What follows each character in its own text; the class of white space stands for the end.
    follows = np.append(classes[1:], LEAD)
    follows[first[1:] - 1] = LEAD
    space = classes == LEAD
    classes[space & (points == 0x20)] = BLANK
    classes[space & (follows == LEAD)] = GAP
    quotes = np.flatnonzero(points == 0x27)
    if len(quotes):
        last = np.append(first[1:], len(points))[np.searchsorted(first, quotes, "right") - 1] - 1
        one, two = np.minimum(quotes + 1, last), np.minimum(quotes + 2, last)
        one, two = np.where(one > quotes, points[one], 0), np.where(two > quotes + 1, points[two], 0)
        classes[quotes[np.isin(one, [ord(e) for e in _SHORT_ENDINGS])]] = SHORT
        for ending in _LONG_ENDINGS:
            classes[quotes[(one == ord(ending[0])) & (two == ord(ending[1]))]] = LONG
    classes[first] += _FIRST
    state = np.zeros(len(classes), np.uint8)
    state[1:] = _STATE[scan(_FUNCTION[classes])[:-1]]
    return np.append(begins[_STARTS[state, classes]], len(data))


class RankEncoder:
    """Encodes and decodes by ``ranks``, the text of a rank file: a token in base 64 and its id a line."""

    def __init__(self, ranks: str):
        tokens = {base64.b64decode(token): int(id) for token, id in map(str.split, ranks.splitlines())}
        # One match is the whole input: pairs are merged in it by rank and nothing is split.
        self.pairs = tiktoken.Encoding("slices", pat_str=r"(?s:.+)", mergeable_ranks=tokens, special_tokens={})
        by_id = {id: token for token, id in tokens.items()}
        spelled = [by_id.get(id, b"") for id in range(max(by_id) + 1)]
        self.length = np.array([len(token) for token in spelled])
        self.start = np.cumsum(self.length) - self.length
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.known = Remembered()

    def _merged(self, piece: bytes) -> bytes:
        found = self.known.get(piece)
        if found is None:
            found = np.array(self.pairs.encode_ordinary(piece.decode()), "<u4").tobytes()
            self.known.put(piece, found, len(found))
        return found

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text's ids begin (one more entry for the end)."""
        data, at = text_bytes(column)
        if not len(data):
            return np.zeros(0, "<u4"), np.zeros(len(at), np.int64)
        cuts = split(data, at)
        pieces, number = distinct(data, cuts)
        merged = [self._merged(piece) for piece in pieces.to_pylist()]
        size = np.array([len(m) for m in merged]) // 4
        ids, begins = gather(np.frombuffer(b"".join(merged), "<u4"), (np.cumsum(size) - size)[number], size[number])
        return ids, begins[np.searchsorted(cuts, at)]

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """The byte offset after each token when the ids are decoded."""
        return np.cumsum(self.length[ids])

    def decode(self, ids: np.ndarray) -> np.ndarray:
        return gather(self.spelling, self.start[ids], self.length[ids])[0]


def read_ranks(path: str) -> str:
    """The rank file's text, read once; it has the size of a vocabulary."""
    with open(path, encoding="ascii") as file:
        return file.read()


@lru_cache(1)
def _encoder(ranks: str) -> RankEncoder:
    """One encoder per worker process, shared by its tasks."""
    return RankEncoder(ranks)


_COLUMNS = {"ids": T.ArrayType(T.IntegerType(), False), "ends": T.ArrayType(T.LongType(), False),
            "packed": T.BinaryType(), "decoded": T.BinaryType()}


def encode_by_ranks(texts: DataFrame, ranks: str, text: str = "text", keep: list[str] | None = None,
                    add: tuple[str, ...] = ("ids",)) -> DataFrame:
    """The columns ``keep`` (all, if not given) and, of these, those that ``add`` names:

    ``ids`` (array of int); ``ends``, the byte offset after each token; ``packed``, the ids as
    little-endian 32-bit numbers, the form of token files; ``decoded``, the bytes read back
    from the ids.  Columns of these names are replaced.
    """
    shared = texts.sparkSession.sparkContext.broadcast(ranks)
    kept = [f for f in texts.schema.fields if f.name not in add and (keep is None or f.name in keep)]
    schema = T.StructType([*kept, *(T.StructField(name, _COLUMNS[name], False) for name in add)])

    def binary(values: np.ndarray, at: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(pa.binary(), len(at) - 1,
                                     [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in text_slices(batches, "_encoded"):
            ids, at = encoder.encode(batch.column("_encoded"))
            ends = np.concatenate([[0], encoder.ends(ids)])
            made = {}
            for name in add:
                if name == "ids":
                    made[name] = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.view("<i4")))
                elif name == "ends":
                    made[name] = pa.ListArray.from_arrays(
                        pa.array(at, pa.int32()), pa.array(ends[1:] - np.repeat(ends[at[:-1]], np.diff(at)), pa.int64()))
                elif name == "packed":
                    made[name] = binary(ids, at * 4)
                else:
                    made[name] = binary(encoder.decode(ids), ends[at])
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *made.values()], names=schema.names)

    return texts.select(*[f.name for f in kept], texts[text].alias("_encoded")).mapInArrow(run, schema)
