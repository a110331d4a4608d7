"""Byte-level BPE encoding and decoding of long texts by forced boundaries.

A byte pair that occurs inside no token of the vocabulary can never be merged, so a text may
be cut there: the pieces are encoded on their own and their ids concatenated.  Pieces are
short and repeat (mostly a blank and a word), so each different piece of a batch is encoded
once, and a text of any length is encoded in linear time.

The tokenizer also splits texts by a pattern before merging.  Of the forced boundaries, only
those are used at which the pattern's choices on either side don't depend on the other:
before white space, and between an ASCII letter and the punctuation after it.

Defined cases: a null or empty text has no ids and decodes to an empty text; repeated rows are
encoded alike; special tokens written in a text become their ids, as the tokenizer does
unless told otherwise; ids that cut a character decode to the replacement character.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from vitrina.llm.ranges import distinct, gather
from vitrina.llm.words import text_bytes, text_slices

_STRING = 1 << 14  # bytes of pieces that are encoded together
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LETTER = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B)])
_PUNCTUATION = np.isin(np.arange(256), [b for b in range(0x21, 0x7F) if not chr(b).isalnum()])


def byte_of_symbol() -> dict[str, int]:
    """The characters byte-level vocabularies write bytes as: printable ones stand for
    themselves, the others follow from U+0100 in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class ForcedBoundaryEncoder:
    """Encodes and decodes with the tokenizer described by ``spec``, the text of its JSON file."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        described = json.loads(spec)
        symbols = byte_of_symbol()
        tokens = {i: bytes(symbols[c] for c in t) for t, i in described["model"]["vocab"].items()}
        tokens |= {t["id"]: t["content"].encode() for t in described["added_tokens"]}
        self.bytes_of = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.length = np.array(list(map(len, self.bytes_of)))
        self.cut = self._boundaries(self.bytes_of)

    @staticmethod
    def _boundaries(tokens: list[bytes]) -> np.ndarray:
        """For each pair of bytes, whether a text is cut between them."""
        joined = np.frombuffer(b"".join(tokens), np.uint8).astype(np.int64)
        ends = np.cumsum([len(t) for t in tokens]) - 1
        inside = np.ones(len(joined), np.bool_)
        inside[ends[ends >= 0]] = False
        inside = inside[:-1]
        occurs = np.zeros(65536, np.bool_)
        occurs[(joined[:-1] * 256 + joined[1:])[inside]] = True
        certain = _SPACE[None, :] | (_LETTER[:, None] & _PUNCTUATION[None, :])
        return certain.reshape(-1) & ~occurs

    def _encoded(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces that begin ``at`` these offsets, and where each piece's begin.

        Pieces that a forced boundary parts share a string, as the tokenizer is slow on short ones.
        """
        inner = at[1:-1]
        forced = self.cut[data[inner - 1].astype(np.uint16) * np.uint16(256) + data[inner]]
        breaks = inner[~forced | (np.diff(inner // _STRING, prepend=0) > 0)].tolist()
        raw = data.tobytes()
        found = self.tokenizer.encode_batch_fast(
            [raw[i:j].decode() for i, j in zip([0, *breaks], [*breaks, len(raw)])], add_special_tokens=False)
        ids = np.array([i for f in found for i in f.ids], np.int32)
        return ids, np.searchsorted(np.cumsum(self.length[ids]), at, "right")

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        data, at = text_bytes(column)
        if not len(data):
            return [np.zeros(0, np.int32)] * len(column)
        pair = data[:-1].astype(np.uint16) * np.uint16(256) + data[1:]
        edges = np.union1d(np.flatnonzero(self.cut[pair]) + 1, at)
        pieces, number = distinct(data, edges)
        _, offsets, values = pieces.buffers()
        ids, first = self._encoded(np.frombuffer(values, np.uint8), np.frombuffer(offsets, np.int64)[:len(pieces) + 1])
        ids, begins = gather(ids, first[number], np.diff(first)[number])
        return np.split(ids, begins[np.searchsorted(edges, at[1:-1])])

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, read once; it has the size of a vocabulary."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(1)
def _encoder(spec: str) -> ForcedBoundaryEncoder:
    """One encoder per worker process, shared by its tasks."""
    return ForcedBoundaryEncoder(spec)


def encode_texts(texts: DataFrame, spec: str, text: str = "text", ids: str = "ids",
                 decoded: str | None = None) -> DataFrame:
    """``texts`` with the column ``ids`` (array of int) and, if named, ``decoded``: the text read
    back from the ids.  Columns of these names are replaced."""
    shared = texts.sparkSession.sparkContext.broadcast(spec)
    kept = [f for f in texts.schema.fields if f.name not in {ids, decoded}]
    schema = T.StructType([*kept, T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)]
                          + ([T.StructField(decoded, T.StringType(), False)] if decoded else []))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in text_slices(batches, text, most=2 << 20):
            found = encoder.encode(batch.column(text))
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
            columns = [*(batch.column(f.name) for f in kept), column]
            if decoded:
                columns.append(pa.array([encoder.decode(f) for f in found], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return texts.select(*[f.name for f in kept]).mapInArrow(run, schema)
