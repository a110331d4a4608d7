"""Aligning the tokens that two tokenizers make of the same texts.

Both tokenizers' tokens are laid over the bytes of a text.  Where a token of either ends at
the same byte, the text is cut: the tokens between two cuts form a group, the smallest
stretches that both spell completely.  Two tokens that end together are linked.

Where a token ends comes from the tokenizers' own spans: characters for the byte-level
vocabulary, bytes for the pieces.  Spans don't tell apart tokens that share a character (parts
of a multibyte character, or its bytes spelled one by one); there the tokens' own bytes say
how far each reaches.

Texts are taken word by word.  A word begins at a blank that follows something else than white
space; neither tokenizer has tokens across such a place, so each different word is encoded and
aligned once and remembered.

Defined cases: texts that are null or empty, or that a tokenizer doesn't spell back exactly
(such as one that holds the character the pieces write blanks with), have no tokens; special
tokens written in a text are plain text; repeated rows are aligned alike and both count.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.bpe import byte_of_symbol
from vitrina.llm.rank_bpe import LEAD, character_classes
from vitrina.llm.ranges import distinct, gather
from vitrina.llm.words import text_bytes, text_slices

_BLANK = "\N{LOWER ONE EIGHTH BLOCK}"  # what pieces write for a blank
_GUARD = "a"  # put before a string, so that the model's own leading blank isn't part of it
_STRING = 1 << 14  # bytes of words that are encoded together


class Spellings:
    """Short texts by number, such as the bytes of each token."""

    def __init__(self, tokens: list[bytes]):
        self.length = np.array([len(t) for t in tokens])
        self.start = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(tokens), np.uint8)


def token_ends(end: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The byte after each token, from where its span ends and how many bytes it has.

    Tokens that share a character have the same end or none of their own; they end as many
    bytes after the last certain end as they have.
    """
    certain = (np.diff(end, prepend=0) > 0) & (np.diff(end, append=end[-1:] + 1) > 0)
    anchor = np.maximum.accumulate(np.where(certain, np.arange(len(end)), -1))
    spelled = np.cumsum(length)
    return np.where(anchor < 0, spelled, end[anchor] + spelled - spelled[anchor])


class WordAligner:
    """``first`` is the text of a byte-level tokenizer's JSON file, ``second`` a piece model's bytes."""

    def __init__(self, first: str, second: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(first)
        self.first.no_truncation()
        self.first.no_padding()
        self.first.encode_special_tokens = True
        symbols = byte_of_symbol()
        tokens = {i: bytes(symbols[c] for c in token) for token, i in json.loads(first)["model"]["vocab"].items()}
        self.first_spelled = Spellings([tokens.get(i, b"") for i in range(max(tokens) + 1)])
        self.second = SentencePieceProcessor(model_proto=second)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        self.second_spelled = Spellings([
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace(_BLANK, " ").encode()
            for i, piece in enumerate(pieces)])
        self.decimals = Spellings([b",%d" % i for i in range(max(len(tokens), len(pieces)) + 1)])
        # Blanks may only open a piece, or texts can't be cut before them.
        self.by_word = not any(_BLANK in piece.lstrip(_BLANK) for piece in pieces)

    def words(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The byte offsets at which words begin, with the end of the data last."""
        if not self.by_word:
            return np.unique(at)
        begins, space = _characters(data)
        inner = np.flatnonzero(~space[:-1] & (data[begins[1:-1]] == 0x20)) + 1
        return np.union1d(begins[inner], at)

    def _encoded(self, data: np.ndarray, at: np.ndarray) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
        """The ids of both tokenizers' tokens of all words, and the byte after each as its span says."""
        begins, space = _characters(data)
        # A word that ends in white space would run into the next one; it ends its string.
        open_ended = space[np.searchsorted(begins, at[1:]) - 1]
        cuts = at[np.flatnonzero(open_ended | (np.diff(at[1:] // _STRING, append=-1) != 0) | (not self.by_word)) + 1]
        starts = np.concatenate([[0], cuts[:-1]])
        raw = data.tobytes()
        strings = [raw[i:j].decode() for i, j in zip(starts.tolist(), cuts.tolist())]

        found = self.first.encode_batch(strings, add_special_tokens=False)
        first = np.array([i for f in found for i in f.ids], np.int64), begins[np.array(
            [end + start for f, start in zip(found, np.searchsorted(begins, starts).tolist()) for _, end in f.offsets], np.int64)]
        found = self.second.encode([_GUARD + s for s in strings], return_type="proto", num_threads=1)
        pieces = np.array([x for f, start in zip(found, (starts - 1).tolist()) for p in f.pieces if (end := p.end) > 1
                           for x in (p.id, end + start)], np.int64)
        return first, (pieces[::2], pieces[1::2])

    def align(self, data: np.ndarray, at: np.ndarray) -> AlignedWords:
        """Align the words that begin ``at`` these offsets of ``data`` (the end last)."""
        failed = np.zeros(len(at) - 1, np.bool_)
        ids, ends, sizes = [], [], []
        for spelled, (id, end) in zip((self.first_spelled, self.second_spelled), self._encoded(data, at)):
            length = spelled.length[id]
            end = token_ends(end, length)
            # Tokens must follow each other and have the bytes that the text has there.
            wrong = np.diff(end, prepend=0) != length
            own, edges = gather(spelled.data, spelled.start[id], length)
            differs = np.concatenate([[0], np.cumsum(own != gather(data, np.clip(end - length, 0, len(data) - length), length)[0])])
            wrong |= np.diff(differs[edges]) > 0
            word = np.clip(np.searchsorted(at, end - 1, "right") - 1, 0, len(failed) - 1)
            failed[word[wrong]] = True
            ids.append(id)
            ends.append(end)
            sizes.append(np.bincount(word, minlength=len(failed)))
        cuts = np.intersect1d(*ends)
        links = [id[np.searchsorted(end, cuts)] for id, end in zip(ids, ends)]
        # Groups in order, in each the first tokenizer's tokens before the second's.
        part = np.concatenate([np.searchsorted(cuts, end) * 2 + kind for kind, end in enumerate(ends)])
        order = np.argsort(part, kind="stable")
        part, id = part[order], np.concatenate(ids)[order]
        text, edges = gather(self.decimals.data, self.decimals.start[id], self.decimals.length[id])
        opens = np.diff(part, prepend=-1) != 0
        text[edges[:-1][opens]] = np.where(part[opens] % 2, ord("|"), ord(";"))
        last = np.searchsorted(cuts, at, "right")  # groups before each word
        return AlignedWords(failed, sizes[0], sizes[1], text, edges[np.searchsorted(part, last * 2)],
                            links[0] << 32 | links[1], last)


@dataclass
class AlignedWords:
    """Alignments of many words.  Text and links are those of all words in order, with where each
    word's begin (the end last)."""

    failed: np.ndarray  # whether a tokenizer spells the word differently; the rest is then undefined
    n_a: np.ndarray
    n_b: np.ndarray
    text: np.ndarray  # groups as ;1,2|3;4|5,6 (ids of the first tokenizer, then of the second)
    text_at: np.ndarray
    links: np.ndarray  # the first id in the upper half, the second in the lower
    links_at: np.ndarray


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each character begins (the end last), and whether it is white space or counts as a
    blank to the pieces."""
    begins = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    return np.append(begins, len(data)), (character_classes()[points] == LEAD) | (points == ord(_BLANK))


@lru_cache(1)
def _aligner(first: str, second: bytes) -> WordAligner:
    """One aligner per worker process, shared by its tasks."""
    return WordAligner(first, second)


_LINK = T.StructType([T.StructField(name, T.IntegerType(), False) for name in ("a", "b", "times")])
_ADDED = [T.StructField("n_a", T.LongType(), False), T.StructField("n_b", T.LongType(), False),
          T.StructField("n_links", T.LongType(), False), T.StructField("groups", T.StringType(), False),
          T.StructField("links", T.ArrayType(_LINK, False), False)]


def align_texts(texts: DataFrame, first: str, second: bytes, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all, if not given) with ``n_a`` and ``n_b``, the numbers of tokens;
    ``groups``, written as ``1,2|3;4|5,6`` (ids of the first tokenizer, then of the second); ``n_links``, the number of groups, as
    each ends in one link; and ``links``, the different pairs of ids with their ``times``.

    Both tokenizers see a blank before the text.  Columns of these names are replaced.
    """
    shared = texts.sparkSession.sparkContext.broadcast((first, second))
    kept = [f for f in texts.schema.fields if f.name not in {a.name for a in _ADDED} and (keep is None or f.name in keep)]
    schema = T.StructType([*kept, *_ADDED])

    links_type = pa.struct([pa.field(f.name, pa.int32(), False) for f in _LINK])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in text_slices(batches, "_aligned", most=2 << 20):
            rows = batch.num_rows
            data, at = text_bytes(batch.column("_aligned"))
            if not len(data):
                none = pa.array(np.zeros(rows, np.int64))
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), none, none, none, pa.array([""] * rows),
                                                  pa.array([[]] * rows, pa.list_(links_type))], names=schema.names)
                continue
            cuts = aligner.words(data, at)
            different, number = distinct(data, cuts)
            _, offsets, values = different.buffers()
            found = aligner.align(np.frombuffer(values, np.uint8), np.frombuffer(offsets, np.int64)[:len(different) + 1])
            row = np.searchsorted(at, cuts[:-1], "right") - 1
            # One word that isn't spelled back leaves its whole text without tokens.
            good = np.bincount(row[found.failed[number]], minlength=rows)[row] == 0
            number, row = number[good], row[good]
            edges = np.searchsorted(row, np.arange(rows + 1))
            text, text_at = gather(found.text, found.text_at[number], np.diff(found.text_at)[number])
            # Every text's groups but the first begin with a semicolon.
            filled = np.diff(edges) > 0
            groups = pa.StringArray.from_buffers(
                rows, pa.py_buffer((text_at[edges] - np.append(0, np.cumsum(filled))).astype(np.int32)),
                pa.py_buffer(np.delete(text, text_at[edges[:-1][filled]])))
            size = np.diff(found.links_at)[number]
            pairs, code = np.unique(found.links, return_inverse=True)
            codes, _ = gather(code, found.links_at[number], size)
            in_row, times = np.unique(np.repeat(row, size) * max(len(pairs), 1) + codes, return_counts=True)
            pair = pairs[in_row % max(len(pairs), 1)]
            links = pa.StructArray.from_arrays(
                [pa.array(x, pa.int32()) for x in (pair >> 32, pair & 0xFFFFFFFF, times)], fields=list(links_type))
            ends = np.searchsorted(in_row, np.arange(rows + 1) * max(len(pairs), 1))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept),
                 *(pa.array(np.bincount(row, x, rows).astype(np.int64)) for x in (found.n_a[number], found.n_b[number], size)),
                 groups, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), links)], names=schema.names)

    led = F.when(F.col(text) != "", F.concat(F.lit(" "), F.col(text)))
    return texts.select(*[f.name for f in kept], led.alias("_aligned")).mapInArrow(run, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """For each linked pair ``a``, ``b`` of ids its ``count`` over all texts, and whether it is
    the ``best``: no other pair of the same ``b`` counts more."""
    counts = (aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b")
              .agg(F.sum("link.times").alias("count")))
    highest = counts.groupBy("b").agg(F.max("count").alias("_highest"))
    return counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("_highest")).alias("best"))


def link_support(aligned: DataFrame, counts: DataFrame, key: str, most_broadcast: int = 1 << 18) -> DataFrame:
    """For each ``key`` with links: ``n_best``, how many are best, and ``count_sum``, their counts' sum.

    Pairs that hold at least one in ``most_broadcast`` of all links are at most that many; they
    are broadcast.  The others are joined by a shuffle, in which none is frequent enough to
    burden a task.  ``counts`` should be stored, as it is read several times.
    """
    links = aligned.select(key, F.explode("links").alias("link")).select(key, "link.*")
    share = counts.agg(F.sum("count")).first()[0] or 0
    frequent = F.broadcast(counts.filter(F.col("count") * most_broadcast >= share))
    rare = counts.filter(F.col("count") * most_broadcast < share)

    def per_key(joined: DataFrame) -> DataFrame:
        return joined.groupBy(key).agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                       F.sum(F.col("times") * F.col("count")).alias("count_sum"))

    both = (per_key(links.join(frequent, ["a", "b"]))
            .unionByName(per_key(links.join(frequent, ["a", "b"], "left_anti").join(rare, ["a", "b"]))))
    return both.groupBy(key).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
