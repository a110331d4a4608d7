"""Toxicity scores that see through spelling tricks.

Writers hide words from filters: ``1d10t``, ``i d i o t``, ``idiooot``.  Such spellings are
taken as a word sent through a noisy channel.  Each suspicious stretch becomes a lattice of
characters it may stand for, and the most likely path under a character language model of
the whole corpus (Viterbi) is the restored word.  The restored text is then scored by the
words and word beginnings that mark toxic texts among labelled ones.

1. :func:`character_model` counts character triples over all texts.
2. :func:`fit` learns terms and weights from at most ``rows`` labelled texts.
3. :func:`score_texts` restores and scores every whole text in one pass, without a shuffle.

Defined cases: null and empty texts get the score of a text without any marked term; repeated
rows get equal scores; letters of scripts the language model doesn't tell apart stay as written.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.samples import labelled_sample
from vitrina.llm.words import hash_ranges, text_bytes, text_slices, words_of
from vitrina.session import checkpointed

#: What a character of a disguised word may stand for, besides itself.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "li", "+": "t", "*": "aeiou"}
#: The same among letters of another script: its first and last character, and what signs stand for.
OTHER_SCRIPTS = (("\u0370", "\u03ff", {"0": "ο", "3": "ε", "4": "α", "@": "α", "7": "τ", "1": "ι", "!": "ι"}),
                 ("\u0400", "\u052f", {"0": "о", "3": "з", "4": "ч", "6": "б", "@": "а", "1": "і", "$": "ѕ"}))
_SYMBOLS = 64  # 0: no letter, 1-26: a-z, from 27: the lower-case letters U+00E0 to U+00FF
_OTHER = 60  # every letter beyond those


def _symbol(c: str) -> int:
    code = ord(c)
    if code > 0xFF:
        return 0 if 0x2000 <= code < 0x2C00 else _OTHER  # punctuation and signs
    return code - 96 if 97 <= code <= 122 else 27 + (code & 31) if code >= 0xDF else 0


def _symbols(data: np.ndarray) -> np.ndarray:
    """The symbol of each character, as :func:`_symbol` gives it for lower case."""
    lower = np.where((data >= 0x41) & (data <= 0x5A), data + 32, data)
    after = np.concatenate([[False], data[:-1] == 0xC3])
    sign = (data == 0xE2) & (np.append(data[1:], 0) < 0xB0)
    out = np.where((lower >= 97) & (lower <= 122), lower.astype(np.int64) - 96, np.where((data > 0xC3) & ~sign, _OTHER, 0))
    return np.where(after, 27 + (data & 31), out)[(data != 0xC3) & (after | (data & 0xC0 != 0x80))]


def character_model(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Log-probabilities of a character after two others, counted over all texts."""
    size = _SYMBOLS**3

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in text_slices(batches, text, most=1 << 20):
            s = _symbols(text_bytes(batch.column(text))[0])
            if len(s) > 2:
                total += np.bincount((s[:-2] * _SYMBOLS + s[1:-1]) * _SYMBOLS + s[2:], minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["triple", "n"])

    rows = (texts.select(text).mapInArrow(count, "triple long, n long")
            .groupBy("triple").agg(F.sum("n").alias("n")).collect())  # at most 64^3 rows
    counts = np.zeros(size)
    for r in rows:
        counts[r.triple] = r.n
    counts = counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    pairs = counts.sum(0) + 0.1  # a rare context leans on the last character alone
    pairs /= pairs.sum(1, keepdims=True)
    return np.log((counts + 5 * pairs) / (counts.sum(2, keepdims=True) + 5)).astype(np.float32)


def _cells(written: str) -> Iterator[list[tuple[str, float]]]:
    """What each character may stand for, with the log-probability of writing it so."""
    signs = STANDS_FOR
    for low, high, others in OTHER_SCRIPTS:
        if any(low <= c <= high for c in written):
            signs = {c: signs.get(c, "") + others.get(c, "") for c in {*signs, *others}}
    at = 0
    while at < len(written):
        c = written[at]
        run = 1
        while at + run < len(written) and written[at + run] == c:
            run += 1
        if _symbol(c):  # a drawn-out letter was written once or twice
            yield [(c, 0.0), (c + c, -0.5)] if run >= 3 else [(c, 0.0)]
            at += run if run >= 3 else 1
            continue
        if c in signs and run >= 3 and not c.isalnum():  # at the end of a word mostly emphasis
            yield [(c, 0.0 if at + run == len(written) else -4.0), *((r * n, -1.0) for r in signs[c] for n in (1, 2))]
            at += run
            continue
        if c in signs:
            yield [(c, -1.0 if c == "!" else -4.0), *((r, -0.5) for r in signs[c])]
        elif c.isalnum() or not 0 < at < len(written) - 1:
            yield [(c, 0.0)]
        else:  # a gap between single characters seldom parts words, others mostly do
            spaced = (at < 2 or not written[at - 2].isalnum()) and (at + 2 >= len(written) or not written[at + 2].isalnum())
            yield [("", 0.0), (c, -1.0)] if spaced else [("", -3.0), (c, 0.0)]
        at += 1


def restore_word(written: str, model: np.ndarray) -> str:
    """The likeliest text behind ``written``, disguised words in lower case."""
    done: list[str] = []

    def settle(path: tuple | None) -> None:
        letters = []
        while path:
            path, last = path
            letters.append(last)
        done.extend(reversed(letters))

    # Per last two symbols: the best score, and its path as a chain of (path before, letters).
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for cell in _cells(written):
        reached: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, path) in paths.items():
            for letters, cost in cell:
                x, y, total = a, b, score + cost
                for letter in letters:
                    z = _symbol(letter)
                    total += model.item(x, y, z)
                    x, y = y, z
                if (x, y) not in reached or reached[x, y][0] < total:
                    reached[x, y] = (total, (path, letters) if letters else path)
        paths = reached
        if len(paths) == 1:  # all that follows shares this path
            (state, (_, path)), = paths.items()
            settle(path)
            paths = {state: (0.0, None)}
    settle(max(((score + (model.item(*state, 0) if state[1] else 0.0), path) for state, (score, path) in paths.items()), key=lambda p: p[0])[1])
    return "".join(done)


_LETTER = np.zeros(256, np.bool_)
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = _LETTER[0xC3:] = True
_DISGUISE = np.isin(np.arange(256), [ord(c) for c in {*STANDS_FOR, *(c for *_, signs in OTHER_SCRIPTS for c in signs)}])
_GAP = np.isin(np.arange(256), [ord(c) for c in " .-_"])
_BLANK = np.isin(np.arange(256), [9, 10, 13, 32])


def suspicious(data: np.ndarray) -> list[tuple[int, int]]:
    """Byte ranges of words that may be disguised, in order and apart."""
    inside = np.concatenate([[False], ~_BLANK[data], [False]]).astype(np.int8)
    change = np.diff(inside)
    start, stop = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    if not len(start):
        return []
    # words that mix letters with signs, or repeat a letter of one or two bytes
    letters, signs = (np.concatenate([[0], np.cumsum(kind[data])]) for kind in (_LETTER, _DISGUISE))
    chosen = (letters[stop] > letters[start]) & (signs[stop] > signs[start])
    for size in (1, 2):
        same = data[size:] == data[:-size]
        same = np.concatenate([[0], np.cumsum(same)])
        at = np.flatnonzero(_LETTER[data[:max(len(data) - 3 * size + 1, 0)]] & (data[:max(len(data) - 3 * size + 1, 0)] >= (0xC3 if size == 2 else 0)))
        at = at[same[at + 2 * size] - same[at] == 2 * size]
        chosen[np.searchsorted(start, at, "right") - 1] = True
    # three or more single characters with a gap between each
    place = np.flatnonzero(data & 0xC0 != 0x80)
    c = data[place]
    part = np.concatenate([[False], _LETTER[c] | _DISGUISE[c] | ((c >= 0x30) & (c <= 0x39)), [False] * 3])
    single = part[1:-2] & ~part[:-3] & ~part[2:-1]
    linked = np.zeros(len(c) + 2, np.bool_)  # linked[i + 2]: character i and the next but one
    if len(c) > 2:
        linked[2:-2] = single[:len(c) - 2] & _GAP[c[1:-1]] & single[2:len(c)]
    first, last = np.flatnonzero(linked[2:] & ~linked[:-2]), np.flatnonzero(linked[:-2] & ~linked[2:])
    long = last - first >= 4
    begin, end = place[first[long]], np.append(place, len(data))[last[long] + 1]
    lettered = letters[end] > letters[begin]
    ranges = sorted([*zip(start[chosen].tolist(), stop[chosen].tolist()), *zip(begin[lettered].tolist(), end[lettered].tolist())])
    out: list[tuple[int, int]] = []
    for begin_, end_ in ranges:
        if out and begin_ < out[-1][1]:
            out[-1] = (out[-1][0], max(end_, out[-1][1]))
        else:
            out.append((begin_, end_))
    return out


class Restorer:
    """Restores the disguised words of texts; remembers words it has seen."""

    def __init__(self, model: np.ndarray, remembered: int = 100_000):
        self.model, self.remembered, self.known = model, remembered, {}

    def word(self, written: bytes) -> bytes:
        if written in self.known:
            return self.known[written]
        word = restore_word(written.decode("utf-8", "ignore").lower(), self.model).encode()
        if len(written) <= 64:  # longer ones hardly come again
            if len(self.known) >= self.remembered:
                self.known.clear()
            self.known[written] = word
        return word

    def texts(self, column: pa.Array) -> pa.Array:
        """The texts with disguised words restored, each closed by a line break."""
        data, at = text_bytes(column)
        data, at = np.insert(data, at[1:], 10), at + np.arange(len(at))
        raw, pieces, last, grown = data.tobytes(), [], 0, np.zeros(len(data) + 1, np.int64)
        for begin, end in suspicious(data):
            word = self.word(raw[begin:end])
            pieces += [raw[last:begin], word]
            last = end
            grown[end] = len(word) - (end - begin)
        pieces.append(raw[last:])
        offsets = at + np.cumsum(grown)[at]
        return pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(offsets), pa.py_buffer(b"".join(pieces)))


def terms_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each word and of its first 4, 5 and 6 bytes."""
    words = words_of(column)
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    rows, terms = [row], [words.hash]
    for n in (4, 5, 6):
        long = np.flatnonzero(words.stop - words.start > n)
        rows.append(row[long])
        terms.append(hash_ranges(words.data, words.start[long], words.start[long] + n) ^ np.uint64(n))
    return np.concatenate(rows), np.concatenate(terms)


@dataclass
class ToxicityModel:
    characters: np.ndarray  # the language model
    terms: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float


def _fit_weights(rows: list[np.ndarray], label: np.ndarray, n_terms: int) -> tuple[np.ndarray, float]:
    """Logistic regression on which terms a text holds; ``rows`` lists them."""
    doc = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    term = np.concatenate(rows).astype(np.int64) if len(doc) else np.zeros(0, np.int64)
    weights, bias = np.zeros(n_terms), float(np.log((label.mean() + 1e-3) / (1 - label.mean() + 1e-3)))
    slope, bias_slope = np.full(n_terms, 1e-6), 1e-6
    for _ in range(400):
        z = bias + np.bincount(doc, weights[term], len(rows))
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - label
        gradient = np.bincount(term, error[doc], n_terms) / len(rows) + 1e-5 * weights
        slope += gradient**2
        bias_slope += error.mean()**2
        weights -= 0.5 * gradient / np.sqrt(slope)
        bias -= 0.5 * error.mean() / np.sqrt(bias_slope)
    return weights, bias


def fit(texts: DataFrame, labels: DataFrame, characters: np.ndarray, label: str = "toxic", key: str = "doc_id",
        text: str = "text", rows: int = 20_000, most_terms: int = 4_000, least_texts: int = 3) -> ToxicityModel:
    """Learn from at most ``rows`` labelled texts, chosen by a hash of their key.

    ``labels`` holds ``key`` and a 0/1 ``label``.  A term counts if at least ``least_texts``
    toxic texts hold it and it is much more frequent there; of these the ``most_terms``
    strongest are weighed together.
    """
    shared = texts.sparkSession.sparkContext.broadcast(characters)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(shared.value)
        for batch in text_slices(batches, "text", most=1 << 20):
            row, term = terms_of(restorer.texts(batch.column("text")))
            order = np.lexsort((term, row))
            row, term = row[order], term[order]
            new = np.ones(len(row), np.bool_)
            new[1:] = (row[1:] != row[:-1]) | (term[1:] != term[:-1])
            row, term = row[new], term[new]
            offsets = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(term.view(np.int64)))],
                names=["label", "terms"])

    labelled = checkpointed(
        labelled_sample(texts, labels, label, key, text, rows).mapInArrow(terms, "label int, terms array<long>")
        .withColumn("_row", F.monotonically_increasing_id()), texts.sparkSession)
    totals = labelled.agg(F.sum("label"), F.count(F.lit(1))).first()
    toxic, clean = totals[0] or 0, (totals[1] or 0) - (totals[0] or 0)
    if not toxic or not clean:
        return ToxicityModel(characters, np.zeros(0, np.uint64), np.zeros(0), 0.0 if totals[1] == 0 else 4.0 if toxic else -4.0)
    odds = F.log((F.col("t") + 0.5) / (toxic + 1.0)) - F.log((F.col("c") + 0.5) / (clean + 1.0))
    strong = (labelled.select("label", F.explode("terms").alias("term")).groupBy("term")
              .agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c"))
              .filter((F.col("t") >= least_texts) & (odds > 2.0))
              .orderBy(F.desc(F.col("t") * odds), "term").limit(most_terms).select("term").collect())
    found = np.sort(np.array([r.term for r in strong], np.int64).view(np.uint64))
    wanted = texts.sparkSession.createDataFrame([(int(t), k) for k, t in enumerate(found.view(np.int64).tolist())],
                                                "term long, k int")
    held = (labelled.select("_row", "label", F.explode("terms").alias("term")).join(F.broadcast(wanted), "term")
            .groupBy("_row").agg(F.collect_list("k").alias("ks")))
    sample = labelled.select("_row", "label").join(held, "_row", "left").select("label", "ks").collect()
    weights, bias = _fit_weights([np.array(r.ks or [], np.int64) for r in sample],
                                 np.array([r.label for r in sample], np.float64), len(found))
    return ToxicityModel(characters, found, weights, bias)


def score_texts(texts: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``texts`` with the column ``score``, from 0 to 1; a column of that name is replaced."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    kept = texts.drop(score)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        restorer = Restorer(model.characters)
        likely = np.zeros(1 << 20, np.bool_)  # a quick look before the exact one
        likely[(model.terms >> np.uint64(44)).astype(np.int64)] = True
        for batch in text_slices(batches, text, most=1 << 20):
            row, term = terms_of(restorer.texts(batch.column(text)))
            maybe = np.flatnonzero(likely[(term >> np.uint64(44)).astype(np.int64)])
            row, term = row[maybe], term[maybe]
            k = np.minimum(np.searchsorted(model.terms, term), max(len(model.terms) - 1, 0))
            hit = model.terms[k] == term if len(model.terms) else np.zeros(0, np.bool_)
            pairs = np.unique(row[hit] * len(model.terms) + k[hit])
            z = model.bias + np.bincount(pairs // max(len(model.terms), 1), model.weights[pairs % max(len(model.terms), 1)],
                                         batch.num_rows) if len(pairs) else np.full(batch.num_rows, model.bias)
            value = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(value)], names=[*batch.schema.names, score])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(score, T.DoubleType(), False)]))
