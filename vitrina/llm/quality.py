"""Quality scores from random-indexing word vectors and a small calibrated network.

Every token has two terms: its lower-cased text and its shape (which kinds of characters it
holds, how it ends, how long it is).  A term has a fixed random index vector of its own, made
from its hash.  The vector of a term that is at least one in 131,072 of all tokens is the sum
of the index vectors of the tokens beside it, over the whole corpus, so terms used alike get
alike vectors; a rarer term, whose few neighbours would say little, keeps its index vector.
A text is the mean of its tokens' vectors; a network with one hidden layer turns it into a
score, and a temperature fitted on texts it wasn't trained on makes the score a probability.

No two terms share a vector.  As only so many terms can be that common, what tasks send on and
the driver holds is bounded whatever the vocabulary.

Defined cases: null and empty texts have no tokens and get the score of the zero vector;
repeated rows get equal scores; without labels of both kinds every score is the same.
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
from vitrina.llm.words import hash_ranges, mix, text_bytes, text_slices
from vitrina.session import checkpointed

WIDTH = 32  # of a term's vector
_SHAPES = 1 << 16  # terms below this are shapes, the others hashes of texts
_SLICE = 1 << 20  # bytes of text that a task holds as tokens at once
_KIND = np.full(256, 16, np.uint8)  # 1 upper case, 2 lower case, 4 digit, 8 other ASCII, 16 beyond ASCII
_KIND[:0x80] = 8
_KIND[0x41:0x5B], _KIND[0x61:0x7B], _KIND[0x30:0x3A] = 1, 2, 4
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The terms of each token's text and shape, and each text's first token."""
    data, at = text_bytes(column)
    data, at = np.insert(data, at[1:], 10), at + np.arange(len(at))  # a line break closes each text
    inside = np.concatenate([[False], ~_BLANK[data], [False]]).astype(np.int8)
    change = np.diff(inside)
    start, stop = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    if not len(start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(at), np.int64)
    text = (hash_ranges(_LOWER[data], start, stop) >> np.uint64(2)).astype(np.int64) + _SHAPES
    kinds = np.bitwise_or.reduceat(np.where(inside[1:-1] > 0, _KIND[data], 0), start).astype(np.int64)
    end = np.where(_KIND[data[stop - 1]] == 8, data[stop - 1], 0).astype(np.int64)
    length = np.minimum(np.log2(stop - start), 7).astype(np.int64)
    again = np.zeros(len(start), np.int64)  # whether the token repeats the one before it
    again[1:] = text[1:] == text[:-1]
    return text, ((kinds * 128 + end) * 8 + length) * 2 + again, np.searchsorted(start, at)


def index_vectors(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each term: the two places of its index vector that aren't 0, and their signs."""
    h = mix(terms.astype(np.uint64) + np.uint64(77))
    place = (h % np.uint64(WIDTH)).astype(np.int64)
    other = (place + 1 + ((h >> np.uint64(16)) % np.uint64(WIDTH - 1)).astype(np.int64)) % WIDTH
    signs = np.stack([(h >> np.uint64(40)) & np.uint64(1), (h >> np.uint64(41)) & np.uint64(1)]).astype(np.float64) * 2 - 1
    return np.stack([place, other]), signs


@dataclass
class TermVectors:
    """The vectors of common terms, by term in rising order; other terms keep their index vectors."""

    terms: np.ndarray
    rows: np.ndarray

    def of(self, terms: np.ndarray) -> np.ndarray:
        at, common = places_of(terms, self.terms)
        out = np.zeros((len(terms), WIDTH), np.float32)
        out[common] = self.rows[at[common]]
        rare = np.flatnonzero(~common)
        for place, sign in zip(*index_vectors(terms[rare])):
            out[rare, place] = sign * np.sqrt(0.5)
        return out


def places_of(terms: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each term stands in a sorted table, and whether it does."""
    if not len(table):
        return np.zeros(len(terms), np.int64), np.zeros(len(terms), np.bool_)
    at = np.minimum(np.searchsorted(table, terms), len(table) - 1)
    return at, table[at] == terms


def common_terms(texts: DataFrame, text: str = "text", share: float = 2**-17) -> np.ndarray:
    """The terms that are at least this share of all tokens, in rising order: at most 1 / ``share``
    texts of tokens, and as many shapes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text, most=4 * _SLICE):
            words, shapes, _ = tokens_of(batch.column(text))
            for terms in (words, shapes):
                yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(terms, return_counts=True))], names=["term", "n"])

    counts = checkpointed(texts.select(text).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")),
                          texts.sparkSession)
    tokens = counts.filter(F.col("term") >= _SHAPES).agg(F.sum("n")).first()[0] or 0
    return np.sort(counts.filter(F.col("n") >= tokens * share).select("term").toPandas()["term"].to_numpy(np.int64))


def term_vectors(texts: DataFrame, text: str = "text", share: float = 2**-17) -> TermVectors:
    """Vectors of the common terms, summed over all texts; each has length 1 or 0."""
    terms = common_terms(texts, text, share)
    shared = texts.sparkSession.sparkContext.broadcast(terms)  # bounded by ``share``

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value) * WIDTH)
        for batch in text_slices(batches, text, most=_SLICE):
            *kinds, first = tokens_of(batch.column(text))
            beside = np.ones(max(len(kinds[0]) - 1, 0), np.bool_)  # whether a token and the next share a text
            ends = first[1:-1]
            beside[ends[(ends > 0) & (ends <= len(beside))] - 1] = False
            left = np.flatnonzero(beside)
            indexed = [index_vectors(near) for near in kinds]
            for of in kinds:
                row, common = places_of(of, shared.value)
                for one, other in ((left, left + 1), (left + 1, left)):
                    one, other = one[common[one]], other[common[one]]
                    for places, signs in indexed:
                        for place, sign in zip(places, signs):
                            np.add.at(total, row[one] * WIDTH + place[other], sign[other])
        table = total.reshape(-1, WIDTH)
        seen = np.flatnonzero(np.abs(table).sum(1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, table[seen].T.copy())],
                                         names=["row", *(f"v{k}" for k in range(WIDTH))])

    values = ", ".join(f"v{k} double" for k in range(WIDTH))
    sums = (texts.select(text).mapInArrow(gather, f"row long, {values}")
            .groupBy("row").agg(*[F.sum(f"v{k}") for k in range(WIDTH)]).toPandas().to_numpy(np.float64))
    table = np.zeros((len(terms), WIDTH))
    table[sums[:, 0].astype(np.int64)] = sums[:, 1:]
    for kind in (terms < _SHAPES, terms >= _SHAPES):  # what all terms of a kind share tells nothing
        used = kind & (np.abs(table).sum(1) > 0)
        if used.any():
            table[used] /= np.linalg.norm(table[used], axis=1, keepdims=True)
            table[used] -= table[used].mean(0)
    return TermVectors(terms, (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-12)).astype(np.float32))


def pooled(column: pa.Array, vectors: TermVectors) -> np.ndarray:
    """The mean vector of each text: of its tokens' texts, then of their shapes."""
    *kinds, first = tokens_of(column)
    count = np.diff(first)
    full = np.flatnonzero(count)
    out = np.zeros((len(count), 2 * WIDTH), np.float32)
    for k, terms in enumerate(kinds):
        if len(full):
            sums = np.add.reduceat(vectors.of(terms), first[:-1][full], axis=0)
            out[full, k * WIDTH:(k + 1) * WIDTH] = sums / count[full, None]
    return out


@dataclass
class QualityModel:
    vectors: TermVectors
    mean: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float

    def raw(self, x: np.ndarray) -> np.ndarray:
        hidden, shift, out, bias = self.layers
        return np.tanh((x - self.mean) / self.spread @ hidden + shift) @ out + bias

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(x) / self.temperature, -30, 30)))


def _train(x: np.ndarray, y: np.ndarray, hidden: int = 24, epochs: int = 60, seed: int = 5) -> tuple:
    """Two layers by Adam on the logistic loss, in batches of 128."""
    pick = np.random.default_rng(seed)
    weights = [pick.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
               pick.normal(0, 1 / np.sqrt(hidden), hidden), np.array(np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3)))]
    slope, square, step = [0.0] * 4, [0.0] * 4, 0
    for _ in range(epochs):
        order = pick.permutation(len(x))
        for k in range(0, len(x), 128):
            xs, ys = x[order[k:k + 128]], y[order[k:k + 128]]
            a = np.tanh(xs @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-np.clip(a @ weights[2] + weights[3], -30, 30))) - ys) / len(ys)
            back = np.outer(error, weights[2]) * (1 - a**2)
            step += 1
            for i, g in enumerate((xs.T @ back + 1e-4 * weights[0], back.sum(0), a.T @ error + 1e-4 * weights[2], error.sum())):
                slope[i] = 0.9 * slope[i] + 0.1 * g
                square[i] = 0.999 * square[i] + 0.001 * g**2
                weights[i] = weights[i] - 0.005 * (slope[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    return weights[0], weights[1], weights[2], float(weights[3])


def fit(texts: DataFrame, labels: DataFrame, vectors: TermVectors, label: str = "quality", key: str = "doc_id",
        text: str = "text", rows: int = 20_000) -> QualityModel:
    """Train on at most ``rows`` labelled texts, a fifth of which only set the temperature."""
    shared = texts.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", most=_SLICE):
            x = pooled(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("label"), *map(pa.array, x.T.copy())],
                                             names=["label", *(f"x{k}" for k in range(2 * WIDTH))])

    columns = ", ".join(f"x{k} float" for k in range(2 * WIDTH))
    sample = (labelled_sample(texts, labels, label, key, text, rows)
              .mapInArrow(pool, f"label int, {columns}").toPandas().to_numpy(np.float64))  # at most ``rows`` short rows
    sample = sample[np.lexsort(sample.T)]  # the same order in every run
    y, x = sample[:, 0], sample[:, 1:]
    mean, spread = (x.mean(0), x.std(0) + 1e-4) if len(x) else (np.zeros(2 * WIDTH), np.ones(2 * WIDTH))
    if len(np.unique(y)) < 2:
        bias = 0.0 if not len(y) else 4.0 if y[0] else -4.0
        return QualityModel(vectors, mean, spread, (np.zeros((2 * WIDTH, 1)), np.zeros(1), np.zeros(1), bias), 1.0)
    apart = np.random.default_rng(3).random(len(x)) < 0.2
    layers = _train((x[~apart] - mean) / spread, y[~apart])
    model = QualityModel(vectors, mean, spread, layers, 1.0)
    z, wanted = model.raw(x[apart]), y[apart]
    loss = {t: np.logaddexp(0, np.where(wanted > 0, -z, z) / t).mean() for t in np.geomspace(0.5, 8, 40)} if len(z) else {1.0: 0}
    model.temperature = float(min(loss, key=loss.get))
    return model


def score_texts(texts: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``texts`` with the column ``score``, from 0 to 1; a column of that name is replaced."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    kept = texts.drop(score)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text, most=_SLICE):
            value = shared.value.probability(pooled(batch.column(text), shared.value.vectors))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(value)], names=[*batch.schema.names, score])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(score, T.DoubleType(), False)]))
