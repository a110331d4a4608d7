"""A few labels are enough to tell clean prose from shouted, marked-up and repeated text."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from vitrina.llm.quality import TermVectors, fit, index_vectors, pooled, score_texts, term_vectors, tokens_of

WORDS = "the of and morning garden window little children station water market letter summer winter river table".split()


def texts(count: int, seed: int):
    pick = random.Random(seed)
    for k in range(count):
        words = pick.choices(WORDS, k=pick.randint(10, 60))
        if k % 3 == 0:
            words = [pick.choice([w.upper() + "!!", w + "$$$", "|"]) for w in words]
        yield k, " ".join(words), int(k % 3 > 0)


def test_held_out_accuracy_and_calibration(spark):
    known = spark.createDataFrame(list(texts(900, 1)), "doc_id long, text string, quality int")
    model = fit(known.select("doc_id", "text"), known.select("doc_id", "quality"), term_vectors(known))
    new = spark.createDataFrame([(*r, "x") for r in texts(600, 2)], "doc_id long, text string, quality int, score string")
    rows = score_texts(new, model).collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in rows]) > 0.98
    assert abs(np.mean([r.score for r in rows]) - 2 / 3) < 0.03


def test_batches_equal_single_texts():
    some = [None, "", "  ", "one", "Two TWO!! two two", "é ñ\n\nx", "9 % 9"]
    text, shape, first = tokens_of(pa.array(some))
    common = np.unique(np.concatenate([text[::2], shape[::2]]))
    vectors = TermVectors(common, np.random.default_rng(1).normal(size=(len(common), 32)).astype(np.float32))
    together = pooled(pa.array(some), vectors)
    for k, t in enumerate(some):
        assert first[k + 1] - first[k] == len((t or "").split())
        assert np.allclose(together[k], pooled(pa.array([t], pa.string()), vectors)[0])


def terms_of(words: list[str]) -> np.ndarray:
    return tokens_of(pa.array([" ".join(words)]))[0]


def test_every_word_has_its_own_vector(spark):
    words = [f"word{k}" for k in range(20_000)]
    assert len(np.unique(terms_of(words))) == len(words)
    pick = random.Random(3)
    corpus = spark.createDataFrame([(" ".join(pick.choices(words, k=200)),) for _ in range(1000)], "text string")
    vectors = term_vectors(corpus)
    assert np.isin(terms_of(words), vectors.terms).mean() > 0.99
    assert len(np.unique(vectors.rows, axis=0)) > 0.999 * len(vectors.rows)


def test_vectors_equal_a_plain_count_of_neighbours(spark):
    rows = ["a b a c", "c", "b a", None, "d a"]
    vectors = term_vectors(spark.createDataFrame([(r,) for r in rows], "text string"), share=0.2)
    common = terms_of(["a", "b", "c"])  # "d" is one token of nine
    assert sorted(common) == [t for t in vectors.terms if t >= 1 << 16]

    def index(term: int) -> np.ndarray:
        places, signs = index_vectors(np.array([term]))
        out = np.zeros(32)
        out[places[:, 0]] = signs[:, 0]
        return out

    sums = {t: np.zeros(32) for t in common}
    for row in filter(None, rows):
        text, shape, _ = tokens_of(pa.array([row]))
        for k, term in enumerate(text):
            for near in (k - 1, k + 1):
                if term in sums and 0 <= near < len(text):
                    sums[term] += index(text[near]) + index(shape[near])
    table = np.array([sums[t] / np.linalg.norm(sums[t]) for t in common])
    table -= table.mean(0)
    assert np.allclose(vectors.of(common), table / np.linalg.norm(table, axis=1, keepdims=True), atol=1e-6)
    rare = terms_of(["d"])
    assert np.allclose(vectors.of(rare)[0], index(rare[0]) / np.sqrt(2))


def test_odd_rows(spark):
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "word " * 30_000), (None, "word " * 30_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (1, 5), (1, 1)], "doc_id long, quality int")
    for table in (odd, odd.limit(0)):
        model = fit(table, labels, term_vectors(table))
        rows = sorted((r.doc_id or 0, r.score) for r in score_texts(table, model).collect())
        assert len(rows) == table.count() and all(0 <= s <= 1 for _, s in rows)
        assert not rows or (rows[0] == rows[1] and rows[2] == rows[3])
