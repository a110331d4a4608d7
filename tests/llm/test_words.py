"""Words, hashes and shingles of a batch equal those found text by text."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from vitrina.llm.words import shingles_of, text_slices, words_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text)


def test_batch_equals_single_texts():
    pick = random.Random(3)
    pool = ["the", "The", "éa", "x1", "É", " ", ", ", "\n", "", "z" * 70, "İ"]
    texts = [None, "", "a", "b c"] + ["".join(pick.choices(pool, k=pick.randint(0, 25))) for _ in range(400)]
    batch = words_of(pa.array(texts))
    shingles, first = shingles_of(batch, 3)
    seen = {}
    for k, text in enumerate(texts):
        wanted = WORD.findall(lowered(text or ""))
        span = range(batch.first[k], batch.first[k + 1])
        assert [batch.text(i) for i in span] == wanted
        for i, word in zip(span, wanted):
            assert seen.setdefault(word, int(batch.hash[i])) == int(batch.hash[i])
        alone, _ = shingles_of(words_of(pa.array([text], pa.string())), 3)
        assert np.array_equal(alone, shingles[first[k]:first[k + 1]])
        runs = [tuple(wanted[i:i + 3]) for i in range(max(1, len(wanted) - 2))] if wanted else []
        for run, value in zip(runs, alone.tolist(), strict=True):
            assert seen.setdefault(run, value) == value
    assert len(set(seen.values())) == len(seen)


def test_slices_keep_every_row():
    batch = pa.record_batch({"text": pa.array(["x" * n for n in (5, 0, 90, 3, 3, 3, 0)] + [None])})
    parts = list(text_slices(iter([batch]), "text", most=10))
    assert pa.Table.from_batches(parts).column("text").to_pylist() == batch.column("text").to_pylist()
    assert [p.num_rows for p in parts] == [2, 1, 5]
