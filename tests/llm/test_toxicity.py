"""Disguised words are restored, and labels of a few texts mark the others.

The insults and their disguises are made up for the test.
"""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitrina.llm.toxicity import Restorer, character_model, fit, score_texts

WORDS = ("the of and to in is was for with that rather morning garden window little children station water market "
         "letter number people summer winter river because before again table silver orange").split()
BAD = ("idiot", "clown", "stupid")
DISGUISES = {"idiot": ("1d10t", "i d i o t", "idiooot", "i.d.i.o.t"), "clown": ("cl0wn", "c-l-o-w-n", "clooown"),
             "stupid": ("$tupid", "s t u p i d", "stup1d")}


def texts(count: int, seed: int):
    pick = random.Random(seed)
    for k in range(count):
        words = pick.choices(WORDS, k=pick.randint(15, 60))
        toxic = k % 4 == 0
        if toxic:
            words[pick.randrange(len(words))] = pick.choice(BAD)
        yield k, " ".join(words), int(toxic)


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.createDataFrame(list(texts(1200, 1)), "doc_id long, text string, toxic int")


@pytest.fixture(scope="module")
def model(corpus):
    return fit(corpus.select("doc_id", "text"), corpus.select("doc_id", "toxic"), character_model(corpus))


def test_words_are_restored(model):
    restore = Restorer(model.characters)
    for word, written in DISGUISES.items():
        for form in written:
            assert word in restore.texts(pa.array([f"you {form} there"]))[0].as_py(), form
    kept = ["plain words stay", "book 12 of 30", "", None, "f-g", "a b"]
    assert [t.strip() for t in restore.texts(pa.array(kept)).to_pylist()] == [t or "" for t in kept]


def test_long_disguises_are_restored(model):
    restore = Restorer(model.characters)
    for written in (" ".join("thewatermarketidiotsummer"), "idi" + "o" * 60 + "t", "-".join(["morning", "garden", "window", "little", "1d10t", "children"])):
        assert "idiot" in restore.texts(pa.array([f"you {written} there"]))[0].as_py(), written
    assert len(restore.word(b"1d10t-" * 50_000)) >= 250_000


def test_other_scripts_are_kept(model):
    restore = Restorer(model.characters)
    for written, word in {"\u043f\u0440\u0438\u0432\u04353\u0442": "\u043f\u0440\u0438\u0432\u0435", "\u6211\u67093\u4e2a": "\u6211\u6709",
                          "\u017c\u00f3\u0142w3": "\u017c\u00f3\u0142w", "\u03ba\u03b1\u03bb3": "\u03ba\u03b1\u03bb"}.items():
        assert word in restore.texts(pa.array([f"you {written} there"]))[0].as_py(), written


def test_disguises_in_another_script(spark):
    rows = [(k, f"\u0442\u044b {'\u0438\u0434\u0438\u043e\u0442' if k % 2 else '\u0434\u0440\u0443\u0433'} \u0438 \u0432\u0441\u0435 {k}", k % 2) for k in range(60)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit(known.select("doc_id", "text"), known.select("doc_id", "toxic"), character_model(known))
    new = spark.createDataFrame([(1, "\u0442\u044b \u0438\u0434\u04380\u0442"), (2, "\u0442\u044b \u0438 \u0434 \u0438 \u043e \u0442"), (3, "\u0442\u044b \u0434\u0440\u0443\u0433")],
                                "doc_id long, text string")
    assert {r.doc_id: r.score >= 0.5 for r in score_texts(new, model).collect()} == {1: True, 2: True, 3: False}


def test_signs_anywhere_in_a_word(model):
    restore = Restorer(model.characters)
    for written, word in {"idi07": "idiot", "1d107": "idiot", "$7up1d": "stupid", "w 4 s": "was", "wa$": "was", "idiot***": "idiot*"}.items():
        assert word in restore.texts(pa.array([f"you {written} there"]))[0].as_py().split(), written
    kept = ["room 101 and 30", "1 0 1 0", "window! garden"]
    assert [t.strip() for t in restore.texts(pa.array(kept)).to_pylist()] == kept


def test_new_texts_are_scored(spark, model):
    pick = random.Random(9)
    rows = [(k, " ".join(pick.choices(WORDS, k=30)) + (f" {pick.choice(DISGUISES[pick.choice(BAD)])} and so on" if k % 2 else ""), "x")
            for k in range(200)]
    scored = score_texts(spark.createDataFrame(rows, "doc_id long, text string, score string"), model)
    assert scored.columns == ["doc_id", "text", "score"]
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in scored.collect())


def test_odd_rows(spark, corpus, model):
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "idiot " * 20_000), (None, "idiot " * 20_000)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.score) for r in score_texts(odd, model).collect())
    assert [d for d, _ in got] == [0, 0, 1, 1] and got[0] == got[1] and got[2] == got[3] and got[0][1] > 0.5 > got[2][1]
    none = corpus.limit(0)
    empty = fit(none.select("doc_id", "text"), none.select("doc_id", "toxic"), character_model(none))
    assert [r.score for r in score_texts(odd, empty).select(F.col("score")).collect()] == [0.5] * 4
    assert score_texts(none, model).collect() == []
