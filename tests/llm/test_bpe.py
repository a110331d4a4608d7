"""Encoding by forced boundaries gives what the tokenizer gives for the whole text."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from vitrina.llm.bpe import ForcedBoundaryEncoder, encode_texts, read_tokenizer

ODD = ["", " ", "  \n\n  x", "don't I'll !'s $'d", "<|endoftext|>", "a <|endoftext|> b<|endoftext|>", "é, à. ñ's —'s",
       "  $5", "    x　,", "x\t\ty\r\n\r\nz", "12,345.67%", "👩‍👩‍👧 ok", "\x00\x01 nul", "日本語 テキスト。", "_a_b__c",
       "word" * 5000, " " * 3000 + "x", "\n" * 999]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_same_ids_as_the_tokenizer(path):
    plain, encoder = Tokenizer.from_file(path), ForcedBoundaryEncoder(read_tokenizer(path))
    pick = random.Random(1)
    alphabet = [*"aeist THE'.,!$%#-_\n\t  09", "'s", "'ll", "é", "ß", " ", " ", "中", "😀", "<|", "|>", "<|endoftext|>", " the"]
    texts = ODD + ["".join(pick.choices(alphabet, k=pick.randint(1, 60))) for _ in range(4000)]
    for k in range(0, len(texts), 500):
        some = texts[k:k + 500]
        for text, ids in zip(some, encoder.encode(pa.array(some))):
            assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids, text
            assert encoder.decode(ids) == plain.decode(ids.tolist(), skip_special_tokens=False) == text


def test_ids_that_cut_a_character(path):
    plain, encoder = Tokenizer.from_file(path), ForcedBoundaryEncoder(read_tokenizer(path))
    ids = encoder.encode(pa.array(["日本語 😀 é"]))[0]
    for k in range(1, len(ids)):
        assert encoder.decode(ids[k:]) == plain.decode(ids[k:].tolist(), skip_special_tokens=False)
        assert encoder.decode(np.array(ids[:k])) == plain.decode(ids[:k].tolist(), skip_special_tokens=False)


def test_table_with_nulls_repeats_and_clashing_columns(spark, path):
    rows = [(1, None, "kept", 7), (2, "", None, 7), (3, "the same", "b", 7), (3, "the same", "b", None), (None, "x " * 50_000, "c", 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, offsets string, ids long")
    out = encode_texts(df, read_tokenizer(path), decoded="decoded")
    got = out.collect()
    assert out.columns == ["doc_id", "text", "offsets", "ids", "decoded"]
    assert sorted(map(str, [(r.doc_id, r.text, r.offsets) for r in got])) == sorted(map(str, [r[:3] for r in rows]))
    assert all(r.decoded == (r.text or "") for r in got)
    assert encode_texts(df.limit(0), read_tokenizer(path)).collect() == []
