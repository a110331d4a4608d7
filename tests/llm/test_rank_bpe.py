"""Splitting without a regular expression gives what the tokenizer library gives with one."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from vitrina.llm.queries import rank_token_digests
from vitrina.llm.rank_bpe import RankEncoder, encode_by_ranks, read_ranks

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ODD = ["", " ", "  \n\n  x", "don't I'll !'s $'d 're're", "'", "'r", "'l", "a'", "x \n", "\n\r\n", "'sabc 'llama", "　 　x",
       "<|endoftext|>", "٣४ ½", "é é", "日本語 テキスト。", "\x00\x1c\x85", "word" * 5000, " " * 3000 + "x", "\n" * 999]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(path):
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_same_ids_as_the_library(path, library):
    encoder, pick = RankEncoder(read_ranks(path)), random.Random(2)
    alphabet = [*"aeistrevlmd'''.,!$ \n\t  09", "'s", "'ll", "é", "ß", " ", " ", "中", "😀", "٣", "　", "\r\n", "'re", "́"]
    texts = ODD + ["".join(pick.choices(alphabet, k=pick.randint(0, 50))) for _ in range(8000)]
    ids, at = encoder.encode(pa.array(texts))
    for text, i, j in zip(texts, at, at[1:]):
        assert ids[i:j].tolist() == library.encode_ordinary(text), text
        assert encoder.decode(ids[i:j]).tobytes() == text.encode()


def test_any_run_of_tokens_is_found_by_its_ends(spark, path, library):
    text = "Größe 😀 isn't everything  …"
    row = encode_by_ranks(spark.createDataFrame([(text,)], "text string"), read_ranks(path), add=("ids", "ends", "packed")).first()
    assert np.frombuffer(row.packed, "<u4").tolist() == row.ids
    for k, end in enumerate(row.ends):
        assert text.encode()[:end] == library.decode_bytes(row.ids[:k + 1])


def test_table_with_nulls_repeats_and_clashing_columns(spark, path):
    rows = [(1, None, "kept", 7), (2, "", None, 7), (3, "the same", "b", 7), (3, "the same", "b", None), (None, "x " * 50_000, "c", 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, _text string, ids long")
    out = encode_by_ranks(df, read_ranks(path), add=("ids", "decoded"))
    assert out.columns == ["doc_id", "text", "_text", "ids", "decoded"]
    got = out.collect()
    assert sorted(map(str, [(r.doc_id, r.text, r._text) for r in got])) == sorted(map(str, [r[:3] for r in rows]))
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in got)
    assert encode_by_ranks(df.limit(0), read_ranks(path)).collect() == []


def test_documents_of_a_folder(spark, tiny, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    got = rank_token_digests(spark, tiny).collect()
    assert len(got) == len(texts)
    for row in got:
        ids = library.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
