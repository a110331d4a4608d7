"""Token alignment against a plain version that encodes whole texts and lays out their bytes."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vitrina.llm.alignment import align_texts, link_counts, link_support, token_ends
from vitrina.llm.bpe import byte_of_symbol, read_tokenizer
from vitrina.llm.queries import token_alignment

ODD = [None, "", " ", "  ", " x ", "a  b", "a\n b", "日本 😀 ⓐ the", "a▁b", "<s> x </s>", "<|endoftext|>", "é́ 　x", "\x00", "x " * 3000]


class Plain:
    def __init__(self, folder: str):
        self.paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
        self.a = Tokenizer.from_file(self.paths[0])
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=self.paths[1])
        self.byte_of = byte_of_symbol()

    def spell_a(self, id: int) -> bytes:
        return bytes(self.byte_of[c] for c in self.a.id_to_token(id))

    def spell_b(self, id: int) -> bytes:
        piece = self.b.id_to_piece(id)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(id) else piece.replace("▁", " ").encode()

    def align(self, text: str | None) -> tuple[int, int, str, list[tuple[int, int]]]:
        a, b = self.a.encode(f" {text}", add_special_tokens=False).ids, self.b.encode(text or "")
        spelled = [[self.spell_a(i) for i in a], [self.spell_b(i) for i in b]]
        if not text or any(b"".join(s) != f" {text}".encode() for s in spelled):
            return 0, 0, "", []
        ends = [{end: k + 1 for k, end in enumerate(accumulate(map(len, s)))} for s in spelled]
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            m, n = ends[0][end], ends[1][end]
            groups.append(",".join(map(str, a[i:m])) + "|" + ",".join(map(str, b[j:n])))
            links.append((a[m - 1], b[n - 1]))
            i, j = m, n
        return len(a), len(b), ";".join(groups), links


@pytest.fixture(scope="module")
def plain():
    return Plain(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def models(plain):
    with open(plain.paths[1], "rb") as file:
        return read_tokenizer(plain.paths[0]), file.read()


def test_tokens_that_share_a_character_end_by_their_bytes():
    # One ASCII character, three tokens of one character of four bytes, one ASCII character.
    assert token_ends(np.array([1, 5, 5, 5, 6]), np.array([1, 2, 1, 1, 1])).tolist() == [1, 3, 4, 5, 6]
    # Bytes spelled one by one: all but the last have empty spans.
    assert token_ends(np.array([3, 3, 3, 6]), np.array([3, 1, 1, 1])).tolist() == [3, 4, 5, 6]


def test_alignments_match_the_plain_version(spark, plain, models):
    pick = random.Random(3)
    alphabet = [*"aeistTHE'.,!$%#-_\n\t  09", "'s", "é", "ß", " ", " ", "中", "😀", "ⓐ", "▁", "<s>", "<|endoftext|>", " the", "　", "\r\n", "\x85"]
    texts = ODD + ["".join(pick.choices(alphabet, k=pick.randint(1, 30))) for _ in range(1500)]
    df = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "k long, text string, links string")
    got = align_texts(df, *models).collect()
    assert len(got) == len(texts)
    for row in got:
        n_a, n_b, groups, links = plain.align(texts[row.k])
        assert (row.n_a, row.n_b, row.groups, row.n_links) == (n_a, n_b, groups, len(links)), texts[row.k]
        assert {(link.a, link.b): link.times for link in row.links} == Counter(links)
    assert align_texts(df.limit(0), *models).collect() == []


@pytest.mark.parametrize("most_broadcast", [1, 20, 1 << 18])
def test_support_is_the_same_however_much_is_broadcast(spark, most_broadcast):
    rows = [(1, [(1, 1, 3), (2, 1, 3)]), (2, [(1, 1, 1), (3, 2, 1)]), (3, [(2, 1, 1), (4, 2, 9)]), (4, [])]
    aligned = spark.createDataFrame(rows, "id long, links array<struct<a:int,b:int,times:int>>")
    got = {r.id: (r.n_best, r.count_sum) for r in link_support(aligned, link_counts(aligned), "id", most_broadcast).collect()}
    assert got == {1: (6, 24), 2: (1, 5), 3: (10, 85)}


def test_documents_of_a_folder(spark, tiny, plain):
    found = {r.doc_id: plain.align(r.text) for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    counts = Counter(link for *_, links in found.values() for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    want = {key: (n_a, n_b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
                  hashlib.sha256(groups.encode()).hexdigest() if groups else "") for key, (n_a, n_b, groups, links) in found.items()}
    assert {r.doc_id: tuple(r)[1:] for r in token_alignment(spark, tiny).collect()} == want
