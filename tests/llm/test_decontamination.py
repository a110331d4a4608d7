"""Copied and edited test items are found; other texts are left alone."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from vitrina.llm.decontamination import Seeds, align, find_leaks


def plain_alignment(a: list[int], b: list[int]) -> int:
    score = [[0] * (len(a) + 1) for _ in range(len(b) + 1)]
    for i in range(1, len(b) + 1):
        for j in range(1, len(a) + 1):
            same = 2 if a[j - 1] == b[i - 1] else -1
            score[i][j] = max(0, score[i - 1][j - 1] + same, score[i - 1][j] - 1, score[i][j - 1] - 1)
    return max(map(max, score))


def test_alignment_equals_the_plain_recurrence():
    pick = np.random.default_rng(2)
    passages, items = pick.integers(2, 7, (60, 23)).astype(np.uint64), pick.integers(2, 7, (60, 9)).astype(np.uint64)
    best, first, last = align(passages, items)
    for k in range(60):
        a, b = passages[k].tolist(), items[k].tolist()
        assert best[k] == plain_alignment(a, b)
        assert best[k] == plain_alignment(a[first[k]:last[k]], b)


def words(pick, n):
    return ["".join(pick.choices("abcdefghij", k=4)) if pick.random() < 0.6 else pick.choice(["the", "of", "and"]) for _ in range(n)]


def test_copies_and_edits_are_found(spark):
    pick = random.Random(6)
    items = [(k, " ".join(words(pick, pick.randint(20, 50)))) for k in range(25)]
    texts, wanted = [], set()
    for k in range(300):
        body = words(pick, pick.randint(0, 200))
        if k % 3 == 0:
            item = 0 if k % 2 else k % 25  # one item is in a sixth of all texts
            copy = items[item][1].upper().split()
            if k % 4 == 0:  # an edited copy: every seventh word changed, one dropped, one added
                copy = [w if i % 7 else "CHANGED" for i, w in enumerate(copy)]
                copy.pop(5)
                copy.insert(12, "added")
            at = pick.randint(0, len(body))
            body[at:at] = copy
            wanted.add((k, item))
        texts.append((k, ", ".join(body), "x"))
    texts += [(900, None, "x"), (901, "", None), (902, items[1][1], "x"), (902, items[1][1], "x")]
    items += [(77, None), (78, ""), (79, items[1][1])]
    documents = spark.createDataFrame(texts, "doc_id long, text string, item string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for per_block in (500_000, 640):  # the second needs several blocks
        found = find_leaks(documents, benchmark, seeds_per_block=per_block).collect()
        pairs = sorted((r.doc_id, r.item_id) for r in found)
        again = {(d, 79) for d, i in wanted if i == 1}
        assert pairs == sorted(wanted | again) + [(902, 1), (902, 1), (902, 79), (902, 79)]
    assert {r.score for r in found if r.doc_id == 902} == {1.0} and {r.first_word for r in found if r.doc_id == 902} == {0}
    assert find_leaks(documents, benchmark.limit(0)).collect() == []
    assert find_leaks(documents.limit(0), benchmark).collect() == []


def test_many_edited_copies_beside_one_exact(spark):
    pick = random.Random(3)
    item = ["".join(pick.choices("abcdefghij", k=6)) for _ in range(38)]
    edited = [w if i % 7 else "changed" for i, w in enumerate(item)]
    texts = [(k, " ".join(words(pick, 40) + (edited if k else item) + words(pick, 40))) for k in range(11)]
    texts += [(k, " ".join(words(pick, 80))) for k in range(20, 40)]
    found = find_leaks(spark.createDataFrame(texts, "doc_id long, text string"),
                       spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == list(range(11))
    assert all(r.score > 0.7 for r in found)


def test_every_copy_within_a_text_is_reported(spark):
    pick = random.Random(9)
    item = ["".join(pick.choices("abcdefghij", k=6)) for _ in range(40)]
    edited = [w if i % 6 else "changed" for i, w in enumerate(item)]
    text = words(pick, 30) + item + edited + words(pick, 300) + item
    found = find_leaks(spark.createDataFrame([(1, " ".join(text))], "doc_id long, text string"),
                       spark.createDataFrame([(5, " ".join(item)), (6, " ".join(item[:9]))], "item_id long, text string")).collect()
    copies = sorted((r.first_word, r.n_words) for r in found if r.item_id == 5)
    assert [c[0] for c in copies] == [30, 71, 410] and [c[1] for c in copies] == [40, 39, 40]
    assert len([r for r in found if r.item_id == 6]) == 3


def test_search_equals_aligning_every_pair(spark):
    pick = random.Random(12)
    items = [words(pick, pick.randint(12, 30)) for _ in range(12)]
    texts = []
    for k in range(60):
        copy = list(items[k % 12])
        for i in range(pick.randint(0, 4), len(copy), pick.randint(5, 9)):
            copy[i] = "other"
        texts.append(words(pick, 20) + (copy if k % 2 else copy[:len(copy) // 3]) + words(pick, 20))
    number = {w: k + 2 for k, w in enumerate(sorted({w for t in texts + items for w in t}))}
    wanted = {(i, j) for i, t in enumerate(texts) for j, item in enumerate(items)
              if plain_alignment([number[w] for w in t], [number[w] for w in item]) >= len(item)}
    found = find_leaks(spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string"),
                       spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == wanted


def test_a_common_run_alone_is_not_aligned():
    runs = [{"run": k, "place": k, "rare": k > 3} for k in (0, 3, 6)]
    seeds = Seeds(pa.table({"length": [9], "seeds": [runs]}))
    row, seed, begin = np.array([0, 1, 2, 2, 3, 3]), np.array([0, 2, 0, 1, 0, 1]), np.array([5, 5, 5, 6, 5, 90])
    assert seeds.telling(row, seed, begin).tolist() == [False, True, True, True, False, False]
