"""Near copies found by the forest equal those of comparing every two texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from vitrina.llm.groups import block_pairs, by_block, connected_components, whole_groups
from vitrina.llm.near_copies import (DEPTH, TREES, _candidates, _differences, chance_to_meet, join_near_copies,
                                     sorted_tries)


def runs(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    sets = [runs(t) for t in texts]
    links = [[j for j, b in enumerate(sets) if j != i and (len(a & b) >= 0.8 * len(a | b))] for i, a in enumerate(sets)]
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, others in enumerate(links):
            low = min([root[i], *(root[j] for j in others)])
            changed |= low < root[i]
            root[i] = low
    return root, [len(x) for x in links]


def corpus(seed):
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdefg", k=5)) for _ in range(400)]
    base = [pick.choices(words, k=pick.randint(1, 120)) for _ in range(60)]
    passage = pick.choices(words, k=50)
    texts = [" ".join(b) for b in base]
    for _ in range(300):
        copy = list(base[0] if pick.random() < 0.5 else pick.choice(base))  # one large group
        for _ in range(pick.choice([0, 0, 1, 1, 2, 4])):
            copy[pick.randrange(len(copy))] = pick.choice(words)
        texts.append(", ".join(copy).title() if pick.random() < 0.3 else " ".join(copy))
    texts += [" ".join(passage + pick.choices(words, k=60)) for _ in range(40)]
    texts += ["", None, " ... ", "one", "One!", "one two three four five six " * 4000, "one two three four five six " * 4000]
    pick.shuffle(texts)
    return texts


def test_equals_brute_force(spark):
    texts = corpus(5)
    df = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], "doc_id long, text string, node string, component string")
    rows = {r.doc_id: r for r in join_near_copies(df).collect()}
    root, links = brute_force(texts)
    wrong = [k for k in range(len(texts)) if (rows[k].class_id, rows[k].n_links) != (root[k], links[k])]
    assert len(wrong) <= 2, wrong  # the search is allowed to miss a borderline pair
    assert all(rows[k].kept == (rows[k].class_id == k) for k in rows)


def test_odd_ids_and_empty_tables(spark):
    text = "a b c d e f g h"
    df = spark.createDataFrame([(None, text), (4, text), (4, text), (None, "other words"), (None, "other words")], "doc_id long, text string")
    rows = join_near_copies(df).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0, r.n_links) for r in rows) == [(0, 0, 1), (0, 0, 1), (0, 4, 2), (4, 4, 2), (4, 4, 2)]
    assert sum(r.kept for r in rows) == 2
    assert join_near_copies(df.limit(0)).collect() == []


def test_components_of_chains_and_hubs(spark):
    edges = [(k, k + 1) for k in range(100)] + [(1000, 1000 + k) for k in range(1, 500)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    groups = {r.node: r.component for r in found}
    assert len({groups[k] for k in range(101)}) == 1 and len({groups[k] for k in range(1000, 1500)}) == 1
    assert len(found) == 601 and groups[0] != groups[1000]


def test_every_two_members_of_a_large_group_meet_once(spark):
    rows = spark.createDataFrame([(1 if k < 50 else k, k) for k in range(80)], "g long, m long")

    def pairs(batches):
        for table, first in whole_groups(batches):
            m, half = table.column("m").to_numpy(), table.column("half").to_numpy()
            out = [(min(m[a], m[b]), max(m[a], m[b])) for i, j in zip(first, first[1:]) for a in range(i, j) for b in range(a + 1, j)
                   if not half[i:j].any() or half[a] != half[b]]
            if out:
                a, b = np.array(out).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    spread = by_block(block_pairs(rows, "g", "m", most=12)).select("block", "half", "m")
    found = [tuple(r) for r in spread.mapInArrow(pairs, "a long, b long").collect()]
    assert sorted(found) == [(a, b) for a in range(50) for b in range(a + 1, 50)]


def signed(signatures):
    """Rows as the join keeps them of texts with these signatures (one row of places each)."""
    keys = np.tile(np.arange(TREES, dtype=np.uint64), (len(signatures), 1))
    for k in range(DEPTH):
        keys = keys << np.uint64(10) | signatures[:, k::DEPTH].astype(np.uint64)
    return [(k, row.view(np.int64).tolist(), bytes(s.astype(np.uint8))) for k, (row, s) in enumerate(zip(keys, signatures))]


def test_neighbours_share_the_longest_prefix(spark):
    signatures = np.random.default_rng(1).integers(0, 3, (90, TREES * DEPTH))
    classes = spark.createDataFrame(signed(signatures), "node long, keys array<long>, short binary")
    rows = sorted_tries(classes).collect()
    assert len(rows) == 90 * TREES
    trees = signatures.reshape(90, TREES, DEPTH)
    for r in rows:
        tree = (r.key >> 60) & 15
        equal = np.cumprod(trees[:, tree] == trees[r.node, tree], axis=1).sum(1)
        equal[r.node] = 0
        assert r.shared == equal.max()


def test_prefixes_shorten_until_recall_is_reached(spark):
    pick = np.random.default_rng(2)
    base = pick.integers(0, 1024, (400, TREES * DEPTH))

    def found(changed):
        other = np.where(pick.random(base.shape) < changed, pick.integers(0, 1024, base.shape), base)
        classes = spark.createDataFrame(signed(np.concatenate([base, other])), "node long, keys array<long>, short binary")
        links = {(min(r), max(r)) for r in _candidates(classes, 0.5, 0.9).collect()}
        assert all(b == a + 400 for a, b in links)
        return len(links) / 400

    assert chance_to_meet(0.5, DEPTH) < 0.25  # whole parts alone would miss most of them
    assert found(0.45) > 0.9 and found(0.02) == 1


def test_a_large_group_is_sent_on_as_differences(spark):
    pick = random.Random(4)
    base = ["".join(pick.choices("abcdefg", k=6)) for _ in range(300)]
    rows = []
    for k in range(2500):
        copy = list(base)
        copy[pick.randrange(300)] = f"w{k}"
        rows.append((7, k, 1, " ".join(copy)))
    apart = _differences(spark.createDataFrame(rows, "component long, node long, weight long, text string"), 5).collect()
    assert sorted(r.node for r in apart) == list(range(2500))
    assert all(r.size == 296 and len(r.runs) <= 20 for r in apart)
