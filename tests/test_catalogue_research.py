"""Dependencies, product sets, topics and layouts against plain versions of the same rules."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from vitrina.operators import dependencies
from vitrina.operators.dependencies import smallest_determinants, smallest_keys, with_short_texts
from vitrina.plans.audits import catalog_dependencies
from vitrina.plans.research import products_reviewed_together, review_topics
from vitrina.plans.revisions import revision_history_intervals, revision_latest
from vitrina.sources.tables import read_table


def determines(rows: set[tuple], given: tuple[int, ...], column: int) -> bool:
    seen: dict = {}
    return all(seen.setdefault(tuple(r[i] for i in given), r[column]) == r[column] for r in rows)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_dependencies_match_trying_all_sets(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    got = defaultdict(set)
    for r in catalog_dependencies(spark, data_dir).collect():
        got[r.table_name].add((r.determinant, r.dependent, r.is_key, r.breaks_3nf))
    for name in ("products", "monitors", "cpus", "gpus", "monoblocks", "reviews"):
        table = read_table(spark, data_dir, name)
        rows, columns = set(map(tuple, table.collect())), range(len(table.columns))
        keys: list = []
        for size in range(len(table.columns) + 1):
            keys += [set(s) for s in combinations(columns, size) if not any(k <= set(s) for k in keys)
                     and len({tuple(r[i] for i in s) for r in rows}) == len(rows)]
        want = set()
        for c in columns:
            found: list = []
            for size in range(len(table.columns)):
                found += [set(s) for s in combinations(columns, size) if c not in s and not any(f <= set(s) for f in found)
                          and determines(rows, s, c)]
            for s in found:
                is_key = any(k <= s for k in keys)
                want.add((",".join(table.columns[i] for i in sorted(s)), table.columns[c], is_key,
                          not is_key and not any(c in k for k in keys)))
        assert got[name] == want, name


def test_dependencies_with_nulls_and_without_rows(spark):
    df = spark.createDataFrame([(None, 1, 7), (None, 1, 7), (2, 1, 7), (3, 2, 7)], "a int, b int, c int")
    found = smallest_determinants(df)
    assert found == {"a": [], "b": [frozenset("a")], "c": [frozenset()]}
    assert smallest_keys(found) == [frozenset("a")]
    assert smallest_determinants(df.limit(0)) == {c: [frozenset()] for c in "abc"}


def test_dependencies_count_only_what_earlier_counts_leave_open(spark, monkeypatch):
    passes, count = [], dependencies.count_combinations
    monkeypatch.setattr(dependencies, "count_combinations", lambda df, sets: passes.append(sets) or count(df, sets))
    rows = [(1, "x", 1, None), (2, "x", 1, 5), (3, "y", 1, 5), (4, "y", 1, None), (5, "z", 2, 5), (5, "z", 2, 5)]
    found = smallest_determinants(spark.createDataFrame(rows, "id int, city string, land int, n int"))
    assert found == {"id": [frozenset(["city", "n"])], "city": [frozenset(["id"])],
                     "land": [frozenset(["id"]), frozenset(["city"])], "n": [frozenset(["id"])]}
    # id is a key, so no set with it is counted; city determines land, and with n it is another key.
    assert [set(p) for p in passes] == [{*map(frozenset, (["id"], ["city"], ["land"], ["n"], ["id", "city", "land", "n"]))},
                                        {*map(frozenset, (["city", "land"], ["city", "n"], ["land", "n"]))}]


@pytest.mark.parametrize("folder,share,accounts", [("sf001", 0.001, 5), ("odd", 0.02, 3), ("sf001", 0.0, 4)])
def test_product_sets_match_growing_them_one_by_one(spark, folder, share, accounts, request):
    data_dir = request.getfixturevalue(folder)
    baskets = defaultdict(set)
    for r in read_table(spark, data_dir, "reviews").collect():
        baskets[r.user_id].add(r.product_id)
    holders = defaultdict(set)
    for user, products in baskets.items():
        for p in products:
            holders[p,].add(user)

    def frequent(sets):
        return {s: u for s, u in sets.items() if len(u) >= accounts and len(u) >= share * len(baskets)}

    single = level = frequent(holders)
    want = {}
    while level:
        level = frequent({(*s, p): u & v for s, u in level.items() for (p,), v in single.items() if p > s[-1]})
        want |= {s: len(u) for s, u in level.items()}
    got = products_reviewed_together(spark, data_dir, share, accounts).collect()
    assert {tuple(r.products): r.account_count for r in got} == want and len(got) == len(want) > 0


def test_topics_explain_words_better_than_their_shares(spark, sf001):
    k = 10
    rows = review_topics(spark, sf001, k).collect()
    reviews = {r.id for r in read_table(spark, sf001, "reviews").collect()}
    texts = [Counter(w.lower() for w in re.findall(r"[^\W\d_]+", r.content or ""))
             for r in revision_latest(spark, sf001).collect() if r.review_id in reviews]
    number = {w: i for i, w in enumerate(sorted({r.word for r in rows}))}
    counts = np.array([[t.get(w, 0) for w in number] for t in texts if t], float)
    topics = np.zeros((k, len(number)))
    for r in rows:
        topics[r.topic - 1, number[r.word]] = r.weight
    assert len(rows) == topics.size and np.allclose(topics.sum(1), 1) and counts.sum() == sum(t.total() for t in texts)
    mix = np.full((len(counts), k), 1 / k)
    for _ in range(100):  # the most probable mix of topics for each text
        mix *= (counts / np.maximum(mix @ topics, 1e-300)) @ topics.T
        mix /= mix.sum(1, keepdims=True)
    mean = -(counts * np.log(np.maximum(mix @ topics, 1e-300))).sum() / counts.sum()
    share = counts.sum(0) / counts.sum()
    assert mean < 0.95 * -(share * np.log(share)).sum()


def test_long_texts_are_compared_by_short_digests(spark):
    texts = [None, "", "a", "b" * 31, "b" * 32, "ж" * 16, "b" * 5000, "b" * 4999 + "c"]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts * 2)], "k long, t string")
    short = with_short_texts(df)
    assert short.select("t").distinct().count() == len(texts)
    assert max(len(r.t or b"") for r in short.collect()) == 32
