"""Near vectors found in passes equal those of comparing every two vectors."""

from __future__ import annotations

import numpy as np

from vitrina.llm.near_vectors import find_near_vectors, passes_needed


def test_equals_brute_force(spark):
    pick = np.random.default_rng(8)
    base = pick.normal(size=(150, 16))
    near = base[pick.integers(0, 150, 250)] + pick.normal(size=(250, 16)) * pick.choice([0.02, 0.1, 0.2], (250, 1))
    dense = base[0] + pick.normal(size=(1300, 16)) * 0.03  # more than one block
    x = np.concatenate([base, near * 3, dense, dense[:40]])
    label = np.where(np.arange(len(x)) < 400, pick.integers(0, 2, len(x)), 0)
    rows = [(int(k), x[k].tolist(), int(label[k]), "x") for k in pick.permutation(len(x))]
    bad = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(9000 + k, v, 0, "x") for k, v in enumerate(bad)] + [(9100, x[0].tolist(), None, "x"), (9101, [1.0, 2.0], 0, "x")]
    got = {r.vec_id: r for r in find_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, unit string")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(linked, False)
    root = np.arange(len(x))
    while True:
        new = np.minimum(root, np.where(linked, root[None, :], len(x)).min(1))
        if (new == root).all():
            break
        root = new
    wrong = [k for k in range(len(x)) if (got[k].n_links, got[k].class_id) != (linked[k].sum(), root[k])]
    assert len(wrong) <= 2, wrong  # the search may miss a borderline pair
    assert all((r.n_links, r.class_id, r.kept) == (0, k, True) for k, r in got.items() if k >= 9000)
    assert len(got) == len(rows)


def test_odd_tables(spark):
    df = spark.createDataFrame([(3, [1.0, 0.0], 1), (3, [1.0, 0.0], 1), (None, [2.0, 0.0], 1)], "vec_id long, embedding array<float>, label int")
    assert sorted((r.vec_id or 0, r.class_id, r.n_links) for r in find_near_vectors(df).collect()) == [(0, 3, 2), (3, 3, 2), (3, 3, 2)]
    assert find_near_vectors(df.limit(0)).collect() == []


def test_passes_grow_slowly():
    assert passes_needed(10, 32, 0.93, 0.999) < passes_needed(10**4, 32, 0.93, 0.999) < passes_needed(10**8, 32, 0.93, 0.999) < 200


def test_any_number_of_partitions_gives_the_same_links(spark):
    pick = np.random.default_rng(4)
    base = pick.normal(size=(100, 16))
    x = np.concatenate([base, base + pick.normal(size=base.shape) * 0.08])
    rows = spark.createDataFrame([(k, v.tolist(), k % 5) for k, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for parts in (2, 1000):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            found.append(sorted((r.vec_id, r.class_id, r.n_links) for r in find_near_vectors(rows).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]
    assert sum(links > 0 for *_, links in found[0]) > 190
