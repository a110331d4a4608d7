"""Topics of texts against a plain version of the same rule, and on texts dealt out differently."""

from __future__ import annotations

import numpy as np

from vitrina.operators.topics import MIX_PRIOR, MIX_STEPS, SLICE, topic_counts, topics_of, word_counts


def test_counts_match_going_text_by_text(spark):
    rng, vocabulary = np.random.default_rng(3), [f"w{i:03}" for i in range(300)]
    texts = [rng.integers(0, 300, n) for n in (*rng.integers(1, 30, 1500), 3000)]  # the last one crosses a slice's end
    topics = rng.dirichlet(np.ones(300), 4)
    want, held = np.zeros(topics.shape), 0
    for text in texts:
        words, counts = np.unique(text, return_counts=True)
        mix = np.ones(4)
        for _ in range(MIX_STEPS):
            shares = topics[:, words] * mix[:, None]
            shares *= counts / shares.sum(0)
            mix = shares.sum(1) + MIX_PRIOR / 4
        want[:, words] += shares
        held += len(words)
    assert held > SLICE
    rows = spark.createDataFrame([([vocabulary[i] for i in t],) for t in texts], "words array<string>").coalesce(1)
    assert np.allclose(topic_counts(word_counts(rows, vocabulary), topics), want, atol=0.01)


def test_topics_do_not_depend_on_how_texts_are_dealt_out(spark):
    themes = ["screen bright colour glossy".split(), "price cheap delivery box".split()]
    rng = np.random.default_rng(5)
    texts = [(i, [str(w) for w in rng.choice(themes[i % 2], 12)]) for i in range(400)] + [(400, [])]
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for parts, rows in ((2, texts), (7, texts[::-1])):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            df = spark.createDataFrame(rows, "id long, words array<string>").repartition(parts)
            found.append({(r.topic, r.word): r.weight for r in topics_of(df, 2, seed=1).collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] and len(found[0]) == 16
    shares = sorted(sum(found[0][t, w] for w in themes[0]) for t in (1, 2))
    assert shares[0] < 0.1 and shares[1] > 0.9
    assert topics_of(spark.createDataFrame([(1, [])], "id long, words array<string>"), 2, seed=1).count() == 0
