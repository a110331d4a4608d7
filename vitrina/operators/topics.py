"""Topics of texts: word probabilities, and for each text the mix of them that explains its words.

Both are found in turns, starting from random topics.  Given the topics, each text's mix follows
from its own words, so texts stay where they are and only counts per word are sent.  These counts
are whole numbers: the same texts give the same topics however they are partitioned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.session import checkpointed

#: Words that a text is taken to hold besides its own, spread evenly over the topics.
MIX_PRIOR = 50
#: Times that a topic is taken to hold each word besides those found.
WORD_PRIOR = 0.1
#: Steps to a text's mix, in each of which every word is shared out among the topics anew.
MIX_STEPS = 5
#: Shares of a word are counted in parts of this size.
PARTS = 2 ** 20
#: Words of texts compared with the topics at once.
SLICE = 2 ** 12


def word_counts(texts: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``words`` and ``counts`` of each text: places in ``vocabulary``, ascending, and how often they occur."""
    shared = texts.sparkSession.sparkContext.broadcast(pa.array(vocabulary, pa.string()))

    def count(batches):
        for batch in batches:
            words = batch.column("words")
            place = pc.index_in(words.flatten(), value_set=shared.value).to_numpy().astype(np.int64)
            found, counts = np.unique(pc.list_parent_indices(words).to_numpy() * len(shared.value) + place, return_counts=True)
            text, place = np.divmod(found, len(shared.value))
            ends = pa.array(np.searchsorted(text, np.arange(len(words) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (place, counts)],
                                             ["words", "counts"])

    return texts.select("words").mapInArrow(count, "words array<int>, counts array<int>")


def shared_out(topics: np.ndarray, words: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How much of each word belongs to each topic, under the mix that fits its text.

    ``topics`` has a row per topic; the words of text ``i`` begin at ``starts[i]``.
    """
    sizes = np.diff(starts, append=len(words))
    likely = topics[:, words]
    mix = np.ones((len(topics), len(starts)))
    for _ in range(MIX_STEPS):
        shares = np.repeat(mix, sizes, axis=1)
        shares *= likely
        shares *= counts / shares.sum(0)
        mix = np.add.reduceat(shares, starts, axis=1) + MIX_PRIOR / len(topics)
    return shares


def topic_counts(counted: DataFrame, topics: np.ndarray) -> np.ndarray:
    """How often each topic holds each word in all texts, given the ``topics`` so far."""
    shared = counted.sparkSession.sparkContext.broadcast(topics)
    names = [f"topic_{i}" for i in range(len(topics))]

    def add(batches):
        total = np.zeros(shared.value.shape, np.int64)
        for batch in batches:
            words, counts = (batch.column(c).flatten().to_numpy() for c in ("words", "counts"))
            starts = batch.column("words").offsets.to_numpy()[:-1] - batch.column("words").offsets[0].as_py()
            cuts = np.unique(np.searchsorted(starts, np.arange(0, len(words), SLICE), side="right") - 1)
            for first, last in zip(cuts, [*cuts[1:], len(starts)]):
                begin, end = starts[first], starts[last] if last < len(starts) else len(words)
                shares = shared_out(shared.value, words[begin:end], counts[begin:end], starts[first:last] - begin)
                for row, share in zip(total, np.rint(shares * PARTS).astype(np.int64)):
                    np.add.at(row, words[begin:end], share)
        seen = np.flatnonzero(total.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), *map(pa.array, total[:, seen])], ["word", *names])

    sums = (counted.mapInArrow(add, ", ".join(["word int", *(f"{n} long" for n in names)]))
            .groupBy("word").agg(*[F.sum(n).alias(n) for n in names]).toArrow())
    shared.unpersist()
    found = np.zeros(topics.shape)
    found[:, sums["word"].to_numpy()] = [sums[n].to_numpy() / PARTS for n in names]
    return found


def topics_of(texts: DataFrame, k: int, seed: int, rounds: int = 30) -> DataFrame:
    """``topic`` (1 to ``k``), ``word`` and ``weight``, the word's probability in the topic.

    ``texts`` has the column ``words``.  Repeated words count; every word of the texts is listed for
    every topic.  The topics hold ``k`` numbers a word on the driver and in each task.
    """
    spark = texts.sparkSession
    texts = checkpointed(texts.select("words").filter(F.size("words") > 0), spark)
    vocabulary = sorted(texts.select(F.explode("words").alias("word")).distinct().toArrow()["word"].to_pylist())
    if not vocabulary:
        return spark.createDataFrame([], "topic int, word string, weight double")
    counted = checkpointed(word_counts(texts, vocabulary), spark)
    found = np.random.default_rng(seed).exponential(size=(k, len(vocabulary)))
    for _ in range(rounds):
        topics = found + WORD_PRIOR
        found = topic_counts(counted, topics / topics.sum(1, keepdims=True))
    weights = found / found.sum(1, keepdims=True)
    return spark.createDataFrame(pa.table({
        "topic": pa.array(np.repeat(np.arange(1, k + 1), len(vocabulary)), pa.int32()),
        "word": pa.array(vocabulary * k, pa.string()), "weight": weights.ravel()}))
