"""Importance resampling: draw the texts of a corpus that look most like a target.

Texts are described by hashed features: runs of consecutive words, each counted in the bucket
its CRC-32 falls in.  A bucket's gain is how much more often the target fills it than the
corpus does; a text weighs the mean gain of its features.  Adding Gumbel noise to the weights
and taking the highest sums draws without replacement in proportion to the weights' exponentials.

Checksums are computed for a batch at once: its different features are grouped by length into
matrices of bytes, all checksums of a matrix advance one column at a time, and the buckets are
scattered back to where the features stand.

Weights, noise and scores are whole thousandths, so results don't depend on the order of sums.

Defined cases: a null or empty text has no features and weighs 0; repeated rows are separate
texts, ranked side by side if their keys are equal too; an empty corpus gives an empty result,
an empty target a gain for each bucket from the corpus alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.ranges import distinct, gather
from vitrina.llm.words import text_bytes, text_slices
from vitrina.session import checkpointed

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
# Digits, letters and every byte of a non-ASCII character; anything else separates words.
_IN_WORD = np.isin(np.arange(256), [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)])


def _crc_table() -> np.ndarray:
    """The checksum's change for each low byte: eight steps of the reflected polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def checksums(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The CRC-32 of each range of ``data``; ranges begin ``at`` these offsets, the end last."""
    length = np.diff(at)
    out = np.zeros(len(length), np.uint32)
    order = np.argsort(length, kind="stable")
    edges = np.flatnonzero(np.diff(length[order], prepend=-1, append=-1))
    for group in (order[i:j] for i, j in zip(edges, edges[1:])):
        size = length[group[0]]
        # Rows of the matrix are a few megabytes at most; one very long feature is a row of its own.
        for some in np.array_split(group, max(1, len(group) * size >> 22)):
            matrix = data[at[some][:, None] + np.arange(size)]
            crc = np.full(len(some), 0xFFFFFFFF, np.uint32)
            for column in matrix.T:
                crc = _CRC[(crc ^ column) & 0xFF] ^ (crc >> 8)
            out[some] = ~crc
    return out


def words_in(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of a batch, each with one blank after it; where each begins (the end last);
    and the number of each text's first word (the end last)."""
    data, at = text_bytes(column)
    data = _LOWER[data]
    # A blank between texts keeps their words apart.
    data, at = np.insert(data, at[1:], ord(" ")), at + np.arange(len(at))
    inside = _IN_WORD[data]
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    kept = inside.copy()
    kept[ends] = True
    place = np.cumsum(kept)
    begins = np.concatenate([[0], place[ends]]).astype(np.int64)
    return np.where(inside, data, ord(" ")).astype(np.uint8)[kept], begins, np.searchsorted(ends, at)


def feature_buckets(column: pa.Array, shortest: int, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of ``shortest`` to ``longest`` words, the row that each belongs to,
    and the number of words in each row."""
    data, at, first = words_in(column)
    row = np.repeat(np.arange(len(column)), np.diff(first))
    found, rows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for words in range(shortest, longest + 1):
        begin = np.flatnonzero(np.arange(len(row)) + words <= first[1:][row])
        # A run ends before the blank after its last word.
        runs, edges = gather(data, at[begin], at[begin + words] - 1 - at[begin])
        different, number = distinct(runs, edges)
        _, offsets, values = different.buffers()
        if len(different):
            sums = checksums(np.frombuffer(values, np.uint8), np.frombuffer(offsets, np.int64)[:len(different) + 1])
            found.append((sums % np.uint32(buckets)).astype(np.int64)[number])
            rows.append(row[begin])
    return np.concatenate(found), np.concatenate(rows), np.diff(first)


def count_buckets(texts: DataFrame, text: str = "text", shortest: int = 1, longest: int = 2,
                  buckets: int = 10_000) -> DataFrame:
    """``bucket`` and ``count``: how many features of all ``texts`` fall in each bucket that has any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in text_slices(batches, "text"):
            total += np.bincount(feature_buckets(batch.column("text"), shortest, longest, buckets)[0], minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "count"])

    return (texts.select(F.col(text).alias("text")).mapInArrow(run, "bucket long, count long")
            .groupBy("bucket").agg(F.sum("count").alias("count")))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = 10_000) -> list[int]:
    """Each bucket's gain in thousandths, from two results of :func:`count_buckets`.

    Every bucket counts one feature more than it has, so none is without a gain.
    """
    both = (corpus.select("bucket", F.col("count").alias("s"), F.lit(0).alias("t"))
            .unionByName(target.select("bucket", F.lit(0).alias("s"), F.col("count").alias("t")))
            .groupBy("bucket").agg(F.sum("s"), F.sum("t")).collect())  # a row per bucket at most
    s, t = np.zeros(buckets), np.zeros(buckets)
    for bucket, in_corpus, in_target in both:
        s[bucket], t[bucket] = in_corpus, in_target
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(int).tolist()


def weigh_texts(texts: DataFrame, gains: list[int], text: str = "text", keep: list[str] | None = None,
                shortest: int = 1, longest: int = 2) -> DataFrame:
    """The columns ``keep`` (all, if not given) with ``n_words``, ``n_features`` and ``weight``, the
    mean gain of a text's features, rounded down.  Columns of these names are replaced."""
    added = ["n_words", "n_features", "weight"]
    kept = [f for f in texts.schema.fields if f.name not in added and (keep is None or f.name in keep)]
    schema = T.StructType([*kept, *(T.StructField(name, T.LongType(), False) for name in added)])
    shared = texts.sparkSession.sparkContext.broadcast(np.array(gains, np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in text_slices(batches, "_weighed"):
            found, row, words = feature_buckets(batch.column("_weighed"), shortest, longest, len(gains))
            count = np.bincount(row, minlength=batch.num_rows)
            # Sums of whole numbers this small are exact in doubles.
            total = np.bincount(row, gains[found], batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(words), pa.array(count),
                 pa.array(total // np.maximum(count, 1))], names=schema.names)

    return texts.select(*[f.name for f in kept], texts[text].alias("_weighed")).mapInArrow(run, schema)


def draw_texts(weighed: DataFrame, key: str, percent: int, seed: int, fewest_words: int = 0) -> DataFrame:
    """``weighed`` with ``score``, its weight plus noise, and ``rank``: 1, 2, ... for the ``percent``
    of the texts of at least ``fewest_words`` words that are drawn, highest score first and ties
    to the smaller ``key``; null for all others.

    The noise depends on ``seed`` and ``key`` alone, so it stays the same when texts are added.
    """
    spark = weighed.sparkSession
    draw = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296.0)))
    scored = checkpointed(weighed.withColumn("score", F.col("weight") + noise)
                          .withColumn("_row", F.monotonically_increasing_id()), spark)
    eligible = F.col("n_words") >= fewest_words
    drawn = scored.filter(eligible).count() * percent // 100
    # Ranges of the whole order are numbered side by side; each starts after the rows before it.
    order = [(~eligible).asc(), F.col("score").desc(), F.col(key).asc(), F.col("_row").asc()]
    ranged = checkpointed(scored.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), spark)
    before = (ranged.groupBy("_part").count()  # a row per partition
              .select("_part", (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_before")))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) + F.col("_before")
    return (ranged.join(F.broadcast(before), "_part").withColumn("rank", place)
            .withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("_row", "_part", "_before"))
