"""Shards are near equal, slots have no gaps, and copies are cut when they outgrow a shard."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from vitrina.llm.sharding import shard_by_size, write_shards


def placed(spark, rows, shards):
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string")  # 'shard' clashes with the result
    size = F.octet_length("text")
    return shard_by_size(df, shards, size, F.col("text"), [F.col("doc_id"), size.alias("size")])


def check(rows, result, shards):
    assert sorted(r.doc_id or -1 for r in result) == sorted(r[0] or -1 for r in rows)
    by_shard = defaultdict(list)
    for r in result:
        by_shard[r.shard].append(r)
    for members in by_shard.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
    sizes = [sum(r.size or 0 for r in by_shard[s]) for s in range(shards)]
    largest = max((r.size or 0 for r in result), default=0)
    assert max(abs(s - sum(sizes) / shards) for s in sizes) <= largest + 1


def test_skewed_sizes_and_copies(spark):
    rows = [(i, "x" * (i % 97) * (50 if i % 100 == 0 else 1), None) for i in range(2000)]
    rows += [(10_000 + i, "the same text again", None) for i in range(1500)]
    check(rows, placed(spark, rows, 7).collect(), 7)


def test_odd_rows(spark):
    rows = [(None, None, "a"), (1, None, "b"), (1, None, "b"), (2, "", None), (3, "long " * 5000, None), (3, "long " * 5000, None)]
    check(rows, placed(spark, rows, 3).collect(), 3)
    assert placed(spark, [], 3).collect() == []


def test_equal_texts_share_a_shard_when_they_fit(spark):
    rows = [(i, f"text {i // 4}", None) for i in range(4000)]
    result = placed(spark, rows, 4).collect()
    where = defaultdict(set)
    for r in result:
        where[r.doc_id // 4].add(r.shard)
    assert sum(len(s) > 1 for s in where.values()) <= 3  # only groups that lie on a cut


def test_written_shards_hold_every_record(spark, tmp_path):
    df = spark.createDataFrame([(i, "t" * i) for i in range(50)], "doc_id long, text string")
    result = shard_by_size(df, 3, F.length("text"), F.col("text"), [F.col("doc_id")])
    write_shards(df, result, "doc_id", str(tmp_path / "shards"))
    read = spark.read.parquet(str(tmp_path / "shards"))
    assert {(r.doc_id, len(r.text)) for r in read.collect()} == {(i, i) for i in range(50)}
    assert read.select("shard").distinct().count() == 3
