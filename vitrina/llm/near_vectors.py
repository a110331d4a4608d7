"""Near-duplicate embeddings by sorted projection passes.

1. Equal vectors are one class, handled once from here on.
2. In each pass every vector gets a row of random hash bits (the sides of random planes it lies
   on), vectors are ordered by them, and each is compared with a bounded window of those that
   follow.  The order is cut into blocks that also hold the last window of the block before, so
   links don't depend on how tasks share the rows.  Passes use different planes; their number
   follows from the table's size, so that a pair just at the threshold meets in some window with
   the target probability.
3. Links of all passes are united into groups.  Inside a group every pair is compared once more
   in double precision, block by block, so dense groups lose no link to the windows.  Only
   counts and one link per vector leave a task.

Defined cases: only vectors of one label and one length are compared; a null label, and a
vector that is null, empty, zero or holds null or non-finite components, links with nothing;
repeated rows are near-duplicates of each other; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.groups import block_pairs, by_block, connected_components, name_classes, numbered, reachable, roots, whole_groups
from vitrina.session import checkpointed

BITS = 62
_BLOCK = 4096  # places of the order that are compared together


def passes_needed(largest: int, window: int, similarity: float, recall: float) -> int:
    """Passes after which a pair at the threshold has shared a window with this probability."""
    same_side = 1 - acos(similarity) / pi
    met = same_side**(1 + max(0.0, log2(max(largest, 1) / window)))
    return max(2, ceil(log(1 - recall) / log(1 - met)))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length, scaled to length 1."""
    x = np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)  # against overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _windows(classes: DataFrame, passes: int, window: int, similarity: float) -> DataFrame:
    """Links found by comparing neighbours in each pass."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size").to_numpy()
            for length in np.unique(size):
                rows = batch.filter(pa.array(size == length))
                x = _matrix(rows.column("vector"))
                for k in range(passes):
                    planes = np.random.default_rng([k, int(length)]).normal(size=(int(length), BITS))
                    key = ((x @ planes > 0) @ (1 << np.arange(BITS, dtype=np.int64)[::-1])).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(x), k, np.int32)), rows.column("group"), pa.array(key), rows.column("node")],
                        names=["pass", "group", "key", "node"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            block, turn, group, node = (table.column(c).to_numpy() for c in ("block", "pass", "group", "node"))
            vector = table.column("vector")
            links = []
            # Vectors of one length lie together, as the length is part of the group.
            edges = np.concatenate([[0], np.flatnonzero((group[1:] != group[:-1]) | (turn[1:] != turn[:-1]) | (block[1:] != block[:-1])) + 1, [len(node)]])
            for i, j in zip(edges[:-1].tolist(), edges[1:].tolist()):
                x = _matrix(vector.slice(i, j - i)).astype(np.float32) if j - i > 1 else []
                for step in range(1, min(window, j - i - 1) + 1):
                    close = np.flatnonzero(np.einsum("ij,ij->i", x[:-step], x[step:]) >= similarity - 1e-4)
                    links.append(np.stack([i + close, i + close + step]))
            if links:
                root = roots(*np.concatenate(links, axis=1), len(node))
                moved = np.flatnonzero(root != np.arange(len(node)))
                yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[root[moved]])], names=["a", "b"])
            held = table.slice(max(0, len(node) - window)).to_batches()[0] if len(node) else None

    order = ["pass", "group", "key", "node"]
    projected = classes.select("group", "node", "size", "vector").mapInArrow(project, "pass int, group long, key long, node long")
    parts = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = numbered(projected.repartitionByRange(parts, *order).sortWithinPartitions(*order))
    size = max(_BLOCK, window)
    blocks = F.array_distinct(F.array(F.floor(F.col("_n") / size), F.floor((F.col("_n") + window) / size)))  # the next one needs the last ``window``
    return (placed.select("pass", "group", "node", "_n", F.explode(blocks).alias("block"))
            .join(classes.select("node", "vector"), "node")
            .repartition("block").sortWithinPartitions("block", "_n")
            .select("block", "pass", "group", "node", "vector").mapInArrow(compare, "a long, b long"))


def _verify(members: DataFrame, similarity: float) -> DataFrame:
    """Per vector and block: how many rows it is linked to there, and the vector it was reached from."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first in whole_groups(batches):
            node, half, weight = (table.column(c).to_numpy() for c in ("node", "half", "weight"))
            found = []
            for i, j in zip(first[:-1].tolist(), first[1:].tolist()):
                x = _matrix(table.column("vector").slice(i, j - i))
                linked = x @ x.T >= similarity
                np.fill_diagonal(linked, False)
                if half[i:j].any():
                    linked &= half[i:j, None] != half[None, i:j]
                root = reachable(lambda k, others, m=linked: m[k, others], j - i)
                found.append((node[i:j], linked @ weight[i:j], node[i + root]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["node", "links", "root"])

    return by_block(members).mapInArrow(compare, "node long, links long, root long")


def find_near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                      similarity: float = 0.93, window: int = 32, recall: float = 0.9999) -> DataFrame:
    """One row per vector: ``key``, ``class_id``, ``copy_id``, ``n_links`` and ``kept``.

    ``class_id`` is the smallest key that links lead to, ``n_links`` the number of other
    vectors of the same label with at least this cosine.
    """
    spark = vectors.sparkSession
    usable = (F.col("label").isNotNull() & F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
              & F.exists("vector", lambda v: v != 0))
    rows = (vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
            .withColumn("group", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", F.size("vector")))))
    rows = checkpointed(rows.select("id", "group", "vector", F.xxhash64("vector").alias("print1"),
                                    F.xxhash64(F.lit(1), "vector").alias("print2"), F.monotonically_increasing_id().alias("row")), spark)
    on = ["group", "print1", "print2"]
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row"))
    classes = checkpointed(rows.filter(F.col("group").isNotNull()).groupBy(*on)
                           .agg(first.alias("c"), F.count(F.lit(1)).alias("weight"), F.any_value("vector").alias("vector"))
                           .select(*on, "weight", "vector", F.size("vector").alias("size"), F.col("c.row").alias("node"), "c.id"), spark)
    largest = classes.groupBy("group").count().agg(F.max("count")).first()[0] or 0
    grouped = connected_components(_windows(classes, passes_needed(largest, window, similarity, recall), window, similarity))
    members = checkpointed(classes.select("node", "weight", "vector").join(grouped, "node"), spark)
    blocks = block_pairs(members, "component", "node", most=1024)
    linked = checkpointed(_verify(blocks.select("block", "half", "node", "weight", "vector"), similarity), spark)
    return name_classes(rows.drop("vector"), classes.drop("vector", "size"), linked, on).withColumnRenamed("id", key)
