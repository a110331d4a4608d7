"""Working on groups of records whose sizes have no bound.

:func:`connected_components` joins linked nodes without ever holding a component in one task.
:func:`block_pairs` cuts large groups so that every two members still meet in some task, and
:func:`whole_groups` hands a task its groups one batch after another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``edges`` (two long columns, ``a`` and ``b``).

    Each round every node moves to the neighbour with the smallest hash and edges between
    nodes that have met disappear, so the graph shrinks by a constant factor a round.  The
    tables joined are read back from the checkpoint folder; adaptive execution can therefore
    split a hub that many nodes moved to.  ``component`` is one of the component's nodes.
    """
    spark = edges.sparkSession
    live = checkpointed(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                        .filter("a < b").distinct(), spark)
    labels = checkpointed(live.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                          .withColumn("component", F.col("node")), spark)
    while not live.isEmpty():
        # Every node with its neighbours and itself.
        ends = live.select(F.explode(F.expr("array(struct(a, b), struct(b as a, a as b), struct(a, a as b), struct(b as a, b))"))
                           .alias("e")).select("e.a", "e.b")
        moves = checkpointed(ends.groupBy(F.col("a").alias("old")).agg(F.min(F.struct(F.xxhash64("b"), "b")).alias("best"))
                             .select("old", F.col("best.b").alias("new")), spark)
        labels = checkpointed(labels.join(moves, F.col("component") == F.col("old"), "left")
                              .select("node", F.coalesce("new", "component").alias("component")), spark)
        for end, other in (("a", "b"), ("b", "a")):
            live = live.join(moves, F.col(end) == F.col("old")).select(F.col("new").alias(end), other)
        live = checkpointed(live.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                            .filter("a < b").distinct(), spark)
    return labels


def block_pairs(rows: DataFrame, group: str, member: str, most: int, size: Column | None = None) -> DataFrame:
    """``rows`` with ``block`` and ``half``, so that any two members of a group share a block.

    Groups of up to ``most`` rows, or rows of this ``size`` together, are one block.  A larger one is cut into parts, and each two
    parts meet in a block of their own; there only rows of different ``half`` are to be
    compared, while a part meets itself in a block where ``half`` is 0 throughout.
    """
    sizes = checkpointed(rows.groupBy(group).agg(F.sum(F.lit(1) if size is None else size).alias("_n")).filter(F.col("_n") > most)
                         .select(group, F.ceil(F.col("_n") / most).cast("long").alias("_parts")), rows.sparkSession)
    part = F.pmod(F.xxhash64(member), F.coalesce(F.col("_parts"), F.lit(1)))
    spread = rows.join(sizes, group, "left").withColumn("_part", part)
    meets = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(F.col("_parts"), F.lit(1)) - 1))
    return (spread.withColumn("_other", meets)
            .withColumn("block", F.xxhash64(F.col(group), F.least("_part", "_other"), F.greatest("_part", "_other")))
            .withColumn("half", (F.col("_part") > F.col("_other")).cast("int"))
            .drop("_part", "_other", "_parts"))


def by_block(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows dealt out and sorted by ``block``, as :func:`whole_groups` expects them."""
    many = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(many, "block").sortWithinPartitions("block")


def whole_groups(batches: Iterator[pa.RecordBatch], column: str = "block") -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole blocks, and where each block begins (one more entry for the end).

    Memory is bounded by the largest block and one batch.
    """
    held: list[pa.RecordBatch] = []

    def ready() -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(held).combine_chunks()
        block = table.column(column).to_numpy()
        return table, np.concatenate([[0], np.flatnonzero(block[1:] != block[:-1]) + 1, [len(block)]])

    for batch in batches:
        if not batch.num_rows:
            continue
        block = batch.column(column).to_numpy()
        cut = int(np.searchsorted(block, block[-1]))  # where the last, perhaps unfinished block begins
        if held and (cut or held[-1].column(column)[-1].as_py() != block[0]):
            if cut:
                held.append(batch.slice(0, cut))
            yield ready()
            held = []
        elif cut:
            held = [batch.slice(0, cut)]
            yield ready()
            held = []
        held.append(batch.slice(cut))
    if held:
        yield ready()


def reachable(alike, n: int) -> np.ndarray:
    """For each of ``n`` members the first member it is linked to, directly or through others.

    ``alike(k, others)`` says which of ``others`` member ``k`` is linked to.  Members already
    reached aren't compared again, so a group of copies costs one pass.
    """
    root, left = np.arange(n), np.arange(n)
    while len(left):
        first, left = left[0], left[1:]
        waiting = [first]
        while waiting and len(left):
            same = alike(waiting.pop(), left)
            new, left = left[same], left[~same]
            root[new] = first
            waiting += new.tolist()
    return root


def roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` members the smallest it is linked to by the links ``a[k]``-``b[k]``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (root[a], root[b]):
            np.minimum.at(new, end, low)
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            return root
        root = new


def name_classes(rows: DataFrame, classes: DataFrame, linked: DataFrame, on: list[str], *more: str) -> DataFrame:
    """Per row: ``id``, ``class_id``, ``copy_id``, ``n_links``, ``kept`` and the columns ``more``.

    ``rows`` (id, row, the columns ``on``) belong to ``classes`` (node, id, weight, ``on``) of
    equal members; ``linked`` says to how many rows a class is linked and gives one link.
    A row without a class stands for itself.
    """
    merged = connected_components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = (classes.join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(merged, "node", "left").withColumn("component", F.coalesce("component", "node")))
    smallest = named.groupBy("component").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "node")).alias("least"))
    named = checkpointed(named.join(smallest, "component").select(
        *on, F.col("least.id").alias("class_id"), F.col("id").alias("copy_id"), F.col("node").isNotNull().alias("named"),
        F.when(F.col("least.node") == F.col("node"), F.col("node")).alias("keeps"),
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")), rows.sparkSession)
    alone = F.col("named").isNull()
    return rows.join(named, on, "left").select(
        "id", F.when(alone, F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(alone, F.col("id")).otherwise(F.col("copy_id")).alias("copy_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (alone | F.col("row").eqNullSafe(F.col("keeps"))).alias("kept"), *more)


def numbered(rows: DataFrame) -> DataFrame:
    """Number the rows in their order, from 0, as ``_n``; kept, so the numbers don't change."""
    part = F.spark_partition_id()
    kept = checkpointed(rows.withColumn("_part", part).withColumn("_id", F.monotonically_increasing_id()), rows.sparkSession)
    sizes = dict(kept.groupBy("_part").agg(F.count(F.lit(1))).collect())
    before, total = {}, 0
    for p in sorted(sizes):
        before[p], total = total, total + sizes[p]
    start = F.create_map(*[F.lit(x) for p, n in before.items() for x in (p, n)]) if before else F.lit(None)
    shift = F.col("_id") - F.shiftleft(F.col("_part").cast("long"), 33)
    return kept.withColumn("_n", (F.element_at(start, F.col("_part")) if before else F.lit(0)) + shift).drop("_part", "_id")
