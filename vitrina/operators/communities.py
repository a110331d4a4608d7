"""Communities in a graph of weighted links: nodes that belong more to each other than elsewhere.

Each node first joins the neighbour it is linked to most strongly.  Then labels spread: a node
moves to the community its links weigh most into, if that is more than into its own.  Of the
nodes that want to move, only those go at once that no other wanting neighbour precedes, so the
total weight inside communities grows with every move and the rounds end.

All choices depend on ids and weights alone, so the same links give the same communities
however they are partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.session import checkpointed


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for the edges ``a``, ``b``.

    Every round each node takes the smallest component among its neighbours, and then that
    node's own component, which halves long ways.
    """
    spark = edges.sparkSession
    both = checkpointed(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
                        .distinct(), spark)
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    while True:
        labels = checkpointed(labels, spark)
        jumped = (labels.join(labels.select(F.col("node").alias("component"), F.col("component").alias("_next")), "component")
                  .select("node", F.col("_next").alias("component")))
        lowest = (both.join(jumped, both["b"] == jumped["node"]).groupBy("a").agg(F.min("component").alias("_low")))
        moved = checkpointed(jumped.join(lowest, jumped["node"] == lowest["a"])
                             .select("node", F.least("component", "_low").alias("component")), spark)
        if moved.join(labels, ["node", "component"], "left_anti").isEmpty():
            return moved
        labels = moved


def communities(links: DataFrame) -> DataFrame:
    """``node`` and ``community``, the community's smallest node, for every linked node.

    ``links`` holds ``a``, ``b`` and a positive ``weight``, each pair once.  Communities hold
    together by links of their own, and no node's links into another weigh more than into its own.
    """
    spark = links.sparkSession
    both = checkpointed(links.select("a", "b", "weight").unionByName(
        links.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight")), spark)
    strongest = both.groupBy("a").agg(F.max_by("b", F.struct("weight", -F.col("b"))).alias("b"))
    labels = components(strongest).toDF("node", "label")
    # Moves of neighbours exclude each other; a hash decides who goes first.
    turn = F.struct(F.xxhash64("node"), "node")
    while True:
        labels = checkpointed(labels, spark)
        into = (both.join(labels.toDF("b", "to"), "b").groupBy(F.col("a").alias("node"), "to").agg(F.sum("weight").alias("weight")))
        best = into.groupBy("node").agg(F.max(F.struct("weight", (-F.col("to")).alias("_to"))).alias("_best"))
        own = labels.join(into.withColumnRenamed("to", "label"), ["node", "label"], "left")
        wanting = checkpointed(
            own.join(best, "node").filter(F.col("_best.weight") > F.coalesce("weight", F.lit(0)))
            .select("node", (-F.col("_best._to")).alias("_new"), turn.alias("_turn")), spark)
        if wanting.isEmpty():
            break
        others = wanting.select(F.col("node").alias("b"), F.col("_turn").alias("_other"))
        held = (both.join(others, "b").join(wanting, both["a"] == wanting["node"])
                .filter(F.col("_other") < F.col("_turn")).select("node").distinct())
        moves = wanting.join(held, "node", "left_anti").select("node", "_new")
        labels = labels.join(moves, "node", "left").select("node", F.coalesce("_new", "label").alias("label"))
    # What a move has cut off from the rest of its community is one of its own.
    inner = (both.join(labels.toDF("a", "_label_a"), "a").join(labels.toDF("b", "_label_b"), "b")
             .filter("_label_a = _label_b"))
    return components(inner).withColumnRenamed("component", "community")
