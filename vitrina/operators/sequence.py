"""The next row of a group in a given order, without gathering a group in one task.

``lead()`` over ``Window.partitionBy(group)`` sorts every group inside a
single task, so one group holding a tenth of a table is sorted by one core.
:func:`with_next` instead range-partitions the rows on ``(group, order...)``:
the partition bounds come from a sample of the full sort key, so a hot group
is cut across many partitions.  Inside each partition ``lead()`` finds the
next row; the last row of a partition takes the first row of the next
non-empty partition, looked up in a table with one row per partition (a
bound set by the partition count, broadcast).

Range bounds are sampled when an exchange is planned, and the sample depends
on the order rows arrive in; two plans over the same rows can therefore
number the ranges differently.  The partitioned rows are checkpointed with
their partition number once, and both the ``lead()`` and the first-row table
read that one copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.session import checkpointed


def with_next(df: DataFrame, group: str, order: list[str], carry: list[str],
              num_partitions: int | None = None) -> DataFrame:
    """``df`` plus a struct column ``_next`` holding ``carry`` of the following row
    of the same ``group`` in ``order`` (NULL for a group's last row).

    ``(group, *order)`` must identify a row.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = [group, *order]
    ranged = checkpointed(df.repartitionByRange(n, *key).withColumn("_part", F.spark_partition_id()),
                          df.sparkSession)
    within = Window.partitionBy("_part").orderBy(*key)
    nxt = F.lead(F.struct(*[F.col(c).alias(c) for c in dict.fromkeys([group, *carry])])).over(within)
    local = ranged.withColumn("_next", nxt)
    firsts = (ranged.groupBy("_part")
              .agg(F.min(F.struct(*[F.col(c).alias(c) for c in dict.fromkeys([*key, *carry])])).alias("_first")))
    # One row per non-empty partition: the following partition's first row.
    following = (firsts.withColumn("_succ", F.lead("_first").over(Window.orderBy("_part")))
                 .select("_part", "_succ"))
    joined = local.join(F.broadcast(following), "_part", "left")
    successor = F.when(F.col("_next").isNotNull(), F.col("_next")).otherwise(
        F.struct(*[F.col(f"_succ.{c}").alias(c) for c in dict.fromkeys([group, *carry])]))
    same_group = successor[group] == F.col(group)
    return (joined.withColumn("_next", F.when(same_group, successor))
            .drop("_part", "_succ"))


def with_earlier(df: DataFrame, group: list[str], order: list[str], value: str, out: str,
                 num_partitions: int | None = None) -> DataFrame:
    """``df`` plus ``out``: the last non-NULL ``value`` among the rows before this one in its group.

    Rows are range-partitioned on ``(*group, *order)``, which must identify a row and hold no
    NULLs.  Each partition finds its own values; what a partition inherits comes from a table
    with one row per partition, so a group of any size is shared by many tasks.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = [*group, *order]
    ranged = checkpointed(df.repartitionByRange(n, *key).withColumn("_part", F.spark_partition_id()),
                          df.sparkSession)
    before = Window.partitionBy("_part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ends = ranged.groupBy("_part").agg(
        F.max_by(F.struct(*group, value), F.when(F.col(value).isNotNull(), F.struct(*key))).alias("_end"))
    inherited = ends.select("_part", F.last("_end", ignorenulls=True).over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_inherited"))
    same_group = F.struct(*group) == F.struct(*[F.col(f"_inherited.{c}").alias(c) for c in group])
    return (ranged.withColumn(out, F.last(value, ignorenulls=True).over(before))
            .join(F.broadcast(inherited), "_part", "left")  # one row per partition
            .withColumn(out, F.coalesce(out, F.when(same_group, F.col(f"_inherited.{value}"))))
            .drop("_part", "_inherited"))


def top_per_group(df: DataFrame, group: str, best: list[Column], spread: str, k: int) -> DataFrame:
    """The first ``k`` rows of each group in the order ``best``, with their ``rank`` from 1.

    Each group is ranked in parts first, split by a hash of ``spread``, so the task that ranks
    the whole group sees at most ``k`` rows of each part, whatever ``k`` is.
    """
    parts = F.pmod(F.xxhash64(spread), F.lit(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    in_part = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*best))
    in_group = F.row_number().over(Window.partitionBy(group).orderBy(*best))
    return (df.withColumn("_part", parts).withColumn("rank", in_part).filter(F.col("rank") <= k)
            .withColumn("rank", in_group).filter(F.col("rank") <= k).drop("_part"))


def with_place(df: DataFrame, order: list[str | Column], out: str = "place") -> DataFrame:
    """``df`` plus ``out``: 0, 1, 2, ... over all rows in the given order.

    ``order`` should identify a row, so that the rows are cut into ranges of about equal size.
    Each range numbers its own rows and starts after those of the ranges before it.
    """
    ranged = checkpointed(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), df.sparkSession)
    before = (ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
              .select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before")))
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (ranged.join(F.broadcast(before), "_part")  # one row per partition
            .withColumn(out, within + F.col("_before") - 1).drop("_part", "_before"))
