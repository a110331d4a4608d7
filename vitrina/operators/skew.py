"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task.  When one review
holds a tenth of all revisions, that task does a tenth of the whole job.
:func:`salted_join` measures each key's share of the rows first (a count
combined map-side) and, with ``P`` the shuffle partition count:

* a key is hot when it holds more than a quarter of an average task's share
  (``rows > total / (4 P)``), so there are at most ``4 P`` hot keys;
* a hot key's rows are spread over as many sub-keys as average tasks they
  would fill (``ceil(rows * P / total)``), by a hash of a row id, so a retried
  task sends every row to the same place;
* each hot key's probe rows are copied once per sub-key.  All copies together
  number at most ``P + 4 P`` per probe row of a key: a bound set by the
  partition count, not by the data, so the hot probe rows are broadcast.

Cold keys keep sub-key 0, and the join runs on ``(key, sub-key)`` in one pass
over the big side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.session import checkpointed


def hot_keys(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """``key, _salts`` for the keys holding more than ``1 / (4 P)`` of the rows of ``df``.

    At most ``4 P`` rows, checkpointed so every use sees the same set.
    """
    p = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.select(key).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows")).scalar()
    hot = (counts.filter(F.col("_rows") * (4 * p) > total)
           .select(key, F.least(F.lit(p), F.ceil(F.col("_rows") * p / total)).cast("int").alias("_salts")))
    return checkpointed(hot, df.sparkSession)


def salted_join(big: DataFrame, probes: DataFrame, key: str, row_id: str,
                partitions: int | None = None) -> DataFrame:
    """Inner join of ``big`` and ``probes`` on ``key``, balanced under key skew.

    ``row_id`` identifies a row of ``big``.  ``probes`` should hold few rows
    per key: each hot key's probe rows are copied once per sub-key.
    """
    hot = F.broadcast(hot_keys(big, key, partitions))  # at most 4 P rows
    spread = (big.join(hot, key, "left")
              .withColumn("_salt", F.when(F.col("_salts").isNotNull(),
                                          F.pmod(F.xxhash64(F.col(row_id)), F.col("_salts")))
                          .otherwise(F.lit(0)).cast("int"))
              .drop("_salts"))
    copies = (probes.join(hot, key, "left")
              .withColumn("_salt", F.explode(F.when(F.col("_salts").isNotNull(),
                                                    F.sequence(F.lit(0), F.col("_salts") - 1))
                                             .otherwise(F.array(F.lit(0)))))
              .drop("_salts"))
    return spread.join(copies, [key, "_salt"]).drop("_salt")
