"""Accounts that keep turning up together: review rings.

Reviews paid for by a competitor come from several accounts that write about the same products
within weeks.  Accounts are linked by the products they reviewed at about the same time, and
the links are divided into communities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions.columns import ts_literal
from vitrina.operators.communities import communities
from vitrina.session import checkpointed
from vitrina.sources.tables import read_table


def joint_reviewers(reviews: DataFrame, days: int, min_products: int) -> DataFrame:
    """``a``, ``b`` and ``weight``: accounts that reviewed at least ``min_products`` products at most
    ``days`` times 24 hours apart, and how many.

    Two such accounts share a product even when each leaves out its ``min_products - 1`` most
    reviewed ones.  They meet only on the others, so the products that everyone reviews bring
    nobody together; all their products are compared once they have met.
    """
    spark = reviews.sparkSession
    written = reviews.filter(F.col("created_at").isNotNull()).select(
        "user_id", "product_id", F.timestamp_diff(
            "MICROSECOND", ts_literal("1970-01-01 00:00:00"), F.col("created_at")).alias("at")).distinct()
    popular = written.groupBy("product_id").agg(F.count_distinct("user_id").alias("_reviewers"))
    rarest = Window.partitionBy("user_id").orderBy("_reviewers", "product_id")
    products = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    chosen = (written.select("user_id", "product_id").distinct().join(popular, "product_id")
              .withColumn("_rank", F.row_number().over(rarest)).withColumn("_products", products)
              .select("user_id", "product_id", F.col("_rank") <= F.col("_products") - (min_products - 1), "_products")
              .toDF("user_id", "product_id", "_meets", "_products").filter(F.col("_products") >= min_products))
    width = days * 86_400_000_000
    written = checkpointed(written.join(chosen, ["user_id", "product_id"])
                           .select("user_id", "product_id", "at", "_meets"), spark)

    def side(name: str, rows: DataFrame) -> DataFrame:
        return rows.select(F.col("user_id").alias(name), "product_id", F.col("at").alias(f"_at_{name}"),
                           F.floor(F.col("at") / max(width, 1)).alias("_slot"))

    meeting = written.filter("_meets")
    near = F.abs(F.col("_at_a") - F.col("_at_b")) <= width
    # A partner's review lies in the same stretch of time or in one next to it.
    around = side("b", meeting).withColumn("_slot", F.explode(F.array(*[F.col("_slot") + k for k in (-1, 0, 1)])))
    met = (side("a", meeting).join(around, ["product_id", "_slot"]).filter((F.col("a") < F.col("b")) & near)
           .select("a", "b").distinct())
    together = (met.join(side("a", written).drop("_slot"), "a").join(side("b", written).drop("_slot"), ["b", "product_id"])
                .filter(near).groupBy("a", "b").agg(F.count_distinct("product_id").alias("weight")))
    return together.filter(F.col("weight") >= min_products)


def bot_rings(spark: SparkSession, data_dir: str, days: int = 30, min_products: int = 2) -> DataFrame:
    """Groups of accounts that review the same products at about the same time.

    Every account linked to another is in one ring, named by its smallest account id.
    """
    links = joint_reviewers(read_table(spark, data_dir, "reviews"), days, min_products)
    rings = checkpointed(communities(links), spark)
    sizes = rings.groupBy("community").agg(F.count(F.lit(1)).alias("ring_size"))
    return rings.join(sizes, "community").select(F.col("node").alias("user_id"), F.col("community").alias("ring_id"), "ring_size")
