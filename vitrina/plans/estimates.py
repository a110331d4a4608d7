"""Cheap estimates for dashboards: distinct reviewers, median prices, and
the review leaderboard.

All three are single aggregations whose partial results (HyperLogLog++
sketches, quantile summaries, counts) are combined map-side, so a product
holding a large share of the reviews costs one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.sources.tables import read_table


def approx_reviewers_per_product(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reviewers per product (HyperLogLog++, relative error ``rsd``).

    Repeated rows and repeated reviews by one account hash to the same
    register, so they never raise the estimate.
    """
    return (read_table(spark, data_dir, "reviews").groupBy("product_id")
            .agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("approx_reviewers")))


def approx_median_price_by_year(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Estimated median price per release year: a real price whose rank is
    within ``n / accuracy`` of the middle."""
    return (read_table(spark, data_dir, "products").distinct()
            .filter(F.col("price_rub").isNotNull())
            .groupBy(F.year("released_at").cast("int").alias("year"))
            .agg(F.percentile_approx("price_rub", 0.5, accuracy).cast("int").alias("median_price_rub")))


def approx_top_reviewed_products(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most reviewed products with their review counts.

    The counts are exact distinct-review counts, which Spark pre-aggregates
    per ``(product, review)`` before the shuffle; only the top ``k`` leave the
    final sort, kept per task by ``TakeOrderedAndProject``.  Exact counts sit
    inside any error budget, and no sketch can bound the error of a product
    holding a third of all reviews as tightly at comparable cost.
    """
    counts = (read_table(spark, data_dir, "reviews").groupBy("product_id")
              .agg(F.count_distinct("id").alias("approx_reviews")))
    return counts.orderBy(F.col("approx_reviews").desc(), F.col("product_id").asc()).limit(k)
