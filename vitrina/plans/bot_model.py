"""Scoring accounts as likely bots from their reviewing behaviour.

Labels come from the moderators: an account whose e-mail's latest report is
confirmed is a bot, one whose latest report is rejected is not, pending
reports are unlabeled.  Features describe how an account reviews:

* volume: reviews, distinct products, revisions per review, text length;
* bursts: bot accounts post in runs one minute apart.  Reviews are counted
  per account and ten-minute bucket; the largest bucket and the share of
  reviews in buckets of three or more measure burstiness.  This is a grouped
  count, combined map-side, so the busiest account never lands in one task
  the way a per-account window would;
* chains: the share of an account's reviews posted in a minute right after
  another minute with a review of the same account.  Reviews are first
  counted per (account, minute), then each minute is joined to the one
  before it: an equi-join of one row per minute, never a pairing of
  reviews;
* timing: days from registration to the first review.

A logistic regression (Spark MLlib, trained distributed) turns the
features into ``bot_score``, the estimated probability of being a bot.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.columns import ts_literal
from vitrina.plans.moderation import latest_verdicts
from vitrina.session import checkpointed
from vitrina.sources.tables import read_table

FEATURES = ("review_count", "distinct_products", "revisions_per_review", "avg_text_length",
            "max_reviews_in_bucket", "burst_share", "chained_minute_share", "days_to_first_review")

BUCKET_SECONDS = 600


def account_features(users: DataFrame, reviews: DataFrame, revs: DataFrame) -> DataFrame:
    """One row per account: ``user_id, email`` and the :data:`FEATURES`, all doubles."""
    reviews = reviews.dropDuplicates(["id"])
    per_review = (revs.dropDuplicates(["id"]).groupBy("review_id")
                  .agg(F.count(F.lit(1)).alias("_revs"), F.avg(F.length("content")).alias("_len")))
    volume = (reviews.join(per_review, reviews["id"] == per_review["review_id"], "left")
              .groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("review_count"),
                   F.count_distinct("product_id").alias("distinct_products"),
                   F.avg(F.coalesce("_revs", F.lit(0))).alias("revisions_per_review"),
                   F.avg("_len").alias("avg_text_length"),
                   F.min("created_at").alias("_first")))
    epoch_us = F.timestamp_diff("MICROSECOND", ts_literal("1970-01-01 00:00:00"), F.col("created_at"))
    bucket = F.floor(epoch_us / (BUCKET_SECONDS * 1_000_000))
    buckets = (reviews.filter(F.col("created_at").isNotNull())
               .groupBy("user_id", bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_n")))
    bursts = (buckets.groupBy("user_id")
              .agg(F.max("_n").alias("max_reviews_in_bucket"),
                   (F.sum(F.when(F.col("_n") >= 3, F.col("_n")).otherwise(0)) / F.sum("_n")).alias("burst_share")))
    minute = F.floor(epoch_us / 60_000_000)
    minutes = (reviews.filter(F.col("created_at").isNotNull())
               .groupBy("user_id", minute.alias("_m")).agg(F.count(F.lit(1)).alias("_n")))
    before = minutes.select("user_id", (F.col("_m") + 1).alias("_m"), F.lit(1).alias("_prev"))
    chains = (minutes.join(before, ["user_id", "_m"], "left").groupBy("user_id")
              .agg((F.sum(F.when(F.col("_prev").isNotNull(), F.col("_n")).otherwise(0)) / F.sum("_n"))
                   .alias("chained_minute_share")))
    days = F.timestamp_diff("SECOND", F.col("registered_at"), F.col("_first")) / 86400.0
    out = (users.select(F.col("id").alias("user_id"), "email", "registered_at")
           .join(volume, "user_id", "left").join(bursts, "user_id", "left")
           .join(chains, "user_id", "left")
           .withColumn("days_to_first_review", days))
    return out.select("user_id", "email",
                      *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in FEATURES])


def labelled(features: DataFrame, flags: DataFrame) -> DataFrame:
    """Features with ``label`` (1.0 bot, 0.0 not, NULL pending or never reported)."""
    verdicts = latest_verdicts(flags).filter(F.col("confirmed").isNotNull())
    return features.join(verdicts, "email", "left").withColumn("label", F.col("confirmed").cast("double")) \
        .drop("confirmed")


def fit_and_score(data: DataFrame, train_filter=None) -> DataFrame:
    """Train on labeled rows (optionally only those passing ``train_filter``)
    and add ``bot_score`` to every row."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True)
    assembled = assembler.transform(data)
    train = assembled.filter(F.col("label").isNotNull())
    if train_filter is not None:
        train = train.filter(train_filter)
    scaler_model = scaler.fit(train)
    model = LogisticRegression(featuresCol="_x", labelCol="label", regParam=0.01, maxIter=100) \
        .fit(scaler_model.transform(train))
    scored = model.transform(scaler_model.transform(assembled))
    return (scored.withColumn("bot_score", vector_to_array("probability")[1])
            .drop("_raw", "_x", "rawPrediction", "probability", "prediction"))


def bot_user_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account with its behaviour features, moderator label and ``bot_score``."""
    features = account_features(read_table(spark, data_dir, "users"), read_table(spark, data_dir, "reviews"),
                                read_table(spark, data_dir, "review_revs"))
    # One row per account, checkpointed so the model's passes over the data
    # do not recompute the feature joins.
    data = checkpointed(labelled(features, read_table(spark, data_dir, "bot_flags")), spark)
    return fit_and_score(data).select("user_id", "email", *FEATURES, "label", "bot_score")
