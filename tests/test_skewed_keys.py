"""One key holding a large share of the rows must not leave a join to one task."""

from __future__ import annotations

import pytest

from vitrina.plans import moderation, revisions
from vitrina.schema import SPECS


@pytest.fixture
def splits_early(spark):
    """Settings under which adaptive execution calls even small partitions skewed."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def hot_tables(spark, tmp_path):
    """Half of all revisions belong to one review, and half of all reviews to one account."""
    number = "CAST(id AS BIGINT) AS id"
    time = "TIMESTAMP_NTZ'2024-01-01 00:00:00' AS {}"
    half = "CAST(IF(id % 2 = 0, 1, id) AS BIGINT) AS {}"
    rows = spark.range(0, 40_000, 1, 16)
    tables = {"reviews": rows.selectExpr(number, "id % 50 AS product_id", half.format("user_id"), time.format("created_at")),
              "review_revs": rows.selectExpr(number, half.format("review_id"), "uuid() AS content",
                                             "TIMESTAMP_NTZ'2023-01-01 00:00:00' + make_dt_interval(0, 0, 0, id) AS modified_at")}
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_back_dated_revisions_split_a_hot_review(spark, splits_early, hot_tables):
    assert "skew=true" in executed_plan(revisions.revisions_before_review(spark, hot_tables))


def test_cleanup_splits_a_hot_review(spark, splits_early, hot_tables):
    revs, reviews = (spark.read.parquet(f"{hot_tables}/{t}.parquet") for t in ("review_revs", "reviews"))
    assert "skew=true" in executed_plan(revisions.clean_revisions(revs, reviews))


def test_purge_splits_a_hot_account_and_review(spark, splits_early, hot_tables):
    revs, reviews = (spark.read.parquet(f"{hot_tables}/{t}.parquet") for t in ("review_revs", "reviews"))
    users = spark.createDataFrame([(1, "B", "B", "bot@example.test", None, "", None)], SPECS["users"].schema)
    flags = spark.sql("SELECT 1L AS flag_id, 'bot@example.test' AS email, TIMESTAMP_NTZ'2024-01-01' AS flagged_at, true AS confirmed")
    purged = moderation.purge_bots({"users": users, "reviews": reviews, "review_revs": revs}, flags)
    assert "skew=true" in executed_plan(purged["review_revs"])
    assert purged["reviews"].count() == 19_999
