"""Retiring old products: delete with their monitor and all-in-one rows,
or refuse the whole delete when a remaining row would still need one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.columns import parse_ts_param, ts_literal
from vitrina.operators.deletes import apply_delete, cascade_closure, restrict_blockers
from vitrina.session import new_run_dir
from vitrina.sources.store import commit_snapshot, new_snapshot_dir, write_tables
from vitrina.sources.tables import read_table

_TABLES = ("products", "monitors", "monoblocks", "reviews")


def retirement_keys(products: DataFrame, reviews: DataFrame, before: dt.datetime) -> DataFrame:
    """Ids of products released before ``before`` that no review mentions."""
    reviewed = reviews.select(F.col("product_id").alias("id")).distinct()  # a much reviewed product is looked up once
    return (products.filter(F.col("released_at") < ts_literal(before)).select("id").distinct()
            .join(reviewed, "id", "left_anti"))


def _load(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in _TABLES}


def product_delete_blockers(spark: SparkSession, data_dir: str,
                            before: str | dt.datetime = "2012-01-01 00:00:00") -> DataFrame:
    """Rows that block deleting the old unreviewed products, cascade included."""
    tables = _load(spark, data_dir)
    keys = retirement_keys(tables["products"], tables["reviews"], parse_ts_param(before))
    return restrict_blockers(tables, cascade_closure(tables, "products", keys))


PRODUCT_DELETE_BLOCKERS_SQL = """
WITH keys AS (SELECT DISTINCT id FROM products WHERE released_at < TIMESTAMP '2012-01-01'
              AND id NOT IN (SELECT product_id FROM reviews)),
doomed_monitors AS (SELECT product_id FROM monitors WHERE product_id IN (SELECT id FROM keys))
SELECT DISTINCT 'reviews' AS table_name, 'reviews.product_id' AS rule, CAST(id AS VARCHAR) AS row_key,
       CAST(product_id AS VARCHAR) AS value FROM reviews WHERE product_id IN (SELECT id FROM keys)
UNION
SELECT 'monoblocks', 'monoblocks.monitor_part_id', CAST(product_id AS VARCHAR), CAST(monitor_part_id AS VARCHAR)
FROM monoblocks WHERE product_id NOT IN (SELECT id FROM keys)
  AND monitor_part_id IN (SELECT product_id FROM doomed_monitors)
"""


def product_delete_cascade(spark: SparkSession, data_dir: str,
                           before: str | dt.datetime = "2012-01-01 00:00:00",
                           out_root: str | None = None) -> DataFrame:
    """Retire old unreviewed products with their monitor and all-in-one rows.

    Blockers are checked first; with any blocker nothing is written.  Else the
    three new tables go to a fresh snapshot folder, published by one commit
    record, so a stop leaves the previous set whole.
    Returns ``table_name, rows_before, rows_after, deleted``.
    """
    tables = _load(spark, data_dir)
    keys = retirement_keys(tables["products"], tables["reviews"], parse_ts_param(before))
    doomed = cascade_closure(tables, "products", keys)
    blocked = not restrict_blockers(tables, doomed).isEmpty()
    after = {t: tables[t] for t in ("products", "monitors", "monoblocks")}
    if not blocked:
        root = out_root or new_run_dir(spark, "product_delete_cascade")
        snap = new_snapshot_dir(root)
        after = write_tables(apply_delete(after, doomed), snap)
        commit_snapshot(spark, root, snap)
    return size_report(spark, {t: tables[t] for t in after}, after).withColumn("deleted", F.lit(not blocked))


def size_report(spark: SparkSession, before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """``table_name, rows_before, rows_after`` for each table, counted by Spark."""
    rows = None
    for name in before:
        one = spark.range(1).select(
            F.lit(name).alias("table_name"),
            before[name].agg(F.count(F.lit(1))).scalar().alias("rows_before"),
            after[name].agg(F.count(F.lit(1))).scalar().alias("rows_after"))
        rows = one if rows is None else rows.unionByName(one)
    return rows


PRODUCT_DELETE_CASCADE_SQL = """
WITH keys AS (SELECT DISTINCT id FROM products WHERE released_at < TIMESTAMP '2012-01-01'
              AND id NOT IN (SELECT product_id FROM reviews)),
blocked AS (SELECT count(*) > 0 AS b FROM (""" + PRODUCT_DELETE_BLOCKERS_SQL.replace(
    "WITH keys AS (SELECT DISTINCT id FROM products WHERE released_at < TIMESTAMP '2012-01-01'\n"
    "              AND id NOT IN (SELECT product_id FROM reviews)),\n", "WITH ") + """))
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS rows_before,
  CASE WHEN (SELECT b FROM blocked) THEN (SELECT count(*) FROM products)
       ELSE (SELECT count(*) FROM products WHERE id NOT IN (SELECT id FROM keys)) END AS rows_after,
  NOT (SELECT b FROM blocked) AS deleted
UNION ALL SELECT 'monitors', (SELECT count(*) FROM monitors),
  CASE WHEN (SELECT b FROM blocked) THEN (SELECT count(*) FROM monitors)
       ELSE (SELECT count(*) FROM monitors WHERE product_id NOT IN (SELECT id FROM keys)) END,
  NOT (SELECT b FROM blocked)
UNION ALL SELECT 'monoblocks', (SELECT count(*) FROM monoblocks),
  CASE WHEN (SELECT b FROM blocked) THEN (SELECT count(*) FROM monoblocks)
       ELSE (SELECT count(*) FROM monoblocks WHERE product_id NOT IN (SELECT id FROM keys)) END,
  NOT (SELECT b FROM blocked)
"""
