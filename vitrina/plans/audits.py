"""Audits of the catalogue: declared rules, and data shapes the schema allows
but the business does not want.

The three rule audits write their findings to an audit table under the work
folder and return it; an empty audit is the gate for publishing a snapshot.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import checks
from vitrina.operators.dependencies import determined_by, smallest_determinants, smallest_keys
from vitrina.operators.similar import close_pairs
from vitrina.schema import CATALOGUE
from vitrina.session import new_run_dir
from vitrina.sources.store import write_table
from vitrina.sources.tables import read_table

_HERE = Path(__file__).parent


def catalogue_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {s.name: read_table(spark, data_dir, s.name) for s in CATALOGUE}


def _write_audit(spark: SparkSession, violations: DataFrame, job: str, out_dir: str | None) -> DataFrame:
    out = out_dir or new_run_dir(spark, job)
    return write_table(violations, f"{out}/violations")


def catalog_row_rule_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every row-level rule violation: missing values, ranges, vendors, lengths, case."""
    found = checks.catalogue_row_violations(catalogue_tables(spark, data_dir))
    return _write_audit(spark, found, "catalog_row_rule_audit", out_dir)


CATALOG_ROW_RULE_AUDIT_SQL = (_HERE / "catalog_row_rule_audit.sql").read_text()


def catalog_key_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every key violation: NULL or repeated primary keys, repeated unique values, orphans."""
    found = checks.catalogue_key_violations(catalogue_tables(spark, data_dir))
    return _write_audit(spark, found, "catalog_key_audit", out_dir)


CATALOG_KEY_AUDIT_SQL = """
WITH pk AS (
  SELECT 'products' t, 'id' c, CAST(id AS VARCHAR) k, count(*) n FROM products GROUP BY id
  UNION ALL SELECT 'monitors', 'product_id', CAST(product_id AS VARCHAR), count(*) FROM monitors GROUP BY product_id
  UNION ALL SELECT 'cpus', 'id', CAST(id AS VARCHAR), count(*) FROM cpus GROUP BY id
  UNION ALL SELECT 'gpus', 'id', CAST(id AS VARCHAR), count(*) FROM gpus GROUP BY id
  UNION ALL SELECT 'monoblocks', 'product_id', CAST(product_id AS VARCHAR), count(*) FROM monoblocks GROUP BY product_id
  UNION ALL SELECT 'users', 'id', CAST(id AS VARCHAR), count(*) FROM users GROUP BY id
  UNION ALL SELECT 'reviews', 'id', CAST(id AS VARCHAR), count(*) FROM reviews GROUP BY id
  UNION ALL SELECT 'review_revs', 'id', CAST(id AS VARCHAR), count(*) FROM review_revs GROUP BY id)
SELECT DISTINCT * FROM (
  SELECT t, 'primary_key', c, k, CAST(n AS VARCHAR) FROM pk WHERE k IS NULL OR n > 1
  UNION ALL SELECT 'monitors', 'unique', 'model', NULL, model FROM monitors
    WHERE model IS NOT NULL GROUP BY model HAVING count(*) > 1
  UNION ALL SELECT 'monoblocks', 'unique', 'model', NULL, model FROM monoblocks
    WHERE model IS NOT NULL GROUP BY model HAVING count(*) > 1
  UNION ALL SELECT 'users', 'unique', 'email', NULL, email FROM users
    WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
  UNION ALL SELECT 'review_revs', 'unique', 'review_id,modified_at', NULL,
    CAST(review_id AS VARCHAR) || ' ' || strftime(modified_at, '%Y-%m-%d %H:%M:%S.%f') FROM review_revs
    WHERE review_id IS NOT NULL AND modified_at IS NOT NULL GROUP BY review_id, modified_at HAVING count(*) > 1
  UNION ALL SELECT 'monitors', 'foreign_key', 'product_id', CAST(product_id AS VARCHAR), CAST(product_id AS VARCHAR)
    FROM monitors WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
  UNION ALL SELECT 'monoblocks', 'foreign_key', 'product_id', CAST(product_id AS VARCHAR), CAST(product_id AS VARCHAR)
    FROM monoblocks WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
  UNION ALL SELECT 'monoblocks', 'foreign_key', 'monitor_part_id', CAST(product_id AS VARCHAR), CAST(monitor_part_id AS VARCHAR)
    FROM monoblocks WHERE monitor_part_id IS NOT NULL
      AND monitor_part_id NOT IN (SELECT product_id FROM monitors WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'monoblocks', 'foreign_key', 'cpu_id', CAST(product_id AS VARCHAR), CAST(cpu_id AS VARCHAR)
    FROM monoblocks WHERE cpu_id IS NOT NULL AND cpu_id NOT IN (SELECT id FROM cpus WHERE id IS NOT NULL)
  UNION ALL SELECT 'monoblocks', 'foreign_key', 'gpu_id', CAST(product_id AS VARCHAR), CAST(gpu_id AS VARCHAR)
    FROM monoblocks WHERE gpu_id IS NOT NULL AND gpu_id NOT IN (SELECT id FROM gpus WHERE id IS NOT NULL)
  UNION ALL SELECT 'reviews', 'foreign_key', 'product_id', CAST(id AS VARCHAR), CAST(product_id AS VARCHAR)
    FROM reviews WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
  UNION ALL SELECT 'reviews', 'foreign_key', 'user_id', CAST(id AS VARCHAR), CAST(user_id AS VARCHAR)
    FROM reviews WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'review_revs', 'foreign_key', 'review_id', CAST(id AS VARCHAR), CAST(review_id AS VARCHAR)
    FROM review_revs WHERE review_id IS NOT NULL AND review_id NOT IN (SELECT id FROM reviews WHERE id IS NOT NULL)
) AS v(table_name, rule, column_name, row_key, value)
"""


def catalog_integrity_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every declared rule over the whole catalogue at once: the gate before publishing.

    Writes the violations to an audit table; :func:`may_publish` reads the
    verdict from it.
    """
    found = checks.catalogue_violations(catalogue_tables(spark, data_dir))
    return _write_audit(spark, found, "catalog_integrity_audit", out_dir)


def may_publish(audit: DataFrame) -> bool:
    """True when an audit table holds no violation."""
    return audit.isEmpty()


CATALOG_INTEGRITY_AUDIT_SQL = (
    "SELECT * FROM (" + CATALOG_ROW_RULE_AUDIT_SQL.split("\n", 1)[1]
    + ") UNION SELECT * FROM (" + CATALOG_KEY_AUDIT_SQL + ")")


def subtype_overlap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that are both a monitor and an all-in-one, or neither."""
    ids = read_table(spark, data_dir, "products").select(F.col("id").alias("product_id")).distinct()
    mon = read_table(spark, data_dir, "monitors").select("product_id").distinct() \
        .withColumn("is_monitor", F.lit(True))
    blk = read_table(spark, data_dir, "monoblocks").select("product_id").distinct() \
        .withColumn("is_block", F.lit(True))
    kind = (F.when(F.col("is_monitor") & F.col("is_block"), "both")
            .when(F.col("is_monitor").isNull() & F.col("is_block").isNull(), "neither"))
    return (ids.join(mon, "product_id", "left").join(blk, "product_id", "left")
            .select("product_id", kind.alias("kind")).filter(F.col("kind").isNotNull()))


SUBTYPE_OVERLAP_CHECK_SQL = """
SELECT DISTINCT id AS product_id,
  CASE WHEN id IN (SELECT product_id FROM monitors) THEN 'both' ELSE 'neither' END AS kind
FROM products
WHERE (id IN (SELECT product_id FROM monitors)) = (id IN (SELECT product_id FROM monoblocks))
"""


def shared_panel_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitors used as the panel of more than one all-in-one."""
    return (read_table(spark, data_dir, "monoblocks").groupBy("monitor_part_id")
            .agg(F.count(F.lit(1)).alias("machine_count"))
            .filter(F.col("machine_count") > 1))


SHARED_PANEL_CHECK_SQL = """
SELECT monitor_part_id, count(*) AS machine_count FROM monoblocks
GROUP BY monitor_part_id HAVING count(*) > 1
"""


def ambiguous_component_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processor and graphics names that resolve to more than one catalogue id."""
    def ambiguous(name: str, component: str) -> DataFrame:
        return (read_table(spark, data_dir, name).select("vendor", "model", "id").distinct()
                .groupBy("vendor", "model")
                .agg(F.sort_array(F.collect_list("id")).alias("ids"))
                .filter(F.size("ids") > 1)
                .select(F.lit(component).alias("component"), "vendor", "model", "ids"))
    return ambiguous("cpus", "cpu").unionByName(ambiguous("gpus", "gpu"))


AMBIGUOUS_COMPONENT_NAMES_SQL = """
SELECT 'cpu' AS component, vendor, model, list(DISTINCT id ORDER BY id) AS ids FROM cpus
GROUP BY vendor, model HAVING count(DISTINCT id) > 1
UNION ALL
SELECT 'gpu', vendor, model, list(DISTINCT id ORDER BY id) FROM gpus
GROUP BY vendor, model HAVING count(DISTINCT id) > 1
"""


def normalised_email(col: str = "email"):
    """E-mail with surrounding white space removed, lower-cased by Unicode rules."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def shared_email_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail addresses shared by several accounts once case and surrounding spaces are ignored.

    Pairs are made distinct before they are collected, so each group's lists
    hold each id and each spelling once.
    """
    users = read_table(spark, data_dir, "users").select(
        "id", "email", normalised_email().alias("email_norm"))
    ids = (users.select("email_norm", "id").distinct().groupBy("email_norm")
           .agg(F.sort_array(F.collect_list("id")).alias("user_ids")))
    spellings = (users.select("email_norm", "email").distinct().groupBy("email_norm")
                 .agg(F.sort_array(F.collect_list("email")).alias("emails")))
    return (ids.filter(F.size("user_ids") > 1).join(spellings, "email_norm")
            .select("email_norm", "user_ids", "emails"))


SHARED_EMAIL_ACCOUNTS_SQL = """
SELECT lower(trim(email)) AS email_norm, list(DISTINCT id ORDER BY id) AS user_ids,
       list(DISTINCT email ORDER BY email) AS emails
FROM users GROUP BY 1 HAVING count(DISTINCT id) > 1
"""


def duplicate_accounts(spark: SparkSession, data_dir: str, max_percent: int = 30) -> DataFrame:
    """Pairs of accounts that probably belong to one person: names and mailboxes differ by at most
    ``max_percent`` percent of their characters.

    The mailbox is the e-mail before its last @ without digits, so another provider or another
    number at the end of the address makes no difference.  Accounts without one are in no pair.
    """
    def trimmed(column: str):
        return F.regexp_replace(F.col(column), r"(?U)^\s+|\s+$", "")

    mailbox = F.regexp_replace(F.regexp_replace(normalised_email(), r"(?s)@[^@]*$", ""), "[0-9]", "")
    accounts = (read_table(spark, data_dir, "users")
                .select("id", F.lower(F.concat_ws(" ", trimmed("first_name"), trimmed("last_name"))).alias("name"),
                        mailbox.alias("mailbox")).filter("mailbox != ''"))
    return close_pairs(accounts, "id", "mailbox", "name", max_percent).select(
        F.col("a").alias("user_id_a"), F.col("b").alias("user_id_b"), F.col("second_distance").alias("name_distance"),
        F.col("first_distance").alias("mailbox_distance"))


DUPLICATE_ACCOUNTS_SQL = r"""
WITH u AS (
  SELECT id, lower(regexp_replace(first_name, '^\s+|\s+$', '', 'g') || ' ' || regexp_replace(last_name, '^\s+|\s+$', '', 'g')) AS name,
         regexp_replace(regexp_replace(lower(trim(email)), '@[^@]*$', ''), '[0-9]', '', 'g') AS mailbox FROM users)
SELECT a.id AS user_id_a, b.id AS user_id_b, levenshtein(a.name, b.name) AS name_distance,
       levenshtein(a.mailbox, b.mailbox) AS mailbox_distance
FROM u a JOIN u b ON a.id < b.id AND a.mailbox <> '' AND b.mailbox <> ''
WHERE levenshtein(a.name, b.name) * 100 <= 30 * greatest(length(a.name), length(b.name))
  AND levenshtein(a.mailbox, b.mailbox) * 100 <= 30 * greatest(length(a.mailbox), length(b.mailbox))
"""


def catalog_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns determine which others in each catalogue table, and where that breaks the third
    normal form: what determines a column is neither a key nor is the column part of one."""
    found = []
    tables = catalogue_tables(spark, data_dir)
    with ThreadPoolExecutor(len(tables)) as pool:  # the tables' jobs share the cluster
        searched = list(pool.map(smallest_determinants, tables.values()))
    for (name, table), determinants in zip(tables.items(), searched):
        in_keys = set().union(*smallest_keys(determinants))
        for dependent, sets in determinants.items():
            for given in sets:
                is_key = len(determined_by(given, determinants)) == len(table.columns)
                found.append((name, ",".join(c for c in table.columns if c in given), dependent, is_key,
                              not is_key and dependent not in in_keys))
    # A few rows per table, whatever its size.
    return spark.createDataFrame(found, "table_name string, determinant string, dependent string, is_key boolean, breaks_3nf boolean")


def resent_product_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sent more than once with different values."""
    return (read_table(spark, data_dir, "products").distinct().groupBy("id")
            .agg(F.count(F.lit(1)).alias("version_count"),
                 F.min("price_rub").alias("min_price_rub"), F.max("price_rub").alias("max_price_rub"),
                 F.count_distinct("released_at").alias("released_at_count"))
            .filter(F.col("version_count") > 1))


RESENT_PRODUCT_CONFLICTS_SQL = """
SELECT id, count(*) AS version_count, min(price_rub) AS min_price_rub, max(price_rub) AS max_price_rub,
       count(DISTINCT released_at) AS released_at_count
FROM (SELECT DISTINCT * FROM products) GROUP BY id HAVING count(*) > 1
"""
