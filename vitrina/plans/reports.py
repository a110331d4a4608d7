"""Catalogue and review reports.

Conventions shared by every report:

* ``products`` may hold exact repeats and re-sent ids; a report reads its
  distinct rows.  ``reviews`` and ``review_revs`` rows with the same id are
  copies of one row, so "distinct rows" is "distinct ids" there, which lets a
  count be a ``count_distinct(id)`` that Spark combines map-side.
* Counts per product or per account are aggregated before they are joined,
  so a product with millions of reviews adds one row to the join, not
  millions.
* ``cpus`` and ``gpus`` are closed catalogues (a few hundred rows at most),
  the only tables broadcast by hint; every other join is sized at run time by
  adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.columns import in_year, rounded_mean
from vitrina.operators import history
from vitrina.operators.sequence import top_per_group
from vitrina.session import checkpointed
from vitrina.sources.tables import read_table


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products").distinct()


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews").dropDuplicates(["id"])


def _components(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    # Closed catalogue, bounded at a few hundred rows: safe to broadcast.
    return F.broadcast(read_table(spark, data_dir, name))


def review_counts(reviews: DataFrame, key: str, out: str = "num_reviews") -> DataFrame:
    """Distinct reviews per ``key`` value, combined map-side."""
    return reviews.groupBy(key).agg(F.count_distinct("id").alias(out))


# ---------------------------------------------------------------- storefront


def monoblocks_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-in-ones for the storefront: newest release first, then most expensive."""
    products = _products(spark, data_dir)
    blocks = read_table(spark, data_dir, "monoblocks")
    return (products.join(blocks, products["id"] == blocks["product_id"])
            .select("released_at", "price_rub", "model_line", "model")
            .orderBy(F.col("released_at").desc(), F.col("price_rub").desc_nulls_first()))


MONOBLOCKS_NEWEST_FIRST_SQL = """
SELECT p.released_at, p.price_rub, m.model_line, m.model
FROM (SELECT DISTINCT * FROM products) p JOIN monoblocks m ON p.id = m.product_id
ORDER BY p.released_at DESC, p.price_rub DESC NULLS FIRST
"""


def monitor_reviews_for_year(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Every review of the monitors released in ``year``, with each review's latest text.

    The year is a half-open range, pushed into the Parquet scan.  Only the
    revisions of that year's reviews are looked at for the latest text.
    """
    products = (read_table(spark, data_dir, "products").filter(in_year("released_at", year))
                .select("id", "released_at").distinct())
    monitors = read_table(spark, data_dir, "monitors").select("product_id", "model_line", "model")
    year_monitors = monitors.join(products, monitors["product_id"] == products["id"]).drop("id")
    reviews = read_table(spark, data_dir, "reviews")
    picked = (reviews.join(year_monitors, "product_id")
              .dropDuplicates(["id", "released_at"]))
    picked = checkpointed(picked, spark)  # used twice
    revs = read_table(spark, data_dir, "review_revs").join(
        picked.select(F.col("id").alias("review_id")).distinct(), "review_id", "left_semi")
    latest = history.latest_revision(revs)
    return (picked.join(latest, picked["id"] == latest["review_id"], "left")
            .select("product_id", "model_line", "model", "released_at",
                    picked["id"].alias("review_id"), "user_id", "created_at", "content"))


MONITOR_REVIEWS_FOR_YEAR_SQL = """
WITH p AS (SELECT DISTINCT id, released_at FROM products
           WHERE released_at >= TIMESTAMP '2022-01-01' AND released_at < TIMESTAMP '2023-01-01'),
latest AS (SELECT review_id, content FROM review_revs
           WHERE modified_at IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY modified_at DESC, id DESC) = 1)
SELECT DISTINCT p.id AS product_id, m.model_line, m.model, p.released_at,
       r.id AS review_id, r.user_id, r.created_at, l.content
FROM p JOIN monitors m ON m.product_id = p.id
JOIN reviews r ON r.product_id = p.id
LEFT JOIN latest l ON l.review_id = r.id
"""


def monoblocks_by_cpu(spark: SparkSession, data_dir: str, vendor: str = "Intel",
                      model: str = "K5-1240U") -> DataFrame:
    """All-in-ones built on the processor named ``vendor`` / ``model`` (exact match).

    No such processor gives no rows; a name held by several ids fails the
    job, since the lookup cannot choose.
    """
    cpus = read_table(spark, data_dir, "cpus")
    match = cpus.filter((F.col("vendor") == vendor) & (F.col("model") == model))
    cpu_id = match.select(
        F.when(F.count_distinct("id") > 1,
               F.raise_error(F.lit(f"processor name {vendor!r} {model!r} matches several ids")))
        .otherwise(F.min("id")).cast("long")).scalar()
    return read_table(spark, data_dir, "monoblocks").filter(F.col("cpu_id") == cpu_id).distinct()


MONOBLOCKS_BY_CPU_SQL = """
SELECT DISTINCT * FROM monoblocks
WHERE cpu_id = (SELECT DISTINCT id FROM cpus WHERE vendor = 'Intel' AND model = 'K5-1240U')
"""


def monoblock_component_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each all-in-one with its processor's benchmark points and its graphics frame rate."""
    blocks = read_table(spark, data_dir, "monoblocks")
    cpus = _components(spark, data_dir, "cpus").select(F.col("id").alias("cpu_id"), "cpubenchmark_pts")
    gpus = _components(spark, data_dir, "gpus").select(F.col("id").alias("gpu_id"), "furmark_fps")
    return (blocks.join(cpus, "cpu_id", "left").join(gpus, "gpu_id", "left")
            .select("product_id", "model_line", "model", "cpubenchmark_pts", "furmark_fps"))


MONOBLOCK_COMPONENT_SCORES_SQL = """
SELECT m.product_id, m.model_line, m.model, c.cpubenchmark_pts, g.furmark_fps
FROM monoblocks m LEFT JOIN cpus c ON c.id = m.cpu_id LEFT JOIN gpus g ON g.id = m.gpu_id
"""


def monoblock_spec_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full specification of each all-in-one: panel, processor, graphics and memory."""
    blocks = read_table(spark, data_dir, "monoblocks")
    panels = read_table(spark, data_dir, "monitors").select(
        F.col("product_id").alias("monitor_part_id"),
        F.col("resolution_width_px").alias("panel_width_px"),
        F.col("resolution_height_px").alias("panel_height_px"),
        F.col("diagonal_inches").alias("panel_diagonal_inches"))
    cpus = _components(spark, data_dir, "cpus").select(
        F.col("id").alias("cpu_id"), F.col("vendor").alias("cpu_vendor"),
        F.col("model").alias("cpu_model"), "cpubenchmark_pts")
    gpus = _components(spark, data_dir, "gpus").select(
        F.col("id").alias("gpu_id"), F.col("vendor").alias("gpu_vendor"),
        F.col("model").alias("gpu_model"), "furmark_fps")
    return (blocks.join(panels, "monitor_part_id", "left")
            .join(cpus, "cpu_id", "left").join(gpus, "gpu_id", "left")
            .select("product_id", "model", "ram_gb", "panel_width_px", "panel_height_px",
                    "panel_diagonal_inches", "cpu_vendor", "cpu_model", "cpubenchmark_pts",
                    "gpu_vendor", "gpu_model", "furmark_fps"))


MONOBLOCK_SPEC_SHEET_SQL = """
SELECT b.product_id, b.model, b.ram_gb, m.resolution_width_px AS panel_width_px,
       m.resolution_height_px AS panel_height_px, m.diagonal_inches AS panel_diagonal_inches,
       c.vendor AS cpu_vendor, c.model AS cpu_model, c.cpubenchmark_pts,
       g.vendor AS gpu_vendor, g.model AS gpu_model, g.furmark_fps
FROM monoblocks b LEFT JOIN monitors m ON m.product_id = b.monitor_part_id
LEFT JOIN cpus c ON c.id = b.cpu_id LEFT JOIN gpus g ON g.id = b.gpu_id
"""


def monoblocks_per_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every processor: how many all-in-ones use it, and their memory range."""
    usage = (read_table(spark, data_dir, "monoblocks").groupBy("cpu_id")
             .agg(F.count(F.lit(1)).alias("machine_count"),
                  F.min("ram_gb").alias("min_ram_gb"), F.max("ram_gb").alias("max_ram_gb")))
    cpus = read_table(spark, data_dir, "cpus").withColumnRenamed("id", "cpu_id")
    return (cpus.join(usage, "cpu_id", "left")
            .select("cpu_id", "vendor", "model",
                    F.coalesce("machine_count", F.lit(0)).cast("long").alias("machine_count"),
                    "min_ram_gb", "max_ram_gb"))


MONOBLOCKS_PER_CPU_SQL = """
SELECT c.id AS cpu_id, c.vendor, c.model, count(m.product_id) AS machine_count,
       min(m.ram_gb) AS min_ram_gb, max(m.ram_gb) AS max_ram_gb
FROM cpus c LEFT JOIN monoblocks m ON m.cpu_id = c.id
GROUP BY c.id, c.vendor, c.model
"""


def product_catalog_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per product: kind, model, screen size and component names."""
    products = _products(spark, data_dir)
    monitors = read_table(spark, data_dir, "monitors").select(
        F.col("product_id").alias("id"), F.col("model_line").alias("mon_line"),
        F.col("model").alias("mon_model"), F.col("diagonal_inches").alias("mon_diag"),
        F.lit(True).alias("is_monitor"))
    blocks = read_table(spark, data_dir, "monoblocks").select(
        F.col("product_id").alias("id"), F.col("model_line").alias("blk_line"),
        F.col("model").alias("blk_model"), "monitor_part_id", "cpu_id", "gpu_id",
        F.lit(True).alias("is_block"))
    panels = read_table(spark, data_dir, "monitors").select(
        F.col("product_id").alias("monitor_part_id"), F.col("diagonal_inches").alias("panel_diag"))
    cpus = _components(spark, data_dir, "cpus").select(F.col("id").alias("cpu_id"),
                                                       F.col("model").alias("cpu_model"))
    gpus = _components(spark, data_dir, "gpus").select(F.col("id").alias("gpu_id"),
                                                       F.col("model").alias("gpu_model"))
    kind = (F.when(F.col("is_monitor") & F.col("is_block"), "both")
            .when(F.col("is_monitor"), "monitor").when(F.col("is_block"), "monoblock")
            .otherwise("none"))
    return (products.join(monitors, "id", "left").join(blocks, "id", "left")
            .join(panels, "monitor_part_id", "left")
            .join(cpus, "cpu_id", "left").join(gpus, "gpu_id", "left")
            .select("id", "price_rub", "released_at", kind.alias("kind"),
                    F.when(F.col("is_monitor"), F.col("mon_line")).otherwise(F.col("blk_line")).alias("model_line"),
                    F.coalesce("mon_model", "blk_model").alias("model"),
                    F.when(F.col("is_monitor"), F.col("mon_diag")).otherwise(F.col("panel_diag")).alias("diagonal_inches"),
                    "cpu_model", "gpu_model"))


PRODUCT_CATALOG_FLAT_SQL = """
SELECT p.id, p.price_rub, p.released_at,
  CASE WHEN m.product_id IS NOT NULL AND b.product_id IS NOT NULL THEN 'both'
       WHEN m.product_id IS NOT NULL THEN 'monitor'
       WHEN b.product_id IS NOT NULL THEN 'monoblock' ELSE 'none' END AS kind,
  CASE WHEN m.product_id IS NOT NULL THEN m.model_line ELSE b.model_line END AS model_line,
  CASE WHEN m.product_id IS NOT NULL THEN m.model ELSE b.model END AS model,
  CASE WHEN m.product_id IS NOT NULL THEN m.diagonal_inches ELSE pm.diagonal_inches END AS diagonal_inches,
  c.model AS cpu_model, g.model AS gpu_model
FROM (SELECT DISTINCT * FROM products) p
LEFT JOIN monitors m ON m.product_id = p.id
LEFT JOIN monoblocks b ON b.product_id = p.id
LEFT JOIN monitors pm ON pm.product_id = b.monitor_part_id
LEFT JOIN cpus c ON c.id = b.cpu_id
LEFT JOIN gpus g ON g.id = b.gpu_id
"""


# ---------------------------------------------------------------- prices


def avg_price_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average product price per release year, newest year first, rounded exactly."""
    return (_products(spark, data_dir)
            .groupBy(F.year("released_at").alias("year"))
            .agg(F.sum("price_rub").alias("_total"), F.count("price_rub").alias("_n"))
            .select(F.col("year").cast("int"), rounded_mean("_total", "_n").alias("avg_price_rub"))
            .orderBy(F.col("year").desc()))


AVG_PRICE_BY_YEAR_SQL = """
SELECT CAST(year(released_at) AS INTEGER) AS year,
       CAST(CASE WHEN count(price_rub) > 0 THEN
         round(CAST(sum(price_rub) AS DECIMAL(38,6)) / count(price_rub)) END AS BIGINT) AS avg_price_rub
FROM (SELECT DISTINCT * FROM products) GROUP BY 1 ORDER BY 1 DESC
"""


def avg_price_by_year_and_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average price per release year, split into monitors and all-in-ones."""
    kinds = (read_table(spark, data_dir, "monitors").select(F.col("product_id").alias("id"),
                                                            F.lit("monitor").alias("kind"))
             .unionByName(read_table(spark, data_dir, "monoblocks")
                          .select(F.col("product_id").alias("id"), F.lit("monoblock").alias("kind"))))
    return (_products(spark, data_dir).join(kinds, "id")
            .groupBy(F.year("released_at").alias("year"), "kind")
            .agg(F.count(F.lit(1)).alias("product_count"),
                 F.sum("price_rub").alias("_total"), F.count("price_rub").alias("_n"))
            .select(F.col("year").cast("int"), "kind", "product_count",
                    rounded_mean("_total", "_n").alias("avg_price_rub"))
            .orderBy(F.col("year").desc(), F.col("kind").asc()))


AVG_PRICE_BY_YEAR_AND_KIND_SQL = """
WITH k AS (SELECT product_id AS id, 'monitor' AS kind FROM monitors
           UNION ALL SELECT product_id, 'monoblock' FROM monoblocks)
SELECT CAST(year(p.released_at) AS INTEGER) AS year, k.kind, count(*) AS product_count,
       CAST(CASE WHEN count(p.price_rub) > 0 THEN
         round(CAST(sum(p.price_rub) AS DECIMAL(38,6)) / count(p.price_rub)) END AS BIGINT) AS avg_price_rub
FROM (SELECT DISTINCT * FROM products) p JOIN k ON k.id = p.id
GROUP BY 1, 2 ORDER BY 1 DESC, 2
"""


# ---------------------------------------------------------------- review counts


def products_without_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that no review mentions."""
    # Distinct before the join: a product with a large share of all reviews is one row.
    reviews = read_table(spark, data_dir, "reviews").select(F.col("product_id").alias("id")).distinct()
    return (read_table(spark, data_dir, "products").select("id").distinct()
            .join(reviews, "id", "left_anti"))


PRODUCTS_WITHOUT_REVIEWS_SQL = "SELECT id FROM products EXCEPT SELECT product_id FROM reviews"


def review_count_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per product, zero included, fewest first."""
    ids = read_table(spark, data_dir, "products").select(F.col("id").alias("product_id")).distinct()
    counts = review_counts(read_table(spark, data_dir, "reviews"), "product_id")
    return (ids.join(counts, "product_id", "left")
            .select("product_id", F.coalesce("num_reviews", F.lit(0)).cast("long").alias("num_reviews"))
            .orderBy("num_reviews", "product_id"))


REVIEW_COUNT_BY_PRODUCT_SQL = """
SELECT p.id AS product_id, count(DISTINCT r.id) AS num_reviews
FROM (SELECT DISTINCT id FROM products) p LEFT JOIN reviews r ON r.product_id = p.id
GROUP BY p.id ORDER BY num_reviews, product_id
"""


def review_count_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per account, zero included, most first."""
    users = read_table(spark, data_dir, "users").withColumnRenamed("id", "user_id")
    counts = review_counts(read_table(spark, data_dir, "reviews"), "user_id")
    return (users.join(counts, "user_id", "left")
            .select("user_id", "first_name", "last_name", "email",
                    F.coalesce("num_reviews", F.lit(0)).cast("long").alias("num_reviews"))
            .orderBy(F.col("num_reviews").desc(), F.col("user_id").asc()))


REVIEW_COUNT_BY_USER_SQL = """
SELECT u.id AS user_id, u.first_name, u.last_name, u.email, count(DISTINCT r.id) AS num_reviews
FROM users u LEFT JOIN reviews r ON r.user_id = u.id
GROUP BY u.id, u.first_name, u.last_name, u.email ORDER BY num_reviews DESC, user_id
"""


def reviews_by_user_email(spark: SparkSession, data_dir: str,
                          email: str = "zarek.onvil@mail.example") -> DataFrame:
    """One account's review headers, found by its exact e-mail.

    No account gives no rows; an e-mail on several accounts fails the job.
    """
    users = read_table(spark, data_dir, "users").filter(F.col("email") == email)
    user_id = users.select(
        F.when(F.count(F.lit(1)) > 1,
               F.raise_error(F.lit(f"e-mail {email!r} belongs to several accounts")))
        .otherwise(F.min("id")).cast("long")).scalar()
    return (read_table(spark, data_dir, "reviews").filter(F.col("user_id") == user_id)
            .dropDuplicates(["id"]).select("id", "product_id", "user_id", "created_at"))


REVIEWS_BY_USER_EMAIL_SQL = """
SELECT DISTINCT id, product_id, user_id, created_at FROM reviews
WHERE user_id = (SELECT id FROM users WHERE email = 'zarek.onvil@mail.example')
"""


def newest_reviews(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most recently created reviews with their latest text.

    Copies are dropped first, so the limit counts reviews; each task then keeps its own ``n``
    newest whatever ``n`` is.
    The revisions are then narrowed to those ``n`` reviews by a broadcast of
    at most ``n`` keys before the latest version is picked.
    """
    top = (read_table(spark, data_dir, "reviews").filter(F.col("created_at").isNotNull()).dropDuplicates(["id"])
           .orderBy(F.col("created_at").desc(), F.col("id").desc()).limit(n))
    # At most n rows; checkpointed so the reviews are scanned once for both uses.
    top = checkpointed(top, spark)
    keys = F.broadcast(top.select(F.col("id").alias("review_id")))  # at most n rows
    revs = read_table(spark, data_dir, "review_revs").join(keys, "review_id", "left_semi")
    latest = history.latest_revision(revs)
    return (top.join(latest, top["id"] == latest["review_id"], "left")
            .select(top["id"].alias("review_id"), "product_id", "user_id", "created_at", "content"))


NEWEST_REVIEWS_SQL = """
WITH top AS (SELECT DISTINCT * FROM reviews WHERE created_at IS NOT NULL
             ORDER BY created_at DESC, id DESC LIMIT 10)
SELECT t.id AS review_id, t.product_id, t.user_id, t.created_at,
  (SELECT arg_max_null(content, (modified_at, id)) FROM review_revs v
   WHERE v.review_id = t.id AND v.modified_at IS NOT NULL) AS content
FROM top t
"""


def products_released_in(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """The products released in calendar year ``year``, as stored."""
    return (read_table(spark, data_dir, "products").filter(in_year("released_at", year))
            .distinct())


PRODUCTS_RELEASED_IN_SQL = """
SELECT DISTINCT * FROM products
WHERE released_at >= TIMESTAMP '2022-01-01' AND released_at < TIMESTAMP '2023-01-01'
"""


def products_most_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product with its number of reviews, most reviewed first, no limit."""
    counts = review_counts(read_table(spark, data_dir, "reviews"), "product_id") \
        .withColumnRenamed("product_id", "id")
    return (_products(spark, data_dir).join(counts, "id", "left")
            .select("id", "price_rub", "registered_at", "released_at",
                    F.coalesce("num_reviews", F.lit(0)).cast("long").alias("num_reviews"))
            .orderBy(F.col("num_reviews").desc(), F.col("id").asc()))


PRODUCTS_MOST_POPULAR_SQL = """
SELECT p.*, (SELECT count(DISTINCT r.id) FROM reviews r WHERE r.product_id = p.id) AS num_reviews
FROM (SELECT DISTINCT * FROM products) p ORDER BY num_reviews DESC, id
"""


def top_products_per_release_year(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most reviewed products of each release year, ranked within the year."""
    years = (read_table(spark, data_dir, "products")
             .select(F.col("id").alias("product_id"), F.year("released_at").cast("int").alias("year"))
             .distinct())
    counts = review_counts(read_table(spark, data_dir, "reviews"), "product_id")
    counted = (years.join(counts, "product_id", "left")
               .withColumn("num_reviews", F.coalesce("num_reviews", F.lit(0)).cast("long")))
    return (top_per_group(counted, "year", [F.col("num_reviews").desc(), F.col("product_id")], "product_id", k)
            .select("year", F.col("rank").cast("int"), "product_id", "num_reviews"))


TOP_PRODUCTS_PER_RELEASE_YEAR_SQL = """
WITH c AS (SELECT p.id, count(DISTINCT r.id) AS num_reviews
           FROM (SELECT DISTINCT id FROM products) p LEFT JOIN reviews r ON r.product_id = p.id GROUP BY p.id),
y AS (SELECT DISTINCT id, CAST(year(released_at) AS INTEGER) AS year FROM products)
SELECT year, CAST(rank AS INTEGER) AS rank, product_id, num_reviews FROM (
  SELECT y.year, y.id AS product_id, c.num_reviews,
         row_number() OVER (PARTITION BY y.year ORDER BY c.num_reviews DESC, y.id) AS rank
  FROM y JOIN c ON c.id = y.id) WHERE rank <= 3
"""


def user_review_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: reviews written, revisions made to them, first and last review."""
    reviews = _reviews(spark, data_dir)
    revs_per_review = (read_table(spark, data_dir, "review_revs").groupBy("review_id")
                       .agg(F.count_distinct("id").alias("_revs")))
    per_user = (reviews.join(revs_per_review, reviews["id"] == revs_per_review["review_id"], "left")
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("review_count"),
                     F.sum(F.coalesce("_revs", F.lit(0))).alias("revision_count"),
                     F.min("created_at").alias("first_review_at"),
                     F.max("created_at").alias("last_review_at")))
    users = read_table(spark, data_dir, "users").select(F.col("id").alias("user_id"), "email")
    return (users.join(per_user, "user_id", "left")
            .select("user_id", "email",
                    F.coalesce("review_count", F.lit(0)).cast("long").alias("review_count"),
                    F.coalesce("revision_count", F.lit(0)).cast("long").alias("revision_count"),
                    "first_review_at", "last_review_at"))


USER_REVIEW_ACTIVITY_SQL = """
WITH r AS (SELECT DISTINCT * FROM reviews), v AS (SELECT DISTINCT * FROM review_revs)
SELECT u.id AS user_id, u.email,
  (SELECT count(*) FROM r WHERE r.user_id = u.id) AS review_count,
  (SELECT count(*) FROM v JOIN r ON v.review_id = r.id WHERE r.user_id = u.id) AS revision_count,
  (SELECT min(created_at) FROM r WHERE r.user_id = u.id) AS first_review_at,
  (SELECT max(created_at) FROM r WHERE r.user_id = u.id) AS last_review_at
FROM users u
"""


def register_catalogue_views(spark: SparkSession, data_dir: str, year: int = 2022) -> list[str]:
    """Register the two catalogue views as temporary SQL views and return their names.

    ``products_released_<year>`` is :func:`products_released_in`;
    ``products_most_popular`` is :func:`products_most_popular`.  Both are
    plans, not copies: a query on a view reads the tables again.
    """
    released = f"products_released_{year}"
    products_released_in(spark, data_dir, year).createOrReplaceTempView(released)
    products_most_popular(spark, data_dir).createOrReplaceTempView("products_most_popular")
    return [released, "products_most_popular"]


def product_review_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per product and calendar month, with how many were edited later.

    A review counts as edited later when one of its revisions is dated after
    the review's creation.  One
    row per (product, month of ``created_at``) with at least one review:
    ``reviews``, distinct ``reviewers``, ``edited_reviews`` and
    ``edited_share``.  Every count is an aggregate combined map-side.
    """
    reviews = _reviews(spark, data_dir).filter(F.col("created_at").isNotNull())
    edits = (read_table(spark, data_dir, "review_revs").filter(F.col("modified_at").isNotNull())
             .groupBy("review_id").agg(F.max("modified_at").alias("_last")))
    rows = (reviews.join(edits, reviews["id"] == edits["review_id"], "left")
            .withColumn("_edited", F.coalesce(F.col("_last") > F.col("created_at"), F.lit(False))))
    month = F.date_trunc("month", F.col("created_at")).cast("timestamp_ntz")
    return (rows.groupBy("product_id", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_distinct("user_id").alias("reviewers"),
                 F.sum(F.col("_edited").cast("long")).alias("edited_reviews"))
            .withColumn("edited_share", F.col("edited_reviews").cast("double") / F.col("reviews")))


PRODUCT_REVIEW_TIMELINE_SQL = """
WITH r AS (SELECT DISTINCT * FROM reviews WHERE created_at IS NOT NULL),
e AS (SELECT review_id, max(modified_at) AS last_edit FROM review_revs WHERE modified_at IS NOT NULL GROUP BY 1)
SELECT r.product_id, date_trunc('month', r.created_at) AS month, count(*) AS reviews,
       count(DISTINCT r.user_id) AS reviewers,
       CAST(sum(CASE WHEN e.last_edit > r.created_at THEN 1 ELSE 0 END) AS BIGINT) AS edited_reviews,
       sum(CASE WHEN e.last_edit > r.created_at THEN 1 ELSE 0 END) / count(*) AS edited_share
FROM r LEFT JOIN e ON e.review_id = r.id GROUP BY 1, 2
"""
