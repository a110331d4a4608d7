"""What reviews teach the makers of the next product.

* :func:`development_review_dossier` keeps, for every product, the reviews of
  its predecessor as they read when the product was registered.
* :func:`product_review_keywords` names the words that set a product's reviews
  apart from all others.
* :func:`best_value_monoblocks` lists the all-in-ones that no other beats on
  price, processor and graphics at once.
* :func:`products_reviewed_together` finds sets of products that the same
  accounts review.
* :func:`review_topics` finds the themes that run through all reviews.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import history
from vitrina.operators.front import undominated
from vitrina.operators.sequence import top_per_group, with_earlier
from vitrina.operators.topics import topics_of
from vitrina.session import checkpointed, new_run_dir
from vitrina.sources.store import write_table
from vitrina.sources.tables import read_table, read_tables


def predecessors(products: DataFrame, models: DataFrame) -> DataFrame:
    """``product_id, cited_at, predecessor_id``: the newest other product of the same kind and
    model line released before a product was registered (``cited_at``).

    ``models`` holds ``id, kind, model_line``.  A model line gains products for as long as it is
    sold, so registrations and releases are put in one time order that many tasks share.
    """
    known = (products.select("id", "registered_at", "released_at").distinct()
             .join(models.filter(F.col("model_line").isNotNull()).distinct(), "id"))
    line = ("kind", "model_line")
    # At equal times a registration comes first: only earlier releases count.
    registered = known.filter(F.col("registered_at").isNotNull()).select(
        *line, F.col("registered_at").alias("at"), F.lit(0).alias("step"), "id",
        F.lit(None).cast("long").alias("released"))
    released = known.filter(F.col("released_at").isNotNull()).select(
        *line, F.col("released_at").alias("at"), F.lit(1).alias("step"), "id", F.col("id").alias("released"))
    order = ["at", "step", "id"]
    events = with_earlier(registered.unionByName(released).distinct(), [*line], order, "released", "newest")
    # The newest release may be the product's own; then the newest of another product counts.
    events = events.withColumn("other", F.when(F.col("newest") != F.col("released"), F.col("newest")))
    events = with_earlier(events, [*line], order, "other", "newest_other")
    found = F.when(F.col("newest") != F.col("id"), F.col("newest")).otherwise(F.col("newest_other"))
    return (events.filter("step = 0")
            .select(F.col("id").alias("product_id"), F.col("at").alias("cited_at"), found.alias("predecessor_id"))
            .filter(F.col("predecessor_id").isNotNull()).distinct())


def development_review_dossier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each product's predecessor's reviews as they read when the product was registered, as a table."""
    models = [read_table(spark, data_dir, kind).select(F.col("product_id").alias("id"), F.lit(kind).alias("kind"),
                                                       "model_line") for kind in ("monitors", "monoblocks")]
    links = checkpointed(predecessors(read_table(spark, data_dir, "products"), models[0].unionByName(models[1])), spark)
    reviews = read_table(spark, data_dir, "reviews").select(
        F.col("id").alias("review_id"), F.col("product_id").alias("predecessor_id"), "created_at")
    # Repeated reviews are dropped after the join, so a much reviewed product can be split over tasks.
    cited = (reviews.join(links, "predecessor_id").filter(F.col("created_at") <= F.col("cited_at"))
             .select("product_id", "cited_at", "predecessor_id", "review_id").distinct()
             .withColumn("citation", F.struct("product_id", "cited_at", "review_id")))
    texts = history.revision_as_of(checkpointed(cited, spark), read_table(spark, data_dir, "review_revs"),
                                   probe_id="citation", at="cited_at")
    dossier = texts.filter(F.col("revision_id").isNotNull()).select(
        "product_id", "cited_at", "predecessor_id", "review_id", "revision_id", "content")
    return write_table(dossier, f"{out_dir or new_run_dir(spark, 'development_review_dossier')}/review_dossier")


DEVELOPMENT_REVIEW_DOSSIER_SQL = """
WITH m AS (SELECT product_id, model_line, 'monitor' AS kind FROM monitors WHERE model_line IS NOT NULL
           UNION SELECT product_id, model_line, 'monoblock' FROM monoblocks WHERE model_line IS NOT NULL),
p AS (SELECT DISTINCT p.id, p.registered_at, p.released_at, m.kind, m.model_line
      FROM products p JOIN m ON m.product_id = p.id),
l AS (SELECT DISTINCT a.id AS product_id, a.registered_at AS cited_at,
        first_value(b.id) OVER (PARTITION BY a.id, a.registered_at, a.kind, a.model_line
                                ORDER BY b.released_at DESC, b.id DESC) AS predecessor_id
      FROM p a JOIN p b ON b.kind = a.kind AND b.model_line = a.model_line AND b.id <> a.id
                       AND b.released_at < a.registered_at)
SELECT DISTINCT l.product_id, l.cited_at, l.predecessor_id, r.id AS review_id,
  first_value(v.id) OVER w AS revision_id, first_value(v.content) OVER w AS content
FROM l JOIN reviews r ON r.product_id = l.predecessor_id AND r.created_at <= l.cited_at
JOIN review_revs v ON v.review_id = r.id AND v.modified_at <= l.cited_at
WINDOW w AS (PARTITION BY l.product_id, l.cited_at, l.predecessor_id, r.id ORDER BY v.modified_at DESC, v.id DESC)
"""


def review_keywords(texts: DataFrame, k: int) -> DataFrame:
    """The ``k`` words that best tell each product's reviews from all others.

    ``texts`` holds one row per review with ``product_id`` and ``content``.  A word scores the
    number of the product's reviews that use it times ``ln(reviews / reviews with the word)``.
    """
    found = F.array_distinct(F.transform(F.regexp_extract_all("content", F.lit(r"(\p{L}+)"), F.lit(1)), F.lower))
    # The empty word stands for the review itself, so one pass counts words and reviews.
    words = (texts.select("product_id", found.alias("words")).filter(F.size("words") > 0)
             .select("product_id", F.explode(F.array_append("words", F.lit(""))).alias("word")))
    used = checkpointed(words.groupBy("product_id", "word").agg(F.count(F.lit(1)).alias("review_count")),
                        texts.sparkSession)
    totals = checkpointed(used.groupBy("word").agg(F.sum("review_count").alias("_total")), texts.sparkSession)
    reviews = totals.filter("word = ''").select("_total").scalar()
    scored = (used.filter("word <> ''").join(totals, "word")
              .withColumn("score", F.round(F.col("review_count") * F.log(reviews / F.col("_total")), 6)))
    return (top_per_group(scored, "product_id", [F.col("score").desc(), F.col("word")], "word", k)
            .select("product_id", F.col("rank").cast("int").alias("rank"), "word", "review_count", "score"))


def product_review_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The words that set each product's reviews apart, from the latest text of every review."""
    reviews = (read_table(spark, data_dir, "reviews").dropDuplicates(["id"])
               .select(F.col("id").alias("review_id"), "product_id"))
    latest = history.latest_revision(read_table(spark, data_dir, "review_revs"))
    return review_keywords(reviews.join(latest, "review_id").select("product_id", "content"), k)


PRODUCT_REVIEW_KEYWORDS_SQL = r"""
WITH v AS (SELECT review_id, arg_max_null(content, (modified_at, id)) AS content
           FROM review_revs WHERE modified_at IS NOT NULL GROUP BY review_id),
w AS (SELECT DISTINCT r.id, r.product_id, lower(unnest(regexp_extract_all(v.content, '\p{L}+'))) AS word
      FROM reviews r JOIN v ON v.review_id = r.id),
n AS (SELECT word, count(*) AS total FROM w GROUP BY word),
s AS (SELECT product_id, word, count(*) AS review_count,
        round(count(*) * ln((SELECT count(DISTINCT id) FROM w) / any_value(total)), 6) AS score
      FROM w JOIN n USING (word) GROUP BY product_id, word)
SELECT product_id, CAST(rank AS INTEGER) AS rank, word, review_count, score FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY score DESC, word) AS rank FROM s) WHERE rank <= 10
"""


def best_value_monoblocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-in-ones that no other beats: none is as cheap with scores as high and better in one of these.

    A machine is offered at each different price above 0 of its product.  Offers without a price
    or a score don't take part; those equal in all three measures don't beat each other.
    """
    machines, products, cpus, gpus = read_tables(spark, data_dir, "monoblocks", "products", "cpus", "gpus")
    prices = products.filter("price_rub > 0").select(F.col("id").alias("product_id"), "price_rub").distinct()
    measures = ["price_rub", "cpubenchmark_pts", "furmark_fps"]
    offers = (machines.join(prices, "product_id")
              # The component catalogues hold a few hundred rows and don't grow.
              .join(F.broadcast(cpus.select(F.col("id").alias("cpu_id"), "cpubenchmark_pts")), "cpu_id")
              .join(F.broadcast(gpus.select(F.col("id").alias("gpu_id"), "furmark_fps")), "gpu_id"))
    best = undominated(offers, low=measures[:1], high=measures[1:])
    return offers.join(best, measures, "left_semi").select("product_id", "model_line", "model", *measures)


BEST_VALUE_MONOBLOCKS_SQL = """
WITH o AS (
  SELECT m.product_id, m.model_line, m.model, p.price_rub, c.cpubenchmark_pts, g.furmark_fps
  FROM monoblocks m JOIN (SELECT DISTINCT id, price_rub FROM products WHERE price_rub > 0) p ON p.id = m.product_id
  JOIN cpus c ON c.id = m.cpu_id AND c.cpubenchmark_pts IS NOT NULL
  JOIN gpus g ON g.id = m.gpu_id AND g.furmark_fps IS NOT NULL)
SELECT * FROM o WHERE NOT EXISTS (
  SELECT 1 FROM o b
  WHERE b.price_rub <= o.price_rub AND b.cpubenchmark_pts >= o.cpubenchmark_pts AND b.furmark_fps >= o.furmark_fps
    AND (b.price_rub < o.price_rub OR b.cpubenchmark_pts > o.cpubenchmark_pts OR b.furmark_fps > o.furmark_fps))
"""


def products_reviewed_together(spark: SparkSession, data_dir: str, min_share: float = 0.001,
                               min_accounts: int = 5) -> DataFrame:
    """Sets of two or more products that at least ``min_accounts`` accounts, and a share of at least
    ``min_share`` of all reviewing accounts, have all reviewed."""
    baskets = (read_table(spark, data_dir, "reviews").groupBy("user_id")
               .agg(F.collect_set("product_id").alias("items")))
    baskets = checkpointed(baskets, spark)
    accounts = max(baskets.count(), 1)
    needed = max(min_accounts, math.ceil(round(min_share * accounts, 6)), 1)
    # Half an account below the number needed, so that rounding can't ask for one more.
    sets = FPGrowth(minSupport=(needed - 0.5) / accounts).fit(baskets).freqItemsets
    return (sets.filter(F.size("items") > 1)
            .select(F.array_sort("items").cast("array<bigint>").alias("products"), F.col("freq").alias("account_count")))


def review_topics(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 1) -> DataFrame:
    """Themes of all reviews' latest texts, each as the probabilities of all words."""
    reviews = read_table(spark, data_dir, "reviews").select(F.col("id").alias("review_id")).distinct()
    latest = history.latest_revision(read_table(spark, data_dir, "review_revs"))
    words = F.transform(F.regexp_extract_all("content", F.lit(r"(\p{L}+)"), F.lit(1)), F.lower)
    return topics_of(reviews.join(latest, "review_id").select(words.alias("words")), k, seed)
