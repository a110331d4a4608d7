"""Jobs over the revision history of reviews.

Each review's text lives in ``review_revs`` as one row per saved version.
These jobs answer "what does the review say now", "what did it say at a
given moment", and describe how reviews get edited.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.columns import parse_ts_param, ts_literal
from vitrina.operators import history
from vitrina.operators.sequence import with_earlier, with_next
from vitrina.operators.wording import changes, pieces
from vitrina.session import new_run_dir
from vitrina.sources.store import write_table
from vitrina.sources.tables import read_table


def revision_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's current text: the version with the latest time (ties to the higher id)."""
    revs = read_table(spark, data_dir, "review_revs")
    return history.latest_revision(revs).select("review_id", "revision_id", "content", "modified_at")


REVISION_LATEST_SQL = """
SELECT review_id, id AS revision_id, content, modified_at
FROM (SELECT DISTINCT * FROM review_revs WHERE modified_at IS NOT NULL) r
WHERE NOT EXISTS (
  SELECT 1 FROM review_revs o
  WHERE o.review_id = r.review_id AND o.modified_at IS NOT NULL
    AND (o.modified_at > r.modified_at OR (o.modified_at = r.modified_at AND o.id > r.id)))
"""


def revision_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's text as it stood when the review was created."""
    reviews = (read_table(spark, data_dir, "reviews").dropDuplicates(["id"])
               .filter(F.col("created_at").isNotNull())
               .select(F.col("id").alias("review_id"), F.col("created_at").alias("as_of")))
    revs = read_table(spark, data_dir, "review_revs")
    return (history.revision_as_of(reviews, revs, probe_id="review_id", at="as_of")
            .select("review_id", "as_of", "revision_id", "content"))


REVISION_AS_OF_SQL = """
WITH probes AS (SELECT DISTINCT id AS review_id, created_at AS as_of FROM reviews WHERE created_at IS NOT NULL)
SELECT p.review_id, p.as_of,
  (SELECT arg_max_null(r.id, (r.modified_at, r.id)) FROM review_revs r
   WHERE r.review_id = p.review_id AND r.modified_at <= p.as_of) AS revision_id,
  (SELECT arg_max_null(r.content, (r.modified_at, r.id)) FROM review_revs r
   WHERE r.review_id = p.review_id AND r.modified_at <= p.as_of) AS content
FROM probes p
"""


def revision_history_intervals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version with its validity interval and a current-version flag, written as a table."""
    revs = read_table(spark, data_dir, "review_revs").dropDuplicates(["id"])
    intervals = history.revision_intervals(revs).select(
        F.col("id").alias("revision_id"), "review_id", "content", "valid_from", "valid_to", "is_current")
    return write_table(intervals, f"{out_dir or new_run_dir(spark, 'revision_history_intervals')}/revision_intervals")


REVISION_HISTORY_INTERVALS_SQL = """
SELECT id AS revision_id, review_id, content, modified_at AS valid_from,
       lead(modified_at) OVER w AS valid_to,
       lead(id) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT * FROM review_revs WHERE modified_at IS NOT NULL)
WINDOW w AS (PARTITION BY review_id ORDER BY modified_at, id)
"""


def review_text_snapshot_at(spark: SparkSession, data_dir: str,
                            at: str | dt.datetime = "2024-01-01 00:00:00") -> DataFrame:
    """The text of every review as shoppers could read it at moment ``at``."""
    moment = ts_literal(parse_ts_param(at))
    reviews = (read_table(spark, data_dir, "reviews")
               .filter(F.col("created_at") <= moment).dropDuplicates(["id"]))
    in_force = history.revision_at(read_table(spark, data_dir, "review_revs"), moment)
    return (reviews.join(in_force, reviews["id"] == in_force["review_id"], "left")
            .select(reviews["id"].alias("review_id"), "product_id", "user_id",
                    "revision_id", "content"))


REVIEW_TEXT_SNAPSHOT_AT_SQL = """
WITH r AS (SELECT DISTINCT * FROM reviews WHERE created_at <= TIMESTAMP '2024-01-01 00:00:00'),
v AS (SELECT review_id, arg_max_null(id, (modified_at, id)) AS revision_id,
             arg_max_null(content, (modified_at, id)) AS content
      FROM review_revs WHERE modified_at <= TIMESTAMP '2024-01-01 00:00:00' GROUP BY review_id)
SELECT r.id AS review_id, r.product_id, r.user_id, v.revision_id, v.content
FROM r LEFT JOIN v ON v.review_id = r.id
"""


def review_edit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each review was edited: versions, first and last edit, whether the text changed.

    One aggregate pass: the first and last versions are the min and max of
    ``(modified_at, id, content)``, combined map-side like the counts.
    """
    revs = read_table(spark, data_dir, "review_revs").filter(F.col("modified_at").isNotNull())
    version = F.struct("modified_at", "id", "content")
    return (revs.groupBy("review_id")
            .agg(F.count_distinct("id").alias("revision_count"),
                 F.min(version).alias("first"), F.max(version).alias("last"))
            .select("review_id", "revision_count",
                    F.col("first.modified_at").alias("first_modified_at"),
                    F.col("last.modified_at").alias("last_modified_at"),
                    F.col("first.id").alias("first_revision_id"),
                    F.col("last.id").alias("last_revision_id"),
                    (~F.col("first.content").eqNullSafe(F.col("last.content"))).alias("text_changed")))


REVIEW_EDIT_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM review_revs WHERE modified_at IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY modified_at, id) AS k,
             count(*) OVER (PARTITION BY review_id) AS n FROM r)
SELECT f.review_id, f.n AS revision_count, f.modified_at AS first_modified_at,
       l.modified_at AS last_modified_at, f.id AS first_revision_id, l.id AS last_revision_id,
       f.content IS DISTINCT FROM l.content AS text_changed
FROM o f JOIN o l ON f.review_id = l.review_id AND f.k = 1 AND l.k = l.n
"""


def most_edited_reviews(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` reviews with the most stored versions, ranked 1..k."""
    counts = (read_table(spark, data_dir, "review_revs").groupBy("review_id")
              .agg(F.count_distinct("id").alias("revision_count")))
    top = counts.orderBy(F.col("revision_count").desc(), F.col("review_id").asc()).limit(k)
    # Rank the (at most k) survivors in one small group; no global window needed.
    ranked = top.agg(F.sort_array(F.collect_list(
        F.struct((-F.col("revision_count")).alias("neg"), "review_id", "revision_count"))).alias("a"))
    return (ranked.select(F.posexplode("a").alias("pos", "r"))
            .select(F.col("r.review_id").alias("review_id"),
                    F.col("r.revision_count").alias("revision_count"),
                    (F.col("pos") + 1).cast("int").alias("rank")))


MOST_EDITED_REVIEWS_SQL = """
SELECT review_id, revision_count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT review_id, count(DISTINCT id) AS revision_count,
         row_number() OVER (ORDER BY count(DISTINCT id) DESC, review_id) AS rank
  FROM review_revs GROUP BY review_id) WHERE rank <= 10
"""


def revisions_before_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions dated before their review was created: back-dated or late rows.

    Repeated rows are dropped after the join, by revision: adaptive execution can then split the
    join where a review holds a large share of all versions.
    """
    revs = read_table(spark, data_dir, "review_revs").select("id", "review_id", "modified_at")
    reviews = read_table(spark, data_dir, "reviews").select(F.col("id").alias("review_id"), "created_at")
    lead_us = F.timestamp_diff("MICROSECOND", F.col("modified_at"), F.col("created_at"))
    return (revs.join(reviews, "review_id")
            .filter(F.col("modified_at") < F.col("created_at"))
            .select(F.col("id").alias("revision_id"), "review_id", "created_at", "modified_at",
                    lead_us.alias("lead_us")).dropDuplicates(["revision_id"]))


REVISIONS_BEFORE_REVIEW_SQL = """
SELECT DISTINCT v.id AS revision_id, v.review_id, r.created_at, v.modified_at,
       epoch_us(r.created_at) - epoch_us(v.modified_at) AS lead_us
FROM review_revs v JOIN reviews r ON r.id = v.review_id
WHERE v.modified_at < r.created_at
"""


def clean_revisions(revs: DataFrame, reviews: DataFrame) -> DataFrame:
    """History without repeats, orphans or unusable rows, one version per (review, time).

    Keeps rows with a time and a text whose review exists; among rows sharing
    ``(review_id, modified_at)`` the highest id stays, as it was written last.
    """
    usable = revs.filter(F.col("modified_at").isNotNull() & F.col("content").isNotNull())
    best = F.max(F.struct(F.col("id").alias("id"), F.col("content").alias("content")))
    # Grouped by review and time first: the join by review can then be split where one is hot.
    kept = (usable.groupBy("review_id", "modified_at").agg(best.alias("_m"))
            .select(F.col("_m.id").alias("id"), "review_id", F.col("_m.content").alias("content"), "modified_at"))
    return kept.join(reviews.select(F.col("id").alias("review_id")), "review_id", "left_semi").select(kept.columns)


def review_revs_cleanup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned revision history as a new table and return it."""
    cleaned = clean_revisions(read_table(spark, data_dir, "review_revs"),
                              read_table(spark, data_dir, "reviews"))
    out = out_dir or new_run_dir(spark, "review_revs_cleanup")
    return write_table(cleaned, f"{out}/review_revs")


REVIEW_REVS_CLEANUP_SQL = """
SELECT max(id) AS id, review_id, arg_max_null(content, id) AS content, modified_at
FROM (SELECT DISTINCT * FROM review_revs
      WHERE modified_at IS NOT NULL AND content IS NOT NULL
        AND review_id IN (SELECT id FROM reviews))
GROUP BY review_id, modified_at
"""


def _common_length(a, b, from_end: bool = False):
    """Characters two texts share from their start (or end), JVM-side.

    A binary search on the shared length: each step compares the two texts'
    first (or last) ``m`` characters, so a text of ``L`` characters takes
    about ``log2(L)`` substring comparisons and no per-character arrays.
    """
    shortest = F.least(F.length(a), F.length(b))
    steps = F.ceil(F.log2(shortest + 1)).cast("int")

    def piece(s, m):
        return F.substring(s, -m, m) if from_end else F.substring(s, F.lit(1), m)

    def step(acc, _):
        lo, hi = acc["lo"], acc["hi"]
        mid = F.shiftright(lo + hi + 1, 1)
        return (F.when(lo >= hi, acc)
                .when(piece(a, mid) == piece(b, mid), F.struct(mid.alias("lo"), hi.alias("hi")))
                .otherwise(F.struct(lo.alias("lo"), (mid - 1).alias("hi"))))

    start = F.struct(F.lit(0).alias("lo"), shortest.alias("hi"))
    return F.aggregate(F.sequence(F.lit(0), steps), start, step)["lo"]


def review_edit_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each edit changed a review: one row per version and the version after it.

    ``length_delta`` is the change in characters.  ``changed_span`` is the
    length of the stretch that differs once the common start and the common
    end of the two texts are set aside (in the longer text), so a typo fix
    gives a small span and a rewrite a span close to the text's length.  The
    shared start and end are found by binary search, so long reviews cost
    about ``log2`` of their length in substring comparisons.  A NULL
    text counts as empty.  Versions are ordered as in
    :func:`revision_history_intervals`; the next version is found without
    sorting a whole review's history in one task.
    """
    revs = (read_table(spark, data_dir, "review_revs").dropDuplicates(["id"])
            .filter(F.col("modified_at").isNotNull()))
    paired = with_next(revs, "review_id", ["modified_at", "id"], ["modified_at", "id", "content"]) \
        .filter(F.col("_next").isNotNull())
    a = F.coalesce(F.col("content"), F.lit(""))
    b = F.coalesce(F.col("_next.content"), F.lit(""))
    prefix = _common_length(a, b)
    suffix = _common_length(a, b, from_end=True)
    shortest = F.least(F.length(a), F.length(b))
    shared = F.least(prefix + suffix, shortest)
    return paired.select(
        "review_id", F.col("id").alias("revision_id"), F.col("_next.id").alias("next_revision_id"),
        "modified_at", F.col("_next.modified_at").alias("next_modified_at"),
        (F.length(b) - F.length(a)).cast("long").alias("length_delta"),
        # Equal texts (repeated autosaves) skip the character comparison.
        F.when(a == b, F.lit(0)).otherwise(F.greatest(F.length(a), F.length(b)) - shared)
        .cast("long").alias("changed_span"))


_CHANGES = pa.schema([
    ("review_id", pa.int64()), ("revision_id", pa.int64()), ("removed_words", pa.int64()), ("added_words", pa.int64()),
    ("changes", pa.list_(pa.struct([("position", pa.int32()), ("removed", pa.list_(pa.string())),
                                    ("added", pa.list_(pa.string()))])))])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            edit = changes(pieces(row["before"]), pieces(row["content"]))
            rows.append({"review_id": row["review_id"], "revision_id": row["id"], "changes": edit,
                         "removed_words": sum(len(c["removed"]) for c in edit),
                         "added_words": sum(len(c["added"]) for c in edit)})
        yield pa.RecordBatch.from_pylist(rows, _CHANGES)


def review_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that each version of a review removed from and added to the one before.

    A review's first version is compared with an empty text.  Applying a review's changes in
    order rebuilds each of its versions exactly.
    """
    revs = (read_table(spark, data_dir, "review_revs").filter(F.col("modified_at").isNotNull())
            .withColumn("version", F.struct("id")))  # never null, so both joins below read the same shuffled texts

    def versions(*columns: str) -> DataFrame:
        # One row per id; should rows of an id differ, it is the same one whether or not the text is read.
        return revs.groupBy("version").agg(F.min(F.struct("review_id", "modified_at", *columns)).alias("row")).select("version", "row.*")

    # The version before is found without texts; then each text goes to the version after it.
    order = with_earlier(versions(), ["review_id"], ["modified_at", "version"], "version", "earlier")
    texts = versions("content")
    before = (texts.join(order.select(F.col("earlier").alias("version"), F.col("version").alias("later")), "version")
              .select(F.col("later").alias("version"), F.col("content").alias("before")))
    pairs = texts.join(before, "version", "left").select("review_id", "version.id", "content", "before")
    return pairs.mapInArrow(_compare, "review_id bigint, revision_id bigint, removed_words bigint, added_words bigint, "
                            "changes array<struct<position:int,removed:array<string>,added:array<string>>>")
