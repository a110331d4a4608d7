"""Moderation: accounts confirmed as bots, their reviews, and purging them.

An e-mail counts as a confirmed bot when its latest report (greatest
``flagged_at``, ties to the greatest ``flag_id``) says ``confirmed = true``;
a pending (NULL) or rejected latest report does not.  Accounts are matched
by exact e-mail, so an address shared by two accounts flags both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.columns import parse_ts_param, sha256_hex, ts_literal
from vitrina.operators import history
from vitrina.operators.skew import salted_join
from vitrina.plans.accounts import LOGIN_VERIFICATION_SQL, account_of_password
from vitrina.plans.retirement import size_report
from vitrina.session import checkpointed, new_run_dir
from vitrina.sources.store import commit_snapshot, new_snapshot_dir, write_table, write_tables
from vitrina.sources.tables import read_table


def latest_verdicts(flags: DataFrame) -> DataFrame:
    """``email, confirmed`` from each e-mail's latest report (an aggregate, combined map-side)."""
    latest = F.max(F.struct("flagged_at", "flag_id", "confirmed"))
    return flags.groupBy("email").agg(latest.alias("_m")).select("email", F.col("_m.confirmed").alias("confirmed"))


def confirmed_emails(flags: DataFrame) -> DataFrame:
    return latest_verdicts(flags).filter(F.col("confirmed")).select("email")


def flagged_accounts(users: DataFrame, flags: DataFrame) -> DataFrame:
    """``user_id, email`` of the accounts whose e-mail is a confirmed bot."""
    return (users.join(confirmed_emails(flags), "email", "left_semi")
            .select(F.col("id").alias("user_id"), "email"))


def flagged_user_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The moderation queue: reviews by confirmed bots, each with its latest text.

    One bot account may write a large share of all reviews, so the join of
    reviews to bot accounts is salted on hot accounts.
    """
    bots = flagged_accounts(read_table(spark, data_dir, "users"), read_table(spark, data_dir, "bot_flags"))
    reviews = salted_join(read_table(spark, data_dir, "reviews").dropDuplicates(["id"]), bots,
                          "user_id", row_id="id")
    reviews = checkpointed(reviews, spark)  # used twice
    revs = read_table(spark, data_dir, "review_revs").join(
        reviews.select(F.col("id").alias("review_id")).distinct(), "review_id", "left_semi")
    latest = history.latest_revision(revs)
    return (reviews.join(latest, reviews["id"] == latest["review_id"], "left")
            .select(reviews["id"].alias("review_id"), "user_id", "email", "product_id", "created_at",
                    "content"))


_CONFIRMED_SQL = """
confirmed AS (SELECT email FROM bot_flags
              QUALIFY row_number() OVER (PARTITION BY email ORDER BY flagged_at DESC, flag_id DESC) = 1
                  AND confirmed),
bots AS (SELECT id, email FROM users WHERE email IN (SELECT email FROM confirmed))
"""

FLAGGED_USER_REVIEWS_SQL = "WITH " + _CONFIRMED_SQL + """
SELECT DISTINCT r.id AS review_id, r.user_id, b.email, r.product_id, r.created_at,
  (SELECT arg_max_null(content, (modified_at, id)) FROM review_revs v
   WHERE v.review_id = r.id AND v.modified_at IS NOT NULL) AS content
FROM reviews r JOIN bots b ON b.id = r.user_id
"""


def bot_review_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the share of its reviews written by confirmed bots.

    All reviews and bot reviews are counted per product separately, each
    count combined map-side, and only the counts meet the products; the bot
    reviews come from a join salted on hot accounts, so neither a prolific
    bot nor a much reviewed product loads one task.
    """
    bots = flagged_accounts(read_table(spark, data_dir, "users"), read_table(spark, data_dir, "bot_flags")) \
        .select("user_id").distinct()
    products = read_table(spark, data_dir, "products").select(F.col("id").alias("product_id")).distinct()
    reviews = read_table(spark, data_dir, "reviews").dropDuplicates(["id"])
    totals = reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("num_reviews"))
    by_bots = (salted_join(reviews.select("id", "product_id", "user_id"), bots, "user_id", row_id="id")
               .groupBy("product_id").agg(F.count(F.lit(1)).alias("bot_reviews")))
    return (totals.join(products, "product_id", "left_semi").join(by_bots, "product_id", "left")
            .select("product_id", "num_reviews",
                    F.coalesce("bot_reviews", F.lit(0)).cast("long").alias("bot_reviews"))
            .withColumn("bot_share", F.col("bot_reviews").cast("double") / F.col("num_reviews")))


BOT_REVIEW_SHARE_SQL = "WITH " + _CONFIRMED_SQL + """
SELECT product_id, count(*) AS num_reviews,
       count(*) FILTER (WHERE user_id IN (SELECT id FROM bots)) AS bot_reviews,
       CAST(count(*) FILTER (WHERE user_id IN (SELECT id FROM bots)) AS DOUBLE) / count(*) AS bot_share
FROM (SELECT DISTINCT * FROM reviews) WHERE product_id IN (SELECT id FROM products)
GROUP BY product_id
"""


def purge_bots(tables: dict[str, DataFrame], flags: DataFrame) -> dict[str, DataFrame]:
    """``users``, ``reviews`` and ``review_revs`` without confirmed bots, their
    reviews, and those reviews' revisions.

    Revisions are matched by their review's id.  The ids to delete are found once and read back,
    so adaptive execution can split a bot's reviews or a review's revisions over several tasks.
    """
    spark = flags.sparkSession
    bots = checkpointed(flagged_accounts(tables["users"], flags).select("user_id").distinct(), spark)
    gone = checkpointed(tables["reviews"].join(bots, "user_id", "left_semi").select("id").distinct(), spark)
    return {"users": tables["users"].join(bots.toDF("id"), "id", "left_anti"),
            "reviews": tables["reviews"].join(gone, "id", "left_anti"),
            "review_revs": tables["review_revs"].join(gone.toDF("review_id"), "review_id", "left_anti")}


def bot_purge(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Remove confirmed bots with their reviews and revisions; report sizes before and after.

    The three new tables are written to a fresh snapshot folder and published
    by one commit record: all three or none.
    """
    names = ("users", "reviews", "review_revs")
    tables = {t: read_table(spark, data_dir, t) for t in names}
    purged = purge_bots(tables, read_table(spark, data_dir, "bot_flags"))
    root = out_root or new_run_dir(spark, "bot_purge")
    snap = new_snapshot_dir(root)
    after = write_tables({name: purged[name] for name in names}, snap)
    commit_snapshot(spark, root, snap)
    return size_report(spark, tables, after)


BOT_PURGE_SQL = "WITH " + _CONFIRMED_SQL + """,
gone AS (SELECT id FROM reviews WHERE user_id IN (SELECT id FROM bots))
SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS rows_before,
       (SELECT count(*) FROM users WHERE id NOT IN (SELECT id FROM bots)) AS rows_after
UNION ALL SELECT 'reviews', (SELECT count(*) FROM reviews),
       (SELECT count(*) FROM reviews WHERE id NOT IN (SELECT id FROM gone))
UNION ALL SELECT 'review_revs', (SELECT count(*) FROM review_revs),
       (SELECT count(*) FROM review_revs WHERE review_id NOT IN (SELECT id FROM gone))
"""


def last_sign_ins(attempts: DataFrame, users: DataFrame, at: dt.datetime) -> DataFrame:
    """``user_id, last_login_at``: each account's latest successful sign-in not later than ``at``.

    Repeated sign-ins with one password are reduced to their latest before the join.
    """
    tries = (attempts.filter(F.col("attempted_at") <= ts_literal(at))
             .groupBy("email", sha256_hex("password").alias("_hash")).agg(F.max("attempted_at").alias("_last")))
    return (tries.join(account_of_password(users), ["email", "_hash"])
            .groupBy("user_id").agg(F.max("_last").alias("last_login_at")))


def account_deactivation(spark: SparkSession, data_dir: str, at: str | dt.datetime = "2027-01-01 00:00:00",
                         idle_days: int = 365, out_root: str | None = None) -> DataFrame:
    """Mark bot accounts, accounts long unused, and the reviews that bots wrote.

    All accounts with their last sign-in and status, and all reviews with a ``paid`` mark, are
    published as one new snapshot; nothing is removed.  An account that never signed in counts
    as last used when it was registered.
    """
    moment = parse_ts_param(at)
    users, reviews = read_table(spark, data_dir, "users"), read_table(spark, data_dir, "reviews")
    bots = confirmed_emails(read_table(spark, data_dir, "bot_flags")).withColumn("_bot", F.lit(True))
    logins = last_sign_ins(read_table(spark, data_dir, "login_attempts"), users, moment)
    idle_since = ts_literal(moment - dt.timedelta(days=idle_days))
    status = (F.when(F.col("_bot"), "bot")
              .when(F.coalesce("last_login_at", "registered_at") < idle_since, "dormant").otherwise("active"))
    accounts = (users.join(bots, "email", "left").join(logins, users["id"] == logins["user_id"], "left")
                .select(*[users[c] for c in users.columns], "last_login_at", status.alias("status")))
    root = out_root or new_run_dir(spark, "account_deactivation")
    snap = new_snapshot_dir(root)
    accounts = write_table(accounts, f"{snap}/users")
    # Both sides are read from tables, so adaptive execution can split the reviews of a busy bot.
    paid = accounts.filter("status = 'bot'").select(F.col("id").alias("user_id"), F.lit(True).alias("paid"))
    marked = write_table(reviews.join(paid, "user_id", "left")
                         .select(*reviews.columns, F.coalesce("paid", F.lit(False)).alias("paid")), f"{snap}/reviews")
    commit_snapshot(spark, root, snap)
    counts = (marked.filter("paid").dropDuplicates(["id"]).groupBy(F.col("user_id").alias("id"))
              .agg(F.count(F.lit(1)).alias("_paid")))
    return accounts.join(counts, "id", "left").select(
        F.col("id").alias("user_id"), "last_login_at", "status",
        F.coalesce("_paid", F.lit(0)).cast("long").alias("paid_reviews"))


ACCOUNT_DEACTIVATION_SQL = "WITH " + _CONFIRMED_SQL + """,
ok AS (""" + LOGIN_VERIFICATION_SQL + """),
last AS (SELECT user_id, max(attempted_at) AS last_login_at FROM ok JOIN login_attempts USING (attempt_id)
         WHERE attempted_at <= TIMESTAMP '2027-01-01' GROUP BY user_id)
SELECT u.id AS user_id, last_login_at,
  CASE WHEN u.id IN (SELECT id FROM bots) THEN 'bot'
       WHEN coalesce(last_login_at, registered_at) < TIMESTAMP '2026-01-01' THEN 'dormant'
       ELSE 'active' END AS status,
  CASE WHEN u.id IN (SELECT id FROM bots)
       THEN (SELECT count(DISTINCT r.id) FROM reviews r WHERE r.user_id = u.id) ELSE 0 END AS paid_reviews
FROM users u LEFT JOIN last ON last.user_id = u.id
"""
