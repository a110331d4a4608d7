"""Edge cases on small tables built by the tests: ties, NULLs, boundaries and errors."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.tables import ts, write_tables
from vitrina.functions.columns import parse_upload_time
from vitrina.plans import audits, moderation, reports, retirement, revisions

T0 = ts("2024-01-01 10:00:00")


def folder(spark, rows):
    return write_tables(spark, tempfile.mkdtemp(prefix="vitrina-edge-"), rows)


def test_latest_revision_prefers_time_then_id(spark):
    d = folder(spark, {"review_revs": [
        (1, 10, "newer time, lower id", ts("2024-01-02 00:00:00")),
        (2, 10, "older time, higher id", ts("2024-01-01 00:00:00")),
        (3, 11, "tie, lower id", T0), (4, 11, "tie, higher id", T0),
        (5, 12, "no time", None),
        (6, 13, None, T0), (6, 13, None, T0),  # an exact repeat of a row with NULL text
    ]})
    got = {r.review_id: (r.revision_id, r.content) for r in revisions.revision_latest(spark, d).collect()}
    assert got == {10: (1, "newer time, lower id"), 11: (4, "tie, higher id"), 13: (6, None)}


def test_revision_as_of_before_at_and_after(spark):
    d = folder(spark, {
        "reviews": [(1, 1, 1, ts("2024-01-01 09:00:00")), (2, 1, 1, T0), (3, 1, 1, ts("2024-01-01 11:00:00")),
                    (4, 1, 1, None)],
        "review_revs": [(10, 1, "first", T0), (20, 2, "first", T0), (30, 3, "first", T0),
                        (31, 3, "second", ts("2024-01-01 12:00:00"))]})
    got = {r.review_id: (r.revision_id, r.content) for r in revisions.revision_as_of(spark, d).collect()}
    assert got == {1: (None, None), 2: (20, "first"), 3: (30, "first")}


def test_intervals_tie_gives_empty_interval(spark):
    d = folder(spark, {"review_revs": [(1, 5, "a", T0), (2, 5, "b", T0), (3, 5, "c", ts("2024-02-01 00:00:00"))]})
    rows = {r.revision_id: r for r in revisions.revision_history_intervals(spark, d).collect()}
    assert rows[1].valid_to == T0 and rows[2].valid_to == ts("2024-02-01 00:00:00")
    assert [rows[i].is_current for i in (1, 2, 3)] == [False, False, True]


def _products(prices, year=2020):
    return [(i, p, None, ts(f"{year}-06-01 00:00:00")) for i, p in enumerate(prices, start=1)]


def test_average_rounds_half_away_from_zero_exactly(spark):
    d = folder(spark, {"products": _products([2, 3]) + _products([1] * 3 + [0] * 5, year=2021)
                       + [(99, -3, None, ts("2022-01-01 00:00:00")), (98, -2, None, ts("2022-12-31 23:59:59.999999"))]
                       + [(97, None, None, ts("2023-01-01 00:00:00"))]})
    got = {r.year: r.avg_price_rub for r in reports.avg_price_by_year(spark, d).collect()}
    assert got == {2020: 3, 2021: 0, 2022: -3, 2023: None}


def test_average_does_not_round_twice(spark):
    # 49,996 ones and 50,004 zeros: the mean 0.49996 rounds to 0, not via 0.5 to 1.
    rows = [(i, 1 if i <= 49_996 else 0, None, ts("2019-03-03 00:00:00")) for i in range(1, 100_001)]
    d = folder(spark, {"products": rows})
    assert reports.avg_price_by_year(spark, d).collect()[0].avg_price_rub == 0


def test_year_filter_bounds(spark):
    d = folder(spark, {"products": [(1, 5, None, ts("2022-12-31 23:59:59.999999")),
                                    (2, 5, None, ts("2023-01-01 00:00:00")),
                                    (3, 5, None, ts("2022-01-01 00:00:00"))]})
    assert sorted(r.id for r in reports.products_released_in(spark, d).collect()) == [1, 3]


def test_year_filter_reaches_the_scan(spark, sf001):
    plan = reports.products_released_in(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(released_at" in plan and "LessThan(released_at" in plan


def test_row_rule_boundaries(spark):
    d = folder(spark, {
        "products": [(1, 0, T0, T0), (2, -1, T0, T0)],
        "monoblocks": [(10, None, "B" * 16, 1, 1, 1, 0)],
        "cpus": [(1, "intel", "X" * 32, None), (2, "Intel", "lower", 5)],
        "monitors": [(20, "L" * 16 + "   ", "M" * 17, 1, 0, 1.0, True, False)]})
    found = {(r.table_name, r.rule, r.column_name, r.row_key) for r in audits.catalog_row_rule_audit(spark, d).collect()}
    assert ("products", "range", "price_rub", "2") in found
    assert ("products", "range", "price_rub", "1") not in found
    assert ("monoblocks", "range", "ram_gb", "10") in found
    assert ("cpus", "enum", "vendor", "1") in found
    assert ("cpus", "not_null", "cpubenchmark_pts", "1") in found
    assert ("cpus", "upper_case", "model", "2") in found
    assert ("cpus", "max_length", "model", "1") not in found
    assert ("monitors", "max_length", "model", "20") in found
    assert ("monitors", "max_length", "model_line", "20") not in found
    assert ("monitors", "range", "resolution_height_px", "20") in found
    assert ("monoblocks", "not_null", "model_line", "10") not in found


def test_key_rules(spark):
    d = folder(spark, {
        "products": [(1, 5, T0, T0), (1, 5, T0, T0)],
        "users": [(1, "A", "B", "same@x", T0, "h" * 64, None), (2, "A", "B", "same@x", T0, "h" * 64, None)],
        "reviews": [(7, 1, 3, T0)],
        "review_revs": [(1, 7, "a", T0), (2, 7, "b", T0), (3, 8, "c", None)]})
    found = {(r.table_name, r.rule, r.column_name, r.row_key, r.value)
             for r in audits.catalog_key_audit(spark, d).collect()}
    assert ("products", "primary_key", "id", "1", "2") in found
    assert ("users", "unique", "email", None, "same@x") in found
    assert ("reviews", "foreign_key", "user_id", "7", "3") in found
    assert ("review_revs", "foreign_key", "review_id", "3", "8") in found
    assert ("review_revs", "unique", "review_id,modified_at", None, "7 2024-01-01 10:00:00.000000") in found


def test_cpu_lookup_missing_and_ambiguous(spark):
    d = folder(spark, {"cpus": [(1, "Intel", "K7", 1), (4, "Intel", "K7", 1), (2, "AMD", "R5", 1)],
                       "monoblocks": [(10, None, "B1", 1, 2, 1, 8)]})
    assert reports.monoblocks_by_cpu(spark, d, "Intel", "K9").count() == 0
    assert [r.product_id for r in reports.monoblocks_by_cpu(spark, d, "AMD", "R5").collect()] == [10]
    with pytest.raises(Exception, match="matches several ids"):
        reports.monoblocks_by_cpu(spark, d, "Intel", "K7").collect()


def test_email_lookup_shared_fails(spark):
    d = folder(spark, {"users": [(1, "A", "B", "x@y", T0, "h", None), (2, "A", "B", "x@y", T0, "h", None)]})
    with pytest.raises(Exception, match="belongs to several accounts"):
        reports.reviews_by_user_email(spark, d, "x@y").collect()
    assert reports.reviews_by_user_email(spark, d, "X@y").count() == 0


def test_newest_reviews_tie_at_cut_and_missing_text(spark):
    d = folder(spark, {"reviews": [(1, 1, 1, T0), (2, 1, 1, T0), (2, 1, 1, T0), (3, 1, 1, ts("2023-01-01 00:00:00")),
                                   (4, 1, 1, None)],
                       "review_revs": [(9, 1, "text", T0)]})
    got = {r.review_id: r.content for r in reports.newest_reviews(spark, d, n=1).collect()}
    assert got == {2: None}
    got = {r.review_id: r.content for r in reports.newest_reviews(spark, d, n=2).collect()}
    assert got == {1: "text", 2: None}


def test_counts_include_zero(spark):
    d = folder(spark, {"products": [(1, 1, T0, T0), (2, 1, T0, T0)], "reviews": [(5, 1, 1, T0), (5, 1, 1, T0), (6, 9, 1, T0)]})
    assert [(r.product_id, r.num_reviews) for r in reports.review_count_by_product(spark, d).collect()] == [(2, 0), (1, 1)]
    assert [r.id for r in reports.products_without_reviews(spark, d).collect()] == [2]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def test_upload_time_layouts(spark):
    texts = ["2031-02-03 04:05:06.123456 MSK", "2031-02-03 04:05.123456 MSK", "1830-02-03 04:05:06",
             "03/05/2024", "", "2024-02-30 00:00:00", "2024-05-03 61:00.000000 MSK"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_upload_time(F.col("t")).alias("v"))
    got = {r.t: r.v for r in df.collect()}
    assert got["2031-02-03 04:05:06.123456 MSK"] == dt.datetime(2031, 2, 3, 4, 5, 6, 123456)
    assert got["2031-02-03 04:05.123456 MSK"] == dt.datetime(2031, 2, 3, 0, 4, 5, 123456)
    assert got["1830-02-03 04:05:06"] == dt.datetime(1830, 2, 3, 4, 5, 6)
    assert all(got[t] is None for t in texts[3:])


def test_purge_twice_changes_nothing(spark, sf001):
    from vitrina.sources.tables import read_table
    names = ("users", "reviews", "review_revs")
    tables = {t: read_table(spark, sf001, t) for t in names}
    flags = read_table(spark, sf001, "bot_flags")
    once = moderation.purge_bots(tables, flags)
    twice = moderation.purge_bots(once, flags)
    assert [once[t].count() for t in names] == [twice[t].count() for t in names]
    bots = moderation.flagged_accounts(tables["users"], flags).select("user_id")
    assert once["reviews"].join(bots, "user_id", "left_semi").isEmpty()
    kept_reviews = once["reviews"].select(F.col("id").alias("review_id"))
    gone = tables["reviews"].join(bots, "user_id", "left_semi").select(F.col("id").alias("review_id"))
    assert once["review_revs"].join(gone, "review_id", "left_semi").isEmpty()
    assert once["review_revs"].count() == tables["review_revs"].join(gone, "review_id", "left_anti").count()
    del kept_reviews


def test_delete_blocked_by_cascade_then_allowed(spark):
    old, new = ts("2010-01-01 00:00:00"), ts("2020-01-01 00:00:00")
    rows = {"products": [(1, 5, old, old), (2, 5, old, old), (3, 5, new, new), (4, 5, old, old)],
            "monitors": [(1, None, "M1", 1, 1, 1.0, True, True), (3, None, "M3", 1, 1, 1.0, True, True)],
            "monoblocks": [(2, None, "B2", 1, 1, 1, 8), (4, None, "B4", 3, 1, 1, 8)]}
    d = folder(spark, rows)
    blockers = retirement.product_delete_blockers(spark, d).collect()
    assert [(b.table_name, b.rule, b.row_key, b.value) for b in blockers] == []
    rows["monoblocks"].append((5, None, "B5", 1, 1, 1, 8))  # a remaining machine uses the old monitor as its panel
    rows["products"].append((5, 5, new, new))
    d = folder(spark, rows)
    blockers = {(b.table_name, b.rule, b.row_key, b.value) for b in retirement.product_delete_blockers(spark, d).collect()}
    assert blockers == {("monoblocks", "monoblocks.monitor_part_id", "5", "1")}
    report = {r.table_name: (r.rows_before, r.rows_after, r.deleted)
              for r in retirement.product_delete_cascade(spark, d).collect()}
    assert report == {"products": (5, 5, False), "monitors": (2, 2, False), "monoblocks": (3, 3, False)}
    report = {r.table_name: (r.rows_before, r.rows_after, r.deleted)
              for r in retirement.product_delete_cascade(spark, d, before="2009-01-01 00:00:00").collect()}
    assert report["products"] == (5, 5, True)


def test_catalogue_views_answer_sql(spark, sf001):
    names = reports.register_catalogue_views(spark, sf001, year=2022)
    assert names == ["products_released_2022", "products_most_popular"]
    released = spark.sql("SELECT count(*) AS n FROM products_released_2022").collect()[0].n
    assert released == reports.products_released_in(spark, sf001).count() > 0
    top = spark.sql("SELECT id, num_reviews FROM products_most_popular ORDER BY num_reviews DESC, id LIMIT 1").collect()
    assert (top[0].id, top[0].num_reviews) == tuple(reports.products_most_popular(spark, sf001).select(
        "id", "num_reviews").first())
