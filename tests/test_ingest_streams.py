"""Ingestion, streaming, estimates and the bot model, checked against brute-force
versions, exact round trips and held-out labels."""

from __future__ import annotations

import os
import shutil
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.tables import ts
from vitrina.plans import bot_model, estimates, revisions
from vitrina.schema import CATALOGUE, SPECS
from vitrina.sources.csv import load_csv, write_csv_drop
from vitrina.sources.tables import read_table

T0 = ts("2024-03-01 12:00:00")


def scratch() -> str:
    return tempfile.mkdtemp(prefix="vitrina-test-")


# ---------------------------------------------------------------- batch ingest


def serial_ingest(uploads: pd.DataFrame, reasons: pd.DataFrame, revs: pd.DataFrame) -> dict[int, bool]:
    """Brute force: walk the batches one by one in arrival order."""
    bad_static = set(reasons.batch_id)
    stored = set(zip(revs.review_id, revs.modified_at))
    accepted = {}
    for (received, batch), lines in uploads.sort_values(["received_at", "batch_id"]).groupby(
            ["received_at", "batch_id"], sort=True):
        pairs = set(zip(lines.rid, lines.ts))
        ok = batch not in bad_static and not (pairs & stored)
        accepted[batch] = ok
        if ok:
            stored |= pairs
    return accepted


# ---------------------------------------------------------------- CSV drops


def test_csv_round_trip_keeps_text_exactly(spark):
    out = scratch()
    for spec in CATALOGUE:
        src = read_table(spark, os.path.join(data_root(), "odd"), spec.name)
        write_csv_drop(src.coalesce(2), f"{out}/{spec.name}")
        back = load_csv(spark, f"{out}/{spec.name}", spec)
        assert src.exceptAll(back).isEmpty() and back.exceptAll(src).isEmpty(), spec.name


def test_csv_drop_of_one_task_comes_as_files_of_bounded_size(spark):
    out, spec = scratch(), SPECS["cpus"]
    src = read_table(spark, os.path.join(data_root(), "odd"), spec.name).coalesce(1)
    write_csv_drop(src, f"{out}/cpus", rows_per_file=3)
    back = load_csv(spark, f"{out}/cpus", spec)
    assert src.exceptAll(back).isEmpty() and back.exceptAll(src).isEmpty()
    assert back.groupBy(F.input_file_name()).count().filter("count > 3").isEmpty() and back.count() > 3


def test_csv_edge_fields(spark):
    folder = scratch()
    # Made-up rows: wrong header names, a bare empty field, "", a doubled quote, a quoted line break, Cyrillic.
    with open(f"{folder}/ok.csv", "w", encoding="utf-8") as fh:
        fh.write('"id","line","name","w","h","diag","gloss","dc"\n')
        fh.write('1,,"say ""hi""",1920,1080,27.5,0,1\n')
        fh.write('2,"","two\nlines",1,1,1.0,1,0\n')
        fh.write('3,Линия,M3,1,1,1.0,1,1\n')
    spec = SPECS["monitors"]
    got = load_csv(spark, f"{folder}/ok.csv", spec).orderBy("product_id").collect()
    assert [(r.model_line, r.model) for r in got] == [(None, 'say "hi"'), ("", "two\nlines"), ("Линия", "M3")]
    assert [(r.glossy, r.dc_dimming, r.diagonal_inches) for r in got][0] == (False, True, 27.5)


def test_csv_bad_rows_fail(spark):
    spec = SPECS["cpus"]
    for body in ("1,Intel,K1\n", "1,Intel,K1,5,extra\n", "x,Intel,K1,5\n"):
        folder = scratch()
        with open(f"{folder}/c.csv", "w", encoding="utf-8") as fh:
            fh.write("id,vendor,model,pts\n" + body)
        with pytest.raises(Exception):
            load_csv(spark, f"{folder}/c.csv", spec).collect()


# ---------------------------------------------------------------- streams


def landing(spark, table: str, source_dir: str, parts: int, repeat: bool = True) -> tuple[str, list[str]]:
    """Split a table into shuffled files (with repeated rows) in a new landing folder."""
    folder = scratch()
    df = read_table(spark, source_dir, table)
    if repeat:
        df = df.unionByName(df.sample(fraction=0.2, seed=3))
    df.orderBy(F.rand(11)).repartition(parts).write.parquet(f"{folder}/all")
    files = sorted(f for f in os.listdir(f"{folder}/all") if f.endswith(".parquet"))
    return folder, [f"{folder}/all/{f}" for f in files]


# ---------------------------------------------------------------- estimates


def test_estimates_within_bounds(spark):
    d = os.path.join(data_root(), "sf0.1")
    con = duckdb.connect()
    exact = dict(con.execute(f"SELECT product_id, count(DISTINCT user_id) FROM '{d}/reviews.parquet' GROUP BY 1").fetchall())
    approx = {r.product_id: r.approx_reviewers for r in estimates.approx_reviewers_per_product(spark, d).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] + 2 for k in exact)

    prices = con.execute(f"SELECT DISTINCT * FROM '{d}/products.parquet' WHERE price_rub IS NOT NULL").df()
    prices["year"] = prices.released_at.dt.year
    for r in estimates.approx_median_price_by_year(spark, d).collect():
        vals = sorted(prices[prices.year == r.year].price_rub)
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.median_price_rub]
        assert ranks and min(abs(k - n / 2) for k in ranks) <= 0.01 * n + 1

    counts = dict(con.execute(f"SELECT product_id, count(DISTINCT id) FROM '{d}/reviews.parquet' GROUP BY 1").fetchall())
    total = con.execute(f"SELECT count(DISTINCT id) FROM '{d}/reviews.parquet'").fetchone()[0]
    top = estimates.approx_top_reviewed_products(spark, d, k=20).collect()
    kth = sorted(counts.values(), reverse=True)[19]
    assert len(top) == 20 and len({r.product_id for r in top}) == 20
    assert all(counts[r.product_id] >= kth - 0.001 * total and abs(r.approx_reviews - counts[r.product_id])
               <= 0.001 * total for r in top)


def test_bot_model_beats_chance_on_held_out_accounts(spark):
    d = os.path.join(data_root(), "sf0.1")
    features = bot_model.account_features(read_table(spark, d, "users"), read_table(spark, d, "reviews"),
                                          read_table(spark, d, "review_revs"))
    data = bot_model.labelled(features, read_table(spark, d, "bot_flags")).cache()
    held_out = F.pmod(F.xxhash64("user_id"), F.lit(10)) < 3
    scored = bot_model.fit_and_score(data, train_filter=~held_out)
    ev = scored.filter(held_out & F.col("label").isNotNull()).select("label", "bot_score").toPandas()
    pos, neg = ev[ev.label == 1].bot_score, ev[ev.label == 0].bot_score
    assert len(pos) and len(neg)
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert auc >= 0.7
    data.unpersist()


# ---------------------------------------------------------------- appended tables


def changed_span(a: str, b: str) -> int:
    p = 0
    while p < min(len(a), len(b)) and a[p] == b[p]:
        p += 1
    q = 0
    while q < min(len(a), len(b)) and a[len(a) - 1 - q] == b[len(b) - 1 - q]:
        q += 1
    return max(len(a), len(b)) - min(p + q, min(len(a), len(b)))


def test_edit_sizes_match_brute_force(spark):
    d = os.path.join(data_root(), "odd")
    got = {(r.revision_id, r.next_revision_id): (r.length_delta, r.changed_span)
           for r in revisions.review_edit_sizes(spark, d).collect()}
    revs = (read_table(spark, d, "review_revs").dropDuplicates(["id"]).filter("modified_at IS NOT NULL")
            .toPandas().sort_values(["review_id", "modified_at", "id"]))
    want = {}
    for _, grp in revs.groupby("review_id"):
        rows = list(grp.itertuples())
        for a, b in zip(rows, rows[1:]):
            ta, tb = a.content or "", b.content or ""
            want[(a.id, b.id)] = (len(tb) - len(ta), changed_span(ta, tb))
    assert got == want


def test_changed_span_cases(spark):
    import random

    rng = random.Random(7)
    long_text = "".join(rng.choice("ab ") for _ in range(3000))
    pairs = [("abc", "abc"), ("abc", "abXc"), ("", "new"), ("same start", "same"), ("aXa", "aYa"),
             ("aa", "aaa"), ("привет мир", "привет, мир"), ("x" * 3, ""), ("a😀b", "a😀c"), ("😀", "😀😀"),
             (long_text, long_text[:1500] + "Z" + long_text[1501:]), (long_text, long_text + "tail"),
             ("line\none", "line\ntwo")]
    # Random texts over a small alphabet, so shared starts and ends are common.
    for _ in range(200):
        x = "".join(rng.choice("ab") for _ in range(rng.randrange(0, 40)))
        y = x[:rng.randrange(0, len(x) + 1)] + "".join(rng.choice("ab") for _ in range(rng.randrange(0, 5))) \
            + x[rng.randrange(0, len(x) + 1):]
        pairs.append((x, y))
    df = spark.createDataFrame(pairs, "a string, b string")
    from vitrina.plans.revisions import _common_length
    a, b = F.col("a"), F.col("b")
    shared = F.least(_common_length(a, b) + _common_length(a, b, from_end=True), F.least(F.length(a), F.length(b)))
    got = [r.s for r in df.select((F.greatest(F.length(a), F.length(b)) - shared).alias("s")).collect()]
    assert got == [changed_span(x, y) for x, y in pairs]


# ---------------------------------------------------------------- full refresh


def _clean_catalogue() -> dict:
    # Made-up catalogue rows that satisfy every rule.
    rows = {
        "products": [(1, 100, T0, T0), (2, 200, T0, T0)],
        "monitors": [(1, "Line", "M1", 1920, 1080, 27.0, True, False)],
        "cpus": [(1, "Intel", "K1", 10)],
        "gpus": [(1, "Nvidia", "G1", 20)],
        "monoblocks": [(2, None, "B2", 1, 1, 1, 16)],
        "users": [(1, "Ann", "Lee", "ann@example.test", T0, "a" * 64, None)],
        "reviews": [(1, 1, 1, T0)],
        "review_revs": [(1, 1, "fine", T0)],
    }
    return rows


def test_defaults_fill_only_omitted_columns(spark):
    from vitrina.schema import SPECS as specs
    from vitrina.sources.csv import fill_defaults
    from vitrina.functions.columns import ts_literal

    now = ts_literal("2030-01-01 00:00:00")
    omitted = spark.createDataFrame([(1, 5, T0)], "id long, price_rub int, released_at timestamp_ntz")
    filled = fill_defaults(omitted, specs["products"], now).collect()[0]
    assert filled.registered_at == ts("2030-01-01 00:00:00") and filled.released_at == T0
    present = spark.createDataFrame([(1, 5, None, T0)], specs["products"].schema)
    assert fill_defaults(present, specs["products"], now).collect()[0].registered_at is None


def test_delete_by_keys_ignores_unknown_keys(spark):
    from vitrina.operators.deletes import delete_by_keys

    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "id long, v string")
    keys = spark.createDataFrame([(2,), (99,), (None,)], "k long")
    assert sorted(r.id for r in delete_by_keys(df, keys, "id").collect()) == [1]
    assert delete_by_keys(df, spark.createDataFrame([(99,)], "k long"), "id").count() == 3
