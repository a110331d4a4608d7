"""Publishing only what keeps the rules: faulty rows set aside, batches appended whole or not at all."""

from __future__ import annotations

from tests.tables import ts
from vitrina.functions.columns import ts_literal
from vitrina.operators.checks import catalogue_violations
from vitrina.plans.publishing import append_review_batches, catalogue_with_appends, publish_clean
from vitrina.schema import CATALOGUE, SPECS
from vitrina.sources.store import current_snapshot
from vitrina.sources.tables import read_table

T0 = ts("2024-03-01 12:00:00")
NOW = ts("2027-01-01 00:00:00")


def catalogue(spark) -> dict:
    # Made-up catalogue rows that satisfy every rule.
    rows = {
        "products": [(1, 100, T0, T0), (2, 200, T0, T0)],
        "monitors": [(1, "Line", "M1", 1920, 1080, 27.0, True, False)],
        "cpus": [(1, "Intel", "K1", 10)], "gpus": [(1, "Nvidia", "G1", 20)],
        "monoblocks": [(2, None, "B2", 1, 1, 1, 16)],
        "users": [(1, "Ann", "Lee", "ann@example.test", T0, "a" * 64, None)],
        "reviews": [(1, 1, 1, T0)], "review_revs": [(1, 1, "fine", T0)]}
    return {name: spark.createDataFrame(data, SPECS[name].schema) for name, data in rows.items()}


def test_published_catalogue_keeps_every_rule(spark, odd, tmp_path):
    source = {s.name: read_table(spark, odd, s.name) for s in CATALOGUE}
    first = {r.table_name: r for r in publish_clean(spark, source, str(tmp_path)).collect()}
    for name, r in first.items():
        assert r.rows_read == source[name].count()
        assert r.rows_read == r.repeated_rows + r.faulty_rows + r.orphaned_rows + r.published_rows
    snapshot = current_snapshot(spark, str(tmp_path))
    clean = {s.name: spark.read.parquet(f"{snapshot}/{s.name}") for s in CATALOGUE}
    assert first["products"].published_rows > 0 and catalogue_violations(clean).isEmpty()
    again = publish_clean(spark, clean, str(tmp_path)).collect()
    assert {r.table_name: r.published_rows for r in again} == {n: r.published_rows for n, r in first.items()}
    assert all(r.rows_read == r.published_rows for r in again)


def test_faulty_parent_orphans_its_rows(spark, tmp_path):
    tables = catalogue(spark)
    tables["cpus"] = spark.createDataFrame([(1, "intel", "K1", 10)], SPECS["cpus"].schema)
    report = {r.table_name: (r.faulty_rows, r.orphaned_rows) for r in publish_clean(spark, tables, str(tmp_path)).collect()}
    assert report == {s.name: (0, 0) for s in CATALOGUE} | {"cpus": (1, 0), "monoblocks": (0, 1)}
    aside = spark.read.parquet(f"{current_snapshot(spark, str(tmp_path))}/quarantine/monoblocks").first()
    assert [tuple(m) for m in aside.missing_parents] == [("foreign_key", "cpu_id")]


def append(spark, tables, root, reviews, revs):
    new = [spark.createDataFrame(rows, f"batch_id long, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in SPECS[t].schema)}")
           for t, rows in (("reviews", reviews), ("review_revs", revs))]
    return {r.batch_id: (r.review_rows, r.revision_rows, r.accepted)
            for r in append_review_batches(spark, tables, *new, root, ts_literal(NOW)).collect()}


def test_batches_are_appended_whole_or_not_at_all(spark, tmp_path):
    tables, root = catalogue(spark), str(tmp_path)
    reviews = [(1, 10, 1, 1, None), (1, 11, 2, 1, T0),  # fits; one time was not sent
               (2, 20, 1, 1, T0), (2, 21, 9, 1, T0),  # no such product
               (3, 30, 1, 1, T0), (3, 30, 1, 1, T0),  # the same row twice
               (4, 1, 1, 1, T0)]  # the id is stored already
    revs = [(1, 10, 10, "good", None), (1, 11, 1, "an edit of a stored review", NOW),
            (5, 50, 20, "of a review in another batch", T0), (6, 60, 1, "the time of a stored revision", T0)]
    assert append(spark, tables, root, reviews, revs) == {
        1: (2, 2, True), 2: (2, 0, False), 3: (2, 0, False), 4: (1, 0, False), 5: (0, 1, False), 6: (0, 1, False)}
    grown = catalogue_with_appends(spark, tables, root)
    assert set(grown) == set(tables) and catalogue_violations(grown).isEmpty()
    assert {(r.id, r.created_at) for r in grown["reviews"].collect()} == {(1, T0), (10, NOW), (11, T0)}
    assert {r.id for r in grown["review_revs"].collect()} == {1, 10, 11}
    # Sent again, the accepted batch is rejected; a later batch may refer to its reviews.
    again = append(spark, tables, root, reviews[:2], revs[:2] + [(7, 70, 10, "later", T0)])
    assert again == {1: (2, 2, False), 7: (0, 1, True)}
    assert {r.id for r in catalogue_with_appends(spark, tables, root)["review_revs"].collect()} == {1, 10, 11, 70}
