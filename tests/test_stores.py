"""Stored tables survive changed settings, stopped commits, writers at once and other time zones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from vitrina.functions.columns import parse_decimal_id, parse_upload_time, ts_text
from vitrina.schema import SPECS
from vitrina.sources.csv import load_csv, write_csv_drop
from vitrina.sources.store import OutdatedVersion, commit_snapshot, current_snapshot, current_version


def test_leftovers_of_a_stopped_commit_block_nothing(spark, tmp_path):
    root = str(tmp_path / "r")
    assert commit_snapshot(spark, root, "one") == 0
    os.makedirs(f"{root}/_commits/version=1/_temporary/0")
    open(f"{root}/_commits/version=1/_draft-x", "w").close()
    assert current_snapshot(spark, root) == "one"
    assert commit_snapshot(spark, root, "two") == 1
    assert current_version(spark, root) == (1, "two")


def test_an_outdated_writer_fails(spark, tmp_path):
    root = str(tmp_path / "r")
    base, _ = current_version(spark, root)
    commit_snapshot(spark, root, "first", after=base)
    with pytest.raises(OutdatedVersion):
        commit_snapshot(spark, root, "second", after=base)
    assert current_version(spark, root) == (0, "first")


def test_texts_and_times_come_back_in_any_zone(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # 02:30 didn't exist there on this day
    try:
        revs = spark.sql("""select 1L id, 2L review_id, '\\u0001' content, timestamp_ntz'2021-03-14 02:30:00.5' modified_at
                            union all select 2L, 2L, '', timestamp_ntz'2021-03-14 02:30:00'""")
        write_csv_drop(revs, str(tmp_path / "d"))
        read = load_csv(spark, str(tmp_path / "d"), SPECS["review_revs"])
        assert read.exceptAll(revs).isEmpty() and revs.exceptAll(read).isEmpty()
        assert revs.select(ts_text("modified_at").alias("t")).first().t == "2021-03-14 02:30:00.500000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_trailing_line_break_is_no_part_of_a_number_or_time(spark):
    row = spark.range(1).select(parse_decimal_id(F.lit("12\n")), parse_decimal_id(F.lit(" 12 ")),
                                parse_upload_time(F.lit("2024-05-03 13:31:32\n")), parse_upload_time(F.lit("2024-05-03 13:31:32"))).first()
    assert row[0] is None and row[1] == 12 and row[2] is None and row[3] is not None
