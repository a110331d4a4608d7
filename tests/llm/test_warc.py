"""Archives give back what was written, and damage costs only the damaged records."""

from __future__ import annotations

import hashlib
import io
import random
import zlib

import pytest

from vitrina.llm.queries import _with_scheme, archived_pages, whole_records
from vitrina.llm.warc import SalvageReader, read_archives, record_bytes, write_archives


def member(k: int, payload: bytes) -> bytes:
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(plain(k, payload)) + packer.flush()


def plain(k: int, payload: bytes) -> bytes:
    return record_bytes(str(k), "http://x/", payload, hashlib.sha256(payload).hexdigest(), None)


def read(data: bytes) -> list[dict]:
    return list(SalvageReader(io.BytesIO(data), len(data)).rows())


def check_damage(make) -> None:
    """Deliberately corrupted archives, made up for the test."""
    pick = random.Random(4)
    payloads = [bytes(pick.choices(b"ab \nWARC/1.\r\x1f\x8b\x08", k=pick.choice([0, 50, 700_000 if k == 4 else 900]))) for k in range(9)]
    records = [make(k, p) for k, p in enumerate(payloads)]
    starts = [sum(map(len, records[:k])) for k in range(10)]
    whole = b"".join(records)
    assert [r["payload"] for r in read(whole)] == payloads
    for hit in (2, 4, 8):
        place = starts[hit] + len(records[hit]) // 2
        changed = whole[:place] + bytes(b ^ 0x55 for b in whole[place:place + 40]) + whole[place + 40:]
        cut = whole[:starts[hit] + 25] + whole[starts[hit + 1]:]
        junk = whole[:starts[hit]] + b"\n\njunk \x1f\x8b\x08 junk\n" + whole[starts[hit + 1]:]
        for data in (changed, cut, junk):
            rows = read(data)
            assert [int(r["id"]) for r in rows if "gap" not in r] == [k for k in range(9) if k != hit]
            assert sum(r["length"] for r in rows) == len(data)
            assert [r["offset"] for r in rows if "gap" in r][0] == starts[hit]


def test_damaged_members():
    check_damage(member)


def test_damaged_plain_files():
    check_damage(plain)


def test_round_trip_with_repeats_and_odd_rows(spark, tmp_path):
    long, short = "<p>é</p>" * 30_000, "<p>"
    rows = [(5, "http://a b/\r\nX: y", long), (3, "http://c/", long), (9, None, long), (3, "http://c/", long), (1, "u", short),
            (2, "u", short), (4, "u", None), (None, "u", "x" * 200), (7, "u", "y" * 100), (8, "u", "y" * 100)]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, digest string")
    got = read_archives(write_archives(df, f"file://{tmp_path}/w", "page_id", "url", "html")).collect()
    assert all(r.gap is None for r in got) and len(got) == len(rows)
    html = {r[0]: r[2] or "" for r in rows}
    for r in got:
        wanted = html[int(r.id) if r.id else None].encode()
        assert (r.payload_bytes, r.payload_digest) == (len(wanted), hashlib.sha256(wanted).hexdigest())
        assert r.payload == (wanted if r.type == "response" else None)
    assert sorted((r.id, r.refers_to) for r in got if r.type == "revisit") == [("5", "3"), ("8", "7"), ("9", "3")]
    assert read_archives(write_archives(df.limit(0), f"file://{tmp_path}/n", "page_id", "url", "html")).collect() == []


def test_a_gap_fails_the_job_that_needs_all_records(spark, tmp_path):
    path = tmp_path / "a.warc"
    path.write_bytes(plain(1, b"one") + b"junk" + plain(2, b"two"))  # deliberately corrupted for the test
    read = read_archives(spark.createDataFrame([(f"file://{path}",)], "path string"))
    assert read.count() == 3
    with pytest.raises(Exception, match="gap: .*a.warc at byte"):
        whole_records(read).collect()


def test_folders_get_the_scheme_of_their_file_system(spark, tiny):
    assert _with_scheme(spark, "/shared/x") == "file:///shared/x"  # the default file system of a local session
    assert _with_scheme(spark, "file:/shared/x") == "file:///shared/x"
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{tiny}/pages.parquet").collect()}
    got = archived_pages(spark, tiny).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest) for r in got} == {
        k: (len(p), hashlib.sha256(p).hexdigest()) for k, p in pages.items()}
