"""Writing small hand-built catalogue tables for edge-case tests."""

from __future__ import annotations

import datetime as dt
import os

from vitrina.schema import schema_of

EMPTY = {
    "products": [], "monitors": [], "cpus": [], "gpus": [], "monoblocks": [], "users": [],
    "reviews": [], "review_revs": [], "revision_uploads": [], "login_attempts": [], "bot_flags": [],
}


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def write_tables(spark, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write every table (missing ones empty) as ``<folder>/<name>.parquet``."""
    os.makedirs(folder, exist_ok=True)
    for name, default in EMPTY.items():
        data = rows.get(name, default)
        spark.createDataFrame(data, schema_of(name)).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
