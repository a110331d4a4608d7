"""Writing tables and publishing snapshots without a table format.

Parquet folders have no transactions, so publishing follows a commit log:

* every run writes its tables into a new folder that nothing reads yet;
* once all writes have succeeded, one small commit record naming that folder
  is written under ``<root>/_commits/version=<n>``;
* readers take the highest committed version.

Spark writes a dataset through a temporary folder and moves it into place
only when the job commits, and readers skip names starting with ``_``, so a
stop at any point leaves the last published set whole.  Nothing is ever
overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


_COMMIT_SCHEMA = "snapshot string, version long"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet to a path that must not exist yet, and read it back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each DataFrame to ``<folder>/<name>`` as concurrent Spark jobs and read them back.

    The tables are independent, so their jobs share the cluster instead of
    queueing; any failed write raises before anything is published.
    """
    def one(item):
        name, df = item
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        return name

    with ThreadPoolExecutor(max_workers=max(1, min(8, len(tables)))) as pool:
        list(pool.map(one, tables.items()))
    spark = next(iter(tables.values())).sparkSession
    return {name: spark.read.parquet(f"{folder}/{name}") for name in tables}


def committed_versions(spark: SparkSession, root: str) -> DataFrame:
    """All commit records of ``root``: ``version`` plus the record's fields."""
    try:
        return spark.read.schema(_COMMIT_SCHEMA).json(f"{root}/_commits")
    except AnalysisException:
        return spark.createDataFrame([], "version long, snapshot string")


def current_version(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """The highest committed version and its folder; (-1, None) before the first commit."""
    row = committed_versions(spark, root).orderBy(F.col("version").desc()).limit(1).collect()
    return (int(row[0]["version"]), row[0]["snapshot"]) if row else (-1, None)


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Folder of the highest committed version, or None before the first commit."""
    return current_version(spark, root)[1]


def new_snapshot_dir(root: str) -> str:
    return f"{root}/snapshots/{uuid.uuid4().hex}"


class OutdatedVersion(RuntimeError):
    """Another writer published since this one read the table."""


def commit_snapshot(spark: SparkSession, root: str, snapshot: str, after: int | None = None) -> int:
    """Publish ``snapshot`` as the next version of ``root``; returns the version.

    A writer that built on a version it read passes that version as ``after``; if another one
    was published since, nothing is published and :class:`OutdatedVersion` tells it to start
    again.  The record is written under a name readers skip and then renamed, which
    fails if the version exists.  What a stopped commit leaves behind blocks nothing.
    """
    base = current_version(spark, root)[0] if after is None else after
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path
    folder = path(f"{root}/_commits/version={base + 1}")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    draft = path(folder, f"_draft-{uuid.uuid4().hex}")
    stream = files.create(draft, False)
    stream.write(bytearray(json.dumps({"snapshot": snapshot}) + "\n", "utf-8"))
    stream.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        files.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        context.rename(files.makeQualified(draft), files.makeQualified(path(folder, "record.json")), no_overwrite)
    except Py4JJavaError as failed:
        if "FileAlreadyExists" not in str(failed.java_exception):
            raise
        raise OutdatedVersion(f"version {base + 1} of {root} was published by another writer") from failed
    return base + 1


def read_snapshot_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    snap = current_snapshot(spark, root)
    if snap is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(f"{snap}/{table}")
