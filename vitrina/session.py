"""Session helpers: building a session and locating the shared work folder.

Jobs that write tables (snapshots, audits, stream sinks) put them under the
folder the cluster names in ``spark.checkpoint.dir``; that folder is shared by
all executors, so the output survives the loss of any one machine.  A job may
also be pointed at an explicit folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "vitrina.work.dir"


def build_session(master: str | None = None, app_name: str = "vitrina",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the jobs are tuned for.

    Adaptive execution stays on: it coalesces small shuffle partitions,
    splits skewed join partitions and turns joins into broadcasts only after
    measuring the real size of a side.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               # Stream state (deduplication keys, running counts) lives on local disk in RocksDB,
               # not on the JVM heap, so it can grow with the data.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables that jobs write.

    ``vitrina.work.dir`` wins when set; otherwise the cluster's
    ``spark.checkpoint.dir``.  Raises when neither is configured, since a
    machine-local fallback would not survive executor loss.
    """
    for key in (WORK_DIR_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    raise RuntimeError(
        "no shared work folder: set spark.checkpoint.dir or vitrina.work.dir")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/vitrina/{job}/run-{uuid.uuid4().hex[:12]}"


def checkpointed(df, spark: SparkSession):
    """Cut a long lineage with a reliable checkpoint in the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/vitrina/_checkpoints")
    return df.checkpoint(eager=True)
