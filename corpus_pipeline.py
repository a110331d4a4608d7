"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes (spark, docs, data_dir) and returns a table; :func:`run` writes it as Parquet
and the next stage reads it back, so a stage never repeats the work of those before it.  All
but the last return the columns of ``documents``.  Empty tables pass through every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import bpe, decontamination, near_copies, quality, toxicity
from vitrina.llm.queries import fitted_quality, fitted_toxicity
from vitrina.session import new_run_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are likelier harmless than toxic."""
    model = fitted_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.score_texts(docs, model, score="_score").filter("_score < 0.5").drop("_score")


def remove_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents unless they are clearly of low quality."""
    model = fitted_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality.score_texts(docs, model, score="_score").filter("_score >= 0.3").drop("_score")


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item, edited copies included."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    marked = docs.withColumn("_text_hash", F.xxhash64(F.coalesce("text", F.lit(""))))
    leaks = decontamination.find_leaks(marked, items, key="_text_hash").select("_text_hash").distinct()
    return marked.join(leaks, "_text_hash", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of each whole document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_texts(docs, bpe.read_tokenizer(path))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near copies", keep_one_copy),
    ("decontamination", remove_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
