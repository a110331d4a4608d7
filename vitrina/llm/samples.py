"""Labelled texts to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(texts: DataFrame, labels: DataFrame, label: str, key: str, text: str, rows: int) -> DataFrame:
    """``text`` and 0/1 ``label`` of at most ``rows`` labelled texts, each different text once.

    The rows are chosen by a hash of their key, so a rerun chooses the same ones.  Rows with
    other labels don't count; of contradictory labels the larger holds.
    """
    chosen = (labels.filter(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64(F.col(key)), key).limit(rows))
    return (texts.select(key, F.coalesce(F.col(text), F.lit("")).alias("text"))
            .join(F.broadcast(chosen), key)  # bounded by ``rows``
            .groupBy("text").agg(F.max("_label").alias("label")))
