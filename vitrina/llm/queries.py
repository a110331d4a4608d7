"""The corpus jobs over a data folder: each takes (spark, data_dir) and returns a table."""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import (alignment, bpe, chat, decontamination, importance, licenses, near_copies, near_vectors, quality,
                         rank_bpe, sharding, toxicity, warc)
from vitrina.session import checkpointed, new_run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Documents in shards of near-equal bytes, equal texts side by side."""
    size = (F.octet_length(_text()) + 8).cast("long")
    placed = sharding.shard_by_size(
        _table(spark, data_dir, "documents"), shards, size, together=_text(),
        keep=[F.col("doc_id"), size.alias("size"), F.crc32(_text().cast("binary")).alias("text_crc32")])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then read turns and trained text back and digest them."""
    formatted = (chat.format_chats(turns)
                 .select("conv_id", chat.joined(F.col("segments")).alias("formatted"),
                         chat.trained_text(F.col("segments")).alias("trained")))
    read = formatted.withColumn("turns", chat.read_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))


def token_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of whole documents, with digests of the ids and of the text they decode to."""
    spec = bpe.read_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_texts(documents, spec, decoded="decoded").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in whole documents.

    ``score`` is the certainty of the strongest match: each mandatory word halves the doubt.
    """
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = licenses.scan_licenses(documents, licenses.PHRASES + licenses.NOTICES)
    phrases = F.filter("matches", lambda m: m["name"].isin([t.name for t in licenses.PHRASES]))
    found = found.select("doc_id", "n_words", "matches", phrases.alias("phrases"))

    def labels(matches: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(matches)["label"])), ",")

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.col("phrases")["word"]).alias("first_word"), F.array_max(F.col("phrases")["word"]).alias("last_word"),
        labels("phrases").alias("base_labels"), labels("matches").alias("labels"),
        F.coalesce(1 - F.pow(F.lit(0.5), F.array_max(F.col("matches")["mandatory"])), F.lit(0.0)).alias("score"))


def _held_out() -> Column:
    """A fifth of the documents, by a hash of the id, whose labels no model sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def fitted_toxicity(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.fit(documents, labels.filter(~_held_out()), toxicity.character_model(documents))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every whole document, learned from the labels that are not held out."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = fitted_toxicity(documents, _table(spark, data_dir, "labels"))
    return toxicity.score_texts(documents, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def fitted_quality(documents: DataFrame, labels: DataFrame) -> quality.QualityModel:
    return quality.fit(documents, labels.filter(~_held_out()), quality.term_vectors(documents))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every whole document, learned from the labels that are not held out."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = fitted_quality(documents, _table(spark, data_dir, "labels"))
    return quality.score_texts(documents, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def _with_scheme(spark: SparkSession, folder: str) -> str:
    """``folder`` as a URI of the file system that Spark takes it to be on."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return re.sub("^file:/+", "file:///", files.makeQualified(path).toUri().toString())


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, then read the archives back.  A damaged archive fails the job."""
    paths = warc.write_archives(_table(spark, data_dir, "pages"), _with_scheme(spark, new_run_dir(spark, "archives")),
                                id="page_id", uri="url", payload="html")
    return whole_records(warc.read_archives(paths)).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        F.col("refers_to").cast("long").alias("refers_to"))


def whole_records(read: DataFrame) -> DataFrame:
    """The records read from archives; a gap raises an error that names its place."""
    place = F.concat_ws(" ", F.lit("archive has a gap:"), "path", F.lit("at byte"), F.col("offset").cast("string"), "gap")
    return read.filter(F.when(F.col("gap").isNull(), True).otherwise(F.raise_error(place).cast("boolean")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that copy a benchmark item, edited copies included."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share at least 0.8 of their runs of five words."""
    return near_copies.join_near_copies(_table(spark, data_dir, "documents"))


def near_vectors_of_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label that are nearly the same."""
    return near_vectors.find_near_vectors(_table(spark, data_dir, "embeddings")).select(
        "vec_id", "n_links", F.col("class_id").alias("component_id"), (F.col("vec_id") == F.col("class_id")).alias("kept"))


def target_like_documents(spark: SparkSession, data_dir: str, percent: int = 10, seed: int = 2024) -> DataFrame:
    """Draw the documents whose words are most like those of the benchmark."""
    documents, target = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    runs = {"shortest": 1, "longest": 1}
    gains = importance.bucket_gains(importance.count_buckets(documents, **runs), importance.count_buckets(target, **runs))
    weighed = importance.weigh_texts(documents, gains, keep=["doc_id"], **runs)
    return importance.draw_texts(weighed, "doc_id", percent, seed, fewest_words=20).select(
        "doc_id", "n_features", "weight", "score", "rank")


def rank_token_digests(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Token counts of whole documents by a vocabulary for many languages, with digests of the
    packed ids and of the bytes they decode to."""
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = rank_bpe.encode_by_ranks(_table(spark, data_dir, "documents"), rank_bpe.read_ranks(path), keep=["doc_id"],
                                       add=("packed", "decoded"))
    return encoded.select("doc_id", (F.octet_length("packed") / 4).cast("long").alias("n_tokens"),
                          F.sha2("packed", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level vocabulary's tokens of whole documents line up with another's pieces, and
    how well the corpus supports each link between them."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()  # the size of a vocabulary
    aligned = alignment.align_texts(_table(spark, data_dir, "documents"),
                                    bpe.read_tokenizer(os.path.join(folder, "byte_bpe_50k.json")), pieces, keep=["doc_id"])
    path = new_run_dir(spark, "alignment")
    (aligned.withColumn("_row", F.monotonically_increasing_id())
     .withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)))
     .drop("groups").write.parquet(path))
    aligned = spark.read.parquet(path)
    support = alignment.link_support(aligned, checkpointed(alignment.link_counts(aligned), spark), "_row")
    return aligned.join(support, "_row", "left").select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
