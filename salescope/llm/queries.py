"""The operators applied to whole corpus tables: ``query(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_dir
from . import archive, benchmarks, classes, language, near, packing, quality, repetition, substrings, suffixes, vectors

WORD_VOCABULARY = "word_bpe_49k.json"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def fold(parts: int) -> Column:
    """A fixed split of documents by a checksum of their id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; one row per piece with a
    checksum of its ids. The vocabulary lies in the folder that TOKENIZER_DIR names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    return packing.pack(documents(spark, data_dir), vocabulary).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, data_dir)
    model = language.train(docs.where(fold(3) != 1))
    return language.identify(docs, model, keep=["doc_id"]).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of every document and whether it passes the quality rules."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return repetition.measure(documents(spark, data_dir), keep=["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & repetition.passes()).alias("kept"),
        "repeat_share", "longest_repeat")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, data_dir)
    network = quality.train(docs.where(fold(3) != 1), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality.score(docs, network, keep=["doc_id"]).select(
        "doc_id", (fold(3) == 1).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def text_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a class-based model of six sevenths of them."""
    docs = documents(spark, data_dir)
    model = classes.train(docs.where(fold(7) != 2))
    return classes.score(docs, model).select(
        "doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score", "perplexity")


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 50-word passages that an earlier one has, as a checksum."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return substrings.remove_repeats(docs, single_spaces=True).select(
        "doc_id", "n_words", "n_removed",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 400-byte strings found anywhere else, as a checksum."""
    return suffixes.remove_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-equal documents that each one belongs to, named by its smallest id."""
    return near.near_duplicates(documents(spark, data_dir)).select("doc_id", "n_shingles", "component_id")


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links of every embedding vector and the group of near-equal vectors that it belongs to."""
    return vectors.near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold an exact or edited copy of a benchmark item, and how close it is."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return benchmarks.contaminated(documents(spark, data_dir), items).select("doc_id", "item_id", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its record reads after a round trip through WARC files."""
    path = f"{scratch_dir(spark, 'archive')}/pages"
    archive.write(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return archive.read(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
