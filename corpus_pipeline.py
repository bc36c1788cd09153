"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that its predecessor kept and the
folder of the corpus tables, and works on all of those documents. All but the
last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import benchmarks, language, near, packing, substrings
from salescope.llm.repeats import row_key
from salescope.session import scratch_dir

VOCABULARY = "word_bpe_49k.json"


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; those without a letter go."""
    scored = language.identify(docs.withColumn("own_columns", F.struct(*docs.columns)),
                               language.train(docs), keep=["own_columns"])
    known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("lang_score") >= 0.4)
    return scored.where(known).select("own_columns.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word runs."""
    groups = near.near_duplicates(docs, width=5, percent=80)
    kept = groups.where("row = first_row").select(F.col("row").alias("kept_row")).distinct()
    own = docs.select(row_key().alias("kept_row"), F.struct(*docs.columns).alias("own_columns"))
    return own.join(kept, "kept_row").dropDuplicates(["kept_row"]).select("own_columns.*")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of which nothing is left goes."""
    others = [name for name in docs.columns if name != "text"]
    left = substrings.remove_repeats(docs.select("doc_id", "text", F.struct(*others).alias("own_columns")))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.where("n_words = 0 OR n_removed < n_words").select(
        *[new.get(name, F.col("own_columns")[name]).alias(name) for name in docs.columns])


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    found = benchmarks.contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    own = docs.select(row_key().alias("row"), F.struct(*docs.columns).alias("own_columns"))
    return own.join(found.select("row").distinct(), "row", "left_anti").select("own_columns.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("benchmark_copies", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and reread."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
