"""Spelling variants: words one letter apart, tied to the far more frequent of their forms."""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_dir

WORD = r"[A-Za-zÀ-ÿ]+"
BLOCK = ["size", "lead", "tail", "fixed"]


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` for every run of Latin letters in ``text``, with A to Z in lower case."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    lower = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return (runs.groupBy("word").agg(F.count("*").alias("n"))
            .groupBy(lower.alias("word")).agg(F.sum("n").alias("n")))


def in_blocks(words: DataFrame, least_letters: int, block_words: int) -> DataFrame:
    """Place ``word, n`` in blocks so that any two words one letter apart meet in one.

    ``size`` is the length of the shorter word of a pair, so a word joins the
    blocks of its own length and of one letter less. Two such words agree in
    the first or in the last half of ``size`` letters. A block of more than
    ``block_words`` words is therefore split by these halves, then the part
    that is still open by its own halves, until blocks are small or a single
    letter is open. ``lead`` and ``tail`` count the letters that all words of
    a block share at either end.
    """
    spark, folder = words.sparkSession, scratch_dir(words.sparkSession, "word-blocks")
    length = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(length - 1, length)).alias("size"),
                        F.lit(0).alias("lead"), F.lit(0).alias("tail"), F.lit("").alias("fixed")
                        ).where(F.col("size") >= least_letters)
    half = ((F.col("size") - F.col("lead") - F.col("tail")) / 2).cast("int")
    parts = []
    while True:
        path = f"{folder}/{len(parts)}"
        large = rows.groupBy(*BLOCK).agg(F.count("*").alias("held")).where(F.col("held") > block_words)
        (rows.join(large, BLOCK, "left").withColumn("split", F.col("held").isNotNull() & (half > 0))
         .drop("held").write.partitionBy("split").parquet(path))
        rows = spark.read.schema(rows.schema.add("split", "boolean")).parquet(path)
        parts.append(rows.where("NOT split").drop("split"))
        rows = rows.where("split").drop("split")
        if rows.isEmpty():
            break
        ends = F.explode(F.array(F.struct((F.col("lead") + half).alias("lead"), "tail"),
                                 F.struct("lead", (F.col("tail") + half).alias("tail"))))
        rows = rows.select("word", "n", "size", ends.alias("ends")).select("word", "n", "size", "ends.*")
        rows = rows.withColumn("fixed", F.concat(F.expr("left(word, lead)"), F.expr("right(word, tail)")))
    placed = parts[0]
    for part in parts[1:]:
        placed = placed.union(part)
    return placed


def one_letter_apart(words: list[str], size: int) -> Iterator[tuple[int, int]]:
    """Numbers of a word of ``size`` letters and of one that replaces or adds one letter.

    Per place and letter the index keeps the set of words with that letter
    there, as the bits of an integer. Reading a word letter by letter updates
    three sets at once: the words equal so far, those with one letter replaced
    and those with one letter more, which are looked up one place further on.
    """
    index, same, longer = defaultdict(int), 0, 0
    for number, word in enumerate(words):
        bit = 1 << number
        for place in enumerate(word):
            index[place] |= bit
        if len(word) == size:
            same |= bit
        else:
            longer |= bit
    for number, word in enumerate(words):
        if len(word) != size:
            continue
        equal, replaced, added = same | longer, 0, 0
        for place, letter in enumerate(word):
            here = index[place, letter]
            added = (added | equal) & index.get((place + 1, letter), 0)
            replaced = replaced & here | equal & ~here
            equal &= here
        found = replaced & same | (added | equal) & longer
        while found:
            lowest = found & -found
            yield number, lowest.bit_length() - 1
            found ^= lowest


def near_words(placed: DataFrame) -> DataFrame:
    """``word, near, near_n`` for both directions of every pair that meets in a block."""

    def pairs(rows: Iterator[tuple]) -> Iterator[tuple[str, str, int]]:
        for (size, lead, tail, _), own in groupby(rows, key=lambda row: row[:4]):
            own = list(own)
            if len(own) == 1:
                continue
            middles = [word[lead:len(word) - tail] for *_, word, _ in own]
            for a, b in one_letter_apart(middles, size - lead - tail):
                (*_, word, n), (*_, near, near_n) = own[a], own[b]
                yield word, near, near_n
                if len(near) > len(word):
                    yield near, word, n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        found = []
        for pair in pairs(rows):
            found.append(pair)
            if len(found) == 50_000:
                yield table(found)
                found = []
        yield table(found)

    def table(found: list[tuple]) -> pa.RecordBatch:
        kinds = {"word": pa.string(), "near": pa.string(), "near_n": pa.int64()}
        columns = zip(*found, strict=True) if found else [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, kinds.values(), strict=True)],
                                          names=list(kinds))

    return (placed.select(*BLOCK, "word", "n").repartition(*BLOCK).sortWithinPartitions(*BLOCK)
            .mapInArrow(run, "word string, near string, near_n long"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``word, form``: follow forms until a word has none.

    Each round doubles the steps behind ``root``. Forms must not run in circles.
    """
    spark, folder, turn = forms.sparkSession, scratch_dir(forms.sparkSession, "last-forms"), 0
    roots = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open"))
    while True:
        roots.write.parquet(f"{folder}/{turn}")
        roots, turn = spark.read.parquet(f"{folder}/{turn}"), turn + 1
        if turn > 1 and roots.where("open").isEmpty():
            return roots.select("word", "root")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("open"))


def variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5,
             block_words: int = 4096) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the texts.

    Words have at least ``least_letters`` letters and ``least_count``
    occurrences (``n``). Near words differ by one letter inserted, deleted or
    replaced. ``form`` is the most frequent near word, the first in code-point
    order of several, if it occurs at least ``ratio`` times as often as the
    word; ``root`` is the last word reached by following forms. NULL and empty
    texts have no words, repeated rows count each, and other columns play no
    part. ``ratio`` must exceed 1, so that forms grow more frequent.
    """
    folder = scratch_dir(docs.sparkSession, "words")
    word_counts(docs).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)
                            ).write.parquet(f"{folder}/words")
    words = docs.sparkSession.read.parquet(f"{folder}/words")
    near = near_words(in_blocks(words, least_letters, block_words)).distinct()
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    form_n = -F.col("best.col1")
    often = form_n >= ratio * F.col("n")
    words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(often, F.col("best.near")).alias("form"),
        F.when(often, form_n).alias("form_n")).write.parquet(f"{folder}/forms")
    forms = docs.sparkSession.read.parquet(f"{folder}/forms")
    return forms.join(last_forms(forms.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
