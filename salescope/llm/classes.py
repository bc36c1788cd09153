"""Class-based bigram language model: exchange clustering, training and perplexity.

Every word belongs to a class, and a token's chance is ``P(class | class before)
* P(word | class)``. The most frequent words, the core, are clustered by
exchange. Every other word then joins the class that the core words beside it
make most likely. Core and number of classes grow with the vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_dir
from .text import LOWER, blocks, word_hashes, words

END = np.uint64(0xE4D0F7E87)


@dataclass(frozen=True)
class WordTable:
    """Frequent words in slots by hash: at most one word a slot, the most frequent."""

    words: np.ndarray
    counts: np.ndarray
    groups: np.ndarray      # class of the word, or number among the core words; -1: none

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slot, count (-1: not in the table) and group (-1: none) of each word."""
        slots = (hashes & np.uint64(len(self.words) - 1)).astype(np.int64)
        found = self.words[slots] == hashes
        return slots, np.where(found, self.counts[slots], -1), np.where(found, self.groups[slots], -1)


@dataclass(frozen=True)
class ClassModel:
    """What scoring needs beside the counts of rare words, which stay in ``counts_path``.

    The last class holds the words without a place in the table.
    """

    table: WordTable
    counts_path: str
    tokens: int
    vocabulary: int
    transitions: np.ndarray     # log10 P(class | class before)
    class_totals: np.ndarray    # log10 of tokens + distinct words of every class


def tokenize(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every token, and where each text starts; an end closes every text."""
    data = LOWER[data]
    starts, ends, first = words(data, offsets)
    texts = np.arange(len(offsets) - 1)
    hashes = np.full(len(starts) + len(texts), END)
    hashes[np.arange(len(starts)) + np.repeat(texts, np.diff(first))] = word_hashes(data, starts, ends)
    return hashes, first + np.arange(len(first))


def count_keys(docs: DataFrame, keys_of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """``key, n`` for the numbers that ``keys_of(hashes, starts)`` gives for the tokens of all texts.

    Tasks add up before they send.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            keys, counts = (np.concatenate(own) for own in zip(*held, strict=True))
            order = np.argsort(keys)
            keys = keys[order]
            first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            return keys[first], np.add.reduceat(counts[order], first)

        for _, data, offsets in blocks(batches):
            keys = keys_of(*tokenize(data, offsets)).astype(np.int64)
            held.append((keys, np.ones(len(keys), np.int64)))
            size += len(keys)
            if size > 2_000_000:
                held = [merged()]
                size = len(held[0][0])
                if size > 1_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(own) for own in held[0]], names=["key", "n"])
                    held, size = [], 0
        if size:
            yield pa.RecordBatch.from_arrays([pa.array(own) for own in merged()], names=["key", "n"])

    return docs.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, slots: int, core: int) -> WordTable:
    """The table of the most frequent words, where the first ``core`` are numbered."""
    best = (counts.groupBy(F.pmod("key", F.lit(slots)).alias("slot"))
            .agg(F.max(F.struct("n", "key")).alias("best")).select("slot", "best.*").toArrow())
    place = best["slot"].to_numpy()
    table = WordTable(np.zeros(slots, np.uint64), np.full(slots, -1), np.full(slots, -1, np.int32))
    table.words[place] = best["key"].to_numpy().view(np.uint64)
    table.counts[place] = best["n"].to_numpy()
    top = np.lexsort((table.words, -table.counts))[:core]
    top = top[table.counts[top] > 0]
    table.groups[top] = np.arange(len(top))
    return table


def count_pairs(docs: DataFrame, table: WordTable, size: int, others: int = -1) -> np.ndarray:
    """How often each of ``size`` groups follows each other. Words without a group belong to
    ``others``, or are left out. Texts begin as if after an end."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def pairs(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        before, groups = neighbours(shared.value, hashes, starts, others)
        known = (before >= 0) & (groups >= 0)
        return before[known] * size + groups[known]

    found = count_keys(docs, pairs).toArrow()
    totals = np.zeros(size * size)
    totals[found["key"].to_numpy()] = found["n"].to_numpy()
    return totals.reshape(size, size)


def neighbours(table: WordTable, hashes: np.ndarray, starts: np.ndarray,
               others: int = -1) -> tuple[np.ndarray, np.ndarray]:
    """The group before each token and its own; ``others`` where a word has none."""
    groups = table.find(np.append(hashes, END))[2].astype(np.int64)
    groups, end = groups[:-1], groups[-1]
    before = np.concatenate(([end], groups[:-1]))
    before[starts[:-1]] = end
    return tuple(np.where(own < 0, others, own) for own in (before, groups))


def transition_chances(pairs: np.ndarray, prior: float) -> np.ndarray:
    """log10 P(class | class before), smoothed by how frequent classes are."""
    share = (pairs.sum(axis=0) + 1) / (pairs.sum() + len(pairs))
    return np.log10((pairs + prior * share) / (pairs.sum(axis=1, keepdims=True) + prior))


def exchange(pairs: np.ndarray, classes: int, sweeps: int) -> np.ndarray:
    """Assign units to classes, moving one at a time to where the bigram likelihood is largest."""
    size = len(pairs)
    own = np.diag(pairs).copy()
    group = np.empty(size, np.int64)
    group[np.argsort(-pairs.sum(axis=0), kind="stable")] = np.arange(size) % classes
    member = np.eye(classes)[group]
    after, before = pairs @ member, pairs.T @ member
    joint = member.T @ after
    weight = lambda x: x * np.log(np.maximum(x, 1))
    for _ in range(sweeps):
        moved = 0
        for unit in np.flatnonzero(pairs.sum(axis=0) + pairs.sum(axis=1)):
            old = group[unit]
            follow, lead = after[unit].copy(), before[unit].copy()
            follow[old] -= own[unit]
            lead[old] -= own[unit]
            joint[old] -= follow
            joint[:, old] -= lead
            joint[old, old] -= own[unit]
            rows, columns = joint.sum(axis=1), joint.sum(axis=0)
            gain = ((weight(joint + follow) - weight(joint)).sum(axis=1)
                    + (weight(joint + lead[:, None]) - weight(joint)).sum(axis=0))
            corner = np.diag(joint)
            gain += (weight(corner + follow + lead + own[unit]) + weight(corner)
                     - weight(corner + follow) - weight(corner + lead))
            gain -= weight(rows + follow.sum() + own[unit]) - weight(rows)
            gain -= weight(columns + lead.sum() + own[unit]) - weight(columns)
            new = int(gain.argmax())
            joint[new] += follow
            joint[:, new] += lead
            joint[new, new] += own[unit]
            if new != old:
                group[unit] = new
                moved += 1
                for sums, part in ((after, pairs[:, unit]), (before, pairs[unit])):
                    sums[:, old] -= part
                    sums[:, new] += part
        if moved < size // 200:
            break
    return group


def join_classes(docs: DataFrame, table: WordTable, pairs: np.ndarray, prior: float) -> np.ndarray:
    """The class of every word of the table, -1 where no core word ever stands beside it.

    ``table`` gives the classes of the core, ``pairs`` how they follow each other. For
    each other word the classes before and after it are counted; it joins the
    class under which these neighbours are most likely.
    """
    size = len(pairs)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def contexts(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        slots, counts, _ = shared.value.find(hashes)
        before, groups = neighbours(shared.value, hashes, starts)
        after = np.append(groups[1:], -1)
        after[starts[1:] - 1] = -1
        new = (groups < 0) & (counts >= 0)
        return np.concatenate([slots[own] * 2 * size + side * size + beside[own] for side, beside in enumerate((before, after))
                               for own in [new & (beside >= 0)]])

    chances = transition_chances(pairs, prior)
    fit = np.concatenate((chances - np.log10(pairs.sum(axis=0) + 1), chances.T))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            beside, counts = (column.to_numpy().astype(np.int64) for column in lists.flatten().flatten())
            seen = np.zeros((len(lists), 2 * size))
            seen[np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), beside] = counts
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((seen @ fit).argmax(axis=1))], names=["slot", "class"])

    chosen = (count_keys(docs, contexts).groupBy(F.floor(F.col("key") / (2 * size)).alias("slot"))
              .agg(F.collect_list(F.struct(F.pmod("key", F.lit(2 * size)).alias("beside"), "n")).alias("seen"))
              .mapInArrow(choose, "slot long, class long").toArrow())
    groups = table.groups.copy()
    groups[chosen["slot"].to_numpy()] = chosen["class"].to_numpy()
    return groups


def train(docs: DataFrame, classes: int | None = None, own_units: int | None = None, slots: int = 1 << 20,
          sweeps: int = 6, prior: float = 20.0, most_units: int = 4096) -> ClassModel:
    """Learn the model from every text of ``docs`` (NULL: empty).

    All words are counted, and their counts stay on disk. What reaches the
    driver is bounded by the parameters: the most frequent word of each of
    ``slots`` hash slots with its class, and counts of pairs of core words. The
    core has ``own_units`` words, by default twice the root of the vocabulary
    and at most ``most_units``; there are ``classes`` classes, by default twice the root
    of the core. Words that lost their slot to a more frequent one share a
    class. Repeated rows count each.
    """
    spark = docs.sparkSession
    path = f"{scratch_dir(spark, 'word-counts')}/words"
    count_keys(docs, lambda hashes, starts: hashes.view(np.int64)).write.parquet(path)
    counts = spark.read.parquet(path)
    tokens, vocabulary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    core = own_units or min(max(2 * math.isqrt(vocabulary), 16), most_units)
    classes = classes or 2 * math.isqrt(core)
    table = most_frequent(counts, slots, core)
    group = exchange(count_pairs(docs, table, core), classes, sweeps)
    known = WordTable(table.words, table.counts, np.where(table.groups >= 0, group[table.groups], -1))
    groups = join_classes(docs, known, count_pairs(docs, known, classes), prior)
    # From here on every word has a class; the last one takes those without a place.
    groups = np.where((groups < 0) & (table.counts >= 0), classes, groups)
    table = WordTable(table.words, table.counts, groups)
    totals = np.bincount(groups[groups >= 0], table.counts[groups >= 0] + 1.0, classes + 1)
    totals[classes] += tokens + vocabulary + 1 - totals.sum()
    pairs = count_pairs(docs, table, classes + 1, others=classes)
    return ClassModel(table, path, tokens, vocabulary, transition_chances(pairs, prior), np.log10(np.maximum(totals, 1)))


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score every whole text; returns one row per row of ``docs``.

    ``score`` is the log10 probability of the text and its end, ``base_score``
    that of an add-one unigram model, ``n_known`` the tokens seen in training
    and ``perplexity`` follows from ``score``. A NULL text is an empty one: its
    only token is the end. Counts of words outside the model's table are
    joined from disk.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        rest = np.log10(float(known.tokens + known.vocabulary + 1))
        last = len(known.transitions) - 1
        for rows, data, offsets in blocks(batches):
            hashes, starts = tokenize(data, offsets)
            counts = known.table.find(hashes)[1]
            before, groups = neighbours(known.table, hashes, starts, others=last)
            seen = np.log10(np.maximum(counts, 0) + 1.0)
            chance = known.transitions[before, groups] + seen - known.class_totals[groups]
            rare = counts < 0
            sums = lambda values: np.add.reduceat(values, starts[:-1])
            lists = np.concatenate(([0], np.cumsum(rare)))[starts].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.diff(starts)), pa.array(sums((~rare).astype(np.int64))),
                 pa.array(sums(seen - rest)), pa.array(sums(chance)),
                 pa.ListArray.from_arrays(pa.array(lists), pa.array(hashes[rare].view(np.int64)))],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    path = f"{scratch_dir(spark, 'scores')}/rows"
    (docs.select("doc_id", "text")
     .mapInArrow(run, "doc_id long, n_tokens long, n_known long, base_score double, score double, "
                      "rare array<long>")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    scored = spark.read.parquet(path)
    rare = scored.select("row", F.explode("rare").alias("key"))
    found = (rare.join(spark.read.parquet(model.counts_path), "key")
             .groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("gain")))
    gain = F.coalesce("gain", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + gain).alias("base_score"), (F.col("score") + gain).alias("score"),
        F.pow(F.lit(10.0), -(F.col("score") + gain) / F.col("n_tokens")).alias("perplexity"))
