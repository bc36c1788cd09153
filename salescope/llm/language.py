"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .frames import annotate
from .text import blocks

UNDETERMINED = "und"
ORDERS = (2, 3)
LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """``weights[k, bucket]`` is the log probability of an n-gram bucket in language k."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray


def hashed_ngrams(texts: list[str], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of all character n-grams, one row per order, and where each text starts.

    Every character of the lower-cased text begins one n-gram of each order;
    those at its end run into line feeds.
    """
    lowered = [text.lower() for text in texts]
    padding = "\n" * (max(ORDERS) - 1)
    joined = padding.join([*lowered, ""]).encode("utf-32-le", "replace")
    points = np.frombuffer(joined, np.uint32).astype(np.uint64)
    sizes = np.array([len(text) for text in lowered], np.int64)
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(sizes, out=starts[1:])
    inside = np.ones(len(points), bool)
    for k in range(1, len(padding) + 1):
        inside[starts[1:] + len(padding) * np.arange(1, len(texts) + 1) - k] = False
    shift = np.uint64(64 - buckets.bit_length() + 1)
    grams = np.empty((len(ORDERS), int(starts[-1])), np.int32)
    for row, order in enumerate(ORDERS):
        mixed = np.full(len(points), order, np.uint64)
        for k in range(order):
            mixed[:len(points) - k] += points[k:]
            mixed *= np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        grams[row] = ((mixed * np.uint64(0xBF58476D1CE4E5B9)) >> shift)[inside]
    return grams, starts


def train(docs: DataFrame, buckets: int = 1 << 14, smoothing: float = 0.5,
          held: int = 128) -> LanguageModel:
    """Count n-grams of every text per ``lang`` and turn them into log probabilities.

    Rows without ``lang`` or ``text`` teach nothing. The model knows every other
    ``lang`` and has ``buckets`` (a power of two) numbers for each. A task sends
    its counts on when it has those of ``held`` languages.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    place = {name: k for k, name in enumerate(languages)}

    def packed(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
        numbers = np.array(list(totals), np.int32)
        table = np.array(list(totals.values()), np.int64).reshape(-1, buckets)
        language, bucket = np.nonzero(table)
        return pa.RecordBatch.from_arrays(
            [pa.array(numbers[language]), pa.array(bucket.astype(np.int32)), pa.array(table[language, bucket])],
            names=["language", "bucket", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for rows, _, _ in blocks(batches):
            texts, names = rows.column(0).to_pylist(), rows.column(1).to_pylist()
            for name in set(names):
                own = [text for text, other in zip(texts, names, strict=True) if other == name]
                grams, _ = hashed_ngrams(own, buckets)
                totals[place[name]] = totals.get(place[name], 0) + np.bincount(grams.ravel(), minlength=buckets)
                if len(totals) == held:
                    yield packed(totals)
                    totals = {}
        yield packed(totals)

    counts = (known.select("text", "lang").mapInArrow(count, "language int, bucket int, n long")
              .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow())
    totals = np.full((len(languages), buckets), smoothing)
    totals[counts["language"].to_numpy(), counts["bucket"].to_numpy()] += counts["n"].to_numpy()
    weights = np.log(totals / totals.sum(axis=1, keepdims=True)) if languages else totals
    priors = np.log(np.array([sizes[name] for name in languages], float) / max(1, sum(sizes.values())))
    return LanguageModel(languages, priors, weights.astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """Append ``lang_pred`` and its posterior probability ``lang_score`` to every row.

    A NULL text, a text without a letter, and every text when the model knows
    no language get ``und`` with score 0. Overlapping n-grams repeat their
    evidence, so each character counts once, not once per n-gram it is in.
    Ties go to the language whose name sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray]:
        known = shared.value
        raw = data.tobytes()
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:])]
        spoken = [bool(known.languages and LETTER.search(text)) for text in texts]
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        rows = np.flatnonzero(spoken)
        if len(rows):
            grams, starts = hashed_ngrams([texts[k] for k in rows], known.weights.shape[1])
            # Of all languages only the best and the sum of chances, relative to it, are kept.
            best, most, total = np.zeros(len(rows), np.int64), np.full(len(rows), -np.inf), np.zeros(len(rows))
            for k, weights in enumerate(known.weights):
                evidence = sum(weights[row] for row in grams)
                own = np.add.reduceat(evidence, starts[:-1], dtype=np.float64) / sum(ORDERS) + known.priors[k]
                top = np.maximum(most, own)
                total = total * np.exp(most - top) + np.exp(own - top)
                best[own > most] = k
                most = top
            scores[rows] = 1 / total
            for row, k in zip(rows, best, strict=True):
                names[row] = known.languages[k]
        return names, scores

    return annotate(docs, {"lang_pred": T.StringType(), "lang_score": T.DoubleType()}, predict, keep)
