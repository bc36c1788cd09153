"""Text quality scores from a small convolutional network over raw bytes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .frames import annotate

STEP = 256          # a chunk spans two steps, so neighbours overlap by half
WIDTH = 6           # bytes that a filter sees


@dataclass(frozen=True)
class ByteNetwork:
    """``filters[k, byte]`` is what a byte at place k of a window adds to every filter."""

    filters: np.ndarray
    hidden: np.ndarray
    output: np.ndarray

    @classmethod
    def fresh(cls, filters: int, hidden: int, seed: int) -> ByteNetwork:
        random = np.random.default_rng(seed)
        return cls(random.normal(0, 0.3, (WIDTH, 256, filters)).astype(np.float32),
                   random.normal(0, filters ** -0.5, (filters + 1, hidden)),
                   np.zeros(hidden + 1))


def padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts on whole steps, each followed by zero bytes for the last windows, and
    the number of steps of each; a text of any length fills at least one."""
    sizes = np.diff(offsets)
    steps = (sizes + WIDTH - 1 + STEP - 1) // STEP
    begins = np.cumsum(steps * STEP) - steps * STEP
    laid = np.zeros(int(steps.sum()) * STEP + WIDTH, np.uint8)
    laid[np.arange(len(data)) + np.repeat(begins - offsets[:-1], sizes)] = data
    return laid, steps


def strongest(network: ByteNetwork, laid: np.ndarray, ends: np.ndarray,
              batch: int = 128) -> tuple[np.ndarray, np.ndarray]:
    """Largest response of every filter in every step, and the place where it arises.

    The last places of a text are left out: their windows reach into the next one.
    """
    count = len(laid) // STEP
    filters = network.filters.shape[2]
    last = np.zeros(count, bool)
    last[ends - 1] = True
    values = np.empty((count, filters), np.float32)
    places = np.empty((count, filters), np.int64)
    for start in range(0, count, batch):
        stop = min(start + batch, count)
        span = slice(start * STEP, stop * STEP)
        response = network.filters[0][laid[span]]
        for k in range(1, WIDTH):
            response += network.filters[k][laid[span.start + k:span.stop + k]]
        response = response.reshape(stop - start, STEP, filters)
        response[last[start:stop], 1 - WIDTH:] = -np.inf
        places[start:stop] = response.argmax(axis=1)
        values[start:stop] = response.max(axis=1)
    return values, places + np.arange(count)[:, None] * STEP


def pooled(values: np.ndarray, places: np.ndarray,
           steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Responses, places and owners of all chunks: two steps each, or the only one of a text."""
    owner = np.repeat(np.arange(len(steps)), steps)
    first = np.flatnonzero(np.concatenate((owner[1:] == owner[:-1], [False]))
                           | np.repeat(steps == 1, steps))
    second = np.where(np.repeat(steps == 1, steps)[first], first, first + 1)
    later = values[second] > values[first]
    return (np.where(later, values[second], values[first]),
            np.where(later, places[second], places[first]), owner[first])


def forward(network: ByteNetwork, data: np.ndarray, offsets: np.ndarray) -> tuple:
    laid, steps = padded(data, offsets)
    values, places, owner = pooled(*strongest(network, laid, np.cumsum(steps)), steps)
    active = np.maximum(values, 0)
    starts = np.searchsorted(owner, np.arange(len(steps)))
    chunks = np.diff(np.append(starts, len(owner)))
    mean = np.add.reduceat(active, starts, axis=0, dtype=np.float64) / chunks[:, None]
    mean = np.column_stack((mean, np.ones(len(mean))))
    inner = np.column_stack((np.tanh(mean @ network.hidden), np.ones(len(mean))))
    chance = 1 / (1 + np.exp(-np.clip(inner @ network.output, -30, 30)))
    return chance, inner, mean, active, places, owner, chunks, laid


def fit(texts: list[bytes], labels: np.ndarray, filters: int = 16, hidden: int = 12,
        rounds: int = 12, batch: int = 32, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Train on labelled texts with Adam; only the windows that won a maximum get a gradient."""
    network = ByteNetwork.fresh(filters, hidden, seed)
    weights = [network.filters, network.hidden, network.output]
    means = [np.zeros(w.shape) for w in weights]
    squares = [np.zeros(w.shape) for w in weights]
    random, step = np.random.default_rng(seed), 0
    share = np.clip(labels.mean(), 0.02, 0.98) if len(labels) else 0.5
    network.output[-1] = np.log(share / (1 - share))
    for _ in range(rounds):
        order = random.permutation(len(texts))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            own = [texts[k] for k in rows]
            data = np.frombuffer(b"".join(own), np.uint8)
            offsets = np.concatenate(([0], np.cumsum([len(text) for text in own])))
            chance, inner, mean, active, places, owner, chunks, laid = forward(network, data, offsets)
            error = (chance - labels[rows]) / len(rows)
            back = np.outer(error, network.output[:-1]) * (1 - inner[:, :-1] ** 2)
            pulled = (back @ network.hidden[:-1].T / chunks[:, None])[owner] * (active > 0)
            slopes = [np.zeros(network.filters.shape), mean.T @ back, inner.T @ error]
            column = np.broadcast_to(np.arange(filters), places.shape)
            for k in range(WIDTH):
                np.add.at(slopes[0][k], (laid[places + k], column), pulled)
            step += 1
            for weight, slope, m, v in zip(weights, slopes, means, squares, strict=True):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope ** 2 - v)
                weight -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return network


def train(docs: DataFrame, labels: DataFrame, sample: int = 2500, longest: int = 20_000) -> ByteNetwork:
    """Fit the network on ``labels.quality`` (0 or 1) for the texts of ``docs``.

    Learns from at most ``sample`` labelled documents of at most ``longest``
    bytes, the first by a hash of their id, so the sample's size is bounded
    and every run takes the same one. Rows with a NULL text, id or label, or
    with both labels, teach nothing.
    """
    marks = (labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id")
             .agg(F.min("quality").alias("label"), F.max("quality").alias("other"))
             .where("label = other").select("doc_id", "label"))
    # Ids and lengths choose the sample; only its texts are gathered.
    short = docs.where(F.octet_length("text") <= longest)
    chosen = (short.select("doc_id").join(marks, "doc_id").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (short.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .dropDuplicates(["doc_id", "text"]).toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")]))
    texts = [text.encode() for text in rows["text"].to_pylist()]
    return fit(texts, rows["label"].to_numpy().astype(float))


def score(docs: DataFrame, network: ByteNetwork, keep: list[str] | None = None) -> DataFrame:
    """Append ``quality_score``, the probability of label 1, for every whole text.

    A NULL text counts as an empty one, which has a score like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    return annotate(docs, {"quality_score": T.DoubleType()},
                    lambda data, offsets: [forward(shared.value, data, offsets)[0]], keep)
