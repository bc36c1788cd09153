"""Finding test items in training documents: n-gram seeds and Smith-Waterman alignment."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .repeats import row_key
from .text import BASE, LOWER, blocks, ranges, window_hashes, word_hashes, words

PLAIN = LOWER.copy()
PLAIN[[k for k in range(128) if not chr(k).isalnum()]] = ord(" ")
MATCH, MISMATCH, GAP = 2, -1, -1


@dataclass(frozen=True)
class Items:
    """Words of the items one after another, and their seeds sorted by hash."""

    names: np.ndarray
    words: np.ndarray
    first: np.ndarray
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_place: np.ndarray


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes without case and ASCII punctuation, and the first of each text."""
    data = PLAIN[data]
    starts, ends, first = words(data, offsets)
    return word_hashes(data, starts, ends), first


class Screen:
    """Looks hashes up among sorted seeds; a table of bits turns most others away first."""

    def __init__(self, seeds: np.ndarray):
        self.seeds = seeds
        self.bits = np.zeros(1 << 22, bool)
        self.bits[(seeds >> np.uint64(42)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the hashes that are seeds, and the first such seed."""
        places = np.flatnonzero(self.bits[(hashes >> np.uint64(42)).astype(np.int64)])
        number = np.searchsorted(self.seeds, hashes[places])
        same = self.seeds[np.minimum(number, len(self.seeds) - 1)] == hashes[places]
        return places[same], number[same]


def prepare(items: pa.Table, width: int) -> Items:
    """The items with all their n-grams as seeds: an edit may have spared any of them."""
    parts = [(plain_words(data, offsets)) for _, data, offsets in blocks(items.to_batches())]
    tokens = np.concatenate([part[0] for part in parts])
    first = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(part[1]) for part in parts]))))
    counts = np.maximum(np.diff(first) - width + 1, 0)
    place = ranges(first[:-1], counts)
    item = np.repeat(np.arange(len(counts)), counts)
    seeds = window_hashes(tokens, width)[place]
    order = np.argsort(seeds, kind="stable")
    return Items(items.column("item_id").to_numpy(), tokens, first, seeds[order], item[order],
                 (place - first[item])[order])


def portions(sizes: np.ndarray, limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Cut a sequence into runs ``start, stop`` of at most ``limit`` in total; a larger part stands alone."""
    totals, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = int(np.searchsorted(totals, totals[start] - sizes[start] + limit, side="right"))
        yield start, max(stop, start + 1)
        start = max(stop, start + 1)


def shared_words(queries: np.ndarray, query_sizes: np.ndarray, passages: np.ndarray,
                 passage_sizes: np.ndarray) -> np.ndarray:
    """How many words of each query its passage has anywhere, which no alignment can exceed."""
    pair = np.arange(len(query_sizes), dtype=np.uint64) * np.uint64(BASE)
    owner = np.repeat(np.arange(len(query_sizes)), query_sizes)
    found = np.isin(queries ^ pair[owner], passages ^ np.repeat(pair, passage_sizes))
    return np.bincount(owner[found], minlength=len(query_sizes))


def align(queries: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Smith-Waterman scores of many word sequences, row by row against their passages.

    Shorter queries are padded with 0 and shorter passages with 1. Gaps cost the
    same for every word, so the best one along a row is a running maximum.
    """
    count, reach = passages.shape
    slope = -GAP * np.arange(reach + 1, dtype=np.int32)
    above = np.zeros((count, reach + 1), np.int32)
    best = np.zeros(count, np.int32)
    for column in range(queries.shape[1]):
        now = np.zeros_like(above)
        step = np.where(passages == queries[:, column, None], MATCH, MISMATCH)
        np.maximum(above[:, :-1] + step, above[:, 1:] + GAP, out=now[:, 1:])
        np.maximum(now, 0, out=now)
        above = np.maximum.accumulate(now + slope, axis=1) - slope
        best = np.maximum(best, above.max(axis=1))
    return best


def contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 3, least_score: float = 0.5,
                 block_bytes: int = 4 << 20) -> DataFrame:
    """``row, doc_id, item_id, score``: the documents that hold a copy of a test item.

    ``score`` is the item's best local alignment with a passage of the document,
    as a share of that of an exact copy; pairs below ``least_score`` are left
    out. Case and punctuation do not count. A passage is aligned when it has any
    ``width`` consecutive words of the item and enough of its words to reach that
    score. NULL or empty texts match nothing, and neither do items of fewer than
    ``width`` words.
    The items are taken in blocks of about ``block_bytes``, each against all documents.
    """
    items = benchmark.where(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select(
        F.col("item_id").cast("long"), "text").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-total // block_bytes))
    found = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").toArrow()
        if own.num_rows:
            more = matches(docs, prepare(own, width), width, least_score)
            found = more if found is None else found.union(more)
    if found is None:
        return docs.sparkSession.createDataFrame([], "row long, doc_id long, item_id long, score double")
    return found.groupBy("row", "doc_id", "item_id").agg(F.max("score").alias("score"))


def matches(docs: DataFrame, items: Items, width: int, least_score: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        distinct = np.unique(known.seeds)
        screen = Screen(distinct)
        left = np.searchsorted(known.seeds, distinct)
        many = np.diff(np.append(left, len(known.seeds)))
        for rows, data, offsets in blocks(batches):
            tokens, first = plain_words(data, offsets)
            if len(tokens) < width or not len(distinct):
                continue
            place, number = screen.find(window_hashes(tokens, width))
            text = np.searchsorted(first, place, side="right") - 1
            inside = place + width <= first[text + 1]
            place, number, text = place[inside], number[inside], text[inside]
            work = np.bincount(text, many[number], len(first) - 1)
            for start, stop in portions(work):
                own = slice(*np.searchsorted(text, (start, stop)))
                seed = ranges(left[number[own]], many[number[own]])
                begin = np.repeat(place[own], many[number[own]]) - known.seed_place[seed]
                owner, item, scores = best_scores(
                    known, tokens, first, np.repeat(text[own], many[number[own]]), known.seed_item[seed],
                    begin, least_score)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(owner)), rows.column(1).take(pa.array(owner)),
                     pa.array(known.names[item]), pa.array(scores)],
                    names=["row", "doc_id", "item_id", "score"])

    return docs.select(row_key().alias("row"), "doc_id", "text").mapInArrow(
        run, "row long, doc_id long, item_id long, score double")


def best_scores(known: Items, tokens: np.ndarray, first: np.ndarray, text: np.ndarray, item: np.ndarray,
                begin: np.ndarray, least_score: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, item and score of the passages that reach ``least_score``; each seed found
    has its text, its item and where in ``tokens`` that item would begin."""
    sizes = np.diff(known.first)
    # Each inserted or missing word costs half a match, which bounds how far the seeds of one
    # copy stray from its diagonal.
    order = np.lexsort((begin, item, text))
    text, item, begin = text[order], item[order], begin[order]
    slack = np.ceil(MATCH / -GAP * (1 - least_score) * sizes[item]).astype(np.int64)
    fresh = np.ones(len(text), bool)
    fresh[1:] = ((text[1:] != text[:-1]) | (item[1:] != item[:-1])
                 | (begin[1:] - begin[:-1] > slack[1:]))
    head = np.flatnonzero(fresh)
    last = np.append(head[1:], len(text))[:len(head)] - 1
    text, item, slack = text[head], item[head], slack[head]
    low = np.maximum(begin[head] - slack, first[text])
    high = np.minimum(begin[last] + sizes[item] + slack, first[text + 1])
    # Long runs of hits are aligned in pieces that overlap by the longest possible copy.
    reach = sizes[item] + slack
    pieces = np.maximum(-(-(high - low - reach) // (4 * reach)), 1)
    text, item, high, reach = (np.repeat(own, pieces) for own in (text, item, high, reach))
    low = np.repeat(low, pieces) + 4 * reach * ranges(np.zeros(len(pieces), np.int64), pieces)
    high = np.minimum(low + 5 * reach, high)
    likely = np.zeros(len(low), bool)
    for start, stop in portions(sizes[item] + high - low):
        own = slice(start, stop)
        words_in = shared_words(known.words[ranges(known.first[item[own]], sizes[item[own]])], sizes[item[own]],
                                tokens[ranges(low[own], (high - low)[own])], (high - low)[own])
        likely[own] = words_in >= least_score * sizes[item[own]]
    text, item, low, high = text[likely], item[likely], low[likely], high[likely]
    scores = np.zeros(len(text))
    by_size = np.lexsort((high - low, sizes[item]))
    for start in range(0, len(by_size), 256):
        some = by_size[start:start + 256]
        scores[some] = align(padded(known.words, known.first[item[some]], sizes[item[some]], 0),
                             padded(tokens, low[some], high[some] - low[some], 1))
    scores /= MATCH * np.maximum(sizes[item], 1)
    good = np.flatnonzero(scores >= least_score)
    return text[good], item[good], scores[good]


def padded(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, filler: int) -> np.ndarray:
    """Rows of the given pieces of ``values``, filled up to the longest."""
    table = np.full((len(starts), int(sizes.max(initial=1))), filler, np.uint64)
    table[np.arange(table.shape[1]) < sizes[:, None]] = values[ranges(starts, sizes)]
    return table
