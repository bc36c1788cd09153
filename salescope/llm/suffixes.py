"""Removing long repeated byte strings with suffix arrays, one bucket of suffixes at a time.

A bucket's suffixes are sorted by their first eight bytes. Longer ties are
resolved by ranks that are computed beforehand for a sample of places only: the
places whose remainder modulo ``PERIOD`` lies in a difference cover. For any two
places some shift below ``PERIOD`` leads both to the sample, so two suffixes
compare by eight bytes and one pair of ranks. Memory thus stays in proportion to
the bucket, however long the repeats are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .repeats import Units, repeated_spans, span_marks, with_spans
from .text import blocks, strings

PERIOD = 8
COVER = np.array([0, 1, 2, 4])
SLOT = np.full(PERIOD, -1)
SLOT[COVER] = np.arange(len(COVER))
IN_COVER = SLOT >= 0
SHIFT = np.array([[next(k for k in range(PERIOD) if IN_COVER[(a + k) % PERIOD] and IN_COVER[(b + k) % PERIOD])
                   for b in range(PERIOD)] for a in range(PERIOD)])


def first_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes at every place as one number that sorts as they do."""
    size = len(text) - PERIOD + 1
    keys = np.zeros(size, np.uint64)
    for k in range(PERIOD):
        keys <<= np.uint64(8)
        keys |= text[k:k + size]
    return keys


def cover_ranks(keys: np.ndarray, depth: int) -> list[np.ndarray]:
    """Ranks of the sampled suffixes by their first 8, 16, 32 ... bytes, up to ``depth`` or more.

    Place ``p`` of the sample has number ``p // PERIOD * len(COVER) + SLOT[p % PERIOD]``,
    so a step of ``PERIOD`` bytes is one of ``len(COVER)`` numbers.
    """
    size = len(keys) // PERIOD * len(COVER)
    own = keys[(np.arange(len(keys) // PERIOD)[:, None] * PERIOD + COVER).ravel()]
    order = np.argsort(own, kind="stable")
    slots = np.arange(size)
    first = np.concatenate(([True], own[order[1:]] != own[order[:-1]]))
    rank = np.empty(size, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, slots, 0))
    levels, reach = [rank], PERIOD
    while reach < depth:
        alone = first & np.append(first[1:], True)
        order, slots = order[~alone], slots[~alone]
        after = order + reach // PERIOD * len(COVER)
        follow = np.where(after < size, rank[np.minimum(after, size - 1)], -1)
        group = rank[order]
        again = np.lexsort((follow, group))
        order, follow, group = order[again], follow[again], group[again]
        first = np.ones(len(order), bool)
        first[1:] = (group[1:] != group[:-1]) | (follow[1:] != follow[:-1])
        rank = rank.copy()
        rank[order] = slots[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
        levels.append(rank)
        reach *= 2
    return levels


def repeated_places(text: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """Marks the ``places`` whose next ``depth`` bytes also start at another of them.

    ``depth`` is at least 24, and ``text`` reaches that far beyond every place.
    """
    text = np.concatenate((text, np.zeros(4 * PERIOD - len(text) % PERIOD, np.uint8)))
    keys = first_bytes(text)
    levels = cover_ranks(keys, depth)
    deepest = levels[-1]
    number = lambda at: at // PERIOD * len(COVER) + SLOT[at % PERIOD]
    shift = lambda one, two: SHIFT[one % PERIOD, two % PERIOD]

    order = places[np.argsort(keys[places], kind="stable")]
    starts = keys[order]
    group = np.maximum.accumulate(np.where(np.concatenate(([True], starts[1:] != starts[:-1])),
                                           np.arange(len(order)), 0))
    active = np.arange(len(order))
    while len(active):
        # Each group splits around its middle suffix into smaller, equal and larger ones.
        head = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        size = np.diff(np.append(head, len(group)))
        tied = np.repeat(size > 1, size)
        active, group = active[tied], group[tied]
        if not len(active):
            break
        head = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        size = np.diff(np.append(head, len(group)))
        own = order[active]
        pivot = np.repeat(own[head + size // 2], size)
        step = shift(own, pivot)
        side = np.sign(deepest[number(own + step)] - deepest[number(pivot + step)])
        again = np.lexsort((side, group))
        order[active] = own[again]
        side, group = side[again], group[again]
        fresh = np.concatenate(([True], (group[1:] != group[:-1]) | (side[1:] != side[:-1])))
        group = active[np.maximum.accumulate(np.where(fresh, np.arange(len(active)), 0))]
        active, group = active[side != 0], group[side != 0]

    # Neighbours share ``depth`` bytes if the first eight, two overlapping blocks from the
    # next sampled place on, and the last eight agree.
    one, two = order[:-1], order[1:]
    level = ((depth - PERIOD + 1) // PERIOD).bit_length() - 1
    block = PERIOD << level
    second = (depth - PERIOD + 1 - block) // PERIOD * PERIOD
    same = np.flatnonzero(keys[one] == keys[two])
    same = same[keys[one[same] + depth - PERIOD] == keys[two[same] + depth - PERIOD]]
    for offset in (0, second):
        a, b = one[same], two[same]
        step = shift(a, b) + offset
        same = same[levels[level][number(a + step)] == levels[level][number(b + step)]]
    marks = np.zeros(len(text), bool)
    marks[one[same]] = True
    marks[two[same]] = True
    return marks[places]


def remove_repeats(docs: DataFrame, width: int = 400, seed: int = 32) -> DataFrame:
    """Drop every byte in a string of ``width`` bytes that also starts anywhere else.

    Returns ``doc_id``, ``kept`` (the bytes left), ``n_bytes`` (before),
    ``n_removed`` and ``n_spans`` (maximal removed runs), one row per row of
    ``docs``. The same text in two rows, or twice in one, counts as elsewhere,
    and overlapping repeats count too. Strings never reach across texts and are
    judged on the input. A NULL text is an empty one.
    """
    def judge(data: np.ndarray, values: np.ndarray, places: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return np.flatnonzero(repeated_places(data, places, width)) if len(places) else places

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            drop = span_marks(rows.column(2), offsets)
            begins = drop.copy()
            begins[1:] &= ~drop[:-1]
            heads = offsets[:-1][np.diff(offsets) > 0]
            begins[heads] = drop[heads]
            sums = lambda marks: np.diff(np.concatenate(([0], np.cumsum(marks)))[offsets])
            removed = sums(drop)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), strings(data[~drop], np.cumsum(np.diff(offsets) - removed)),
                 pa.array(np.diff(offsets)), pa.array(removed), pa.array(sums(begins))],
                names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    spans = repeated_spans(docs, Units(False, width, seed), False, judge)
    return with_spans(docs, ["doc_id", "text"], spans).mapInArrow(
        run, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
