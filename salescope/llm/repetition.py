"""Quality rules on repetition, from a suffix array over the words of each text."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .frames import annotate
from .text import covered, word_hashes, words

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
WHITE = " \t\n\v\f\r"


def suffix_ranks(values: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Ranks of the suffixes of several sequences by their first 1, 2, 4 ... values.

    ``values`` holds the sequences one after another and ``ends`` the end of
    the sequence that each place belongs to. Equal ranks at level k mean equal
    ``2**k`` values in the same sequence; the last level has no equal ranks.
    """
    size = len(values)
    order = np.lexsort((values, ends))
    first = np.ones(size, bool)
    first[1:] = (values[order[1:]] != values[order[:-1]]) | (ends[order[1:]] != ends[order[:-1]])
    levels, reach, slots = [], 1, np.arange(size)
    rank = np.empty(size, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, slots, 0))
    while True:
        levels.append(rank)
        last = np.ones(len(first), bool)
        last[:-1] = first[1:]
        tied = ~(first & last)
        if not tied.any():
            return levels
        order, slots = order[tied], slots[tied]
        after = order + reach
        inside = after < ends[order]
        follow = np.full(len(order), -1, np.int64)
        follow[inside] = rank[after[inside]]
        group = rank[order]
        again = np.lexsort((follow, group))
        order, follow, group = order[again], follow[again], group[again]
        first = np.ones(len(order), bool)
        first[1:] = (group[1:] != group[:-1]) | (follow[1:] != follow[:-1])
        rank = rank.copy()
        rank[order] = slots[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
        reach *= 2


def longest_repeats(values: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a repeated run of ``least`` values (a power of two) or more starts,
    and the length of the longest run that starts there and anywhere else in its sequence.

    Neighbours in suffix order share the longest prefixes, so the depth of a
    suffix's interval is the larger common prefix with its two neighbours.
    """
    levels = suffix_ranks(values, ends)
    level = least.bit_length() - 1
    if level >= len(levels):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.empty(len(values), np.int64)
    order[levels[-1]] = np.arange(len(values))
    near = np.flatnonzero(levels[level][order[1:]] == levels[level][order[:-1]])
    one, two = order[near], order[near + 1]
    inside = np.maximum(one, two) + least <= ends[one]
    near, one, two = near[inside], one[inside], two[inside]
    common = np.zeros(len(near), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = one + common, two + common
        fits = np.flatnonzero(np.maximum(a, b) + (1 << k) <= ends[one])
        common[fits[levels[k][a[fits]] == levels[k][b[fits]]]] += 1 << k
    depth = np.zeros(len(values), np.int64)
    np.maximum.at(depth, one, common)
    np.maximum.at(depth, two, common)
    places = np.flatnonzero(depth)
    return places, depth[places]


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    return len(lines) - len(set(lines))


def measure(docs: DataFrame, window: int = 8, keep: list[str] | None = None) -> DataFrame:
    """Append repetition measures of every text: word, symbol and line counts, the words
    in repeated runs of ``window`` words or more, their share of the word characters, and
    the longest repeated run in words. ``window`` is a power of two.

    A NULL or empty text has zeros everywhere. Runs may overlap themselves.
    """

    def run(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        starts, ends, first = words(data, offsets)
        counts = np.diff(first)
        sums = lambda marks: np.diff(np.concatenate(([0], np.cumsum(marks)))[offsets])
        letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        sizes = letters[ends] - letters[starts]
        text_ends = np.repeat(first[1:], counts)
        places, depth = longest_repeats(word_hashes(data, starts, ends), text_ends, window)
        again = covered(places, places + depth, len(starts))
        per_text = lambda numbers: np.diff(np.concatenate(([0], np.cumsum(numbers)))[first])
        longest = np.zeros(len(counts), np.int64)
        np.maximum.at(longest, np.searchsorted(first, places, side="right") - 1, depth)
        raw = data.tobytes()
        lines = [repeated_lines(raw[a:b].decode("utf-8", "replace"))
                 for a, b in zip(offsets[:-1], offsets[1:])]
        characters = per_text(sizes)
        return [counts, characters, sums(SYMBOLS[data]), lines, per_text(again),
                per_text(np.where(again, sizes, 0)) / np.maximum(characters, 1), longest]

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    fields = {name: T.LongType() for name in names}
    return annotate(docs, fields | {"repeat_share": T.DoubleType(), "longest_repeat": T.LongType()},
                    run, keep)


def passes(max_share: float = 0.3, max_longest: int = 100):
    """Condition on the measures: repeated runs cover at most ``max_share`` of the word
    characters, and none is longer than ``max_longest`` words, however long the text is."""
    return (F.col("repeat_share") <= max_share) & (F.col("longest_repeat") <= max_longest)
