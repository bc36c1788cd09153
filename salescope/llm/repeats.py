"""Finding long passages that occur more than once in a corpus, without shipping the corpus.

A text is a sequence of units (words or bytes) and a *window* is every run of
``width`` units. The least hash of the short runs inside a window is its
*minimiser*; equal windows have equal minimisers, and consecutive windows
mostly share one, which makes them a single *stretch*. The search then goes:

1. Every stretch sends three hashes: its minimiser, a print of its content and
   the row it is from. Equal prints are whole repeats and need no text.
2. Only stretches whose minimiser also has other prints are packed as strings
   and travel to the bucket of their minimiser, where windows are compared.
3. The repeated spans of each row are joined to its text once more.

Hashes seen in many texts of a small sample come last in the order, so a
passage found everywhere is a minimiser only of windows that lie within it,
whose stretches are alike and shrink to one print. The sample changes which
bucket a window goes to, never the result. A minimiser that still has many
prints gets several buckets, each judging its share of the windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_dir
from .text import (BYTE_VALUES, blocks, ranges, span_hashes, strings, utf8, window_hashes,
                   window_least, word_hashes, words)

COMMON_BITS = 20
PLACE = np.uint64(1023)
BUCKET_PRINTS = 5_000
NO_ID = -2**63         # stands for a NULL id and sorts before all others


@dataclass(frozen=True)
class Units:
    """How to cut texts: ``width`` units a window, ``seed`` units a minimiser."""

    by_word: bool
    width: int
    seed: int

    def split(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Hash values of the units, their starts and ends in ``data``, and the first of each text."""
        if self.by_word:
            starts, ends, first = words(data, offsets)
            return word_hashes(data, starts, ends), starts, ends, first
        places = np.arange(len(data) + 1)
        return BYTE_VALUES[data], places[:-1], places[1:], offsets


def common_hashes(docs: DataFrame, units: Units, sample: int = 1000, longest: int = 20_000,
                  share: float = 0.004) -> np.ndarray:
    """Marks hashes of short runs that occur in at least ``share`` of up to ``sample`` texts."""
    texts = (docs.select("text").where(F.octet_length("text").between(1, longest))
             .select(F.xxhash64("text").alias("order"), "text").orderBy("order", "text")
             .limit(sample).toArrow())
    marks = np.zeros(1 << COMMON_BITS, bool)
    found = []
    for _, data, offsets in blocks(texts.select(["text"]).to_batches(), limit=1):
        found.append(np.unique(window_hashes(units.split(data, offsets)[0], units.seed)))
    if found:
        hashes, counts = np.unique(np.concatenate(found), return_counts=True)
        often = hashes[counts >= max(3, share * len(found))]
        marks[(often & np.uint64(len(marks) - 1)).astype(np.int64)] = True
    return marks


def stretches(units: Units, common: np.ndarray, data: np.ndarray,
              offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Minimiser, print, text number, first window, number of windows and whether the
    minimiser occurs more than once, for all stretches of a block."""
    values, _, _, first = units.split(data, offsets)
    hashes = window_hashes(values, units.seed)
    rank = (hashes >> np.uint64(1)) | (common[(hashes & np.uint64(len(common) - 1)).astype(np.int64)]
                                       .astype(np.uint64) << np.uint64(63))
    span = units.width - units.seed + 1
    place = np.arange(len(rank), dtype=np.uint64) & PLACE
    least = window_least((rank & ~PLACE) | place, span)
    most = window_least((rank & ~PLACE) | (PLACE - place), span)
    counts = np.maximum(np.diff(first) - units.width + 1, 0)
    starts = ranges(first[:-1], counts)
    owner = np.repeat(np.arange(len(counts)), counts)
    anchor = least[starts] & ~PLACE
    twice = (least[starts] & PLACE) + (most[starts] & PLACE) != PLACE
    fresh = np.ones(len(starts), bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
    begin = np.flatnonzero(fresh)
    if not len(begin):
        none = np.zeros(0, np.int64)
        return none, none, none, none, none, np.zeros(0, bool)
    size = np.diff(np.append(begin, len(starts)))
    content = span_hashes(values, starts[begin], starts[begin] + size - 1 + units.width)
    # One minimiser lies in at most ``span`` windows, so a longer stretch has another.
    several = np.logical_or.reduceat(twice, begin) | (size > span)
    return (anchor[begin].view(np.int64), content.view(np.int64), owner[begin],
            starts[begin] - first[owner[begin]], size, several)


def find_stretches(keyed: DataFrame, units: Units, common: np.ndarray, with_ids: bool) -> DataFrame:
    shared = keyed.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            anchor, content, owner, start, size, twice = stretches(units, shared.value, data, offsets)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(content), rows.column(0).take(pa.array(owner)),
                 rows.column(1).take(pa.array(owner)), pa.array(start.astype(np.int32)),
                 pa.array(size.astype(np.int32)), pa.array(twice)],
                names=["anchor", "print", "row", "doc_id", "start", "size", "twice"])

    own_id = F.coalesce("doc_id", F.lit(NO_ID)) if with_ids else F.lit(NO_ID)
    return keyed.select("row", own_id.alias("doc_id"), "text").mapInArrow(
        run, "anchor long, print long, row long, doc_id long, start int, size int, twice boolean")


Judge = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def repeated_spans(docs: DataFrame, units: Units, earlier_only: bool, judge: Judge) -> DataFrame:
    """Spans ``row, begin, end`` of units that lie in repeated windows.

    ``row`` is the ``row_key`` of a row of ``docs``. With ``earlier_only`` a window counts as repeated when it
    also starts in a smaller ``doc_id``, else when it starts anywhere else.
    ``judge(data, offsets, doc_ids, mine)`` decides for the windows of packed
    stretches, all that share a minimiser together.
    """
    keyed = docs.select(row_key().alias("row"), "doc_id", "text")
    spark, folder = docs.sparkSession, scratch_dir(docs.sparkSession, "stretches")
    find_stretches(keyed, units, common_hashes(keyed, units), earlier_only).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    origin = F.struct("doc_id") if earlier_only else F.struct("row", "start")
    prints = found.groupBy("anchor", "print").agg(
        F.min(origin).alias("first"), F.count("*").alias("copies"), F.max("twice").alias("inner"))
    variants = prints.groupBy("anchor").agg(F.count("*").alias("variants"), F.max("copies").alias("most"),
                                            F.max("inner").alias("any_inner"))
    alone = (F.col("variants") == 1) & (F.col("most") == 1)
    if not earlier_only:
        alone &= ~F.col("any_inner")
    known = prints.join(variants.where(~alone), "anchor").drop("most", "any_inner")
    marked = found.join(known, ["anchor", "print"])
    if earlier_only:
        whole = F.col("doc_id") > F.col("first.doc_id")
        opened = ~whole & (F.col("variants") > 1)
    else:
        whole = F.col("copies") > 1
        opened = (~whole | (origin == F.col("first"))) & ((F.col("variants") > 1) | F.col("inner"))
    parts = F.ceil(F.col("variants") / BUCKET_PRINTS).cast("int").alias("parts")
    (marked.select("row", "anchor", "start", "size", parts, whole.alias("whole"), opened.alias("opened"))
     .where("whole OR opened").write.parquet(f"{folder}/marked"))
    marked = spark.read.parquet(f"{folder}/marked")
    settled = marked.where("whole").select(
        "row", F.col("start").alias("begin"), (F.col("start") + F.col("size") - 1 + units.width).alias("end"))
    lists = (marked.where("opened").select("row", F.struct("anchor", "start", "size", "parts").alias("run"))
             .groupBy("row").agg(F.collect_list("run").alias("runs")))
    waiting = (pack_stretches(keyed.join(lists, "row"), units).repartition("anchor", "part")
               .sortWithinPartitions("anchor", "part"))
    return settled.union(judge_buckets(waiting, units, judge))


def pack_stretches(texts: DataFrame, units: Units) -> DataFrame:
    """Cut the opened stretches out of their texts, one copy for each part of their bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            values, begins, ends, first = units.split(data, offsets)
            runs = rows.column(3)
            owner = np.repeat(np.arange(len(runs)), np.diff(runs.offsets.to_numpy()))
            anchor, start, size, parts = (column.to_numpy().astype(np.int64)
                                          for column in runs.flatten().flatten())
            which, part = np.arange(len(parts)), np.zeros(len(parts), np.int64)
            wide = np.flatnonzero(parts > 1)
            if len(wide):
                hashes = window_hashes(values, units.width)
                used = [np.unique(hashes[first[owner[k]] + start[k]:][:size[k]] % np.uint64(parts[k]))
                        for k in wide]
                single = np.flatnonzero(parts == 1)
                which = np.concatenate((single, np.repeat(wide, [len(own) for own in used])))
                part = np.concatenate((part[single], *used)).astype(np.int64)
            left = first[owner[which]] + start[which]
            right = left + size[which] - 1 + units.width
            lengths = ends[right - 1] - begins[left]
            text = pa.array(owner[which])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[which]), pa.array(part.astype(np.int32)),
                 pa.array(parts[which].astype(np.int32)), rows.column(0).take(text), rows.column(1).take(text),
                 pa.array(start[which].astype(np.int32)), pa.array(size[which].astype(np.int32)),
                 strings(data[ranges(begins[left], lengths)], np.cumsum(lengths))],
                names=["anchor", "part", "parts", "row", "doc_id", "start", "size", "content"])

    return texts.select("row", F.coalesce("doc_id", F.lit(NO_ID)), "text", "runs").mapInArrow(
        run, "anchor long, part int, parts int, row long, doc_id long, start int, size int, content binary")


def judge_buckets(waiting: DataFrame, units: Units, judge: Judge, limit: int = 1 << 20) -> DataFrame:
    """Compare the windows of every bucket; small buckets are judged together."""

    def decide(table: pa.Table) -> pa.RecordBatch:
        rows = table.combine_chunks().to_batches()[0]
        data, offsets = utf8(rows.column(7))
        values, _, _, first = units.split(data, offsets)
        size = rows.column(6).to_numpy().astype(np.int64)
        parts = np.repeat(rows.column(2).to_numpy(), size).astype(np.uint64)
        owner = np.repeat(np.arange(len(size)), size)
        places = ranges(first[:-1], size)
        mine = np.ones(len(places), bool)
        if parts.max(initial=1) > 1:
            own = np.repeat(rows.column(1).to_numpy(), size)
            mine = window_hashes(values, units.width)[places] % parts == own.astype(np.uint64)
        kept = np.flatnonzero(mine)
        hit = kept[judge(data, values, places[kept], rows.column(4).to_numpy()[owner[kept]])]
        fresh = np.ones(len(hit), bool)
        fresh[1:] = (hit[1:] != hit[:-1] + 1) | (owner[hit[1:]] != owner[hit[:-1]])
        begin = np.flatnonzero(fresh)
        end = np.append(begin[1:], len(hit))[:len(begin)] - 1
        text = owner[hit[begin]]
        start = rows.column(5).to_numpy().astype(np.int64)[text] - first[text]
        return pa.RecordBatch.from_arrays(
            [rows.column(3).take(pa.array(text)), pa.array((places[hit[begin]] + start).astype(np.int32)),
             pa.array((places[hit[end]] + start + units.width).astype(np.int32))],
            names=["row", "begin", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            # A bucket may go on in the next batch, so the last one stays back.
            anchor, part = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            change = np.flatnonzero((anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])) + 1
            if held and (held[-1].column(0)[-1].as_py(), held[-1].column(1)[-1].as_py()) != (anchor[0], part[0]):
                change = np.concatenate(([0], change))
            ends = np.cumsum(np.diff(utf8(batch.column(7))[1]))
            begin = 0
            for stop in change:
                if size + (ends[stop - 1] if stop else 0) - (ends[begin - 1] if begin else 0) >= limit:
                    held.append(batch.slice(begin, stop - begin))
                    yield decide(pa.Table.from_batches(held))
                    held, size, begin = [], 0, stop
            held.append(batch.slice(begin))
            size += ends[-1] - (ends[begin - 1] if begin else 0)
        if held:
            yield decide(pa.Table.from_batches(held))

    return waiting.mapInArrow(run, "row long, begin int, end int")


def row_key() -> Column:
    """A hash of id and text that keeps rows with a repeated id apart."""
    return F.xxhash64(F.coalesce("doc_id", F.lit(NO_ID)), F.coalesce("text", F.lit("")))


def with_spans(docs: DataFrame, names: list[str], spans: DataFrame) -> DataFrame:
    """The columns ``names`` of ``docs`` and, last, the list of repeated spans (NULL: none)."""
    lists = spans.groupBy("row").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    own = docs.select(row_key().alias("row"), *[docs[name].alias(f"own {k}") for k, name in enumerate(names)])
    return own.join(lists, "row", "left").select(
        *[F.col(f"own {k}").alias(name) for k, name in enumerate(names)], "spans")


def span_marks(spans: pa.ListArray, first: np.ndarray) -> np.ndarray:
    """Marks the units that lie in the spans of their text."""
    places = spans.offsets.to_numpy()
    owner = np.repeat(np.arange(len(spans)), np.diff(places))
    begin, end = (column.to_numpy().astype(np.int64) for column in spans.flatten().flatten())
    steps = np.zeros(int(first[-1]) + 1, np.int64)
    np.add.at(steps, begin + first[owner], 1)
    np.add.at(steps, end + first[owner], -1)
    return np.cumsum(steps[:-1]) > 0
