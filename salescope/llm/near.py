"""Near-duplicate documents by Jaccard similarity of word shingles, with a token-group matrix."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_dir
from .components import components
from .repeats import row_key
from .text import LOWER, blocks, mix, ranges, span_hashes, word_hashes, words

ROWS = 5
MISS_CHANCE = 1e-10
GROUP = 64
GUIDES = 16
SALTS = 64
MARK_BITS = 1 << 27
BITMAP_BITS = 1 << 15


def shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's shingles, and where each text starts.

    A text with fewer than ``width`` words has its whole sequence as one.
    """
    data = LOWER[data]
    starts, ends, first = words(data, offsets)
    size = np.diff(first)
    counts = np.where(size >= width, size - width + 1, np.minimum(size, 1))
    begins = ranges(first[:-1], counts)
    owner = np.repeat(np.arange(len(size)), counts)
    hashes = span_hashes(word_hashes(data, starts, ends), begins, np.minimum(begins + width, first[owner + 1]))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.searchsorted(owner[fresh], np.arange(len(offsets)))


def band_count(percent: int) -> int:
    """Bands that two sets of this similarity miss altogether with at most ``MISS_CHANCE``."""
    return math.ceil(math.log(MISS_CHANCE) / math.log(1 - (percent / 100) ** ROWS))


def sketch(docs: DataFrame, width: int, percent: int, exact: bool = False) -> DataFrame:
    """Per row: its key, the size and a hash of its shingle set, and keys of its bands.

    A band joins the least of ``ROWS`` reorderings of the shingles. With ``exact``
    the keys are the set's least shingles instead, so many that two sets of this
    similarity must share one: more than the rest of a set is too little overlap.
    """
    bands = band_count(percent)
    factors = np.random.default_rng(5).integers(2**31, size=bands * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def record(rows: pa.RecordBatch, size: np.ndarray, whole: np.ndarray, counts: np.ndarray,
               keys: np.ndarray) -> pa.RecordBatch:
        lists = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [rows.column(0), rows.column(1), pa.array(size), pa.array(whole.view(np.int64)),
             pa.ListArray.from_arrays(pa.array(lists), pa.array(keys.view(np.int64)))],
            names=["row", "doc_id", "n_shingles", "set", "bands"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            hashes, first = shingles(data, offsets, width)
            size = np.diff(first)
            whole = np.zeros(len(size), np.uint64)
            full = np.flatnonzero(size)
            if len(full):
                whole[full] = mix(np.add.reduceat(mix(hashes), first[:-1][full]) + size[full].astype(np.uint64))
            if exact:
                counts = np.where(size > 0, size - -(-percent * size // 100) + 1, 0)
                yield record(rows, size, whole, counts, hashes[ranges(first[:-1], counts)])
                continue
            keys = np.zeros((len(full), bands), np.uint64)
            if len(full):
                starts = first[:-1][full]
                high = (hashes >> np.uint64(32)).astype(np.uint32)
                for k, factor in enumerate(factors):
                    least = np.minimum.reduceat(high * factor, starts)
                    keys[:, k // ROWS] = mix(keys[:, k // ROWS] + least + np.uint64(k + 1))
            yield record(rows, size, whole, np.where(size > 0, bands, 0), keys.ravel())

    return docs.select(row_key().alias("row"), "doc_id", "text").mapInArrow(
        run, "row long, doc_id long, n_shingles long, set long, bands array<long>")


def links_within(hashes: np.ndarray, first: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of a bucket whose similarity reaches ``percent``.

    Sets are sorted by their least shingle, which brings similar ones together,
    and cut into groups. The matrix has a row for the union of each group, so
    one lookup bounds how much a set shares with any member; only groups that
    could hold a partner outside the set's component are opened.
    """
    size = np.diff(first)
    count = len(size)
    tokens, terms = np.unique(hashes, return_inverse=True)
    order = np.argsort(hashes[first[:-1]], kind="stable")
    place = ranges(first[:-1][order], size[order])
    terms, size = terms[place], size[order]
    first = np.concatenate(([0], np.cumsum(size)))
    heads = np.arange(0, count, GROUP)
    unions = np.zeros((len(heads), len(tokens)), bool)
    for k, head in enumerate(heads):
        unions[k, terms[first[head]:first[min(head + GROUP, count)]]] = True
    smallest, largest = np.minimum.reduceat(size, heads), np.maximum.reduceat(size, heads)
    component, found = np.arange(count), []
    present = np.zeros(len(tokens), bool)
    for query in range(count):
        own = terms[first[query]:first[query + 1]]
        near = np.flatnonzero((heads <= query) & (100 * largest >= percent * size[query])
                              & (percent * smallest <= 100 * size[query]))
        shared = unions[np.ix_(near, own)].sum(axis=1)
        near = near[(100 + percent) * shared >= percent * (size[query] + smallest[near])]
        present[own] = True
        for head in heads[near]:
            stop = min(head + GROUP, query)
            other = np.flatnonzero(component[head:stop] != component[query]) + head
            if not len(other):
                continue
            overlap = np.add.reduceat(present[terms[first[head]:first[stop]]].astype(np.int64),
                                      first[head:stop] - first[head])[other - head]
            for match in other[(100 + percent) * overlap >= percent * (size[query] + size[other])]:
                if component[match] != component[query]:
                    found.append((int(order[query]), int(order[match])))
                    component[component == component[match]] = component[query]
        present[own] = False
    return found


def likely_in(table: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of ``table`` whose key ``row`` is in ``rows``, and few others.

    Keys are marked in bitmaps of a fixed size, which every task gets, so that the
    other rows need not be shuffled to a join with ``rows``.
    """
    spot = F.pmod("row", F.lit(MARK_BITS))
    part, bit = F.floor(spot / BITMAP_BITS), spot % BITMAP_BITS
    marks = rows.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (table.withColumn("part", part).join(F.broadcast(marks), "part")
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).drop("part", "marks"))


def verified_links(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a, b`` between sets of the same bucket; rows come as bucket, set and text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, names, sets = None, [], []

        def solve() -> pa.RecordBatch:
            first = np.concatenate(([0], np.cumsum([len(own) for own in sets])))
            pairs = links_within(np.concatenate(sets), first, percent) if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([names[pair[k]] for pair in pairs], pa.int64()) for k in range(2)], names=["a", "b"])

        for rows, data, offsets in blocks(batches):
            hashes, first = shingles(data, offsets, width)
            keys = zip(*(rows.column(k).to_pylist() for k in range(3)), strict=True)
            for k, (key, name) in enumerate(zip(keys, rows.column(3).to_pylist(), strict=True)):
                if key != bucket:
                    if len(sets) > 1:
                        yield solve()
                    bucket, names, sets = key, [], []
                names.append(name)
                sets.append(hashes[first[k]:first[k + 1]])
        if len(sets) > 1:
            yield solve()

    return texts.select("leader", "one", "two", "set", "text").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 4, percent: int = 85, bucket_rows: int = 1000,
                    bucket_shingles: int = 500_000, exact: bool = False) -> DataFrame:
    """``row, doc_id, n_shingles, component_id, first_row`` for every row of ``docs``.

    ``first_row`` is the key of the group's row with the smallest id, the one to
    keep of each group. Rows link when ``100 * intersection >= percent * union`` of their shingle
    sets; ``component_id`` is the smallest ``doc_id`` reachable by links.
    Texts without words, and NULL texts, link with nothing. A NULL id is never
    the smallest unless all are NULL.

    Equal sets count as one. Sets that share a band meet in the bucket of the
    smallest set with that band, where links are verified on whole texts. ``exact``
    finds every link for certain instead of missing one in 1e10, at a cost that
    grows with the length of texts and with phrases that unlike texts share.

    A bucket beyond its limits is cut into blocks. Each is linked within itself
    and with a few guides that visit all blocks, which ties most of a large group
    together. Only sets that are still apart from the bucket's largest group then
    meet the other blocks.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "near-duplicates")

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = kept(sketch(docs, width, percent, exact), "rows")
    bands = rows.select("set", F.explode("bands").alias("band"))
    leaders = bands.groupBy("band").agg(F.min("set").alias("leader"), F.max("set").alias("last")).where("leader <> last")
    one = rows.where("n_shingles > 0").groupBy("set").agg(F.min("row").alias("row"), F.max("n_shingles").alias("size"))
    meetings = kept(bands.join(leaders.drop("last"), "band").select("set", "leader").distinct().join(one, "set")
                    .withColumn("salt", F.pmod("set", F.lit(SALTS)).cast("int")), "meetings")

    def pieces(count: Column, size: Column) -> Column:
        return F.greatest(F.ceil(count / bucket_rows), F.ceil(size / bucket_shingles)).cast("int")

    def salted(buckets: DataFrame) -> DataFrame:
        """One row per salt, so that the sets of a large bucket find it in many tasks."""
        return buckets.select("*", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))

    def linked(places: DataFrame, name: str) -> DataFrame:
        """Verified links between the sets placed in the same ``leader, one, two``."""
        lists = places.groupBy("row").agg(F.first("set").alias("set"),
                                          F.collect_list(F.struct("leader", "one", "two")).alias("places"))
        texts = (likely_in(docs.select(row_key().alias("row"), "text"), places.select("row"))
                 .join(lists, "row").dropDuplicates(["row"])
                 .select("set", "text", F.explode("places").alias("place")).select("place.*", "set", "text")
                 .repartition("leader", "one", "two").sortWithinPartitions("leader", "one", "two"))
        return kept(verified_links(texts, width, percent), name)

    large = (meetings.groupBy("leader").agg(F.count("*").alias("sets"), pieces(F.count("*"), F.sum("size")).alias("blocks"))
             .where("blocks > 1"))
    guide = F.pmod(F.xxhash64("set"), F.greatest(F.lit(1), F.floor(F.col("sets") / GUIDES))) == 0
    block = (F.when(F.col("blocks").isNull(), F.array(F.lit(0)))
             .when(guide, F.sequence(F.lit(0), F.col("blocks") - 1))
             .otherwise(F.array(F.pmod("set", F.col("blocks")).cast("int"))))
    places = (meetings.join(salted(large), ["leader", "salt"], "left")
              .select("leader", "set", "row", F.explode(block).alias("one")).withColumn("two", F.col("one")))
    roots = components(linked(places, "links"))

    inside = (meetings.join(salted(large), ["leader", "salt"]).join(roots, F.col("set") == F.col("node"), "left")
              .select("leader", "salt", "set", "row", "size", F.coalesce("root", "set").alias("root")))
    groups = inside.groupBy("leader", "root").agg(F.count("*").alias("sets"), F.sum("size").alias("size"))
    split = (groups.groupBy("leader").agg(F.max(F.struct("sets", "size", "root")).alias("main"),
                                           F.sum("sets").alias("sets"), F.sum("size").alias("size"))
             .where("sets > main.sets")
             .select("leader", F.col("main.root").alias("main"),
                     pieces(F.col("sets") - F.col("main.sets"), F.col("size") - F.col("main.size")).alias("apart"),
                     pieces(F.col("main.sets"), F.col("main.size")).alias("together")))
    if not split.isEmpty():
        alone = F.col("root") != F.col("main")
        own = F.when(alone, F.pmod("set", F.col("apart"))).otherwise(F.col("apart") + F.pmod("set", F.col("together")))
        others = F.sequence(F.lit(0), F.col("apart") - 1 + F.when(alone, F.col("together")).otherwise(0))
        places = (inside.join(salted(split), ["leader", "salt"])
                  .select("leader", "set", "row", own.cast("int").alias("own"), F.explode(others).alias("other"))
                  .select("leader", "set", "row", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")))
        roots = components(linked(places, "more-links").union(roots.select("node", "root")))
    members = rows.where("n_shingles > 0").join(roots, rows["set"] == roots["node"], "left").select(
        "row", "doc_id", "n_shingles", F.coalesce("root", "set").alias("root"),
        F.pmod("row", F.lit(SALTS)).alias("salt"))
    named_first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    # The smallest row of a group reaches its members by salt, so that a large group is spread over many tasks.
    least = (members.groupBy("root", "salt").agg(F.min(named_first).alias("least"))
             .groupBy("root").agg(F.min("least").alias("least"), F.collect_set("salt").alias("salts"))
             .select("root", "least", F.explode("salts").alias("salt")))
    return members.join(least, ["root", "salt"]).select(
        "row", "doc_id", "n_shingles", F.col("least.doc_id").alias("component_id"), F.col("least.row").alias("first_row")).union(
        rows.where("n_shingles = 0").select("row", "doc_id", "n_shingles", "doc_id", "row"))
