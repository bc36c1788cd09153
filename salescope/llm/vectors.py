"""Near-duplicate vectors by cosine, found with cross-polytope hashing."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_dir
from .components import components
from .text import mix

PROBES = 8
CROWD = 0.05
BLOCK_ROWS = 1024


def finite(vector: str) -> Column:
    """Whether a vector is there and holds neither NULL nor a non-finite component."""
    large = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < large)), F.lit(False))


def matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones end in zeros."""
    first = vectors.offsets.to_numpy()
    sizes, values = np.diff(first), vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = int(sizes.max(initial=0)) if width is None else width
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


class CrossPolytopes:
    """Hash tables whose keys name the axes nearest to a vector in ``turns`` random rotations.

    A rotation flips random signs and applies the fast Hadamard transform,
    three times over. A vector is also filed under the next best choices of
    axes, ``PROBES`` keys a table in all.
    """

    def __init__(self, width: int, turns: int, tables: int):
        self.width = max(64, 1 << (width - 1).bit_length())
        self.turns, self.tables = turns, tables
        self.signs = np.random.default_rng(17).choice([-1.0, 1.0], size=(tables, turns, 3, self.width))
        ranks = [ranks for ranks in product(range(3), repeat=turns) if sum(ranks) <= 2]
        self.ranks = np.array(ranks)

    def rotate(self, vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
        for flips in signs:
            vectors, step = vectors * flips, 1
            while step < self.width:
                pairs = vectors.reshape(len(vectors), -1, 2, step)
                vectors = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2)
                step *= 2
            vectors = vectors.reshape(-1, self.width)
        return vectors

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """The keys of every vector, ``PROBES`` (or all there are) for each table."""
        padded = np.zeros((len(vectors), self.width))
        padded[:, :vectors.shape[1]] = vectors
        rows, found = np.arange(len(vectors))[:, None], []
        for table in range(self.tables):
            loss, names = 0, np.full((len(vectors), len(self.ranks)), table + 1, np.uint64)
            for turn in range(self.turns):
                turned = self.rotate(padded, self.signs[table, turn])
                best = np.argsort(-np.abs(turned), axis=1)[:, :3]
                heights = turned[rows, best]
                axes = (2 * best + (heights > 0)).astype(np.uint64) + np.uint64(1)
                loss = loss + (np.abs(heights[:, :1]) - np.abs(heights))[:, self.ranks[:, turn]]
                names = mix(names * np.uint64(0x9E3779B97F4A7C15) + axes[:, self.ranks[:, turn]])
            found.append(names[rows, np.argsort(loss, axis=1)[:, :PROBES]])
        return np.concatenate(found, axis=1)


def tables_for(count: int, width: int, least: float, miss: float) -> CrossPolytopes:
    """Tables for ``count`` vectors that miss a pair at the threshold with a chance of ``miss``.

    Rotations are added until unrelated vectors rarely share a key. How often
    a pair at the threshold shares one is measured on random pairs.
    """
    turns = 1
    while count * PROBES > CROWD * (2 * max(64, width)) ** turns:
        turns += 1
    random = np.random.default_rng(23)
    one, other = random.normal(size=(2, 1000, max(width, 2)))
    one /= np.linalg.norm(one, axis=1)[:, None]
    other -= (one * other).sum(axis=1)[:, None] * one
    other *= (math.sqrt(1 - least * least) / np.linalg.norm(other, axis=1))[:, None]
    trial = CrossPolytopes(max(width, 2), turns, 4)
    keys = [trial.keys(vectors).reshape(1000, 4, -1) for vectors in (one, least * one + other)]
    met = (keys[0][:, :, :, None] == keys[1][:, :, None, :]).any(axis=(2, 3)).mean()
    return CrossPolytopes(width, turns, math.ceil(math.log(miss) / math.log(1 - min(met, 0.999))))


def meetings(units: DataFrame, tables: CrossPolytopes) -> DataFrame:
    """``unit, leaders``: per vector the smallest units that it shares a key with, in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                rows = batch.slice(start, BLOCK_ROWS)
                keys = tables.keys(matrix(rows.column(1))).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(rows.column(0).to_numpy(), keys.shape[1])), pa.array(keys.ravel())], names=["unit", "key"])

    filed = units.select("unit", "vector").mapInArrow(run, "unit long, key long")
    shared = filed.groupBy("key").agg(F.min("unit").alias("leader"), F.max("unit").alias("last")).where("leader <> last")
    return (filed.join(shared.drop("last"), "key").groupBy("unit")
            .agg(F.sort_array(F.collect_set("leader")).alias("leaders")))


def block_links(vectors: np.ndarray, side: np.ndarray, before: pa.ListArray, least: float) -> np.ndarray:
    """Marks the pairs of a block that reach ``least`` and met under no earlier leader.

    If the rows come from two blocks, only pairs across them count.
    """
    sizes = np.linalg.norm(vectors, axis=1)
    links = vectors @ vectors.T / np.outer(sizes, sizes) >= least
    np.fill_diagonal(links, False)
    if side.any() and not side.all():
        links &= side[:, None] != side
    leaders, places = np.unique(before.flatten().to_numpy(), return_inverse=True)
    if len(leaders):
        met = np.zeros((len(vectors), len(leaders)), np.float32)
        met[np.repeat(np.arange(len(vectors)), np.diff(before.offsets.to_numpy())), places] = 1
        links &= met @ met.T == 0
    return links


def lowest_linked(links: np.ndarray) -> np.ndarray:
    """Per row the smallest row that it reaches by links."""
    lowest = np.arange(len(links))
    while True:
        around = np.where(links, lowest, len(links)).min(axis=1, initial=len(links))
        lower = np.minimum(lowest, around)
        lower = lower[lower]
        if (lower == lowest).all():
            return lowest
        lowest = lower


def verified_links(placed: DataFrame, least: float) -> DataFrame:
    """``unit, other, n_links``: the linked rows that a unit has in a block, and one unit it reaches there."""
    block = ["leader", "one", "two"]

    def solve(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        vectors = matrix(rows["vector"].chunk(0))
        vectors /= np.abs(vectors).max(axis=1)[:, None]
        units, side = rows["unit"].to_numpy(), (rows["own"].to_numpy() != rows["one"].to_numpy())
        links = block_links(vectors, side, rows["before"].chunk(0), least)
        linked = links.any(axis=1)
        counts = links @ rows["copies"].to_numpy().astype(np.float64)
        return pa.RecordBatch.from_arrays(
            [pa.array(units[linked]), pa.array(units[lowest_linked(links)][linked]), pa.array(counts[linked].astype(np.int64))],
            names=["unit", "other", "n_links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key = [], None
        for batch in batches:
            names = np.stack([batch.column(k).to_numpy() for k in range(3)])
            edges = np.flatnonzero((names[:, 1:] != names[:, :-1]).any(axis=0)) + 1
            for start, stop in zip([0, *edges], [*edges, batch.num_rows], strict=True):
                if start == stop:
                    continue
                if held and tuple(names[:, start]) != key:
                    yield solve(pa.Table.from_batches(held))
                    held = []
                key = tuple(names[:, start])
                held.append(batch.slice(start, stop - start))
        if held:
            yield solve(pa.Table.from_batches(held))

    return (placed.select(*block, "own", "unit", "copies", "vector", "before")
            .repartition(*block).sortWithinPartitions(*block)
            .mapInArrow(run, "unit long, other long, n_links long"))


def near_vectors(rows: DataFrame, least: float = 0.9, miss: float = 1e-3) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding``.

    Two rows link when the cosine of their vectors is ``least`` or more;
    ``n_links`` counts a row's links and ``component_id`` is the smallest id
    reachable by them. One row of each component is ``kept``. Vectors that are
    NULL, zero or hold NULL or non-finite components link with nothing;
    missing components at the end of a shorter vector count as zero. Rows that
    repeat an id count each. A NULL id is never the smallest unless all are.

    Equal vectors count as one with copies. Vectors that share a hash key
    meet under the smallest of them, where the cosine of every two is
    computed; under a leader with very many, they meet in blocks. A pair
    exactly at the threshold is missed with a chance of ``miss``, closer ones
    far more rarely.
    """
    spark, folder = rows.sparkSession, scratch_dir(rows.sparkSession, "near-vectors")
    usable = finite("embedding") & F.exists("embedding", lambda x: x != 0)
    named = rows.select("vec_id", F.when(usable, F.xxhash64("embedding")).alias("unit"),
                        F.when(usable, F.col("embedding")).alias("vector"))
    (named.where("unit IS NOT NULL").groupBy("unit").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"), F.any_value("vector").alias("vector"))
     .write.parquet(f"{folder}/units"))
    units = spark.read.parquet(f"{folder}/units")
    count, width = units.agg(F.count("*"), F.max(F.size("vector"))).first()
    meetings(units, tables_for(count, width or 1, least, miss)).write.parquet(f"{folder}/meetings")
    met = spark.read.parquet(f"{folder}/meetings").select("unit", F.posexplode("leaders").alias("place", "leader"), "leaders")
    many = (met.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
            .where("blocks > 1"))
    own = F.pmod("unit", F.coalesce("blocks", F.lit(1))).cast("int")
    placed = (met.join(many, "leader", "left").select(
        "unit", "leader", F.slice("leaders", 1, F.col("place")).alias("before"), own.alias("own"),
        F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)).alias("other"))
        .join(units.drop("vec_id"), "unit").select(
            "leader", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"),
            "own", "unit", "copies", "vector", "before"))
    verified_links(placed, least).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    roots = components(links.select(F.col("unit").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("unit").agg(F.sum("n_links").alias("n_links"))
    groups = (units.join(counts, "unit", "left").join(roots, F.col("unit") == F.col("node"), "left")
              .select("unit", "vec_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("root", "unit").alias("root")))
    least_id = groups.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    groups = groups.join(least_id, "root").select("unit", "n_links", "component_id")
    return named.select("vec_id", "unit").join(groups, "unit", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
