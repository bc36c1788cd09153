"""Hard negatives for contrastive training: rows of another label that score just below a positive."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_dir
from .vectors import finite, matrix

PART_ROWS = 1 << 18
ANCHOR_ROWS = 256
TILE_ROWS = 1 << 14
EXACT = 2.0 ** 53


def best_of(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Numbers of the ``most`` highest scores of each group, ties by smaller id."""
    order = np.lexsort((ids, -scores, groups))
    groups = groups[order]
    fresh = np.flatnonzero(np.diff(groups, prepend=-1))
    place = np.arange(len(groups)) - np.repeat(fresh, np.diff(fresh, append=len(groups)))
    return order[place < most]


def slots_of(scores: np.ndarray, positives: np.ndarray, window: tuple[int, int]) -> np.ndarray:
    """How many positives a score stays below far enough, counted from the best; 0 where none or too low.

    ``positives`` holds each anchor's scores in falling order, then NaN. Their
    upper limits cut the scores into disjoint slots.
    """
    low, high = window
    slots = np.zeros(scores.shape, np.int8)
    for positive in positives.T:
        slots += 100 * scores <= high * positive[:, None]
    lowest = np.fmin.reduce(np.where(positives < 0, np.nan, positives), axis=1)
    slots[~(100 * scores >= low * lowest[:, None])] = 0
    return slots


def top_scores(anchors: DataFrame, rows: DataFrame, parts: int, scale: int, most: int,
               window: tuple[int, int] | None = None) -> DataFrame:
    """``anchor_id, slot, vec_id, score``: the highest scores of every slot of every anchor.

    Without a ``window`` an anchor has one slot, for rows of its label;
    otherwise its slots hold rows of other labels. Rows are dealt to ``parts``,
    every part meets all anchors, and each keeps at most ``most`` rows a slot.
    """

    def solve(anchors: pa.RecordBatch, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        width = vectors.shape[1]
        names, own_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        own = np.floor(matrix(anchors["vector"]) * scale)[:, :width]
        positives = matrix(anchors["positives"])
        if window:
            positives[np.arange(positives.shape[1]) >= np.diff(anchors["positives"].offsets.to_numpy())[:, None]] = np.nan
        found = [np.zeros((4, 0))]
        for start in range(0, len(ids), TILE_ROWS):
            tile = slice(start, start + TILE_ROWS)
            scores = own @ vectors[tile, :own.shape[1]].T
            same = own_labels[:, None] == labels[tile]
            slots = np.where(same, 0, slots_of(scores, positives, window)) if window else same & (names[:, None] != ids[tile])
            anchor, row = np.nonzero(slots)
            slot, score = slots[anchor, row].astype(np.int64), scores[anchor, row]
            keep = best_of(anchor * 128 + slot, score, ids[tile][row], most)
            found.append(np.stack((anchor[keep], slot[keep], row[keep] + start, score[keep])))
        anchor, slot, row, score = np.concatenate(found, axis=1)
        anchor, row = anchor.astype(np.int64), row.astype(np.int64)
        keep = best_of(anchor * 128 + slot.astype(np.int64), score, ids[row], most)
        return pa.RecordBatch.from_arrays(
            [pa.array(names[anchor[keep]]), pa.array(slot[keep].astype(np.int32)), pa.array(ids[row[keep]]),
             pa.array(np.clip(score[keep], -EXACT, EXACT).astype(np.int64))], names=["anchor_id", "slot", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, table = None, [], None
        for batch in batches:
            keys = batch["part"].to_numpy() * 2 + batch["is_anchor"].to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
            for start, stop in zip(edges[:-1], edges[1:]):
                if start == stop:
                    continue
                if keys[start] // 2 != part:
                    part, held, table = keys[start] // 2, [], None
                some = batch.slice(start, stop - start)
                if not keys[start] % 2:
                    held.append((some["vec_id"].to_numpy(), some["label"].to_numpy(),
                                 np.floor(matrix(some["vector"]) * scale)))
                elif held:
                    if table is None:
                        width = max(vectors.shape[1] for *_, vectors in held)
                        table = [np.concatenate([own[k] for own in held]) for k in range(2)] + [np.concatenate(
                            [np.pad(vectors, ((0, 0), (0, width - vectors.shape[1]))) for *_, vectors in held])]
                    for first in range(0, some.num_rows, ANCHOR_ROWS):
                        yield solve(some.slice(first, ANCHOR_ROWS), *table)

    dealt = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"), F.lit(False).alias("is_anchor"), "vec_id",
                        "label", "vector", F.array().cast("array<bigint>").alias("positives"))
    asked = anchors.select(F.explode(F.expr(f"sequence(0L, {parts - 1}L)")).alias("part"),
                           F.lit(True).alias("is_anchor"), "vec_id", "label", "vector", "positives")
    return (dealt.union(asked).repartition(parts, "part").sortWithinPartitions("part", "is_anchor")
            .mapInArrow(run, "anchor_id long, slot int, vec_id long, score long"))


def first_rows(found: DataFrame, groups: list[str], most: int) -> DataFrame:
    """The ``most`` highest scores of each group, numbered in ``rank``, ties by smaller id."""
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id, label, embedding``; ``anchors`` is a condition on
    them. Components are scaled and rounded down, so scores are integer inner
    products; beyond 2**53 they count as that. An anchor's positives are the best other rows
    of its label, and each gets the best rows of other labels whose score is
    within ``window`` percent of the positive's. Ties go to the smaller id.

    Rows with a NULL id, label or vector, or with a NULL or non-finite
    component, take no part. A shorter vector counts as ending in zeros. Rows
    that repeat an id are candidates each, but never positives of that id; of
    anchors that repeat one, the least (label, vector) is used.

    The upper limits of an anchor's positives cut the scores into slots. The
    best rows of each slot suffice for all its windows, since a window's best
    rows are among those of its own slot and the ones below.
    """
    spark, folder = rows.sparkSession, scratch_dir(rows.sparkSession, "hard-negatives")
    usable = rows.where(finite("embedding") & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").alias("vector"),
                  anchors.alias("is_anchor")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    parts = rows.count() // PART_ROWS + 1
    asked = (rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own"))
             .select("vec_id", "own.*"))
    found = top_scores(asked.withColumn("positives", F.array().cast("array<bigint>")), rows, parts, scale, positives)
    first_rows(found, ["anchor_id"], positives).write.parquet(f"{folder}/positives")
    chosen = spark.read.parquet(f"{folder}/positives")
    limits = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.reverse(F.sort_array(F.collect_list("score"))).alias("positives"))
    found = top_scores(asked.join(limits, "vec_id"), rows, parts, scale, negatives, window)
    slots = first_rows(found, ["anchor_id", "slot"], negatives)
    below = slots.select("anchor_id", F.explode(F.sequence(F.lit(1), "slot")).alias("place"), "vec_id", "score")
    own = chosen.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"),
                        F.col("score").alias("positive_score"))
    pairs = below.join(own, ["anchor_id", "place"]).where(100 * F.col("score") >= window[0] * F.col("positive_score"))
    return first_rows(pairs, ["anchor_id", "place"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
