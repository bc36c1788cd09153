"""Near vectors and hard negatives against brute force on made-up vectors."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.llm import negatives, vectors

ODD = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf")], [3e38] * 5]


def rows(width=24):
    """Scattered groups of close vectors, copies, shorter vectors, unusable ones, repeated and NULL ids."""
    rng = np.random.default_rng(8)
    found = []
    for size in [1] * 40 + [2] * 15 + [60]:
        centre = rng.normal(size=width)
        found += [centre + rng.normal(size=width) * rng.choice([0, .1, .3, .45]) for _ in range(size)]
    found = [vector.astype(np.float32).tolist() for vector in found]
    found += [found[-1]] * 30 + [found[0][:5], found[0][:5] + [0.0] * 3, *ODD]
    ids = random.Random(2).sample(range(1000), len(found))
    data = [(name, name % 3, vector) for name, vector in zip(ids, found, strict=True)]
    return data + [(None, 1, found[3]), (ids[4], None, found[4]), (ids[5], 2, found[50])]


def usable(vector):
    return vector is not None and all(x is not None and np.isfinite(x) for x in vector)


def padded(found):
    width = max(map(len, found))
    return np.array([[*vector, *[0.0] * (width - len(vector))] for vector in found])


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_near_vectors_match_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block_rows)
    data = rows()
    full = [k for k, (*_, vector) in enumerate(data) if usable(vector) and any(vector)]
    table = padded([data[k][2] for k in full])
    table /= np.linalg.norm(table, axis=1)[:, None]
    links = np.zeros((len(data), len(data)), bool)
    links[np.ix_(full, full)] = table @ table.T >= 0.9
    np.fill_diagonal(links, False)
    reach = links | np.eye(len(data), dtype=bool)
    while (further := reach @ reach).sum() > reach.sum():
        reach = further
    want = []
    for k, (name, *_) in enumerate(data):
        least = min((data[j][0] for j in np.flatnonzero(reach[k]) if data[j][0] is not None), default=None)
        want.append((name, int(links[k].sum()), least, name == least))
    docs = spark.createDataFrame(data, "vec_id long, label int, embedding array<float>").withColumn("unit", F.lit("own"))
    got = vectors.near_vectors(docs, miss=1e-6).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


@pytest.mark.parametrize("part_rows", [1 << 18, 40])
def test_hard_negatives_match_brute_force(spark, monkeypatch, part_rows):
    monkeypatch.setattr(negatives, "PART_ROWS", part_rows)
    monkeypatch.setattr(negatives, "TILE_ROWS", 16)
    data = rows()[:-1]
    full = [row for row in data if None not in row[:2] and usable(row[2])]
    table = np.floor(padded([vector for *_, vector in full]) * 256)
    want = []
    for k, (name, label, _) in enumerate(full):
        if name % 10:
            continue
        scores = [int(score) for score in np.clip(table @ table[k], -2.0**53, 2.0**53)]
        order = sorted(range(len(full)), key=lambda j: (-scores[j], full[j][0]))
        for positive in [j for j in order if full[j][1] == label and full[j][0] != name][:4]:
            near = [j for j in order if full[j][1] != label
                    and 30 * scores[positive] <= 100 * scores[j] <= 90 * scores[positive]][:6]
            want += [(name, full[positive][0], rank, full[j][0], scores[positive], scores[j])
                     for rank, j in enumerate(near, start=1)]
    docs = spark.createDataFrame(data, "vec_id long, label int, embedding array<float>").withColumn("score", F.lit("own"))
    got = negatives.hard_negatives(docs, F.col("vec_id") % 10 == 0, positives=4, negatives=6).collect()
    assert want and sorted(map(tuple, got)) == sorted(want)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert vectors.near_vectors(empty).collect() == []
    assert negatives.hard_negatives(empty, F.lit(True)).collect() == []
