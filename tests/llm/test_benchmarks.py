"""Benchmark copies against a full alignment of every item with every document (all texts made up)."""

import random

import pytest

from salescope.llm import benchmarks


def aligned(item, text):
    above, best = [0] * (len(text) + 1), 0
    for word in item:
        now = [0]
        for k, other in enumerate(text, start=1):
            now.append(max(0, above[k - 1] + (2 if word == other else -1), above[k] - 1, now[-1] - 1))
        above, best = now, max(best, *now)
    return best / (2 * len(item))


def test_edited_copies_match_a_full_alignment(spark):
    rng = random.Random(12)
    new = lambda: "".join(rng.choice("klmnopqr") for _ in range(6))
    items = [[new() for _ in range(rng.choice([12, 30, 55]))] for _ in range(25)]
    texts = []
    for item in items * 6:
        changed, missing, more = (rng.random() * 0.15 for _ in range(3))
        copy = []
        for word in item:
            if rng.random() >= missing:
                copy.append(new() if rng.random() < changed else word)
            copy += [new() for _ in range(rng.choice([1, 2, 5])) if rng.random() < more]
        texts.append([new() for _ in range(20)] + copy + [new() for _ in range(rng.choice([5, 300]))])
    texts += [items[0][:3] * 400 + items[0], items[1] * 3]
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    tests = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in benchmarks.contaminated(docs, tests).collect()}
    seeded = lambda item, text: any(item[a:a + 3] == text[b:b + 3] for a in range(len(item) - 2) for b in range(len(text) - 2)
                                    if item[a] == text[b])
    want = {}
    for number, item in enumerate(items):
        for k, text in enumerate(texts):
            if set(item) & set(text) and (score := aligned(item, text)) >= 0.5 and seeded(item, text):
                want[k, number] = score
    assert len(want) > 100 and found == pytest.approx(want)
