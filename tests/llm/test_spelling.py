"""Spelling variants against brute force on made-up words."""

import random
from collections import Counter

import pytest

from salescope.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[same + (len(a) == len(b)):] == b[same + 1:]


def brute_force(counts, letters, least, ratio):
    words = {word: n for word, n in counts.items() if len(word) >= letters and n >= least}
    close = {word: [other for other in words if abs(len(word) - len(other)) < 2 and near(word, other)] for word in words}
    best = {word: min(own, key=lambda other: (-words[other], other)) for word, own in close.items() if own}
    form = {word: other for word, other in best.items() if words[other] >= ratio * words[word]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(word, form.get(word), root(word), n, len(close[word]), words.get(form.get(word))) for word, n in words.items()}


@pytest.mark.parametrize("block_words", [1, 7, 4096])
def test_variants_match_brute_force(spark, block_words):
    rng = random.Random(3)
    counts = Counter()
    for _ in range(120):
        word = "".join(rng.choice("abéÿ") for _ in range(rng.randint(3, 9)))
        for _ in range(3):
            counts[word] += rng.choice([1, 2, 5, 30, 200])
            place = rng.randrange(len(word))
            word = word[:place] + rng.choice(["", "a", "ab", "é"]) + word[place + 1:]
    occurrences = list(counts.elements())
    rng.shuffle(occurrences)
    texts = [" ".join(occurrences[k::7]).replace("a", "A", 50) for k in range(7)]
    docs = spark.createDataFrame([(text, "own") for text in [*texts, None, "", "12 !?"]], "text string, n string")
    got = spelling.variants(docs, least_letters=4, least_count=2, ratio=3, block_words=block_words).collect()
    want = brute_force(counts, 4, 2, 3)
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert any(row[1] != row[2] and row[1] for row in want)


def test_only_latin_letters_make_words_and_only_a_to_z_change_case(spark):
    docs = spark.createDataFrame([("Éclairs éclairs ÉCLAIRS naïve_naïve ПриветПривет x×y÷zz",)] * 2, "text string")
    got = {row.word: row.n for row in spelling.variants(docs, least_letters=5, least_count=1).collect()}
    assert got == {"Éclairs": 4, "éclairs": 2, "naïve": 4, "x×y÷zz": 2}


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], "text string")).collect() == []
