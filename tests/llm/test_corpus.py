"""Corpus operators against brute force on small rows, all made up for these tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.llm import (archive, benchmarks, classes, language, near, packing, quality, repetition,
                           substrings, suffixes)
from salescope.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, score string, row string"


def rows():
    """Near and exact copies, shared passages, repeated ids and rows, NULLs, blanks and a long text."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    some = lambda n: [word() for _ in range(n)]
    passage, base = some(70), some(160)
    texts = [" ".join(some(40) + passage + some(rng.randint(0, 50))) for _ in range(12)]
    texts += [" ".join(base)] * 4
    for _ in range(12):
        edited = list(base)
        for place in rng.sample(range(len(base)), rng.randint(1, 6)):
            edited[place] = word()
        texts.append("\n".join(edited))
    texts += [None, "", " \t\n", "One", "one", "!!! ###", "la la " * 300, " ".join(some(20_000))]
    data = [(k, text, "xx", None, "own") for k, text in enumerate(texts)]
    return data + [(3, texts[3], None, None, None), (3, " ".join(some(90)), None, None, None),
                   (None, " ".join(base), None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


def same(got, want):
    assert Counter(got) == Counter(want)


def test_repeated_passages_match_brute_force(spark, docs):
    first, want = {}, []
    key = lambda name: -1 if name is None else name
    windows = lambda words: [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
    split = [(name, WORD.findall(text or "")) for name, text, *_ in rows()]
    for name, words in split:
        for window in windows(words):
            first[window] = min(first.get(window, 10**9), key(name))
    for name, words in split:
        gone = {k + i for k, window in enumerate(windows(words)) if first[window] < key(name) for i in range(50)}
        want.append((name, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    left = substrings.remove_repeats(docs, single_spaces=True)
    assert left.columns == [*docs.columns, "n_words", "n_removed"]
    same([(r.doc_id, r.n_words, r.n_removed, r.text or "") for r in left.collect()], want)


def test_repeated_bytes_match_brute_force(spark, docs):
    texts = [(name, (text or "").encode()) for name, text, *_ in rows()]
    seen = Counter(text[k:k + 400] for _, text in texts for k in range(len(text) - 399))
    want = []
    for name, text in texts:
        gone = np.zeros(len(text) + 1, int)
        for k in range(len(text) - 399):
            if seen[text[k:k + 400]] > 1:
                gone[k] += 1
                gone[k + 400] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        spans = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        want.append((name, len(text), int(gone.sum()), spans, bytes(np.frombuffer(text, np.uint8)[~gone])))
    same([(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
          for r in suffixes.remove_repeats(docs).collect()], want)


def test_repeated_bytes_of_a_line_that_follows_itself(spark):
    rng = random.Random(6)
    texts = [("".join(rng.choice("abcdefgh ") for _ in range(size - 1)) + "\n") * 4 for size in (368, 369, 370)]
    left = suffixes.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    same([(r.doc_id, r.n_removed) for r in left.collect()], [(k, len(text)) for k, text in enumerate(texts)])


@pytest.mark.parametrize("width, percent, limit, exact", [
    (4, 85, 1000, False), (4, 85, 3, False), (5, 80, 1000, False), (4, 85, 1000, True), (4, 60, 2, True)])
def test_near_duplicates_match_brute_force(spark, docs, width, percent, limit, exact):
    data = rows()
    sets = []
    for _, text, *_ in data:
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(data)))
    for a in range(len(data)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((d[0] for d, h in zip(data, group) if h == g and d[0] is not None), default=None) for g in group}
    want = [(d[0], len(s), least[g]) for d, s, g in zip(data, sets, group)]
    got = near.near_duplicates(docs, width, percent, bucket_rows=limit, exact=exact)
    same([(r.doc_id, r.n_shingles, r.component_id) for r in got.collect()], want)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    got = {r.node: r.root for r in components(links.union(spark.createDataFrame([(90, 80), (80, 90)], "a long, b long"))).collect()}
    assert got == {**{k: 0 for k in range(60)}, 80: 80, 90: 80}


def test_packing_keeps_every_token_once(spark, docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = spark.createDataFrame([(900, "It's ΣΑΣ 漢字 x² <|endoftext|>tail İ é!? don't"),
                                 (901, "ÀÉ's 12½ \x1c a_b--c")], "doc_id long, text string")
    both = docs.select("doc_id", "text").union(odd)
    pieces = packing.pack(both, path, window=256).collect()
    sequences = {}
    for piece in pieces:
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for parts in sequences.values():
        place = 0
        for offset, length in sorted(parts):
            assert offset == place
            place += length
        assert place <= 256
    filled = sum(piece.length for piece in pieces) / (256 * len(sequences))
    assert filled > 0.9
    want = Counter()
    for row in both.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
        want[row.doc_id] += len(ids)
        own = [p for p in pieces if p.doc_id == row.doc_id and p.doc_tokens == len(ids)]
        assert all(any(np.array_equal(np.frombuffer(p.ids, "<u4"), ids[p.start:p.start + p.length]) for p in own
                       if p.start == start) for start in {p.start for p in own})
    got = Counter()
    for piece in pieces:
        got[piece.doc_id] += piece.length
    assert got == want


def test_cuts_are_the_cheapest():
    rng = random.Random(1)
    for _ in range(50):
        places = sorted({0, *(rng.randint(1, 60) for _ in range(15)), *range(0, 61, 10)})
        penalties = [rng.randint(0, 5) for _ in places]
        cost = [0] + [10**9] * (len(places) - 1)
        for b in range(1, len(places)):
            cost[b] = min(cost[a] + 20 - places[b] + places[a] + penalties[b] for a in range(b)
                          if places[b] - places[a] <= 20)
        cuts = packing.best_cuts(places, penalties, 20)
        assert sum(20 - places[b] + places[a] + penalties[b] for a, b in zip(cuts, cuts[1:])) == cost[-1]


def test_benchmark_copies(spark, docs):
    rng = random.Random(8)
    item = ["".join(rng.choice("klmnop") for _ in range(6)) for _ in range(30)]
    edited = [word if k % 9 else "changed" for k, word in enumerate(item)]
    more = spark.createDataFrame([(700, "Intro. " + ", ".join(item).upper() + " end"), (701, "x " + " ".join(edited)),
                                  (702, " ".join(item[:6]))], "doc_id long, text string")
    tests = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "a b")], "item_id long, text string")
    both = docs.select("doc_id", "text").union(more)
    found = {(r.doc_id, r.item_id): r.score for r in benchmarks.contaminated(both, tests).collect()}
    assert found.keys() == {(700, 1), (701, 1)} and found[700, 1] == 1 and 0.6 < found[701, 1] < 1
    assert benchmarks.contaminated(both, tests.limit(0)).count() == 0


@pytest.mark.parametrize("every", [4, 5, 6])
def test_benchmark_copies_with_regular_edits(spark, every):
    rng = random.Random(every)
    items = [["".join(rng.choice("klmnop") for _ in range(6)) for _ in range(size)] for size in (15, 27, 60)]
    edited = [" ".join(f"new{k}" if k % every == every - 1 else word for k, word in enumerate(item)) for item in items]
    texts = [(k, "before " + text + " after") for k, text in enumerate(edited)]
    texts += [(10 + k, " ".join(item)) for k, item in enumerate(items)]
    tests = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = benchmarks.contaminated(spark.createDataFrame(texts, "doc_id long, text string"), tests)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k + more, k) for k in range(3) for more in (0, 10)}


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://a", "<p>é</p>"), (2, "http://b", "<p>é</p>"), (3, None, None), (4, "http://c", ""),
             (5, "http://d", "x\r\n\r\ny" * 5000), (5, "http://d", "x\r\n\r\ny" * 5000), (None, "http://e", "<p>é</p>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archive.write(table, str(tmp_path / "one"), shard_bytes=20_000, file_bytes=50)
    got = archive.read(spark, str(tmp_path / "one")).collect()
    newest = {"<p>é</p>": 2, "": 4, pages[4][2]: 5}
    want = []
    for page, url, html in pages:
        last = page == newest[html or ""]
        want.append((page, url, len((html or "").encode()), None if last else newest[html or ""],
                     (html or "").encode() if last else None))
    same([(r.page_id, r.url, r.payload_bytes, r.refers_to, None if r.payload is None else bytes(r.payload))
          for r in got], want)
    archive.write(table, str(tmp_path / "two"), shard_bytes=20_000, file_bytes=50)
    digest = lambda name: {p.name: hashlib.sha256(p.read_bytes()).digest() for p in (tmp_path / name / "data").glob("*.gz")}
    assert digest("one") == digest("two")


def test_repetition_measures(spark, docs):
    for row in repetition.measure(docs).collect():
        words = WORD.findall(row.text or "")
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        seen = Counter(windows)
        again = {k + i for k, window in enumerate(windows) if seen[window] > 1 for i in range(8)}
        assert (row.n_words, row.n_repeat_words, row.word_chars) == (len(words), len(again), sum(map(len, words)))
        if (row.text or "").startswith("la la"):
            assert row.longest_repeat == 599 and row.repeat_share == 1


def test_long_passage_pasted_twice_fails_the_rules(spark):
    text = [f"word{k}" for k in range(8600)]
    texts = [(1, " ".join(text)), (2, " ".join(text + text[:1400])), (3, " ".join(text + text[:90]))]
    measured = repetition.measure(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.doc_id for r in measured.where(repetition.passes()).collect()} == {1, 3}


def samples(spark):
    rng = random.Random(2)
    pick = {"aa": "the of and to in is was".split(), "bb": "der die und das nicht mit ist".split()}
    data = [(k, " ".join(rng.choice(pick[lang]) for _ in range(40)) + ("" if k % 3 else " ### $$$ !!"), lang, int(k % 3 > 0))
            for k in range(300) for lang in [("aa", "bb")[k % 2]]]
    return spark.createDataFrame(data, "doc_id long, text string, lang string, quality int")


def test_language_and_quality_on_held_out_texts(spark, docs):
    table = samples(spark)
    model = language.train(table.where("doc_id < 200"))
    assert language.identify(table.where("doc_id >= 200"), model).where("lang_pred <> lang").count() == 0
    odd = {r.text: (r.lang_pred, r.lang_score) for r in language.identify(docs, model).collect()}
    assert odd[None] == odd[""] == odd["!!! ###"] == ("und", 0.0)
    network = quality.train(table.where("doc_id < 200"), table.select("doc_id", "quality"))
    wrong = quality.score(table.where("doc_id >= 200"), network).where("(quality_score >= 0.5) <> (quality = 1)")
    assert wrong.count() <= 3
    assert quality.score(docs, network).where("quality_score BETWEEN 0 AND 1").count() == docs.count()


def test_every_labelled_language_is_learned(spark):
    # Made-up languages, each with letters of its own.
    text = lambda k, seed: "".join(random.Random(seed).choices([chr(0x4E00 + 8 * k + j) for j in range(8)], k=60))
    table = spark.createDataFrame([(text(k, seed), f"l{k}") for k in range(140) for seed in (1, 2)],
                                  "text string, lang string").coalesce(1)
    new = spark.createDataFrame([(text(k, 3), f"l{k}") for k in range(140)], "text string, lang string")
    assert language.identify(new, language.train(table)).where("lang_pred <> lang OR lang_score < 0.9").count() == 0


def test_class_model_beats_unigrams(spark, docs):
    table = samples(spark)
    scored = classes.score(table.where("doc_id >= 200"), classes.train(table.where("doc_id < 200"), classes=4))
    total = scored.agg(F.sum("score"), F.sum("base_score"), F.min("n_tokens")).first()
    assert total[0] > total[1]
    counts = Counter(w for r in rows() for w in [*WORD.findall((r[1] or "").lower()), "\0"])
    known = classes.score(docs, classes.train(docs, classes=4, slots=64, own_units=16)).collect()
    size = np.log10(sum(counts.values()) + len(counts) + 1)
    want = [(r[0], len(words), round(sum(np.log10(counts[w] + 1) - size for w in words), 3))
            for r in rows() for words in [[*WORD.findall((r[1] or "").lower()), "\0"]]]
    same([(r.doc_id, r.n_known, round(r.base_score, 3)) for r in known], want)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert substrings.remove_repeats(none).count() == suffixes.remove_repeats(none).count() == 0
    assert near.near_duplicates(none).count() == repetition.measure(none).count() == 0
    assert language.identify(none, language.train(none)).count() == 0
    assert classes.score(none, classes.train(none)).count() == 0


def test_rows_are_sorted_out_before_a_join(spark):
    table = spark.range(20_000).select(F.xxhash64("id").alias("row"), "id")
    wanted = table.where("id % 100 = 7")
    got = {r.id for r in near.likely_in(table, wanted.select("row")).collect()}
    assert {r.id for r in wanted.collect()} <= got and len(got) < 210
    assert near.likely_in(table, wanted.select("row").limit(0)).isEmpty()
