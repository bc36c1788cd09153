"""The corpus pipeline and each of its stages on made-up documents, odd ones included."""

import os
import random

import corpus_pipeline as P
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, n_removed int, row string"


def rows():
    rng = random.Random(9)
    tongues = {"aa": "abcde", "bb": "uvwxyz"}
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randint(2, 7)))
    some = lambda lang, size: [word(tongues[lang]) for _ in range(size)]
    passage, item = some("aa", 60), some("bb", 40)
    texts = [(lang, some(lang, 80)) for lang in ("aa", "bb") * 20]
    texts[10] = ("aa", texts[0][1][:-1] + ["ab"])
    texts += [("aa", some("aa", 30) + passage + some("aa", 30)) for _ in range(2)]
    texts += [("bb", some("bb", 30) + item + some("bb", 30))]
    data = [(k, " ".join(words), lang, "s", None, "own", 7, "own") for k, (lang, words) in enumerate(texts)]
    data += [(99, None, None, None, None, None, None, None), (98, "", "aa", None, 0, None, None, None), data[5],
             (None, " ".join(some("aa", 50)), None, None, None, None, None, None), (97, "½ ² ①", None, None, None, None, None, None)]
    return data, " ".join(item)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data, item = rows()
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(data, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {name: stage(spark, docs, folder) for name, stage in P.STAGES[:-1]}
    ids = {name: sorted(r.doc_id if r.doc_id is not None else -1 for r in left.collect()) for name, left in kept.items()}
    every = sorted(r.doc_id if r.doc_id is not None else -1 for r in docs.collect())
    assert all(left.columns == docs.columns for left in kept.values())
    assert ids["language"] == [name for name in every if name < 97]
    assert ids["near_duplicates"] == sorted(set(every) - {10})
    assert ids["repeated_passages"] == every
    assert ids["benchmark_copies"] == [name for name in every if name != 42]
    left = {r.doc_id: r for r in kept["repeated_passages"].collect()}
    assert len(left[40].text.split()) == 120 and len(left[41].text.split()) == 60
    assert (left[41].n_words, left[41].n_removed, left[41].n_chars) == ("own", 7, len(left[41].text))


def test_whole_run(spark, folder):
    assert "TOKENIZER_DIR" in os.environ
    packed = P.run(spark, folder)
    names = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert names == {None, *range(42)} - {10}


def test_empty_documents(spark, folder):
    for name, stage in P.STAGES:
        assert stage(spark, spark.read.parquet(f"{folder}/documents.parquet").limit(0), folder).count() == 0, name
