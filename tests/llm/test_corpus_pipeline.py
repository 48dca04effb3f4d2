"""Every stage of the corpus pipeline on a small corpus made up for these tests."""

from __future__ import annotations

import random

import pytest

pipeline = pytest.importorskip("corpus_pipeline")

WORDS = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)]


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables: clean and toxic documents, copies, a benchmark passage, texts without letters, a repeated id."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, prose(i), "en", f"s{i % 2}") for i in range(200)]
    rows += [(200 + i, prose(200 + i) + " you vile grobnok.", "en", "s0") for i in range(60)]
    rows += [(300, None, None, None), (301, "", "en", "s1"), (302, "12 34", "en", "s1")]
    rows += [(400, prose(5), "en", "s1"), (401, prose(5), "en", "s0"), (402, prose(900, 30) + " " + prose(901, 12), "en", "s0")]
    rows += [(7, prose(5), "en", "s1"), (8, prose(8), "en", "s0")]  # id 7 repeats with a copy of 5, id 8 with its own text
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(200 <= i < 260)) for i in range(260)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(901, 12))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_keeps_what_it_should(spark, corpus):
    docs, kept = spark.read.parquet(f"{corpus}/documents.parquet"), {}
    for name, stage in pipeline.STAGES:
        docs = pipeline.saved(stage(spark, docs, corpus), "stage")
        kept[name] = sorted((r.doc_id, r.text) for r in docs.collect())
    ids = {name: [i for i, _ in rows] for name, rows in kept.items()}
    assert not set(range(200, 260)) & set(ids["toxicity"]) and set(range(200)) <= set(ids["toxicity"])
    assert set(ids["toxicity"]) - set(ids["language"]) == {300, 301, 302}
    assert ids["near copies"] == [*range(200), 402]
    assert (7, prose(7)) in kept["near copies"]
    assert ids["benchmark passages"] == list(range(200))
    assert set(ids["source mix"]) <= set(range(200)) and docs.columns[-1] == "words_taken"


def test_runs_over_its_own_output(spark, corpus, tmp_path):
    first = pipeline.run(spark, corpus)
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{corpus}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    first.write.parquet(f"{tmp_path}/documents.parquet")
    again = pipeline.run(spark, str(tmp_path))
    assert again.columns == first.columns and 0 < again.count() <= first.count()
