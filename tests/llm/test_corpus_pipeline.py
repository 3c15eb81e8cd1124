"""Stages of the corpus pipeline on documents whose ids are null or repeated."""

from collections import Counter

import pytest

import corpus_pipeline
from cratedig.llm import mixing

# All texts are made up for the test.
TEXTS = [" ".join(f"{name}{i}" for i in range(40)) for name in ("ant", "bee", "cat", "dog", "elk")]


def table(spark, rows):
    return spark.createDataFrame([(i, text, "en", "web") for i, text in rows], "doc_id long, text string, lang string, source string").repartition(3)


def test_near_duplicates_with_null_and_repeated_ids(spark):
    ant, bee, cat, dog, elk = TEXTS
    docs = table(spark, [(None, ant), (None, bee), (None, bee), (1, cat), (1, cat), (2, dog), (2, elk), (0, dog), (None, cat)])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(None, ant), (None, bee), (1, cat), (0, dog), (2, elk)])


def test_mixing_keeps_rows_with_null_and_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr(mixing, "rake", lambda cells, tokens, *_: tokens * 0 + 2)
    docs = table(spark, [(i, f"{text} {n}") for n in range(10) for i, text in zip((None, None, 3, 3, 4), TEXTS)])
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert Counter(map(tuple, mixed.collect())) == Counter({tuple(r): 2 for r in docs.collect()})


@pytest.mark.parametrize("n", [0, 1, 5])
def test_whole_run_on_few_documents(spark, tmp_dir, n):
    line = "The old man said that it was a good day for all of the people in the town, and {} of them went to the sea with him. "
    docs = table(spark, [(i, "".join(line.format(word) for word in text.split())) for i, text in enumerate(TEXTS[:n])])
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(0, 1, 0), (9, 0, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    coded = corpus_pipeline.run(spark, tmp_dir)
    assert coded.columns == ["doc_id", "ids", "decoded"]
    assert {r.doc_id for r in coded.collect()} <= set(range(n))
