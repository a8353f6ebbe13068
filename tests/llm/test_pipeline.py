"""The corpus pipeline on a folder made up for the test: nulls, empty texts, repeated rows and ids, copies and leaks."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def invented(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [(i, invented(i)) for i in range(12)]
    texts += [(20, invented(3)), (21, invented(4) + " end"), (5, invented(5)), (None, invented(30)), (22, None), (23, ""), (24, None),
              (25, invented(99, 20) + " " + invented(31))]
    spark.createDataFrame([(i, text, None, "s", len(text or "")) for i, text in texts], DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(12)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, invented(99, 20)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_out_what_it_should(spark, folder):
    ids = sorted((row["doc_id"] for row in corpus_pipeline.run(spark, folder).collect()), key=str)
    # 20 and 21 copy earlier documents, one of the two rows of 5 stays, and 25 holds a benchmark item.
    assert ids == sorted([*range(12), None, 22, 23, 24], key=str)


def test_stages_keep_columns_and_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 0")
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, docs, folder)
        assert left.isEmpty(), name
        assert name == "encoding" or left.columns == docs.columns, name
