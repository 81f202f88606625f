"""The stages one after another, on real and on odd input."""

import os
import random

import pytest

import corpus_pipeline
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages(spark, folder, tmp_path):
    docs = spark.read.parquet(os.path.join(data_root(), folder, "documents.parquet"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == columns
        kept.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.count() > 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert tokens.where("not exact").count() == 0 and tokens.count() == docs.count()


def test_rows_without_an_id_of_their_own(spark, tmp_path):
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n)) for n in (50, 60, 70, 80, 30_000)]
    ids = [1, 1, None, None, 2]
    rows = [(i, t, "en", "a", len(t)) for i, t in zip(ids, texts)] + [(1, texts[0], "en", "a", len(texts[0]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    assert sorted((str(r.doc_id), r.text) for r in docs.collect()) == sorted((str(i), t) for i, t in zip(ids, texts))


def test_stages_on_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
