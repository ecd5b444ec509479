"""Single stages of the way from raw documents to training sequences."""

from __future__ import annotations

import corpus_pipeline
from matchsheet.llm import toxicity
from tests.conftest import data_dir


def test_no_document_that_counts_as_toxic_is_kept(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.drop_toxic(spark, docs, folder).select("doc_id").collect()}
    assert kept == {r["doc_id"] for r in toxicity.toxicity_scores(spark, folder).where("predicted = 0").collect()}


def test_different_texts_that_share_an_id_are_all_kept(spark):
    texts = [" ".join(f"{k}w{i}" for i in range(50)) for k in range(4)]
    rows = [(1, texts[0]), (1, texts[1]), (2, texts[1]), (None, texts[2]), (None, texts[2]), (3, texts[3]), (3, texts[3]), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r["text"] or "" for r in kept) == ["", "", *texts]
