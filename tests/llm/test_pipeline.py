"""The corpus pipeline on the sample tables."""

from __future__ import annotations

import corpus_pipeline
from ledgerline.llm import jobs


def test_every_stage_hands_on_documents(spark, sf_dir):
    docs = jobs.read(spark, sf_dir, "documents")
    good = corpus_pipeline.keep_good(spark, docs, sf_dir)
    assert good.columns == docs.columns and 0 < good.count() < docs.count()
    clean = corpus_pipeline.redact_personal_data(spark, good, sf_dir)
    assert clean.columns == docs.columns and clean.where("text LIKE '%@mail%.example.com%'").count() == 0
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "quality rules"


def test_run_packs_every_remaining_document_once(spark, sf_dir):
    packed = corpus_pipeline.run(spark, sf_dir)
    pieces = packed.groupBy("doc_id").agg({"piece": "max", "*": "count"}).toDF("doc_id", "last", "n")
    assert pieces.where("n != last + 1").count() == 0
    assert packed.groupBy("bin_id").agg({"length": "sum"}).toDF("bin", "words").where("words > 2048").count() == 0
