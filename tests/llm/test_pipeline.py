"""The stages over the tables at hand: each keeps the documents' columns and does its work."""

from __future__ import annotations

import os

import corpus_pipeline
from chairside.llm import decontamination, near_duplicates
from chairside.llm.storage import materialised


def test_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, labels = docs.columns, spark.read.parquet(f"{folder}/labels.parquet")
    after = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialised(stage(spark, docs, folder))
        after.append(docs)
    quality, _, unique, clean, mix = after
    assert all(d.columns == columns for d in after[:-1])
    kept = {r.doc_id for r in quality.select("doc_id").collect()}
    assert all((r.doc_id in kept) == (r.quality == 1) for r in labels.collect())
    groups = near_duplicates.group_near_duplicates(unique)
    assert groups.where("component_id != doc_id").count() == 0
    assert decontamination.find_passages(clean, spark.read.parquet(f"{folder}/benchmark.parquet")).where("n_hit > 0").count() == 0
    assert mix.count() > 0
