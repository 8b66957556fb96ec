"""A training corpus from raw documents, in stages that each read what the one before wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm import decontamination, line_dedup, mixing, near_duplicates, quality_model
from chairside.llm.queries import fold
from chairside.llm.storage import materialised


def _packed(docs: DataFrame) -> DataFrame:
    """Everything but the text in one column, which operators pass through as the row's id."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text")


def _with_text(docs: DataFrame, changed: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` again, with the new text and its length."""
    columns = {c: F.col(f"row.{c}") for c in docs.columns if c != "text"}
    columns |= {"text": F.col(text)} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in columns else {})
    return changed.select(*[columns[c].alias(c) for c in docs.columns])


def drop_junk(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model takes for good texts; a third of the labels stays unused, to measure it."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold(F.col("doc_id"), 3) != 1)
    labels = labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    model = quality_model.train_quality(docs.select(F.col("doc_id").alias("id"), "text"), labels)
    return quality_model.score_quality(docs, model, name="__score").where("__score >= 0.5").drop("__score")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    return _with_text(docs, line_dedup.drop_frequent_lines(_packed(docs), id_col="row"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id. Texts without words all stay."""
    groups = near_duplicates.group_near_duplicates(docs)
    kept = groups.where(F.col("component_id").eqNullSafe(F.col("doc_id"))).select(F.col("doc_id").alias("kept")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept"]), "left_semi")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of ten words or more from the benchmark."""
    found = decontamination.find_passages(_packed(docs), spark.read.parquet(f"{folder}/benchmark.parquet"), id_col="row")
    return _with_text(docs, found, "clean_text")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The corpus: sources at their target weights, a row for each epoch of a document."""
    return mixing.write_out(mixing.mix_sources(docs))


STAGES = [
    ("quality", drop_junk),
    ("shared lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialised(stage(spark, docs, folder))
    return docs
