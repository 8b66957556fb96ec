"""The corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm import (
    collocations,
    decontamination,
    language_model,
    licenses,
    line_cleaning,
    line_dedup,
    manifest,
    mixing,
    near_duplicates,
    quality_model,
    secrets,
    toxicity,
    warc,
)
from chairside.llm.storage import new_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold of each document by its id."""
    return F.crc32(doc_id.cast("string")) % folds


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether line-first cleaning keeps it."""
    return line_cleaning.clean_lines(_table(spark, folder, "documents"), with_text=False)


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's line counts and the digest of its text without lines that ten documents or more share."""
    kept = line_dedup.drop_frequent_lines(_table(spark, folder, "documents"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten-word passages of benchmark items, how many words, and of which items."""
    found = decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), size=10, with_text=False)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix with sources weighted 1, 2, 3 in turn, at most three epochs."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document's text is, learnt from two thirds of the quality labels; the rest is held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(fold(F.col("doc_id"), 3) != 1)
    model = quality_model.train_quality(docs.withColumnRenamed("doc_id", "id"), labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")))
    scored = quality_model.score_quality(docs, model)
    return scored.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is by its nearest labelled examples, with them; a quarter of the labels is held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(fold(F.col("doc_id"), 4) != 2)
    model = toxicity.train_toxicity(docs.withColumnRenamed("doc_id", "id"), labels.select(F.col("doc_id").alias("id"), F.col("toxic").alias("label")))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence"
    )


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability under a model learnt from nine tenths of all documents, and under word counts alone."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = language_model.score_texts(docs, fold(F.col("doc_id"), 10) != 0)
    return scored.select("doc_id", (fold(F.col("doc_id"), 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document under links between texts that share three quarters of their five-word shingles."""
    return near_duplicates.group_near_duplicates(_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, equal ones once, and return what reading the archives gives for each page."""
    path = new_folder(spark, "warc")
    warc.write_archives(_table(spark, folder, "pages"), path)
    records = warc.read_archives(spark, path)
    page = lambda column: F.regexp_extract(column, r"^<urn:x-page:(.*)>$", 1).try_cast("long")
    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha1("payload"), F.substring_index("digest", ":", -1)).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Possible credentials in all documents, each with its probability of being real."""
    return secrets.scan_secrets(_table(spark, folder, "documents"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in a hash tree over all documents, and whether a copy of the dataset still has its root.

    In that copy, a third of the texts were lower-cased.
    """
    docs = _table(spark, folder, "documents")
    fields = [docs[c] for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = manifest.row_digest(*fields, docs["text"])
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    claimed = F.when(fold(F.col("doc_id"), 3) == 0, manifest.row_digest(*fields, lowered)).otherwise(leaf)
    proven = manifest.prove_rows(docs.select(docs["doc_id"].alias("id"), docs["lang"].alias("group"), leaf.alias("digest"), claimed.alias("claimed")))
    return proven.withColumnsRenamed({"id": "doc_id", "digest": "leaf"})


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most often stand together for how often they occur at all."""
    return collocations.top_phrases(_table(spark, folder, "documents"), min_count=100, most=2000)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences each document names or grants, and where the first and last name stand."""
    found = licenses.find_licenses(_table(spark, folder, "documents"))
    names = F.filter("matches", lambda m: m["named"])
    places = F.transform(names, lambda m: m["first_word"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(names).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        labels(names).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        "score",
    )
