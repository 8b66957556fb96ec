"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Up to ``per_label`` documents for each of the labels 0 and 1, the same on every run.

    ``docs`` has id and text, ``labels`` id and label; documents are drawn by a
    hash of their id. Null ids and labels other than 0 and 1 are left out, as
    are ids with contradictory labels.
    """
    agreed = labels.where("id is not null and label in (0, 1)").groupBy("id").agg(F.min("label").alias("label"), F.max("label").alias("most"))
    agreed = agreed.where("label = most").drop("most")
    order = [F.xxhash64(F.col("id").cast("string")), F.col("id")]
    chosen = [agreed.where(F.col("label") == k).orderBy(*order).limit(per_label) for k in (0, 1)]
    return docs.join(F.broadcast(chosen[0].unionByName(chosen[1])), "id")
