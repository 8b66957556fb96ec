"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from chairside.session import checkpoint_dir


def materialised(df: DataFrame) -> DataFrame:
    """``df`` written once and read back, so that later steps neither repeat its work nor depend on lost executors."""
    path = new_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, kind: str) -> str:
    """A path for files of this run in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}"
