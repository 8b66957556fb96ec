"""Small files through the session's file systems, so that shared storage works like a local folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from chairside.session import checkpoint_dir


def _open(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it doesn't exist."""
    fs, where = _open(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(where)] if fs.exists(where) else []


def write_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a file under another name, then rename it: readers find all of it or nothing."""
    fs, draft = _open(spark, f"{folder}/.{name}.draft")
    stream = fs.create(draft, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not fs.rename(draft, _open(spark, f"{folder}/{name}")[1]):
        raise FileExistsError(f"{folder}/{name}")


def saved(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to a new folder and read back, so later steps neither repeat nor change its rows."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut(df: DataFrame) -> DataFrame:
    """``df`` saved to a new folder beneath the checkpoint folder: computed once, and safe from lost executors."""
    return saved(df, f"{checkpoint_dir(df.sparkSession).rstrip('/')}/rows-{uuid.uuid4().hex}")
