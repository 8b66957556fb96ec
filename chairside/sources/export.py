"""Writers: JSON documents, whole-table reloads, and parallel JDBC reads."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from chairside.sources.files import names_in, saved, write_text


def json_export(df: DataFrame, path: str) -> None:
    """Write one JSON object per line, keeping NULL fields as null and empty lists as []."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def reload_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each table whole to a new folder, then switch readers to the new set at once.

    All tables are written first, each to ``root/<name>/<version>``; only
    then does the next numbered file appear in ``root/manifests``. Readers
    follow the latest one, so they see the old set or the new one, never a
    mix; a failed write leaves them on the old set. Returns the rows written
    per table.
    """
    version = uuid.uuid4().hex
    counts = []
    locations = {}
    for name, df in tables.items():
        locations[name] = f"{root}/{name}/{version}"
        counts.append((name, saved(df, locations[name]).count()))
    manifests = f"{root}/manifests"
    number = max((int(n.removesuffix(".json")) for n in _manifests(spark, root)), default=0) + 1
    write_text(spark, manifests, f"{number:012d}.json", json.dumps({"version": version, "tables": locations}))
    schema = StructType([StructField("table_name", StringType()), StructField("rows", LongType())])
    return spark.createDataFrame(counts, schema)


def _manifests(spark: SparkSession, root: str) -> list[str]:
    return sorted(n for n in names_in(spark, f"{root}/manifests") if n[0].isdigit() and n.endswith(".json"))


def current_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table through the latest manifest written by ``reload_tables``."""
    text = spark.read.text(f"{root}/manifests/{_manifests(spark, root)[-1]}", wholetext=True).first()[0]
    return spark.read.parquet(json.loads(text)["tables"][name])


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    partitions: int = 8,
    column: str = "id",
    properties: dict | None = None,
) -> DataFrame:
    """Read an operational table over JDBC in ``partitions`` parallel ranges of ``column``.

    The range bounds come from one small ``min``/``max`` query, so each task
    reads a contiguous slice of the key and Spark pushes filters and
    projections into each slice's SQL.
    """
    props = dict(properties or {})
    bounds = (
        spark.read.format("jdbc")
        .options(url=url, query=f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}", **props)
        .load()
        .collect()[0]
    )
    lo, hi = bounds[0], bounds[1]
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **props)
    if lo is None or hi is None:
        return reader.load()
    return reader.options(
        partitionColumn=column, lowerBound=str(lo), upperBound=str(int(hi) + 1), numPartitions=str(partitions)
    ).load()
