"""Typed scans of the operational tables.

A table named ``t`` lives at ``<path>/t.parquet`` (a file or a folder of
part files). Scans use the declared schema, never inference, and refuse a
file whose footer disagrees with it instead of coercing values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.sources.schemas import OPERATIONAL_TABLES, TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not have its declared column types."""


def table_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, path: str, name: str, strict: bool = True) -> DataFrame:
    """Read table ``name`` under ``path`` with its declared schema.

    With ``strict`` the Parquet footer schema (read from metadata only) must
    match the declared one column for column; a mismatch raises rather than
    silently widening or nulling values.
    """
    schema = TABLE_SCHEMAS[name]
    location = table_path(path, name)
    if strict:
        stored = {f.name: f.dataType for f in spark.read.parquet(location).schema.fields}
        wrong = [
            f"{f.name}: stored {stored.get(f.name)}, declared {f.dataType}"
            for f in schema.fields
            if f.name in stored and stored[f.name] != f.dataType
        ]
        missing = [f.name for f in schema.fields if f.name not in stored]
        if wrong or missing:
            raise SchemaMismatch(f"{location}: {'; '.join(wrong)} missing={missing}")
    return spark.read.schema(schema).parquet(location)


class Tables:
    """Lazy, cached-by-name access to the tables under one folder."""

    def __init__(self, spark: SparkSession, path: str, strict: bool = True):
        self.spark = spark
        self.path = path
        self.strict = strict
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = scan_table(self.spark, self.path, name, self.strict)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return self[name]


def scan_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its row count and the rows whose key is null."""
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(df.columns[0]).isNull()).alias("null_keys"),
        ).select(F.lit(name).alias("table_name"), "rows", "null_keys")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def table_counts(tables: dict[str, DataFrame], names=OPERATIONAL_TABLES) -> DataFrame:
    """Row counts of several tables side by side in a single row."""
    counts = [tables[n].agg(F.count(F.lit(1)).alias(n)) for n in names]
    return reduce(lambda a, b: a.crossJoin(b), counts)
