"""Exact row numbers that do not funnel a hot key into one task.

``row_number().over(partitionBy(k).orderBy(...))`` sorts every row of a key
in a single task; a salon with a third of all bookings would make that task
the whole job. When the ordering starts with a coarse key (a date, a day
bucket of a timestamp, a block of sequence numbers), the rank splits into

    rank = rows of the same key in earlier coarse buckets + rank inside the bucket

The first term is a running sum over a small per-(key, bucket) count table;
the second is a window over (key, bucket), which is bounded by the bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairside.sources.files import cut


def two_level_row_number(
    df: DataFrame,
    partition_cols: Sequence[str],
    coarse: Column,
    coarse_desc: bool,
    inner_order: Sequence[Column],
    name: str = "rank",
    nulls_last: bool = True,
) -> DataFrame:
    """Add ``name`` = row_number over ``partition_cols`` ordered by (coarse, *inner_order).

    ``inner_order`` must refine ``coarse``: rows of one coarse bucket are
    ordered by it, and buckets are ordered by ``coarse`` itself.
    """
    part = list(partition_cols)
    bucket = "__bucket"
    d = df.withColumn(bucket, coarse)
    inner = d.withColumn(
        "__inner", F.row_number().over(Window.partitionBy(*part, bucket).orderBy(*inner_order))
    )
    b = F.col(bucket)
    if coarse_desc:
        border = b.desc_nulls_last() if nulls_last else b.desc_nulls_first()
    else:
        border = b.asc_nulls_last() if nulls_last else b.asc_nulls_first()
    running = Window.partitionBy(*part).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        d.groupBy(*part, bucket)
        .agg(F.count(F.lit(1)).alias("__n"))
        .withColumn("__off", F.coalesce(F.sum("__n").over(running), F.lit(0)))
        .drop("__n")
    )
    keys = [*part, bucket]
    o = offsets.select(*[F.col(k).alias(f"__o_{k}") for k in keys], "__off")
    cond = [inner[k].eqNullSafe(o[f"__o_{k}"]) for k in keys]
    joined = inner.join(o, cond, "inner")
    return joined.withColumn(name, (F.col("__inner") + F.col("__off")).cast("long")).drop(
        *[f"__o_{k}" for k in keys], "__off", "__inner", bucket
    )


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Row number over the whole table, without any task that sees all of it.

    Tasks sort ranges of rows, which are saved in that order. A row's number is its place in its range plus the rows in
    the ranges before. ``order`` must leave no ties.
    """
    ranges = df.repartitionByRange(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
    placed = cut(ranges.withColumns({"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}))
    sizes = placed.groupBy("_range").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    earlier = F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("_range", (earlier - F.col("_first") + 1).alias("_offset"))
    return placed.join(offsets, "_range").withColumn(name, (F.col("_row") + F.col("_offset")).cast("int")).drop("_range", "_row", "_offset")


def seq_block(seq: Column, block: int = 1 << 16) -> Column:
    """Coarse bucket of an arrival sequence number."""
    return F.floor(seq / F.lit(block))
