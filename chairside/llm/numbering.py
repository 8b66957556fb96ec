"""Consecutive numbers for the rows of tables that no single task could sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.llm.storage import materialised


def numbered(df: DataFrame, group: str, order: list[str], name: str = "index", rows_per_task: int = 1_000_000) -> DataFrame:
    """``df`` written as a table, with ``name`` (from 0 on) and n_rows, the size of the row's group.

    Rows are numbered within each value of ``group``, which is never null, by the columns ``order``, nulls first. Tasks
    sort ranges of rows, so a group may be of any size. Rows equal in all of ``order`` may swap numbers between runs.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))
    ranges = df.repartitionByRange(tasks, group, *order).sortWithinPartitions(group, *order)
    placed = materialised(ranges.withColumns({"__task": F.spark_partition_id(), "__row": F.monotonically_increasing_id()}))
    parts = placed.groupBy(group, "__task").agg(F.min("__row").alias("__first"), F.count("*").alias("__n"))
    earlier = Window.partitionBy(group).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        group,
        "__task",
        (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) - F.col("__first")).alias("__offset"),
        F.sum("__n").over(Window.partitionBy(group)).alias("n_rows"),
    )
    return placed.join(offsets, [group, "__task"]).withColumn(name, F.col("__row") + F.col("__offset")).drop("__task", "__row", "__offset")
