"""Mix sources to target weights, word by word and the same way on every run.

Documents of a source are put in a random order fixed by a hash of their id.
The top bits of the hash split each source into ranges; sums per range give
every range its offset, so no task sees more than one range of one source. The
source's budget then cuts that order at an exact word; budgets above the
source's size first take the whole source, once or more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Words split by ASCII whitespace; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_epochs: int = 3) -> DataFrame:
    """Words to take from each source; ``sizes`` has one row (source, source_size) per source.

    Sources in code-point order, null last, get the weights in turn and share
    the total of all sizes by them. None takes more than ``most_epochs`` times
    its size; what it can't take goes to the others by weight. With sources in
    the order in which they fill up, the level at which the rest share what is
    left rises until the last full one and falls afterwards, so its maximum is
    the final level.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(order) - 1, len(weights)) + 1))
    capped = ranked.withColumn("cap", most_epochs * F.col("source_size"))
    full = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sharing = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = capped.withColumn("level", (F.sum("source_size").over(everything) - full) / sharing)
    target = F.least(F.col("cap").cast("double"), F.col("weight") * F.max("level").over(everything))
    return level.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (1, 2, 3),
    most_epochs: int = 3,
) -> DataFrame:
    """All documents with size, source_size, target (words) and taken (words the mix takes, repeats counted).

    ``taken`` is at most ``most_epochs`` times ``size``; a source's sum is its
    target rounded to a whole word. Null and empty texts have size 0 and give
    nothing; a null source is a source of its own. Repeated rows count as often
    as they occur. Columns of ``docs`` named like an added one are replaced.
    """
    added = ["size", "source_size", "target", "taken"]
    rows = docs.select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in added],
        word_count(docs[text_col]).alias("size"),
        docs[source_col].alias("__source"),
        F.xxhash64(docs[id_col].cast("string")).alias("__key"),
    ).withColumn("__range", F.shiftrightunsigned("__key", 64 - RANGE_BITS))
    ranges = rows.groupBy(F.col("__source").alias("source"), F.col("__range").alias("range")).agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, most_epochs)
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranges.withColumn("offset", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
        .alias("r")
        .join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .select(F.col("r.source").alias("__of"), F.col("range").alias("__at"), "offset", "source_size", "target")
    )
    inside = Window.partitionBy("__source", "__range").orderBy("__key", id_col, "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("__before", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        offsets, F.col("__source").eqNullSafe(F.col("__of")) & (F.col("__range") == F.col("__at"))
    )
    budget = F.round("target").cast("long")
    epochs = F.coalesce(F.floor(F.try_divide(budget, F.col("source_size"))), F.lit(0))
    rest = budget - epochs * F.col("source_size") - F.col("offset") - F.col("__before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return placed.select(*[F.col(f"`{c}`") for c in docs.columns if c not in added], "size", "source_size", "target", taken.cast("long").alias("taken"))


def write_out(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """The mix itself: a row per epoch of each document taken, numbered ``epoch`` from 1.

    The document at which the budget ends keeps only its first words in its last epoch.
    """
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    left = F.col("taken") - (F.col("epoch") - 1) * F.col("size")
    rows = mixed.where("taken > 0").withColumn("epoch", F.explode(F.sequence(F.lit(1), copies)))
    # what follows the last word taken is the last part of a split that stops there
    leading = F.regexp_count(F.col(text_col), F.lit(r"^[\x20\x09-\x0D]"))
    tail = F.element_at(F.expr(f"split(`{text_col}`, '[\\\\x20\\\\x09-\\\\x0D]+', cast(__left + __leading + 1 as int))"), -1)
    cut = F.expr(f"left(`{text_col}`, length(`{text_col}`) - length(__tail))")
    rows = rows.withColumns({"__left": left, "__leading": leading}).withColumn("__tail", F.when(left < F.col("size"), tail))
    return rows.withColumn(text_col, F.when(F.col("__tail").isNull(), F.col(text_col)).otherwise(cut)).drop("__left", "__leading", "__tail")
