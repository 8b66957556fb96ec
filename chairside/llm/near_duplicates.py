"""Exact n-gram Jaccard join: which texts share at least three quarters of their word shingles?

Only sets of shingles count, so equal sets are one from the start. A set with a
partner has at most a quarter of its shingles to itself, which first a part and
then the whole of the shingles shows for most texts without comparing any. The
others fall into blocks: sets of fitting size that share one of the first
shingles in hash order, of which two similar sets always have one in common.
Blocks are cut by size into tiles. In a pair of tiles, hashed bitmaps bound each
overlap from above, and only pairs that could pass are intersected exactly.
Pairs already joined through others are skipped, and tiles return spanning links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.llm.components import connected_components
from chairside.llm.storage import materialised
from chairside.llm.text import WHITESPACE, Texts, mix, slices, windows

TILE = 1000
#: Part of the shingles, in eighths, with which most texts are shown to have no partner.
FIRST_EIGHTHS = 3
MAX_BROADCAST_ROWS = 2_000_000


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts in order of text and value, and where each text's begin.

    A text of fewer words, but not none, has its whole sequence as one shingle.
    """
    words = texts.spans(WHITESPACE)
    keys = words.fingerprints()
    n_words = np.diff(words.of)
    n = np.where(n_words < size, np.minimum(n_words, 1), n_words - size + 1)
    of = np.concatenate([[0], np.cumsum(n)])
    grams = np.empty(of[-1], np.uint64)
    grams[np.repeat(n_words >= size, n)] = windows(keys, words.of, size)[0]
    for k in range(1, size):
        short = np.flatnonzero(n_words == k)
        whole = np.full(len(short), np.uint64(k))
        for i in range(k):
            whole = mix(whole + keys[words.of[short] + i])
        grams[of[short]] = whole
    # a text's shingles are together already, so each text is sorted on its own, not all by text and value
    for start, end in zip(of[:-1].tolist(), of[1:].tolist(), strict=True):
        grams[start:end].sort()
    first = np.ones(len(grams), bool)
    first[1:] = grams[1:] != grams[:-1]
    first[of[:-1][n > 0]] = True
    return grams[first], np.concatenate([[0], np.cumsum(first)])[of]


def _set_keys(grams: np.ndarray, of: np.ndarray) -> np.ndarray:
    """An odd number for each set; equal sets have equal ones."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams), dtype=np.uint64)])
    return (mix(total[of[1:]] - total[of[:-1]] + np.diff(of).astype(np.uint64)) | np.uint64(1)).view(np.int64)


def _lone_shingles(parts: DataFrame) -> DataFrame:
    """(set_key, lone): how many of each set's (shingle, set_key) rows no other set has; 0 as set_key marks a shared shingle."""

    buckets = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts by set, packed into one row for each bucket of sets."""
        held = [(np.asarray(b.column(0)), np.asarray(b.column(1))) for b in batches]
        if held:
            shingle, owner = _alone(np.concatenate([a for a, _ in held]), np.concatenate([b for _, b in held]))
            keys, lone = np.unique(owner[owner != 0], return_counts=True)
            bucket = (keys >> 1) % buckets
            order = np.argsort(bucket)
            found, first = np.unique(bucket[order], return_index=True)
            packed = [np.column_stack([keys[x], lone[x]]).tobytes() for x in np.split(order, first[1:])] if len(found) else []
            yield pa.RecordBatch.from_pydict({"bucket": found, "counts": pa.array(packed, pa.binary())})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.frombuffer(x.as_buffer(), np.int64).reshape(-1, 2) for b in batches for x in b.column(1)]
        if held:
            rows = np.concatenate(held)
            rows = rows[np.argsort(rows[:, 0])]
            keys, first = np.unique(rows[:, 0], return_index=True)
            yield pa.RecordBatch.from_pydict({"set_key": keys, "lone": np.add.reduceat(rows[:, 1], first)})

    counted = parts.repartition("shingle").mapInArrow(count, "bucket long, counts binary")
    return counted.repartition("bucket").mapInArrow(add_up, "set_key long, lone long")


def _alone(shingle: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row per shingle, with its only owner or 0."""
    order = np.argsort(shingle)
    shingle, owner = shingle[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]])[: len(shingle)])
    if not len(first):
        return shingle, owner
    low, high = np.minimum.reduceat(owner, first), np.maximum.reduceat(owner, first)
    return shingle[first], np.where(low == high, low, 0)


def _runs(shingle: np.ndarray, low: np.ndarray, high: np.ndarray, hub: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join the size ranges of a shingle that overlap or lie within 3 to 4.

    Returns the joined rows (shingle, low, high, hub) and links (member, hub).
    """
    order = np.lexsort((low, shingle))
    shingle, low, high, hub = shingle[order], low[order], high[order], hub[order]
    group = np.concatenate([[0], np.cumsum(shingle[1:] != shingle[:-1])])[: len(shingle)]
    # sizes stay below 2**40, so a running maximum within each group is one over all
    reach = np.maximum.accumulate((group << 40) + high) - (group << 40)
    new = np.concatenate([[True], (group[1:] != group[:-1]) | (3 * low[1:] > 4 * reach[:-1])])[: len(shingle)]
    first = np.flatnonzero(new)
    if not len(first):
        return shingle, low, high, hub, hub, hub
    least = np.minimum.reduceat(hub, first)
    of = least[np.cumsum(new) - 1]
    links = np.unique(np.column_stack([hub, of])[hub != of], axis=0).reshape(-1, 2)
    return shingle[first], low[first], np.maximum.reduceat(high, first), least, links[:, 0], links[:, 1]


def _blocks(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all sets of fitting size with a common shingle among their first quarter and one."""
    schema = "shingle long, low long, high long, hub long, member long"

    def rows(shingle, low, high, hub, member, to) -> pa.RecordBatch:
        """Links travel along as rows of size 0."""
        none = np.zeros(len(member), np.int64)
        columns = [(shingle, member), (low, none), (high, none), (hub, to), (hub, member)]
        return pa.RecordBatch.from_pydict({n: np.concatenate(c) for n, c in zip(("shingle", "low", "high", "hub", "member"), columns, strict=True)})

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys, n = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            grams = [np.frombuffer(x.as_buffer(), np.int64)[: m // 4 + 1] for x, m in zip(batch.column(2), n.tolist(), strict=True)]
            taken = [len(x) for x in grams]
            size, owner = np.repeat(n, taken), np.repeat(keys, taken)
            yield rows(*_runs(np.concatenate(grams), size, size, owner))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[np.asarray(c) for c in b.columns] for b in batches]
        if held:
            shingle, low, high, hub, member = (np.concatenate(c) for c in zip(*held, strict=True))
            link = low == 0
            *_, a, b = _runs(shingle[~link], low[~link], high[~link], hub[~link])
            yield pa.RecordBatch.from_pydict({"a": np.concatenate([a, member[link]]), "b": np.concatenate([b, hub[link]])})

    return sets.select("set_key", "n", "shingles").mapInArrow(first, schema).repartition("shingle").mapInArrow(join, "a long, b long")


def similar_links(keys: np.ndarray, sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of two tiles (``side`` 0 and 1), or of one if all are on one side."""
    size = np.array([len(x) for x in sets])
    order = np.argsort(size, kind="stable")
    keys, sets, side, size = keys[order], [sets[i] for i in order], side[order], size[order]
    both = len(set(side.tolist())) == 2
    bits = 1 << min(max(int(size.max()).bit_length() + 1, 6), 14)
    maps = np.zeros((len(sets), bits // 8), np.uint8)
    for row, grams in zip(maps, sets, strict=True):
        spread = np.zeros(bits, np.uint8)
        spread[grams.view(np.uint64) & np.uint64(bits - 1)] = 1
        row[:] = np.packbits(spread)
    maps = maps.view(np.uint64)
    group, links = np.arange(len(sets)), []
    for i in range(len(sets)):
        end = np.searchsorted(size, size[i] * 100 // percent, "right")
        others = np.arange(i + 1, end)
        others = others[group[others] != group[i]]
        if both:
            others = others[side[others] != side[i]]
        for at in range(0, len(others), 256):
            some = others[at : at + 256]
            some = some[group[some] != group[i]]
            # a bit that only one side has stands for a shingle that only it has
            most = np.minimum(size[i] - np.bitwise_count(maps[i] & ~maps[some]).sum(1, np.int64), size[some] - np.bitwise_count(maps[some] & ~maps[i]).sum(1, np.int64))
            for j in some[(100 + percent) * most >= percent * (size[i] + size[some])]:
                if group[j] == group[i]:
                    continue
                place = np.minimum(np.searchsorted(sets[i], sets[j]), size[i] - 1)
                shared = int((sets[i][place] == sets[j]).sum())
                if 100 * shared >= percent * (size[i] + size[j] - shared):
                    links.append((int(keys[i]), int(keys[j])))
                    group[group == group[j]] = group[i]
    return links


def group_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, n_shingles and component_id, the smallest id reachable over similar pairs.

    Words are compared in lower case (A-Z). Two texts are similar if their
    common shingles are at least ``percent`` (75 or more) of all they have.
    Texts without words, null ones included, are linked with nothing. Repeated
    rows are copies of each other; ids may repeat.
    """
    if percent < 75:
        raise ValueError("blocks are built for a similarity of 75 percent or more")
    docs = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = docs.schema["id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            grams, of = shingle_sets(texts, size)
            yield pa.RecordBatch.from_pydict({"id": part.column(0), "set_key": _set_keys(grams, of), "n": np.diff(of)})

    def some_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in slices(batches):
            grams, of = shingle_sets(texts, size)
            owner = np.repeat(_set_keys(grams, of), np.diff(of))
            taken = (grams & np.uint64(7)) < FIRST_EIGHTHS
            shingle, owner = _alone(grams[taken].view(np.int64), owner[taken])
            yield pa.RecordBatch.from_pydict({"shingle": shingle, "set_key": owner})

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in slices(batches):
            grams, of = shingle_sets(texts, size)
            grams = grams.view(np.int64)
            own = [np.sort(grams[a:b]).tobytes() for a, b in zip(of[:-1], of[1:], strict=True)]
            yield pa.RecordBatch.from_pydict({"set_key": _set_keys(grams.view(np.uint64), of), "n": np.diff(of), "shingles": pa.array(own, pa.binary())})

    def all_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            grams = [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column(1)]
            owner = np.repeat(np.asarray(batch.column(0)), [len(x) for x in grams])
            shingle, owner = _alone(np.concatenate(grams), owner)
            yield pa.RecordBatch.from_pydict({"shingle": shingle, "set_key": owner})

    rows = materialised(docs.mapInArrow(describe, f"id {kind}, set_key long, n long"))
    distinct = rows.where("n > 0").groupBy("set_key").agg(F.min("id").alias("id"), F.first("n").alias("n"))
    lone = _lone_shingles(docs.select("text").mapInArrow(some_shingles, "shingle long, set_key long"))
    open_sets = materialised(distinct.join(lone, "set_key", "left").where("4 * coalesce(lone, 0) <= n").select("id").distinct())
    few = open_sets.count() <= MAX_BROADCAST_ROWS
    texts = docs.join(F.broadcast(open_sets) if few else open_sets, "id").select("text")
    sets = materialised(texts.mapInArrow(whole_sets, "set_key long, n long, shingles binary").where("n > 0"))
    lone = _lone_shingles(sets.select("set_key", "shingles").mapInArrow(all_shingles, "shingle long, set_key long"))
    sets = materialised(sets.join(lone, "set_key", "left").where("4 * coalesce(lone, 0) <= n").drop("lone").dropDuplicates(["set_key"]))

    blocks = connected_components(_blocks(sets))
    links = _tile_links(sets.join(blocks, sets["set_key"] == blocks["node"]).drop("node"), percent)
    groups = connected_components(links)
    named = rows.join(groups, rows["set_key"] == groups["node"], "left").withColumn("group", F.coalesce("component", "set_key"))
    least = named.where("n > 0").groupBy("group").agg(F.min("id").alias("least"))
    named = named.join(least, "group", "left")
    return named.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id")
    )


def _tile_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between similar sets; ``sets`` has component (the block), set_key, n and shingles."""
    # numbered by size within a block: ranges of sizes first, then inside each, so no block is sorted in one task
    band = F.floor(F.log2("n") * 8).cast("int")
    sizes = sets.groupBy("component", band.alias("band")).count()
    before = Window.partitionBy("component").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    inside = F.row_number().over(Window.partitionBy("component", "band").orderBy("n", "set_key"))
    placed = sets.select("component", "set_key", "n", band.alias("band")).withColumn("inside", inside).join(sizes, ["component", "band"])
    placed = materialised(placed.select("component", "set_key", "n", F.floor((F.col("before") + F.col("inside") - 1) / TILE).alias("tile")))
    tiles = placed.groupBy("component", "tile").agg(F.min("n").alias("low"), F.max("n").alias("high"), F.count("*").alias("count"))
    one, two = tiles.alias("one"), tiles.alias("two")
    pairs = one.join(two, F.expr(f"one.component = two.component and one.tile <= two.tile and {percent} * two.low <= 100 * one.high"))
    pairs = pairs.where("one.tile < two.tile or one.count > 1").select("one.component", F.col("one.tile").alias("first"), F.col("two.tile").alias("second"))
    member = pairs.select("*", F.explode(F.array_distinct(F.array("first", "second"))).alias("tile"))
    dealt = member.join(placed.drop("n"), ["component", "tile"]).join(sets.select("set_key", "shingles"), "set_key")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        side = (rows["tile"] == rows["first"]).to_numpy(np.int64)
        found = similar_links(rows["set_key"].to_numpy(), [np.frombuffer(x, np.int64) for x in rows["shingles"]], side, percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return dealt.groupBy("component", "first", "second").applyInPandas(compare, "a long, b long")
