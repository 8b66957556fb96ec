"""Reversible removal of lines that many documents share.

The state is a reference-count table: for each line key, in how many documents
it occurs. Counts of new documents are added and counts of deleted ones
subtracted. Keys that reach the limit enter the cuckoo filter of their shard and
leave it when they fall below; keys under the limit that a filter would take for
one of its own are listed beside it, so its answers are exact for every counted
line. The original texts are never changed, so a deletion can bring lines back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.llm.storage import materialised
from chairside.llm.text import LINES, WHITESPACE, Spans, Texts, mix, repeated, slices, within

COUNTS = "key long, n_docs long"
FILTERS = "shard int, n_buckets int, slots binary, exceptions binary"


class CuckooFilter:
    """A set of 64-bit keys, kept as 32-bit marks in two possible buckets of four slots each."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def sized_for(cls, n_keys: int) -> CuckooFilter:
        return cls(np.zeros((1 << max(1, int(n_keys * 0.3).bit_length()), 4), np.uint32))

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marks = (keys >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        first = (keys & np.uint64(len(self.slots) - 1)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, bucket: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(marks.astype(np.uint64)) & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(keys)
        return ((self.slots[first] == marks[:, None]) | (self.slots[second] == marks[:, None])).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """False if the filter is too full; the caller then builds a larger one."""
        for mark, *buckets in zip(*self._places(keys), strict=True):
            for turn in range(500):
                bucket = buckets[turn] if turn < 2 else bucket
                free = np.flatnonzero(self.slots[bucket] == 0)
                if len(free):
                    self.slots[bucket, free[0]] = mark
                    break
                if turn:
                    slot = turn % 4
                    mark, self.slots[bucket, slot] = self.slots[bucket, slot], mark
                    bucket = int(self._other(np.array([bucket]), np.array([mark], np.uint32))[0])
            else:
                return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        """Takes out keys that were added before."""
        for mark, *buckets in zip(*self._places(keys), strict=True):
            for bucket in buckets:
                held = np.flatnonzero(self.slots[bucket] == mark)
                if len(held):
                    self.slots[bucket, held[0]] = 0
                    break


def _lines(texts: Texts) -> tuple[Spans, np.ndarray]:
    """Lines with a word, stripped of whitespace at both ends, and the key of each: a fingerprint of it in lower case."""
    words, lines = texts.spans(WHITESPACE), texts.spans(LINES)
    first, last = np.searchsorted(words.starts, lines.starts), np.searchsorted(words.starts, lines.ends)
    filled = last > first
    of = np.concatenate([[0], np.cumsum(filled)])[lines.of]
    stripped = Spans(texts, words.starts[first[filled]], words.ends[last[filled] - 1], of)
    return stripped, stripped.fingerprints()


def count_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The reference-count table of ``docs``: key (64 bits of the line) and n_docs, the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in slices(batches):
            lines, keys = _lines(texts)
            _, later = repeated(within(keys, lines.text_index()))
            found, n_docs = np.unique(keys[~later], return_counts=True)
            yield pa.RecordBatch.from_pydict({"key": found.view(np.int64), "n_docs": n_docs})

    counted = docs.select(docs[text_col].alias("text")).mapInArrow(count, COUNTS)
    return counted.groupBy("key").agg(F.sum("n_docs").alias("n_docs"))


def update_counts(counts: DataFrame, added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """The table after some documents came and others went; both are given as their own count tables."""
    for change, sign in ((added, 1), (removed, -1)):
        if change is not None:
            counts = counts.unionByName(change.withColumn("n_docs", sign * F.col("n_docs")))
    return counts.groupBy("key").agg(F.sum("n_docs").alias("n_docs")).where("n_docs > 0")


def _shard(bits: int) -> Column:
    return F.shiftrightunsigned(F.col("key"), 64 - bits).cast("int")


def _packed(shard: int, held: CuckooFilter, keys: np.ndarray, frequent: np.ndarray) -> pd.DataFrame:
    wrong = keys[held.contains(keys) & ~frequent]
    return pd.DataFrame({"shard": [shard], "n_buckets": [len(held.slots)], "slots": [held.slots.tobytes()], "exceptions": [np.sort(wrong).tobytes()]})


def _filled(keys: np.ndarray) -> CuckooFilter:
    room = len(keys)
    while not (held := CuckooFilter.sized_for(room)).add(keys):
        room = 2 * room + 1
    return held


def build_filters(counts: DataFrame, min_docs: int, shard_bits: int = 6) -> DataFrame:
    """One cuckoo filter per shard with the keys found in at least ``min_docs`` documents.

    A task holds the keys of one shard; ``shard_bits`` should leave about a million to each.
    """

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        keys, frequent = rows["key"].to_numpy().view(np.uint64), rows["n_docs"].to_numpy() >= min_docs
        return _packed(int(rows["shard"].iloc[0]), _filled(keys[frequent]), keys, frequent)

    return counts.withColumn("shard", _shard(shard_bits)).groupBy("shard").applyInPandas(build, FILTERS)


def update_filters(filters: DataFrame, before: DataFrame, after: DataFrame, min_docs: int, shard_bits: int = 6) -> DataFrame:
    """The filters after the count table changed: keys that crossed the limit are inserted or deleted in place."""
    old = before.select("key", F.col("n_docs").alias("old"))
    both = old.join(after, "key", "full").fillna(0, ["old", "n_docs"]).withColumn("shard", _shard(shard_bits))

    def change(held: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        keys, old, new = rows["key"].to_numpy().view(np.uint64), rows["old"].to_numpy() >= min_docs, rows["n_docs"].to_numpy() >= min_docs
        if len(held):
            kept = CuckooFilter(np.frombuffer(held["slots"].iloc[0], np.uint32).reshape(-1, 4).copy())
            kept.remove(keys[old & ~new])
            if not kept.add(keys[new & ~old]):
                kept = _filled(keys[new])
        else:
            kept = _filled(keys[new])
        shard = (held if len(held) else rows)["shard"].iloc[0]
        return _packed(int(shard), kept, keys, new)

    return filters.groupBy("shard").cogroup(both.groupBy("shard")).applyInPandas(change, FILTERS)


@dataclass
class FrequentLines:
    """The filters of all shards, as a task uses them."""

    filters: dict[int, tuple[CuckooFilter, np.ndarray]]
    shard_bits: int

    def contains(self, keys: np.ndarray) -> np.ndarray:
        found, shards = np.zeros(len(keys), bool), (keys >> np.uint64(64 - self.shard_bits)).astype(np.int64)
        order = np.argsort(shards)
        for own in np.split(order, np.flatnonzero(np.diff(shards[order])) + 1):
            if len(own) and (held := self.filters.get(int(shards[own[0]]))):
                found[own] = held[0].contains(keys[own]) & ~np.isin(keys[own], held[1])
        return found


def _keys_by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in slices(batches):
        lines, keys = _lines(texts)
        yield pa.RecordBatch.from_pydict({"text_key": np.asarray(part.column(0))[lines.text_index()], "key": keys.view(np.int64)})


def drop_frequent_lines(
    docs: DataFrame,
    min_docs: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    counts: DataFrame | None = None,
    max_filter_bytes: int = 128 << 20,
) -> DataFrame:
    """Remove every line found in at least ``min_docs`` documents, from all of them.

    Lines are compared without case (A-Z) and outer whitespace; lines without a
    word always stay. ``counts`` is the maintained reference-count table, which
    must cover ``docs``; by default it is counted here. Returns one row per
    document: ``id_col``, n_lines, n_dropped and text, the other lines joined.
    A null or empty text is one empty line. Repeated rows are documents of
    their own. Filters up to ``max_filter_bytes`` go to every task; beyond
    that, the lines are joined with the count table instead.
    """
    counts = materialised(count_lines(docs, text_col) if counts is None else counts)
    shard_bits = max(6, (counts.count() >> 20).bit_length())
    filters = materialised(build_filters(counts, min_docs, shard_bits))
    rows = docs.select(docs[id_col].alias("__id"), docs[text_col].alias("text"))
    size = filters.agg(F.sum(F.octet_length("slots") + F.octet_length("exceptions"))).first()[0] or 0
    if size <= max_filter_bytes:
        held = {
            r.shard: (CuckooFilter(np.frombuffer(r.slots, np.uint32).reshape(-1, 4)), np.frombuffer(r.exceptions, np.uint64))
            for r in filters.toLocalIterator()
        }
        shared = docs.sparkSession.sparkContext.broadcast(FrequentLines(held, shard_bits))
        dropped = rows.withColumn("frequent", F.lit(None).cast("array<long>"))
    else:
        shared = None
        frequent = counts.where(F.col("n_docs") >= min_docs).select("key")
        lines = rows.select(F.xxhash64("text").alias("text_key"), "text").mapInArrow(_keys_by_text, "text_key long, key long").distinct()
        lists = lines.join(frequent, "key", "left_semi").groupBy("text_key").agg(F.collect_list("key").alias("frequent"))
        dropped = rows.withColumn("text_key", F.xxhash64("text")).join(lists, "text_key", "left").select("__id", "text", "frequent")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            lines, keys = _lines(texts)
            if shared:
                out = shared.value.contains(keys)
            else:
                listed = part.column(2)
                own = within(np.asarray(listed.flatten()).astype(np.int64).view(np.uint64), np.asarray(pc.list_parent_indices(listed)).astype(np.int64))
                out = np.isin(within(keys, lines.text_index()), own)
            yield pa.RecordBatch.from_pydict({"__id": part.column(0), **_without(texts, lines, out, part.column(1))})

    schema = f"__id {rows.schema['__id'].dataType.simpleString()}, n_lines long, n_dropped long, text string"
    return dropped.mapInArrow(drop, schema).withColumnRenamed("__id", id_col)


def _without(texts: Texts, lines: Spans, out: np.ndarray, whole: pa.Array) -> dict[str, np.ndarray | pa.Array]:
    feeds = np.flatnonzero(texts.data == 10)
    before = np.searchsorted(feeds, texts.bounds)
    n_dropped = np.diff(np.concatenate([[0], np.cumsum(out)])[lines.of])
    kept = pc.fill_null(whole, "")
    if out.any():
        kept = kept.to_pylist()
        for t in np.flatnonzero(n_dropped):
            own = np.arange(lines.of[t], lines.of[t + 1])
            gone = set((np.searchsorted(feeds, lines.starts[own[out[own]]]) - before[t]).tolist())
            kept[t] = "\n".join(line for k, line in enumerate(kept[t].split("\n")) if k not in gone)
        kept = pa.array(kept, pa.string())
    return {"n_lines": np.diff(before) + 1, "n_dropped": n_dropped, "text": kept}
