"""Find benchmark passages in training documents with an FM-index per shard.

A shard is a slice of whole documents inside a task. Its words are turned into
numbers of the benchmark's vocabulary. Stretches of known words that are too
short for any phrase can't hold one, so only the others are indexed: suffixes
are sorted, the Burrows-Wheeler transform goes into a wavelet tree, all phrases
are searched backward at once, and sampled suffix positions say where they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.llm.text import ALPHANUMERIC, Texts, slices

SAMPLE_RATE = 8


class WaveletTree:
    """Ranks of symbols in a sequence, one level per bit, highest bit first."""

    def __init__(self, sequence: np.ndarray, n_bits: int):
        self.levels: list[tuple[np.ndarray, int]] = []
        for bit in reversed(range(n_bits)):
            ones = (sequence >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((before, len(sequence) - int(before[-1])))
            sequence = np.concatenate([sequence[ones == 0], sequence[ones == 1]])

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before its position."""
        low = np.zeros_like(at)
        for k, (before, zeros) in enumerate(self.levels):
            one = (symbols >> (len(self.levels) - 1 - k)) & 1 == 1
            low = np.where(one, zeros + before[low], low - before[low])
            at = np.where(one, zeros + before[at], at - before[at])
        return at - low

    def access(self, at: np.ndarray) -> np.ndarray:
        """The symbols at the positions."""
        out = np.zeros_like(at)
        for before, zeros in self.levels:
            one = before[at + 1] - before[at]
            out = (out << 1) | one
            at = np.where(one == 1, zeros + before[at], at - before[at])
        return out


def suffix_order(sequence: np.ndarray) -> np.ndarray:
    """Start positions of the sorted suffixes, by doubling the compared length; a shorter suffix sorts first."""
    n = len(sequence)
    rank, step = sequence.astype(np.int64), 1
    while True:
        follow = np.zeros(n, np.int64)
        follow[: max(n - step, 0)] = rank[step:] + 1
        key = rank * (int(follow.max(initial=0)) + 1) + follow
        order = np.argsort(key, kind="stable")
        changed = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        rank = np.empty(n, np.int64)
        rank[order] = changed
        if n == 0 or changed[-1] == n - 1:
            return order
        step = step * 2


class FMIndex:
    """Substring search over a sequence of symbols from 1 on."""

    def __init__(self, sequence: np.ndarray, n_symbols: int):
        sequence = np.append(sequence, 0)
        order = suffix_order(sequence)
        last = sequence[order - 1]
        self.size = len(sequence)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=n_symbols + 1))])
        self.tree = WaveletTree(last, max(1, int(n_symbols).bit_length()))
        self.sampled = np.where(order % SAMPLE_RATE == 0, order, -1)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that start with each phrase; row i holds ``lengths[i]`` symbols, aligned right."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for k in range(1, phrases.shape[1] + 1):
            on = np.flatnonzero((lengths >= k) & (low < high))
            symbol = phrases[on, -k]
            low[on] = self.first[symbol] + self.tree.rank(symbol, low[on])
            high[on] = self.first[symbol] + self.tree.rank(symbol, high[on])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the sequence of the given suffixes, stepping back to the nearest sample."""
        steps, todo, at = np.zeros(len(rows), np.int64), np.arange(len(rows)), rows.copy()
        while len(todo := todo[self.sampled[at[todo]] < 0]):
            symbol = self.tree.access(at[todo])
            at[todo] = self.first[symbol] + self.tree.rank(symbol, at[todo])
            steps[todo] += 1
        return self.sampled[at] + steps


@dataclass
class Phrases:
    """What is searched for: distinct phrases over a vocabulary, and the items that hold each."""

    vocabulary: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray
    phrase_of: np.ndarray
    item_of: np.ndarray
    items: list[str]

    @classmethod
    def of(cls, items: pd.DataFrame, size: int) -> Phrases:
        texts = Texts.of(pa.array(items["text"], pa.string()))
        words = texts.spans(ALPHANUMERIC)
        vocabulary, symbols = np.unique(words.fingerprints(), return_inverse=True)
        found: dict[tuple[int, ...], set[int]] = {}
        names = sorted({str(x) for x in items["item_id"] if not pd.isna(x)})
        number = {name: k for k, name in enumerate(names)}
        for k, item in enumerate(items["item_id"]):
            own = (symbols[words.of[k] : words.of[k + 1]] + 1).tolist()
            for at in range(max(len(own) - size + 1, min(len(own), 1))):
                found.setdefault(tuple(own[at : at + size]), set()).add(-1 if pd.isna(item) else number[str(item)])
        rows = np.zeros((len(found), size), np.int64)
        for k, phrase in enumerate(found):
            rows[k, size - len(phrase) :] = phrase
        pairs = [(k, item) for k, held in enumerate(found.values()) for item in held if item >= 0]
        return cls(
            vocabulary,
            rows,
            np.array([len(x) for x in found], np.int64),
            np.array([x for x, _ in pairs], np.int64),
            np.array([x for _, x in pairs], np.int64),
            names,
        )


def _shard(texts: Texts, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, marks of the words inside an occurrence, and where texts' words begin; then (text, phrase) for each occurrence."""
    words = texts.spans(ALPHANUMERIC)
    none = np.zeros(0, np.int64)
    n_words = np.diff(words.of)
    if not len(phrases.rows) or not len(words):
        return n_words, np.zeros(len(words) + 1, bool), words.of, none, none
    keys = words.fingerprints()
    at = np.minimum(np.searchsorted(phrases.vocabulary, keys), len(phrases.vocabulary) - 1)
    symbols = np.where(phrases.vocabulary[at] == keys, at + 1, 0)

    known = symbols > 0
    begins = known & ~np.concatenate([[False], known[:-1]])
    first_words = words.of[:-1][np.diff(words.of) > 0]
    begins[first_words] = known[first_words]
    run = np.cumsum(begins) * known
    long_enough = np.bincount(run) >= phrases.lengths.min()
    long_enough[0] = False
    kept = np.flatnonzero(long_enough[run])
    hit = np.zeros(len(words) + 1, bool)
    if not len(kept):
        return n_words, hit, words.of, none, none

    # a separator, one past the vocabulary, stands before each run, so no phrase crosses runs
    new_run = np.concatenate([[True], run[kept][1:] != run[kept][:-1]])
    place = np.arange(len(kept)) + np.cumsum(new_run)
    separator = len(phrases.vocabulary) + 1
    sequence, word_at = np.full(place[-1] + 1, separator), np.zeros(place[-1] + 2, np.int64)
    sequence[place], word_at[place] = symbols[kept], kept
    index = FMIndex(sequence, separator)
    low, high = index.search(phrases.rows, phrases.lengths)
    count = high - low
    phrase = np.repeat(np.arange(len(count)), count)
    rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
    start = word_at[index.locate(rows)]
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + phrases.lengths[phrase], -1)
    hit = np.cumsum(edges) > 0
    return n_words, hit, words.of, words.text_index()[start], phrase


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    size: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_text: bool = True,
    max_items: int = 1_000_000,
) -> DataFrame:
    """Where benchmark phrases of ``size`` words occur in documents, ignoring case and punctuation.

    ``benchmark`` has ``item_id`` and ``text``; an item of fewer words, but not
    none, is one phrase. It goes to every task, so more than ``max_items`` items
    are refused. Returns one row per document: ``id_col``, n_words, n_hit (words
    inside an occurrence), items (ids with an occurrence, sorted as strings) and,
    if asked for, clean_text (the text without the stretches hit). Null texts have no words, null
    item ids mark words but aren't listed, repeated rows are searched one by one.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").limit(max_items + 1).toPandas()
    if len(items) > max_items:
        raise ValueError(f"the benchmark has more than {max_items} items; search it in parts")
    phrases = docs.sparkSession.sparkContext.broadcast(Phrases.of(items, size))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = phrases.value
        for part, texts in slices(batches, "__text"):
            n_words, hit, of, text, phrase = _shard(texts, known)
            found: list[list[str]] = [[] for _ in range(len(texts))]
            if len(text):
                held = pd.DataFrame({"text": text, "phrase": phrase}).drop_duplicates()
                held = held.merge(pd.DataFrame({"phrase": known.phrase_of, "item": known.item_of}), on="phrase")
                for t, item in held[["text", "item"]].drop_duplicates().sort_values(["text", "item"]).itertuples(index=False):
                    found[t].append(known.items[item])
            n_hit = np.diff(np.searchsorted(np.flatnonzero(hit), of))
            out = {"__id": part.column(0), "n_words": n_words, "n_hit": n_hit, "items": pa.array(found, pa.list_(pa.string()))}
            if with_text:
                out["clean_text"] = pa.array(_without(texts, hit, n_hit, part.column(1)), pa.string()) if n_hit.any() else part.column(1)
            yield pa.RecordBatch.from_pydict(out)

    docs = docs.select(docs[id_col].alias("__id"), docs[text_col].alias("__text"))
    schema = f"__id {docs.schema['__id'].dataType.simpleString()}, n_words long, n_hit long, items array<string>" + ", clean_text string" * with_text
    return docs.mapInArrow(search, schema).withColumnRenamed("__id", id_col)


def _without(texts: Texts, hit: np.ndarray, n_hit: np.ndarray, whole: pa.Array) -> list[str | None]:
    """The texts without their hit stretches, each from its first word to the end of its last."""
    words = texts.spans(ALPHANUMERIC)
    out = whole.to_pylist()
    for t in np.flatnonzero(n_hit):
        a, b = words.of[t], words.of[t + 1]
        marks = np.concatenate([[False], hit[a:b], [False]])
        begins, stops = np.flatnonzero(marks[1:] & ~marks[:-1]), np.flatnonzero(~marks[1:] & marks[:-1])
        at, parts = texts.bounds[t], []
        for x, y in zip(begins, stops, strict=True):
            parts.append(texts.data[at : words.starts[a + x]].tobytes())
            at = words.ends[a + y - 1]
        parts.append(texts.data[at : texts.bounds[t + 1]].tobytes())
        out[t] = b"".join(parts).decode()
    return out
