"""Log-probabilities of texts under a backoff model that keeps every n-gram of its training corpus.

The model is an automaton over words. Its states are the n-grams seen in training that are short enough to be a context;
an arc leads from a state to the next for each word seen after it. Where a state lacks an arc for a word, its failure arc
leads to the state without the first word, at a cost. Arcs are smoothed: a context trusts its own counts the more, the
more often it was seen, and its shorter context for the rest, so all words' probabilities sum to one.

No machine needs the whole automaton. Texts are kept in slices. Each slice sends its distinct n-grams and how often its
own training texts hold them to the tasks that add these up, gets the totals back, and builds the part of the automaton
that its texts can reach. An n-gram of three tokens or more isn't sent if a part of it is in no other slice: then it is in
no other slice either, and the slice's own count is the total.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.llm.storage import materialised
from chairside.llm.text import WHITESPACE, Texts, mix, packed, slices, unpacked

#: The key of the token that ends every text.
END = np.uint64(0x0E0D0F7E87000001)


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words in lower case with an end token after each text, and where each text's tokens begin."""
    words = texts.spans(WHITESPACE)
    out = np.full(len(words) + len(texts), END)
    out[np.arange(len(words)) + words.text_index()] = words.fingerprints()
    return out, words.of + np.arange(len(texts) + 1)


@dataclass
class Level:
    """The distinct n-grams of one length in a slice: their keys, and which n-grams of one word less begin and end them.

    ``places`` has the n-gram from each token on, -1 where the text ends before.
    """

    keys: np.ndarray
    heads: np.ndarray
    tails: np.ndarray
    places: np.ndarray


def levels(words: np.ndarray, text: np.ndarray, bounds: np.ndarray, order: int) -> list[Level]:
    """The n-grams of up to ``order`` tokens in a slice, whose ``text`` numbers its distinct ``words``."""
    none = np.zeros(len(words), np.int64)
    out = [Level(words, none, none, text)]
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(text))
    for size in range(2, order + 1):
        last = out[-1]
        at = np.flatnonzero(left >= size)
        pairs, where = np.unique(last.places[at] * len(last.keys) + last.places[at + 1], return_inverse=True)
        heads, tails = pairs // max(len(last.keys), 1), pairs % max(len(last.keys), 1)
        places = np.full(len(text), -1)
        places[at] = where
        out.append(Level(mix(mix(last.keys[heads]) + last.keys[tails]), heads, tails, places))
    return out


class Automaton:
    """What a slice's texts can reach: the weight of each arc, by the n-gram it completes."""

    def __init__(self, grams: list[Level], counts: list[np.ndarray], n_tokens: int, n_words: int, trust: float):
        self.grams = grams
        #: From the state without context, any word can follow.
        self.base = np.log10((counts[0] + 0.1) / (n_tokens + 0.1 * (n_words + 1)))
        self.weights = [self.base]
        for level, count, shorter in zip(grams[1:], counts[1:], counts, strict=False):
            failure = np.log10(trust / (shorter[level.heads] + trust))
            backed_off = failure + self.weights[-1][level.tails]
            arc = np.log10(np.maximum(count, 1) / (shorter[level.heads] + trust) + 10.0**backed_off)
            self.weights.append(np.where(count > 0, arc, backed_off))

    def traverse(self, bounds: np.ndarray) -> np.ndarray:
        """The log-probability of each text, read from left to right.

        The state after a word is the longest context that ends there, so a text's first words take the arcs of shorter
        n-grams and all others those of the longest. All texts are read at once.
        """
        n_texts, order = len(bounds) - 1, len(self.grams)
        text = np.repeat(np.arange(n_texts), np.diff(bounds))
        longest = self.grams[-1].places
        full = longest >= 0
        out = np.bincount(text[full], self.weights[-1][longest[full]], n_texts)
        for level, weight in zip(self.grams[: order - 1], self.weights, strict=False):
            first = level.places[bounds[:-1]]
            out += np.where(first >= 0, weight[first], 0)
        return out


def _sliced(rows: DataFrame) -> DataFrame:
    """Texts (id, text, trains) as slices: ids, their tokens as numbers of the slice's distinct words, and the words' keys."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            keys, bounds = tokens(texts)
            words, text = np.unique(keys, return_inverse=True)
            whole = lambda values: np.array([0, len(values)])
            yield pa.RecordBatch.from_pydict({
                "ids": pa.ListArray.from_arrays(pa.array(whole(texts), pa.int32()), part.column(0)),
                "trains": packed(np.asarray(part.column(2)).astype(np.int64), whole(texts), 1),
                "lengths": packed(np.diff(bounds), whole(texts), 2**40),
                "words": pa.array([words.tobytes()]),
                "text": [pa.compress(text.astype(np.min_scalar_type(len(words))).tobytes(), "zstd", asbytes=True)],
                "n_tokens": [len(text)],
            })

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"ids array<{kind}>, trains binary, lengths binary, words binary, text binary, n_tokens long"
    return materialised(rows.mapInArrow(cut, schema).withColumn("slice", F.monotonically_increasing_id()))


#: Of an n-gram's key, as many bytes are sent as follow the bits that name its range.
SENT_BYTES = 6


class Slice:
    """A slice of texts with its n-grams, their counts in the whole training corpus and whether other slices hold them too.

    Counts come in rounds: first those of words and pairs, then those of one longer length at a time.
    """

    def __init__(self, row: dict, order: int):
        words = np.frombuffer(row["words"], np.uint64)
        number = lambda name, most: unpacked(pa.array([row[name]]), most)[0]
        self.bounds = np.concatenate([[0], np.cumsum(number("lengths", 2**40))]).astype(np.int64)
        kind = np.min_scalar_type(len(words))
        text = np.frombuffer(pa.decompress(row["text"], int(self.bounds[-1]) * kind.itemsize, "zstd", asbytes=True), kind)
        self.grams = levels(words, text.astype(np.int64), self.bounds, order)
        trains = np.repeat(number("trains", 1) > 0, np.diff(self.bounds))
        self.counts = [np.bincount(g.places[trains & (g.places >= 0)], minlength=len(g.keys)) for g in self.grams]
        self.elsewhere = [np.zeros(len(g.keys), bool) for g in self.grams]

    def asked(self, turn: int) -> list[tuple[int, np.ndarray]]:
        """The n-grams whose totals the slice doesn't know before a round, by length, and in the order of their keys."""
        if not turn:
            return [(k, np.argsort(g.keys)) for k, g in enumerate(self.grams[:2])]
        level, shared = self.grams[turn + 1], self.elsewhere[turn]
        open_ones = np.flatnonzero(shared[level.heads] & shared[level.tails])
        return [(turn + 1, open_ones[np.argsort(level.keys[open_ones])])]

    def learn(self, found: pa.Table) -> None:
        """Take in the answers of all rounds so far."""
        found = found.sort_by([("turn", "ascending"), ("size", "ascending"), ("range", "ascending")])
        answers: dict[tuple[int, int], list[np.ndarray]] = {}
        for row in found.select(["turn", "size", "most", "totals"]).to_pylist():
            answers.setdefault((row["turn"], row["size"]), []).append(np.frombuffer(row["totals"], np.min_scalar_type(row["most"])))
        for turn, size in answers:
            wanted = dict(self.asked(turn))[size]
            got = np.concatenate(answers[turn, size]).astype(np.int64)
            self.counts[size][wanted], self.elsewhere[size][wanted] = got >> 1, (got & 1).astype(bool)


def _totals(table: DataFrame, order: int, n_tokens: int) -> tuple[DataFrame, int]:
    """The answers to all rounds, by slice, length and range of keys; and how many words the training texts hold."""
    range_bits = max(3, (n_tokens // 500_000).bit_length())
    shift = np.uint64(64 - range_bits)

    def sent(row: dict, known: Slice, turn: int) -> pa.Table:
        out: dict[str, list] = {c: [] for c in ("range", "slice", "size", "keys", "most", "own")}
        for size, wanted in known.asked(turn):
            keys, own = known.grams[size].keys[wanted], known.counts[size][wanted]
            cuts = np.searchsorted(keys >> shift, np.arange((1 << range_bits) + 1, dtype=np.uint64))
            short = ((keys << np.uint64(range_bits)) >> np.uint64(64 - 8 * SENT_BYTES)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SENT_BYTES]
            for part in np.flatnonzero(np.diff(cuts)).tolist():
                piece = slice(cuts[part], cuts[part + 1])
                most = int(own[piece].max())
                for c, value in zip(out, (part, row["slice"], size, short[piece].tobytes(), most, own[piece].astype(np.min_scalar_type(most)).tobytes()), strict=True):
                    out[c].append(value)
        kinds = {"keys": pa.binary(), "own": pa.binary()}
        return pa.table({c: pa.array(v, kinds.get(c, pa.int64())) for c, v in out.items()})

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                yield from sent(row, Slice(row, min(order, 2)), 0).to_batches()

    def add_up(key: tuple, held: pa.Table) -> pa.Table:
        short = [np.frombuffer(k, np.uint8).reshape(-1, SENT_BYTES) for k in held["keys"].to_pylist()]
        own = [np.frombuffer(n, np.min_scalar_type(most)) for n, most in zip(held["own"].to_pylist(), held["most"].to_pylist(), strict=True)]
        keys = np.zeros((sum(map(len, short)), 8), np.uint8)
        keys[:, :SENT_BYTES] = np.concatenate(short)
        _, where, slices_with = np.unique(keys.view("<u8").ravel(), return_inverse=True, return_counts=True)
        totals = np.bincount(where, np.concatenate(own)).astype(np.int64)
        known = int((totals > 0).sum()) if key[1].as_py() == 0 else 0
        found = np.split((totals * 2 + (slices_with > 1))[where], np.cumsum([len(k) for k in short])[:-1])
        most = [int(f.max()) for f in found]
        packed_totals = pa.array([f.astype(np.min_scalar_type(m)).tobytes() for f, m in zip(found, most, strict=True)], pa.binary())
        return pa.table({"range": held["range"], "slice": held["slice"], "size": held["size"], "most": most, "totals": packed_totals, "n_words": [known] + [0] * (len(found) - 1)})

    def later(turn: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
        def ask(key: tuple, held: pa.Table, found: pa.Table) -> pa.Table:
            row = held.to_pylist()[0]
            known = Slice(row, turn + 2)
            known.learn(found)
            return sent(row, known, turn)

        return ask

    message = "range long, slice long, size long, keys binary, most long, own binary"
    answer = "range long, slice long, size long, most long, totals binary, n_words long"
    answers, asked = None, table.mapInArrow(first, message)
    for turn in range(max(order - 1, 1)):
        if turn:
            asked = table.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(later(turn), message)
        new = materialised(asked.groupBy("range", "size").applyInArrow(add_up, answer).withColumn("turn", F.lit(turn)))
        answers = answers.unionByName(new) if turn else new
    return answers, answers.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]


def score_texts(docs: DataFrame, trains: Column, order: int = 3, trust: float = 100.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, n_tokens, n_known, train_tokens, base_score and score, from a model of those that ``trains`` marks.

    ``base_score`` adds log10 of each token's count plus 0.1, over all tokens plus 0.1 for every known word and one
    unknown; ``score`` is that of the automaton with n-grams of up to ``order`` tokens. A context seen ``trust`` times
    counts as much as the shorter one. Null and empty texts consist of the end token. Repeated rows count and score each
    by itself; other columns of ``docs`` are ignored. A text is never cut, however long.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), F.coalesce(trains, F.lit(False)).alias("trains"))
    table = _sliced(rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [int(np.frombuffer(b, np.int64) @ np.frombuffer(a, np.uint8)) for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_pydict({"n": n})

    n_all = table.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    n_tokens = table.select("trains", "lengths").mapInArrow(count, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    totals, n_words = _totals(table, order, n_all)

    def score(key: tuple, held: pa.Table, found: pa.Table) -> pa.Table:
        known = Slice(held.to_pylist()[0], order)
        known.learn(found)
        bounds, counts = known.bounds, known.counts
        automaton = Automaton(known.grams, counts, n_tokens, n_words, trust)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        words = known.grams[0].places
        return pa.table({
            "id": held["ids"].combine_chunks().flatten(), "n_tokens": np.diff(bounds),
            "n_known": np.bincount(text, counts[0][words] > 0, len(bounds) - 1).astype(np.int64),
            "train_tokens": np.full(len(bounds) - 1, n_tokens), "base_score": np.bincount(text, automaton.base[words], len(bounds) - 1),
            "score": automaton.traverse(bounds),
        })

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return table.groupBy("slice").cogroup(totals.groupBy("slice")).applyInArrow(score, schema).withColumnRenamed("id", id_col)
