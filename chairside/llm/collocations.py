"""Phrases whose words stand together more often than their parts would by chance.

Phrases grow word by word: only those whose first and last parts are frequent can
be frequent, so infrequent words leave the texts at once and most others soon
after. Texts become sequences of word numbers. A phrase is the number of its
beginning and that of its last word, packed into one integer.

Each task counts packed phrases in a counting quotient filter: an invertible
permutation spreads the integers evenly, the upper bits say where a phrase
stands, the lower ones are kept in full. So counts are exact, and phrases can be
read back. The filters are cut at the same quotients everywhere, and equal parts
of all of them are merged in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.llm.numbering import numbered
from chairside.llm.storage import materialised
from chairside.llm.text import LOWER, Spans, Texts, mix, packed, slices, unpacked

#: Bytes that end a piece of text; no phrase goes across.
PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = True
IN_WORDS = ~PIECE_ENDS
IN_WORDS[[9, 32]] = False
#: Bytes of text, and places in sequences, that a task works on at once.
TEXT_BYTES, PLACES = 4 << 20, 1 << 19

ODD = np.uint64(0x9E3779B97F4A7C15)


def permuted(keys: np.ndarray, bits: int) -> np.ndarray:
    """A permutation of the integers below ``2 ** bits``."""
    mask, half = np.uint64((1 << bits) - 1), np.uint64((bits + 1) // 2)
    for _ in range(2):
        keys = keys ^ (keys >> half)
        keys = (keys * ODD) & mask
    return keys ^ (keys >> half)


def restored(keys: np.ndarray, bits: int) -> np.ndarray:
    """What ``permuted`` was given."""
    mask, half = np.uint64((1 << bits) - 1), np.uint64((bits + 1) // 2)
    back = np.uint64(pow(int(ODD), -1, 1 << 64))
    keys = keys ^ (keys >> half)
    for _ in range(2):
        keys = (keys * back) & mask
        keys = keys ^ (keys >> half)
    return keys


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


@dataclass
class CountingQuotientFilter:
    """Counts of distinct integers below ``2 ** bits``, sorted by permuted value.

    An integer's quotient, the upper bits, is not stored but follows from how many have each quotient (``runs``). The
    remainders take as many whole bytes as they need, counts one byte each, and those from 255 on eight more.
    """

    bits: int
    quotient_bits: int
    runs: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray
    large: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, counts: np.ndarray, bits: int) -> CountingQuotientFilter:
        """From distinct permuted integers in order."""
        quotient_bits = min(bits, max(len(hashes), 1).bit_length())
        low = np.uint64(bits - quotient_bits)
        runs = np.bincount((hashes >> low).astype(np.int64), minlength=1 << quotient_bits).astype(np.uint32)
        rest = (hashes & np.uint64((1 << int(low)) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-int(low) // 8)]
        return cls(bits, quotient_bits, runs, rest, np.minimum(counts, 255).astype(np.uint8), counts[counts >= 255].astype(np.int64))

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """The permuted integers in order, and their counts."""
        rest = np.zeros((len(self.counts), 8), np.uint8)
        rest[:, : self.remainders.shape[1]] = self.remainders
        quotients = np.repeat(np.arange(len(self.runs), dtype=np.uint64), self.runs)
        counts = self.counts.astype(np.int64)
        counts[counts == 255] = self.large
        return (quotients << np.uint64(self.bits - self.quotient_bits)) | rest.view("<u8").ravel(), counts

    def row(self) -> dict[str, object]:
        return {"bits": self.bits, "quotient_bits": self.quotient_bits} | {k: getattr(self, k).tobytes() for k in ("runs", "remainders", "counts", "large")}

    @classmethod
    def from_row(cls, row: dict) -> CountingQuotientFilter:
        counts = np.frombuffer(row["counts"], np.uint8)
        width = -(-(row["bits"] - row["quotient_bits"]) // 8)
        remainders = np.frombuffer(row["remainders"], np.uint8).reshape(len(counts), width)
        return cls(row["bits"], row["quotient_bits"], np.frombuffer(row["runs"], np.uint32), remainders, counts, np.frombuffer(row["large"], np.int64))


FILTER_TYPE = "bits int, quotient_bits int, runs binary, remainders binary, counts binary, large binary"


def _words(texts: Texts) -> tuple[Spans, np.ndarray]:
    """All words, and whether each begins a new piece or text."""
    words = texts.spans(IN_WORDS)
    ends = np.cumsum(PIECE_ENDS[texts.data], dtype=np.int32)
    new = np.ones(len(words), bool)
    new[1:] = ends[words.starts[1:]] != ends[words.starts[:-1]]
    new[words.of[:-1][words.of[:-1] < len(words)]] = True
    return words, new


def _language_keys(column: pa.Array) -> np.ndarray:
    texts = Texts.of(column)
    return mix(Spans(texts, texts.bounds[:-1], texts.bounds[1:], np.arange(len(texts) + 1)).fingerprints(None))


def _count_words(docs: DataFrame) -> DataFrame:
    """(lang, word, n) for all words of ``docs`` (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, most=TEXT_BYTES):
            words, _ = _words(texts)
            text = words.text_index()
            _, first, n = np.unique(words.fingerprints() ^ _language_keys(part.column(0))[text], return_index=True, return_counts=True)
            raw = LOWER[texts.data].tobytes()
            found = [raw[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)]
            yield pa.RecordBatch.from_pydict({"lang": part.column(0).take(pa.array(text[first])), "word": pa.array(found, pa.binary()).cast(pa.string()), "n": n})

    return docs.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _parts(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Batches of sequences cut so that each part has at most ``PLACES`` places, or one sequence."""
    size = np.min_scalar_type(most).itemsize
    for batch in batches:
        bounds = np.concatenate([[0], np.cumsum(pc.binary_length(batch.column(0)).to_numpy(zero_copy_only=False), dtype=np.int64)])
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + PLACES * size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


@dataclass(frozen=True)
class Sequences:
    """How to read texts stored as numbers of words and of the frequent phrases of ``size`` words that begin at each place.

    Where neither is frequent, one 0 is left between the others. Single words have no phrases of their own.
    """

    size: int
    n_words: int
    n_phrases: int

    def read(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words, phrases, and where each text begins."""
        words, bounds = unpacked(batch.column(0), self.n_words)
        return words, words if self.size == 1 else unpacked(batch.column(1), self.n_phrases)[0], bounds

    def longer(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """At each place, the key of the phrase of one more word if both its parts of ``size`` words are frequent, else 0."""
        words, phrases, bounds = self.read(batch)
        out, n = np.zeros(len(words), np.uint64), len(words) - self.size
        if n > 0:
            good = (phrases[:n] > 0) & (phrases[1 : n + 1] > 0)
            out[:n][good] = (phrases[:n] * (self.n_words + 1) + words[self.size :])[good].astype(np.uint64)
        return out, bounds


def _held(found: np.ndarray, size: int) -> np.ndarray:
    """Places inside a phrase of ``size`` words that was found."""
    out = found > 0
    for k in range(1, size):
        out[k:] |= found[: max(len(found) - k, 0)] > 0
    return out


def _labelled(rows: DataFrame, cut: Callable, keys: Callable, words_of: Callable | None, listed: DataFrame, size: int, n_words: int, most_listed: int) -> tuple[DataFrame, Sequences]:
    """Sequences for the frequent phrases of ``size`` words.

    ``cut`` gives bounded parts of the batches of ``rows``, ``keys`` a key for each place in them and the bounds of texts;
    ``listed`` (key, id) has the keys of frequent phrases. A task gets at most ``most_listed`` of them at once; longer lists
    come in turns.
    """
    spark, n_listed = rows.sparkSession, listed.count()
    turns = max(1, -(-n_listed // most_listed))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", found binary"
    for turn in range(turns):
        part = listed.where(F.pmod("id", F.lit(turns)) == turn).toArrow()
        known, ids = part["key"].to_numpy().view(np.uint64), part["id"].to_numpy()
        order = np.argsort(known)
        shared = spark.sparkContext.broadcast((known[order], ids[order]))

        def label(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            known, ids = shared.value
            for args in cut(batches):
                batch = args[0]
                wanted, bounds = keys(*args)
                found = np.zeros(len(wanted), np.int64) if not turn else unpacked(batch.column(batch.num_columns - 1), n_listed)[0]
                if len(known) and len(wanted):
                    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
                    found = np.where((known[at] == wanted) & (wanted != 0), ids[at], found)
                if turn < turns - 1:
                    columns = batch.columns[:-1] if turn else batch.columns
                    yield pa.RecordBatch.from_arrays([*columns, packed(found, bounds, n_listed)], [f"c{k}" for k in range(len(columns) + 1)])
                    continue
                held = _held(found, size)
                kept = held.copy()
                kept[1:] |= held[:-1]
                ends = np.concatenate([[0], np.cumsum(kept)])[bounds]
                out = {"words": packed(np.where(held, words_of(batch), 0)[kept], ends, n_words)} if words_of else {}
                yield pa.RecordBatch.from_pydict(out | {"phrases" if words_of else "words": packed(found[kept], ends, n_listed)})

        last = "words binary, phrases binary" if words_of else "words binary"
        rows = materialised(rows.mapInArrow(label, last if turn == turns - 1 else schema))
    return rows, Sequences(size, n_words, n_listed)


def _relabelled(rows: DataFrame, sequences: Sequences, listed: DataFrame, most_listed: int) -> tuple[DataFrame, Sequences]:
    """The sequences for phrases of one more word, of which ``listed`` has the frequent ones."""
    cut = lambda batches: ((batch,) for batch in _parts(batches, sequences.n_words))
    words_of = lambda batch: sequences.read(batch)[0]
    return _labelled(rows, cut, sequences.longer, words_of, listed, sequences.size + 1, sequences.n_words, most_listed)


def _count_longer(rows: DataFrame, sequences: Sequences, n_places: int, min_count: int, held_at_once: int = 2_000_000) -> DataFrame:
    """(head, last, n): the frequent phrases of one more word, as the numbers of their beginning and their last word."""
    n_words = sequences.n_words
    bits = ((sequences.n_phrases + 1) * (n_words + 1)).bit_length()
    if bits > 63:
        raise OverflowError(f"{sequences.n_phrases} phrases and {n_words} words don't fit into 63 bits; raise min_count")
    # as many parts of the filters as keep each small enough to merge in one task
    shelf_bits = min(bits, max(3, (n_places // 500_000).bit_length()))
    below = np.uint64(bits - shelf_bits)

    def filters(tallies: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        hashes, counts = summed(*(np.concatenate(x) for x in zip(*tallies, strict=True)))
        cuts = np.searchsorted(hashes >> below, np.arange((1 << shelf_bits) + 1, dtype=np.uint64))
        parts = []
        for shelf in np.flatnonzero(np.diff(cuts)).tolist():
            inside = slice(cuts[shelf], cuts[shelf + 1])
            rest = hashes[inside] & np.uint64((1 << int(below)) - 1)
            parts.append({"shelf": shelf} | CountingQuotientFilter.of(rest, counts[inside], int(below)).row())
        kinds = [("shelf", pa.int64()), ("bits", pa.int32()), ("quotient_bits", pa.int32())] + [(k, pa.binary()) for k in ("runs", "remainders", "counts", "large")]
        return pa.RecordBatch.from_pylist(parts, pa.schema(kinds))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in _parts(batches, n_words):
            keys, _ = sequences.longer(batch)
            hashes = permuted(keys[keys > 0], bits)
            held.append(summed(hashes, np.ones(len(hashes), np.int64)))
            if sum(len(k) for k, _ in held) > held_at_once:
                yield filters(held)
                held = []
        if held:
            yield filters(held)

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        items = [CountingQuotientFilter.from_row(row).items() for row in table.to_pylist()]
        hashes, counts = summed(*(np.concatenate(x) for x in zip(*items, strict=True)))
        often = counts >= min_count
        shelf = np.uint64(key[0].as_py()) << below
        keys = restored(hashes[often] | shelf, bits).astype(np.int64)
        return pa.table({"head": keys // (n_words + 1), "last": keys % (n_words + 1), "n": counts[often]})

    return rows.mapInArrow(count, f"shelf long, {FILTER_TYPE}").groupBy("shelf").applyInArrow(merge, "head long, last long, n long")


def count_phrases(docs: DataFrame, min_count: int = 100, max_words: int = 5, most_listed: int = 4_000_000) -> tuple[DataFrame, DataFrame]:
    """All phrases of one to ``max_words`` words that occur ``min_count`` times or more in a language, and each language's total.

    ``docs`` has lang and text. The first result has lang, words (numbers), phrase and n; the second lang and total, the
    number of all word occurrences. A task gets at most ``most_listed`` frequent phrases to look up at once.
    """
    docs = docs.select("lang", "text")
    counts = materialised(_count_words(docs))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))

    def level(frequent: DataFrame) -> tuple[DataFrame, int, int]:
        """Frequent phrases with a number from 1 on, how many there are, and at how many places."""
        table = numbered(frequent.withColumn("__all", F.lit(0)), "__all", ["lang", "phrase"]).withColumn("id", F.col("index") + 1).drop("__all", "index", "n_rows")
        table = materialised(table)
        return table, *table.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()

    def word_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = Texts.of(batch.column(1))
            whole = Spans(texts, texts.bounds[:-1], texts.bounds[1:], np.arange(len(texts) + 1))
            keys = whole.fingerprints() ^ _language_keys(batch.column(0))
            yield pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "id": batch.column(2)})

    def text_keys(batch: pa.RecordBatch, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The words of all texts, each piece and text followed by a 0."""
        words, new = _words(texts)
        text = words.text_index()
        before = np.cumsum(new)
        out = np.zeros(len(words) + int(new.sum()), np.uint64)
        out[np.arange(len(words)) + before - 1] = words.fingerprints() ^ _language_keys(batch.column(0))[text]
        return out, words.of + np.concatenate([[0], before])[words.of]

    words, n_words, n_places = level(counts.where(F.col("n") >= min_count).select("lang", F.col("word").alias("phrase"), "n"))
    levels = [words.select("lang", F.array("id").alias("words"), "phrase", "n")]
    listed = words.select("lang", "phrase", "id").mapInArrow(word_keys, "key long, id long")
    rows, sequences = _labelled(docs, lambda batches: slices(batches, most=TEXT_BYTES), text_keys, None, listed, 1, n_words, most_listed)
    shorter = words.withColumn("words", F.array("id"))
    for size in range(2, max_words + 1):
        found = materialised(_count_longer(rows, sequences, n_places, min_count))
        heads = shorter.select(F.col("id").alias("head"), "lang", F.col("words").alias("first"), F.col("phrase").alias("beginning"))
        lasts = words.select(F.col("id").alias("last"), F.col("phrase").alias("end"))
        phrases = found.join(heads, "head").join(lasts, "last").select(
            "lang", F.concat("first", F.array("last")).alias("words"), F.concat_ws(" ", "beginning", "end").alias("phrase"), "n", "head", "last"
        )
        shorter, n_phrases, n_places = level(phrases)
        levels.append(shorter.select("lang", "words", "phrase", "n"))
        if not n_phrases:
            break
        if size < max_words:
            listed = shorter.select((F.col("head") * (n_words + 1) + F.col("last")).alias("key"), "id")
            rows, sequences = _relabelled(rows, sequences, listed, most_listed)
    return reduce(DataFrame.unionByName, levels), totals


def top_phrases(docs: DataFrame, min_count: int = 100, most: int = 2000, max_words: int = 5, swallowed: int = 100, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``most`` strongest phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A phrase of two to ``max_words`` words that occurs ``a`` times, ``min_count`` at least, is cut where its parts, seen
    ``l`` and ``r`` times, explain it best. Its ``score`` is a thousand times how much more often it occurs than the parts
    would meet by chance among the language's ``n`` words. Phrases go that are part of a longer one with ``swallowed``
    percent of their count or more. Ties go by count, then by the phrase's bytes.

    A-Z count as a-z. A null language is called ``und``; null and empty texts have no words; texts of any length are read
    whole, and repeated rows count each. An empty table gives no phrases. Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.coalesce(docs[lang_col].cast("string"), F.lit("und")).alias("lang"), docs[text_col].alias("text"))
    counted, totals = count_phrases(rows, min_count, max_words)
    counted = materialised(counted)
    size = F.size("words")
    phrases = counted.where(size > 1).withColumnRenamed("n", "a")

    parts = F.explode(F.array(F.slice("words", 1, size - 1), F.slice("words", 2, size - 1)))
    longer = phrases.select(parts.alias("words"), "a").groupBy("words").agg(F.max("a").alias("within"))
    phrases = phrases.join(longer, "words", "left").where(F.coalesce(100 * F.col("within") < swallowed * F.col("a"), F.lit(True)))

    part = lambda name: counted.select(F.col("words").alias(f"{name}_words"), F.col("n").alias(name))
    cuts = phrases.join(totals, "lang").withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumns({"l_words": F.slice("words", F.lit(1), F.col("cut")), "r_words": F.slice("words", F.col("cut") + 1, size)})
    cuts = cuts.join(part("l"), "l_words").join(part("r"), "r_words")
    exact = lambda name: f"cast({name} as decimal(19, 0))"
    score = F.expr(f"(1000 * ({exact('a')} * {exact('total')})) div ({exact('l')} * {exact('r')})")
    scored = cuts.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    best = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", F.col("total").alias("n"), "best.score")
