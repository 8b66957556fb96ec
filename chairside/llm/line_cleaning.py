"""Line-first cleaning: drop lines that fail a rule, then documents that lost too much.

Every line is judged on its own: does it end like a sentence, is it a row of
links, is it shouted or full of symbols, is it a phrase that sites repeat on
every page? What remains decides about the document, so one menu bar doesn't
cost a good article, and a page made of menus goes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chairside.llm.text import ALPHANUMERIC, LINES, WHITESPACE, Spans, Texts, repeated, slices, windows, within

SYMBOLS = b"#*$%&|<>"
STOPS = b".!?"
ENDINGS = b".!?:;\"')]"
WIDE_ENDINGS = ("…", "”", "’", "。", "！", "？", "»")
BOILERPLATE = (
    b"all rights reserved",
    b"accept cookies",
    b"cookie policy",
    b"enable javascript",
    b"privacy policy",
    b"terms of service",
    b"terms of use",
    b"subscribe to our newsletter",
    b"share on facebook",
    b"click here to",
)

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_bad_lines long, n_clean_words long, base_failed boolean, kept boolean, clean_text string"
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules.

    min_words, max_repeat_percent: whole-text limits on length and on words in repeated 3-word windows.
    short_line: lines of fewer words need no sentence ending (headings).
    max_symbols_per_word: symbols and exclamation marks.
    max_bare_words: share of words without a letter or digit, as in menus split by bars.
    max_capitals: share of ASCII letters that are capitals, from ``short_line`` words on.
    min_clean_words: share of the words that must remain after failed lines are gone.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    short_line: int = 4
    max_symbols_per_word: float = 0.5
    max_bare_words: float = 0.25
    max_capitals: float = 0.6
    min_clean_words: float = 0.5


def _ends_like_a_sentence(texts: Texts, ends: np.ndarray) -> np.ndarray:
    data = np.concatenate([np.zeros(3, np.uint8), texts.data]).astype(np.uint32)
    last = data[ends + 2]
    three = (data[ends] << 16) | (data[ends + 1] << 8) | last
    good = np.isin(last, np.frombuffer(ENDINGS, np.uint8))
    for char in WIDE_ENDINGS:
        code = char.encode()
        good |= (three & ((1 << 8 * len(code)) - 1)) == int.from_bytes(code, "big")
    return good


def _phrases(texts: Texts, lines: Spans) -> np.ndarray:
    """Lines that hold a boilerplate phrase."""
    found = np.zeros(len(lines), bool)
    text = texts.data.tobytes().lower()
    for phrase in BOILERPLATE:
        at = text.find(phrase)
        while at >= 0:
            line = int(np.searchsorted(lines.starts, at, "right")) - 1
            if line >= 0 and at + len(phrase) <= lines.ends[line]:
                found[line] = True
            at = text.find(phrase, at + 1)
    return found


def measure(texts: Texts, rules: LineRules) -> dict[str, np.ndarray | list[str]]:
    """The columns of ``MEASURES`` for one slice of texts."""
    words, lines, data = texts.spans(WHITESPACE), texts.spans(LINES), texts.data
    n_words = np.diff(words.of)
    symbols = np.isin(data, np.frombuffer(SYMBOLS, np.uint8))
    characters = WHITESPACE[data] & ((data & 0xC0) != 0x80)

    first, last = np.searchsorted(words.starts, lines.starts), np.searchsorted(words.starts, lines.ends)
    size, line_text = last - first, lines.text_index()
    filled = size > 0
    _, later = repeated(within(lines.fingerprints(None)[filled], line_text[filled]))
    n_dup_lines = np.bincount(line_text[filled][later], minlength=len(texts))

    keys, at = windows(words.fingerprints(None), words.of, 3)
    again, _ = repeated(within(keys, words.text_index()[at]))
    covered = np.zeros(len(words) + 2, bool)
    for k in range(3):
        covered[at[again] + k] = True
    n_repeat = np.diff(np.searchsorted(np.flatnonzero(covered), words.of))

    bare = np.concatenate([[0], np.cumsum(words.total(ALPHANUMERIC[data]) == 0)])
    capitals, small = lines.total((data >= 65) & (data <= 90)), lines.total((data >= 97) & (data <= 122))
    ends = words.ends[np.maximum(last, 1) - 1] if len(words) else np.zeros(len(lines), np.int64)
    long = size >= rules.short_line
    bad = long & ~_ends_like_a_sentence(texts, ends) & (lines.total(np.isin(data, np.frombuffer(STOPS, np.uint8))) == 0)
    bad |= lines.total(symbols | (data == 33)) > rules.max_symbols_per_word * np.maximum(size, 2)
    bad |= long & (bare[last] - bare[first] >= rules.max_bare_words * size)
    bad |= long & (capitals > rules.max_capitals * (capitals + small))
    bad |= _phrases(texts, lines)
    bad &= filled
    clean_words = np.bincount(line_text, np.where(bad, 0, size), len(texts)).astype(np.int64)

    base_failed = (n_words < rules.min_words) | (100 * n_repeat > rules.max_repeat_percent * n_words)
    edges = np.zeros(len(data) + 1, np.int8)
    edges[lines.starts[bad]] += 1  # starts are distinct, and so are stops
    edges[np.minimum(lines.ends + 1, texts.bounds[1:][line_text])[bad]] -= 1  # a failed line goes with its line feed
    cut = np.cumsum(edges[:-1], dtype=np.int8) > 0
    left = data[~cut].tobytes()
    bounds = texts.bounds - np.searchsorted(np.flatnonzero(cut), texts.bounds)
    return {
        "n_words": n_words,
        "word_chars": texts.count(characters),
        "n_symbols": texts.count(symbols),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat,
        "n_lines": np.diff(lines.of),
        "n_bad_lines": np.bincount(line_text[bad], minlength=len(texts)),
        "n_clean_words": clean_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (clean_words >= rules.min_clean_words * n_words),
        "clean_text": [left[a:b].decode() for a, b in zip(bounds[:-1], bounds[1:], strict=True)],
    }


def clean_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: LineRules | None = None, with_text: bool = True
) -> DataFrame:
    """One row per document with its measures, the verdict ``kept`` and, if asked for, the text without failed lines.

    Returns ``id_col`` and the columns of ``MEASURES``. A null text counts as
    empty; an empty text has no words and isn't kept. Repeated rows are judged
    one by one. Other columns of ``docs`` are ignored, whatever their names.
    """
    rules = rules or LineRules()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, "__text"):
            found = measure(texts, rules)
            if not with_text:
                del found["clean_text"]
            yield pa.RecordBatch.from_pydict({"__id": part.column(0), **found})

    docs = docs.select(docs[id_col].alias("__id"), docs[text_col].alias("__text"))
    out = docs.mapInArrow(judge, f"__id {docs.schema['__id'].dataType.simpleString()}, {MEASURES if with_text else MEASURES.removesuffix(', clean_text string')}")
    return out.withColumnRenamed("__id", id_col)
