"""A naive Bayes support vector machine that tells good texts from junk.

A text is a set of n-gram indicators: its words, and runs of one to three word
shapes (``Aa``, ``A!!``, ``a%%%``, ``|``, or "same word again"), which carry
over to words never seen. Indicators are scaled by how much more often they
occur in one class than in the other; a linear hinge-loss model is then fitted
by dual coordinate descent on a bounded labelled sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from chairside.llm.samples import labelled_sample
from chairside.llm.text import WHITESPACE, Spans, Texts, slices, windows

FEATURE_BITS = 18

#: One letter stands for each kind: a lower-case or non-ASCII, A capital, 0 digit; other characters stand for themselves.
_KINDS = np.arange(256, dtype=np.uint8)
_KINDS[97:123] = _KINDS[128:] = ord("a")
_KINDS[65:91] = ord("A")
_KINDS[48:58] = ord("0")


def _shapes(words: Spans) -> np.ndarray:
    """Fingerprints of words with each run of one kind of character written once."""
    kinds = _KINDS[words.texts.data]
    kept = np.concatenate([[True], kinds[1:] != kinds[:-1]])[: len(kinds)]
    kept[words.starts] = True
    place = np.concatenate([[0], np.cumsum(kept)])
    short = Texts(kinds[kept], place[words.texts.bounds])
    return Spans(short, place[words.starts], place[words.ends], words.of).fingerprints(None)


def indicators(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs in order."""
    words = texts.spans(WHITESPACE)
    text, keys = words.text_index(), words.fingerprints()
    shapes = _shapes(words) if len(words) else keys
    again = np.concatenate([[False], (keys[1:] == keys[:-1]) & (text[1:] == text[:-1])])[: len(keys)]
    shapes = np.where(again, np.uint64(1), shapes)
    found = [(keys, text)]
    for size in (1, 2, 3):
        grams, at = windows(shapes, words.of, size)
        found.append((grams, text[at]))
    pairs = np.concatenate([(t << FEATURE_BITS) | (k >> np.uint64(64 - FEATURE_BITS)).astype(np.int64) for k, t in found])
    pairs.sort()
    pairs = pairs[np.concatenate([[True], pairs[1:] != pairs[:-1]])[: len(pairs)]]
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


@dataclass
class QualityModel:
    """Weights of a text's unit vector of scaled indicators."""

    weights: np.ndarray
    scale: np.ndarray
    bias: float

    def scores(self, texts: Texts) -> np.ndarray:
        """From 0 (junk) to 1 (good); 0.5 lies on the decision boundary."""
        text, feature = indicators(texts)
        length = np.sqrt(np.bincount(text, self.scale[feature] ** 2, len(texts)))
        margin = np.bincount(text, (self.weights * self.scale)[feature], len(texts)) / np.maximum(length, 1e-9) + self.bias
        return 1 / (1 + np.exp(-np.clip(3 * margin, -50, 50)))


def fit(examples: list[np.ndarray], labels: np.ndarray, cost: float = 10.0, epochs: int = 20, smoothing: float = 1.0) -> QualityModel:
    """Fit on feature sets. Without two classes, every text gets the score of the only one, or 0.5."""
    size = 1 << FEATURE_BITS
    if len(set(labels.tolist())) < 2:
        known = 0.0 if not len(labels) else (10.0 if labels[0] else -10.0)
        return QualityModel(np.zeros(size), np.zeros(size), known)
    counts = [smoothing + np.bincount(np.concatenate([x for x, y in zip(examples, labels, strict=True) if y == k]), minlength=size) for k in (0, 1)]
    scale = np.log(counts[1] / (np.sum(labels == 1) + 2 * smoothing)) - np.log(counts[0] / (np.sum(labels == 0) + 2 * smoothing))
    scale[(counts[0] == smoothing) & (counts[1] == smoothing)] = 0
    vectors = []
    for x in examples:
        v = scale[x]
        vectors.append(v / max(float(np.sqrt(v @ v)), 1e-9))
    sign, weights, bias = np.where(labels == 1, 1.0, -1.0), np.zeros(size), 0.0
    most = cost * len(labels) / (2 * np.where(labels == 1, np.sum(labels == 1), np.sum(labels == 0)))
    dual, draw = np.zeros(len(labels)), np.random.default_rng(0)
    for _ in range(epochs):
        for i in draw.permutation(len(labels)):
            slack = sign[i] * (weights[examples[i]] @ vectors[i] + bias) - 1
            new = min(max(dual[i] - slack / 2, 0.0), most[i])  # a unit vector and the constant 1 have squared length 2
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[examples[i]] += step * vectors[i]
                bias, dual[i] = bias + step, new
    return QualityModel(weights, scale, float(bias))


def train_quality(docs: DataFrame, labels: DataFrame, per_label: int = 2000) -> QualityModel:
    """Fit on at most ``per_label`` documents of each label; ``docs`` has id and text, ``labels`` id and label (1: good)."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            text, feature = indicators(texts)
            own = np.split(feature.astype(np.uint32), np.searchsorted(text, np.arange(1, len(texts))))
            yield pa.RecordBatch.from_pydict({"id": part.column(0), "label": part.column(2), "features": [x.tobytes() for x in own]})

    sample = labelled_sample(docs, labels.withColumn("label", labels["label"].cast("int")), per_label).select("id", "text", "label")
    rows = sample.mapInArrow(extract, f"id {docs.schema['id'].dataType.simpleString()}, label int, features binary").toPandas()
    rows = rows.sort_values("id", kind="stable")
    return fit([np.frombuffer(x, np.uint32).astype(np.int64) for x in rows["features"]], rows["label"].to_numpy(np.int64))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with ``name``, from 0 to 1. Null and empty texts get the model's constant; a column called ``name`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(name)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, text_col):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(shared.value.scores(texts))], [*part.schema.names, name])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(name, DoubleType())]))
