"""Score texts by their nearest labelled examples.

Terms are words and word beginnings that mark toxic examples. Examples and texts
are TF-IDF vectors over them, with document frequencies from the whole corpus.
A block-max inverted index finds the exact nearest examples by cosine: blocks of
examples are visited from the highest bound on their similarity down, until no
block can still hold a nearer one. Votes weighted by similarity are calibrated
on the examples themselves, each judged without its own vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.llm.samples import labelled_sample
from chairside.llm.storage import materialised
from chairside.llm.text import ALPHANUMERIC, Spans, Texts, repeated, slices, within

#: Bytes of the word beginnings that are terms of their own, besides whole words.
BEGINNINGS = (4, 5, 6)
BLOCK = 64


def terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(text, term) for every occurrence of a word or a longer word's beginning."""
    words = texts.spans(ALPHANUMERIC)
    text, found = words.text_index(), [words.fingerprints()]
    index = [text]
    for size in BEGINNINGS:
        longer = np.flatnonzero(words.ends - words.starts > size)
        starts = words.starts[longer]
        found.append(~Spans(texts, starts, starts + size, words.of).fingerprints())  # told apart from whole words
        index.append(text[longer])
    return np.concatenate(index), np.concatenate(found)


def marking_terms(counts: DataFrame, total: int, toxic: int, most: int) -> np.ndarray:
    """Terms found at least three times as often in toxic examples, with a log-likelihood ratio that chance gives to few of so many terms.

    ``counts`` has, for each term, how many examples (n) and toxic examples (a) hold it.
    """
    n, a, size = F.col("n").cast("double"), F.col("a").cast("double"), float(max(total, 1))
    cells = (
        (a, n * toxic / size), (n - a, n * (total - toxic) / size),
        (toxic - a, (total - n) * toxic / size), (total - toxic - n + a, (total - n) * (total - toxic) / size),
    )
    least = F.lit(1e-12)
    g = sum(2 * x * F.log(F.greatest(x, least) / F.greatest(e, least)) for x, e in cells)
    often = a * max(total - toxic, 1) >= (n - a) * 3 * max(toxic, 1)
    chance = 2 * float(np.log(max(counts.count(), 1)))
    best = counts.withColumn("g", g).where(often & (F.col("g") >= chance)).orderBy(F.desc("g"), "term").limit(most)
    return np.sort(np.array([r.term for r in best.select("term").collect()], np.int64).view(np.uint64))


def vectors(text: np.ndarray, term: np.ndarray, n_texts: int, vocabulary: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its vocabulary terms, in order, and how often each occurs."""
    if not len(vocabulary):
        return [(np.zeros(0, np.int64), np.zeros(0))] * n_texts
    at = np.minimum(np.searchsorted(vocabulary, term), len(vocabulary) - 1)
    held = vocabulary[at] == term
    pairs, count = np.unique(text[held] * len(vocabulary) + at[held], return_counts=True)
    cuts = np.searchsorted(pairs, np.arange(1, n_texts) * len(vocabulary))
    return list(zip(np.split(pairs % len(vocabulary), cuts), np.split(count.astype(float), cuts), strict=True))


class BlockMaxIndex:
    """Unit vectors in posting lists by term, cut into blocks of examples, with the largest weight of each."""

    def __init__(self, rows: list[tuple[np.ndarray, np.ndarray]], n_terms: int):
        self.n_blocks = -(-len(rows) // BLOCK)
        term = np.concatenate([t for t, _ in rows] or [np.zeros(0, np.int64)])
        row = np.repeat(np.arange(len(rows)), [len(t) for t, _ in rows])
        weight = np.concatenate([w for _, w in rows] or [np.zeros(0)])
        order = np.lexsort((row, term))
        self.row, self.weight, list_of = row[order], weight[order], term[order] * self.n_blocks + row[order] // BLOCK
        self.starts = np.searchsorted(list_of, np.arange(n_terms * self.n_blocks + 1))
        self.highest = np.zeros(n_terms * self.n_blocks)
        np.maximum.at(self.highest, list_of, self.weight)
        self.highest = self.highest.reshape(n_terms, self.n_blocks)

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int, leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of highest positive similarity, ties by position, and their similarities."""
        bound = weight @ self.highest[term] + 1e-9
        rows, sims = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 1e-9 or (len(sims) == k and sims[-1] > bound[block]):
                break
            scores = np.zeros(BLOCK)
            for t, w in zip(term, weight, strict=True):
                a, b = self.starts[t * self.n_blocks + block], self.starts[t * self.n_blocks + block + 1]
                scores[self.row[a:b] - block * BLOCK] += w * self.weight[a:b]
            if 0 <= leave_out - block * BLOCK < BLOCK:
                scores[leave_out - block * BLOCK] = 0
            hits = np.flatnonzero(scores)
            rows, sims = np.concatenate([rows, hits + block * BLOCK]), np.concatenate([sims, scores[hits]])
            best = np.lexsort((rows, -np.round(sims, 9)))[:k]
            rows, sims = rows[best], sims[best]
        return rows, sims


@dataclass
class ToxicityModel:
    """Examples with a term, their index, and the calibration of votes."""

    vocabulary: np.ndarray
    idf: np.ndarray
    ids: list
    labels: np.ndarray
    index: BlockMaxIndex
    neighbours: int
    without_terms: float
    calibration: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def weigh(self, row: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        weight = (1 + np.log(row[1])) * self.idf[row[0]]
        return row[0], weight / max(float(np.sqrt(weight @ weight)), 1e-12)

    def vote(self, row: tuple[np.ndarray, np.ndarray], leave_out: int = -1) -> tuple[float, np.ndarray, np.ndarray]:
        rows, sims = self.index.nearest(*row, self.neighbours, leave_out)
        return (float(sims @ self.labels[rows] / sims.sum()) if len(rows) else -1.0), rows, sims

    def calibrated(self, vote: float) -> float:
        """The toxic share of examples with such a vote; without any neighbour, of those without terms."""
        return self.without_terms if vote < 0 else float(self.calibration[min(int(vote * len(self.calibration)), len(self.calibration) - 1)])


def build_model(ids: list, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, vocabulary: np.ndarray, idf: np.ndarray, neighbours: int) -> ToxicityModel:
    """Index the examples that have a term, similar ones in the same blocks; the rest give the score of texts without terms."""
    filled = [i for i, row in enumerate(rows) if len(row[0])]
    empty = np.setdiff1d(np.arange(len(rows)), filled)
    filled.sort(key=lambda i: (rows[i][0].tolist(), i))
    share = float(labels[empty].mean()) if len(empty) else 0.0
    model = ToxicityModel(vocabulary, idf, [ids[i] for i in filled], labels[filled], BlockMaxIndex([], 1), neighbours, share)
    weighted = [model.weigh(rows[i]) for i in filled]
    model.index = BlockMaxIndex(weighted, max(len(vocabulary), 1))
    votes = np.array([model.vote(row, i)[0] for i, row in enumerate(weighted)])
    bins = 10
    place = np.minimum((np.maximum(votes, 0) * bins).astype(int), bins - 1)[votes >= 0]
    toxic, n = np.bincount(place, model.labels[votes >= 0], bins), np.bincount(place, minlength=bins)
    centre = (np.arange(bins) + 0.5) / bins
    model.calibration = np.maximum.accumulate((toxic + 2 * centre) / (n + 2))  # a higher vote never scores lower
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 4000, neighbours: int = 15, max_terms: int = 4096) -> ToxicityModel:
    """Fit on at most ``per_label`` documents of each label (1: toxic); ``docs`` has id and text, ``labels`` id and label.

    Terms are chosen on the sample, by tasks that count them; only the chosen ones reach the driver. Their document frequencies count all of ``docs``.
    """
    spark, kind = docs.sparkSession, docs.schema["id"].dataType.simpleString()

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            text, term = terms(texts)
            _, later = repeated(within(term, text))
            known, place = np.unique(term[~later], return_inverse=True)
            toxic = np.bincount(place, part.column(2).to_numpy()[text[~later]], len(known)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"term": known.view(np.int64), "a": toxic, "n": np.bincount(place, minlength=len(known))})

    sample = materialised(labelled_sample(docs, labels.withColumn("label", labels["label"].cast("int")), per_label).select("id", "text", "label"))
    counts = materialised(sample.mapInArrow(tally, "term long, a long, n long").groupBy("term").agg(F.sum("a").alias("a"), F.sum("n").alias("n")))
    total, toxic = sample.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    vocabulary = marking_terms(counts, total, toxic, max_terms)
    shared = spark.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_docs, n = np.zeros(len(shared.value) + 1, np.int64), 0
        for _, texts in slices(batches):
            n += len(texts)
            for found, _ in vectors(*terms(texts), len(texts), shared.value):
                n_docs[found] += 1
        n_docs[-1] = n
        yield pa.RecordBatch.from_pydict({"term": np.arange(len(n_docs)), "n": n_docs})

    counted = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").sum("n").toPandas().sort_values("term")
    n_docs = counted["sum(n)"].to_numpy()
    idf = np.log((1 + n_docs[-1]) / (1 + n_docs[:-1])) + 1 if len(n_docs) else np.zeros(0)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            found = vectors(*terms(texts), len(texts), shared.value)
            yield pa.RecordBatch.from_pydict({
                "id": part.column(0), "label": part.column(2),
                "terms": pa.array([t for t, _ in found], pa.list_(pa.int64())), "counts": pa.array([n for _, n in found], pa.list_(pa.float64())),
            })

    rows = sample.mapInArrow(extract, f"id {kind}, label int, terms array<long>, counts array<double>").toPandas().sort_values("id", kind="stable")
    examples = [(np.asarray(t, np.int64), np.asarray(n, float)) for t, n in zip(rows["terms"], rows["counts"], strict=True)]
    return build_model(rows["id"].tolist(), examples, rows["label"].to_numpy(np.int64), vocabulary, idf, neighbours)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, score (0 to 1) and evidence, its nearest examples with similarity and label.

    A text without terms, null or empty texts included, has no evidence and
    gets the toxic share of such examples. Repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.select(docs[id_col].alias("__id"), docs[text_col].alias("__text"))
    kind = docs.schema["__id"].dataType.simpleString()
    evidence = pa.list_(pa.struct([("id", pa.from_numpy_dtype(np.int64) if kind in ("bigint", "int") else pa.string()), ("similarity", pa.float64()), ("label", pa.int64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part, texts in slices(batches, "__text"):
            seen: dict[bytes, tuple[float, list]] = {}
            scores, found = [], []
            for row in vectors(*terms(texts), len(texts), model.vocabulary):
                key = row[0].tobytes() + row[1].tobytes()
                if key not in seen:
                    vote, rows, sims = model.vote(model.weigh(row)) if len(row[0]) else (-1.0, [], [])
                    near = [{"id": model.ids[r], "similarity": float(s), "label": int(model.labels[r])} for r, s in zip(rows, sims, strict=True)]
                    seen[key] = model.calibrated(vote), near
                scores.append(seen[key][0])
                found.append(seen[key][1])
            yield pa.RecordBatch.from_pydict({"__id": part.column(0), "score": scores, "evidence": pa.array(found, evidence)})

    example = "bigint" if kind in ("bigint", "int") else "string"
    schema = f"__id {kind}, score double, evidence array<struct<id: {example}, similarity: double, label: bigint>>"
    return docs.mapInArrow(score, schema).withColumnRenamed("__id", id_col)
