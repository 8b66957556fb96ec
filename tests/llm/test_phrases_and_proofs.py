"""Hash tree, phrase mining and licence search against plain computations over small rows, odd ones included."""

from __future__ import annotations

import collections
import hashlib
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from chairside.llm import collocations, licenses, manifest, queries
from chairside.llm.numbering import numbered

from corpus import SCHEMA, lower, rows


def H(parts) -> bytes:
    return hashlib.sha256(b"".join(parts)).hexdigest().encode()


def joined(nodes: list[bytes]) -> list[list[bytes]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([H(levels[-1][k : k + 8]) for k in range(0, len(levels[-1]), 8)])
    return levels


def plain_proofs(table: list[tuple]) -> collections.Counter:
    """(id, digest, subroot, root, proof, folded root, verified) from whole trees in memory."""
    groups = collections.defaultdict(list)
    for i, group, digest, claimed in table:
        groups[group].append((i is not None, i or 0, digest.encode(), claimed.encode()))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: joined([x[2] for x in sorted(groups[g])]) for g in order}
    top = joined([trees[g][-1][0] for g in order])
    out = collections.Counter()
    for g in order:
        for at, (known, i, digest, value) in enumerate(sorted(groups[g])):
            siblings = []
            for levels, place in ((trees[g][:-1], at), (top[:-1], order.index(g))):
                for level in levels:
                    run, k = level[place // 8 * 8 : place // 8 * 8 + 8], place % 8
                    siblings += run[:k] + run[k + 1 :]
                    value, place = H([*run[:k], value, *run[k + 1 :]]), place // 8
            root = top[-1][0]
            out[i if known else None, digest.decode(), trees[g][-1][0].decode(), root.decode(), H(siblings).decode(), value.decode(), value == root] += 1
    return out


@pytest.mark.parametrize("sizes", [[1], [9], [600, 8, 1, 65], [3] * 12, [1, 1]])
def test_proofs_match_a_plain_tree(spark, sizes):
    names = [None, "", "a", "B", "ä", *"cdefghij"]
    table = [(k if k % 50 else k // 100, names[g], H([b"%d" % k]).decode(), H([b"%d" % (k if k % 3 else -k)]).decode()) for g, n in enumerate(sizes) for k in range(n)]
    table += [(None, names[0], H([b"x"]).decode(), H([b"y"]).decode()), table[0], table[0]]
    got = manifest.prove_rows(spark.createDataFrame(table, "id long, group string, digest string, claimed string").repartition(5))
    assert collections.Counter(map(tuple, got.collect())) == plain_proofs(table)


def test_row_digest_tells_null_from_empty_and_counts_bytes(spark):
    row = spark.createDataFrame([(12, None, "", "aé")], "a long, b string, c string, d string")
    assert row.select(manifest.row_digest(*[row[c] for c in row.columns])).first()[0].encode() == H([b"2:12", b"-", b"0:", "3:aé".encode()])


def test_rows_are_numbered_without_gaps(spark):
    table = numbered(spark.range(5000).selectExpr("if(id % 3 = 0, 'a', 'b') as g", "id * 7919 % 5000 as x"), "g", ["x"], rows_per_task=300)
    for g, n in (("a", 1667), ("b", 3333)):
        found = sorted((r.x, r["index"], r.n_rows) for r in table.where(F.col("g") == g).collect())
        assert [r[1:] for r in found] == [(k, n) for k in range(n)]


def test_manifest_of_documents(spark, tmp_path):
    spark.createDataFrame(rows(), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.dataset_manifest(spark, str(tmp_path))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    found = {r.doc_id: r for r in got.collect()}
    value = lambda v: b"-" if v is None else b"%d:%s" % (len(str(v).encode()), str(v).encode())
    for i, text, lang, source, n in rows():
        leaf = H(map(value, (i, source, lang, n, text)))
        changed = zlib.crc32(b"%d" % i) % 3 == 0 and lower(text) != (text or "").encode()
        assert found[i].leaf == leaf.decode() and found[i].verified == (not changed)


def test_no_rows_no_proofs(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    digests = nothing.select(F.col("doc_id").alias("id"), F.col("lang").alias("group"), F.col("text").alias("digest"), F.col("text").alias("claimed"))
    assert manifest.prove_rows(digests).count() == 0
    assert collocations.top_phrases(nothing).count() == 0
    assert licenses.find_licenses(nothing).count() == 0


def plain_phrases(table: list[tuple], least: int, most: int) -> list[tuple]:
    seen, total = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in table:
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", lower(text)):
            own = re.findall(rb"[^\x20\x09]+", piece)
            total[lang or "und"] += len(own)
            for k in range(1, 6):
                seen[lang or "und"].update(tuple(own[i : i + k]) for i in range(len(own) - k + 1))
    out = []
    for lang, f in seen.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q[i : i + k] for q, b in found.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if b >= f[q[i : i + k]]}
        ranked = []
        for p in found.keys() - inside:
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], b" ".join(p).decode(), f[p[:k]], f[p[k:]]))
        out += [(lang, n, p, -a, left, right, total[lang], -s) for n, (s, a, p, left, right) in enumerate(sorted(ranked, key=lambda x: (x[0], x[1], x[2].encode()))[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("most_listed", [4_000_000, 7])
def test_phrases_match_plain_counts(spark, monkeypatch, most_listed):
    table = [(["en", "de", None, "und"][k % 4], t) for k, (_, t, *_) in enumerate(rows(200))] + [("en", "the a b the. The A b\x0bA B! a b " * 9)] * 3
    docs = spark.createDataFrame([(*r, "x") for r in table], "lang string, text string, phrase string").repartition(3)
    whole = collocations.count_phrases
    monkeypatch.setattr(collocations, "count_phrases", lambda docs, least, words: whole(docs, least, words, most_listed))
    got = collocations.top_phrases(docs, min_count=6, most=40)
    assert sorted(map(tuple, got.collect())) == plain_phrases(table, 6, 40)


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    a, n = 3 * 10**12 + 1, 7 * 10**13 + 3
    counted = spark.createDataFrame([("en", [1], "x", a + 5), ("en", [2], "y", a + 9), ("en", [1, 2], "x y", a)], "lang string, words array<long>, phrase string, n long")
    totals = spark.createDataFrame([("en", n)], "lang string, total long")
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: (counted, totals))
    assert collocations.top_phrases(spark.createDataFrame([], SCHEMA)).first().score == 1000 * a * n // ((a + 5) * (a + 9))


@pytest.mark.parametrize("bits", [1, 2, 13, 40, 63])
def test_counting_filter_gives_back_what_it_holds(bits):
    keys = np.unique(np.random.default_rng(bits).integers(0, 2**bits, 3000, np.uint64))
    counts = np.arange(1, len(keys) + 1) ** 2
    hashes = collocations.permuted(keys, bits)
    assert (hashes < 2**bits).all() and (collocations.restored(hashes, bits) == keys).all()
    hashes, counts = collocations.summed(hashes, counts)
    found = collocations.CountingQuotientFilter.from_row(collocations.CountingQuotientFilter.of(hashes, counts, bits).row()).items()
    assert (found[0] == hashes).all() and (found[1] == counts).all()


MIT = next(t.wording for t in licenses.TEXTS if t.label == "mit")


def test_licences_need_all_their_fixed_words(spark):
    own = re.sub(r"<holders:12>", "THE AUTHORS OR COPYRIGHT HOLDERS", MIT.replace("[including the next paragraph]", "")).replace("[", "").replace("]", "")
    texts = [
        "Intro words. " + own.upper() + "\nlast words",
        own.replace("sublicense", "relicense"),
        "Licensed under the Apache License, Version 2.0; see the MIT-License. mit license",
        "GNU General Public Licence, gnu general public",
        "This work is licensed under the GNU General Public License, version 3 or any later.",
        None, "", "license", "this " * 50_000 + "cc by",
        "cc by",
    ]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate([*texts, texts[2]])], "doc_id long, text string, score int")
    found = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    told = {i: [(m.label, m.named, m.first_word, m.end_word) for m in r.matches] for i, r in found.items()}
    assert [m[:3] for m in told[0]] == [("mit", False, 2)] and told[0][0][3] == found[0].n_words - 2
    assert told[1] == told[3] == told[5] == told[6] == told[7] == []
    assert told[2] == [("apache-2.0", False, 0, 8), ("apache", True, 3, 5), ("mit", True, 10, 12), ("mit", True, 12, 14)] == told[10]
    assert told[4] == [("gpl-3.0", False, 0, 15), ("gpl", True, 6, 10)]
    assert told[8] == [("cc-by", True, 50_000, 50_002)] and told[9] == [("cc-by", True, 0, 2)]
    assert found[0].score > 0.97 > found[2].score > found[9].score == 0.5 > found[1].score == 0


def test_licence_labels_match_a_plain_search(spark, tmp_path):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    texts = ["MIT license mit LICENSE", "a cc by. Apache\nLicense é", "Released under the MIT License.", "cc byé", None, "", "cc cc by by"]
    table = [(k, t, "en", "a", 0) for k, t in enumerate(texts)]
    spark.createDataFrame(table, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    for r in queries.license_labels(spark, str(tmp_path)).collect():
        own = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(texts[r.doc_id]))
        places = [(k, label) for p, label in phrases.items() for k in range(len(own)) if own[k : k + len(p.split())] == p.encode().split()]
        starts = [k for k, _ in places]
        assert (r.n_words, r.n_base) == (len(own), len(places))
        assert (r.first_word, r.last_word) == (min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({x for _, x in places})) and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))
        assert 0 <= r.score <= 1
