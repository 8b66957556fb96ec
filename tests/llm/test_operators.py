"""Each operator against a plain computation over small rows, odd ones included."""

from __future__ import annotations

import collections
import hashlib
import math
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chairside.llm import decontamination, language_model, line_cleaning, line_dedup, mixing, near_duplicates, quality_model, secrets, toxicity, warc
from chairside.llm.components import connected_components
from chairside.llm.storage import new_folder
from chairside.llm.text import Texts
from chairside.llm.text import slices as text_slices

from corpus import SCHEMA, lower, rows, words


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_line_measures_match_plain_counts(docs):
    got = by_id(line_cleaning.clean_lines(docs))
    for i, text, *_ in rows():
        plain = (text or "").encode()
        own = re.findall(rb"[^\x20\x09-\x0D]+", plain)
        windows = collections.Counter(zip(own, own[1:], own[2:], strict=False))
        repeated = {k + j for k, w in enumerate(zip(own, own[1:], own[2:], strict=False)) if windows[w] > 1 for j in range(3)}
        filled = [x for x in plain.split(b"\n") if x.split()]
        r = got[i]
        assert r.n_words == len(own)
        assert r.word_chars == sum(len(w.decode()) for w in own)
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r.n_dup_lines == len(filled) - len(set(filled))
        assert r.n_repeat_words == len(repeated)
        assert r.base_failed == (len(own) < 50 or 100 * len(repeated) > 50 * len(own))
        assert not (r.kept and r.base_failed)


def test_failed_lines_leave_the_text(spark):
    prose = "This sentence has more than a few plain words in it, and it ends well."
    other = "Another line of the same text that nobody would want to lose at all."
    text = "\n".join([prose, "Home | News | Sport | About | Contact", other, "BUY NOW!! CHEAP!! CHEAP!! NOW!!", "Read our privacy policy for more about it."])
    bars = "\n".join([prose] + ["Home | News | Sport | About | Contact | More | Terms | Help"] * 1 + [f"Item{k} | Item | Other{k} | Last{k * 7} | Next{k * 3}" for k in range(20)])
    rules = line_cleaning.LineRules(min_words=5)
    got = by_id(line_cleaning.clean_lines(spark.createDataFrame([(1, text), (2, bars)], "doc_id long, text string"), rules=rules))
    assert got[1].clean_text == f"{prose}\n{other}\n" and got[1].kept and got[1].n_bad_lines == 3
    assert not got[2].kept and not got[2].base_failed


def kept_lines(table, least):
    key = lambda line: lower(line).strip(b" \t\n\x0b\x0c\r")
    seen = collections.Counter(k for _, t, *_ in table for k in {key(x) for x in (t or "").split("\n")} if k)
    return {i: [x for x in (t or "").split("\n") if seen[key(x)] < least] for i, t, *_ in table}


@pytest.mark.parametrize("filter_bytes", [1 << 20, 0])
def test_shared_lines_go_everywhere(docs, filter_bytes):
    got = by_id(line_dedup.drop_frequent_lines(docs, min_docs=10, max_filter_bytes=filter_bytes))
    kept = kept_lines(rows(), 10)
    for i, text, *_ in rows():
        n = (text or "").count("\n") + 1
        assert (got[i].n_lines, got[i].n_dropped, got[i].text) == (n, n - len(kept[i]), "\n".join(kept[i]))
    assert sum(r.n_dropped for r in got.values()) > 20


def test_line_filters_follow_insertions_and_deletions(docs):
    first, second = docs.where("doc_id % 3 != 0"), docs.where("doc_id % 3 = 0")
    before, change = line_dedup.count_lines(first), line_dedup.count_lines(second)
    grown = line_dedup.update_counts(before, added=change)
    assert {tuple(r) for r in grown.collect()} == {tuple(r) for r in line_dedup.count_lines(docs).collect()}
    back = line_dedup.update_counts(grown, removed=change)
    assert {tuple(r) for r in back.collect()} == {tuple(r) for r in before.collect()}
    filters = line_dedup.build_filters(before, 6)
    filters = line_dedup.update_filters(filters, before, grown, 6)
    for counts, held in ((grown, filters), (before, line_dedup.update_filters(filters, grown, back, 6))):
        known = {r.shard: (line_dedup.CuckooFilter(np.frombuffer(r.slots, np.uint32).reshape(-1, 4)), np.frombuffer(r.exceptions, np.uint64)) for r in held.collect()}
        table = counts.toPandas()
        found = line_dedup.FrequentLines(known, 6).contains(table["key"].to_numpy().view(np.uint64))
        assert (found == (table["n_docs"] >= 6)).all() and found.any()


def test_cuckoo_filter_keeps_all_keys_when_crowded():
    keys = np.random.default_rng(0).integers(1, 2**63, 5000).astype(np.uint64)
    held = line_dedup._filled(keys)
    assert held.contains(keys).all()
    held.remove(keys[:2500])
    assert held.contains(keys[2500:]).all() and held.contains(keys[:2500]).sum() <= 2


def test_passages_match_a_plain_search(spark, docs):
    texts = [t for _, t, *_ in rows()]
    items = [(1, " ".join(f"P{k}" for k in range(12))), (10, texts[3]), (2, "three"), (3, None), (4, "..."), (5, "not in any text at all, none of it here at all"), (None, texts[5])]
    find = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = collections.defaultdict(set)
    for item, text in items:
        own = find(text)
        for k in range(max(len(own) - 9, min(len(own), 1))):
            windows[tuple(own[k : k + 10])].add(item)
    got = by_id(decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string")))
    for i, text, *_ in rows():
        own, hit, held = find(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    held |= windows[tuple(own[k : k + size])]
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(own), len(hit), sorted(str(x) for x in held if x is not None))
        assert find(got[i].clean_text) == [w for k, w in enumerate(own) if k not in hit] and (hit or got[i].clean_text == text)


def test_mix_meets_targets_and_repeats_itself(docs):
    clash = docs.withColumn("target", F.lit("x")).withColumn("size", F.lit(-1))
    mixed = mixing.mix_sources(clash)
    got = by_id(mixed)
    again = by_id(mixing.mix_sources(docs.repartition(5)))
    assert {i: r.taken for i, r in got.items()} == {i: r.taken for i, r in again.items()}
    sizes, taken = collections.Counter(), collections.Counter()
    for i, text, _, source, _ in rows():
        assert got[i].size == len(words(text)) and 0 <= got[i].taken <= 3 * got[i].size
        sizes[source] += got[i].size
        taken[source] += got[i].taken
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    target, left = {}, dict(zip(order, [1, 2, 3, 1, 2], strict=False))
    rest = sum(sizes.values())
    while over := [s for s in left if rest * left[s] / sum(left.values()) > 3 * sizes[s]]:
        share = {s: 3 * sizes[s] for s in over}
        target |= share
        rest -= sum(share.values())
        left = {s: w for s, w in left.items() if s not in over}
    target |= {s: rest * w / sum(left.values()) for s, w in left.items()}
    for r in got.values():
        assert r.source_size == sizes[r.source] and math.isclose(r.target, target[r.source])
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in order)
    written = mixing.write_out(mixed).groupBy("doc_id").agg(F.sum(mixing.word_count(F.col("text"))).alias("n"))
    assert {r.doc_id: r.n for r in written.collect()} == {i: r.taken for i, r in got.items() if r.taken}


def test_shingle_sets_hold_each_text_s_distinct_shingles():
    texts = [None, "a b c d e a b c d e", "a b c d e", "", "A b", "a b", " \n", "x", "a b c d e f", "a a a a a a a"]
    grams, of = near_duplicates.shingle_sets(Texts.of(pa.array(texts)), 5)
    got = [grams[a:b].tolist() for a, b in zip(of[:-1], of[1:])]
    assert [len(x) for x in got] == [0, 5, 1, 0, 1, 1, 0, 1, 2, 1]
    assert all(x == sorted(set(x)) for x in got)
    assert got[4] == got[5] and got[2][0] in got[1] and got[2][0] in got[8]
    assert [len(x) for x in near_duplicates.shingle_sets(Texts.of(pa.array([], pa.string())), 5)] == [0, 1]


def test_near_duplicate_groups_match_all_pairs(docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 4)
    sets = {}
    for i, text, *_ in rows():
        own = words(text)
        sets[i] = {tuple(own[k : k + 5]) for k in range(len(own) - 4)} or ({tuple(own)} if own else set())
    root = {i: i for i in sets}
    find = lambda i: i if root[i] == i else find(root[i])
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    got = by_id(near_duplicates.group_near_duplicates(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(s), find(i)) for i, s in sets.items()}
    assert len({find(i) for i in sets}) < len(sets) - 10


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(8, 60)] + [(3, 3), (200, 201), (201, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 100 for k in range(100, 161)} | {k: 7 for k in range(7, 60)} | {200: 200, 201: 200}


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_likelihoods_match_a_plain_backoff_model(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "slices", lambda batches: text_slices(batches, most=9_000))
    table = [(i, t) for i, t, *_ in rows()] + [(1000, "unknown a5 b5 words w1 w2 w3"), (1001, "w1"), (None, "w1 w2")]
    own = [[*words(t), None] for _, t in table]
    trains = [i is not None and i < 1000 and i % 5 != 0 for i, _ in table]
    seen = collections.Counter(tuple(ws[k : k + n]) for ws, t in zip(own, trains, strict=True) if t for n in range(1, order + 1) for k in range(len(ws) - n + 1))
    known = {g[0] for g in seen if len(g) == 1}
    total = sum(seen[w,] for w in known)

    def chance(word, context):
        if not context:
            return (seen[word,] + 0.1) / (total + 0.1 * (len(known) + 1))
        return (seen[*context, word] + 10 * chance(word, context[1:])) / (seen[context] + 10)

    for context in [(b"w1",), (b"w2", b"w3"), (b"word", b"word"), (b"unseen",)][: 4 * (order > 2)]:
        assert math.isclose(sum(chance(w, context) for w in [*known, b"unknown"]), 1, abs_tol=1e-9)
    docs = spark.createDataFrame([(*r, 0) for r in table], "doc_id long, text string, score int").repartition(3)
    got = {r.doc_id: r for r in language_model.score_texts(docs, (F.col("doc_id") < 1000) & (F.col("doc_id") % 5 != 0), order, trust=10).collect()}
    assert len(got) == len(table)
    for (i, _), ws in zip(table, own, strict=True):
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in known for w in ws), total)
        assert math.isclose(r.base_score, sum(math.log10(chance(w, ())) for w in ws), rel_tol=1e-9)
        assert math.isclose(r.score, sum(math.log10(chance(w, tuple(ws[max(k - order + 1, 0) : k]))) for k, w in enumerate(ws)), rel_tol=1e-9)


def test_archives_give_back_every_page(spark):
    # a payload that holds whole records, made up to mislead the reader
    fake = "x WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x-page:99>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = [(k, f"http://a.example/{k}", fake * (k % 7) if k % 3 == 0 else "é" * (k * 13 % 1500)) for k in range(300)] + [(900, None, None), (901, "a b", fake * 3000)]
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
        spark.conf.set("spark.sql.files.openCostInBytes", "1000")
        path = new_folder(spark, "warc-test")
        warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), path)
        got = {int(r.record_id[12:-1]): r for r in warc.read_archives(spark, path).collect()}
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    largest = {html or "": k for k, _, html in pages}
    assert len(got) == len(pages)
    for k, _, html in pages:
        payload, r = (html or "").encode(), got[k]
        revisit = len(payload) >= 1000 and largest[html] != k
        assert r.payload_bytes == len(payload) and r.digest == f"sha1:{hashlib.sha1(payload).hexdigest()}"
        assert r.record_type == ("revisit" if revisit else "response") and r.payload == (None if revisit else payload)
        assert r.refers_to == (f"<urn:x-page:{largest[html]}>" if revisit else None)


def test_nearest_examples_match_all_cosines():
    draw = np.random.default_rng(3)
    examples = []
    for _ in range(300):
        terms = np.sort(draw.choice(40, draw.integers(1, 6), replace=False))
        weight = draw.random(len(terms))
        examples.append((terms, weight / np.sqrt(weight @ weight)))
    index = toxicity.BlockMaxIndex(examples, 40)
    dense = np.zeros((300, 40))
    for k, (terms, weight) in enumerate(examples):
        dense[k, terms] = weight
    for terms, weight in examples[:60]:
        query = np.zeros(40)
        query[terms] = weight
        _, sims = index.nearest(terms, weight, 15)
        every = np.sort(dense @ query)[::-1][:15]
        assert np.allclose(sims, every[every > 0])


def labelled(spark, bad):
    draw = np.random.default_rng(5)
    plain = lambda k: " ".join(f"word{draw.integers(300)}" for _ in range(20 + k % 50)) + "."
    texts = [(k, bad(plain(k)) if k % 3 == 0 else plain(k)) for k in range(300)] + [(300, None), (301, ""), (301, "")]
    labels = [(k, int(k % 3 == 0)) for k in range(200)] + [(None, 1), (250, None)]
    return spark.createDataFrame(texts, "id long, text string"), spark.createDataFrame(labels, "id long, label long")


def test_quality_model_finds_held_out_junk(spark):
    docs, labels = labelled(spark, lambda t: t.upper().replace(" ", "!! "))
    model = quality_model.train_quality(docs, labels.withColumn("label", 1 - F.col("label")))
    got = quality_model.score_quality(docs, model).collect()
    assert len(got) == 303 and all(0 <= r.score <= 1 for r in got)
    assert all((r.score < 0.5) == (r.id % 3 == 0) for r in got if 200 <= r.id < 300)


def test_toxicity_scores_come_with_evidence(spark):
    docs, labels = labelled(spark, lambda t: t + " you grobble")  # a made-up insult
    got = by_id(toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels), id_col="id"), "id")
    for k in range(200, 300):
        assert (got[k].score >= 0.3) == (k % 3 == 0)
    assert all(e.label == 1 and e.id % 3 == 0 for e in got[201 + 3 * 3].evidence)


def test_secret_scan_tells_keys_from_numbers(spark):
    draw = np.random.default_rng(7)
    made_up = lambda n, of="0123456789abcdef": "".join(draw.choice(list(of), n))  # no real credentials
    texts = [f'set token = "{made_up(40)}" and go on' for _ in range(60)] + [f"order {made_up(18, '0123456789')} was sent" for _ in range(60)]
    table = [(k, t, "src/app") for k, t in enumerate(texts)] + [(200, None, None), (201, "", None), (202, "nothing 1 here", "a/b")]
    got = secrets.scan_secrets(spark.createDataFrame(table, "doc_id long, text string, source string")).collect()
    assert len(got) == 120 and all(r.is_secret == (r.doc_id < 60) for r in got)


def test_every_credential_of_a_word_is_a_candidate(spark):
    # made up for this test, no real credentials
    a, b = "q7Zk2LmX9vB4nR8tY1wP5sD3fG6hJ0cAeUiOxKzM", "0f3a9c7e5b1d8246af90"
    texts = {
        f"aws_secret_access_key={a}": [a],
        f'{{"id":"{b}","client_secret":"{a}","note":"x"}}': [b, a],
        f"https://host.example/v1?sig={b}&token={a}": [b, a],
        "DB_PASSWORD=hunter2": ["hunter2"],
        'say password: "correcthorse" twice': ["correcthorse"],
        'the secret ="sword$fish!" here': ["sword$fish!"],
        f"oauth2_client_secret_name={a}": ["oauth2_client_secret_name", a],
        "the author: nobody, at 10:30 in a plain sentence": [],
    }
    table = spark.createDataFrame([(k, t, "src/app") for k, t in enumerate(texts)], "doc_id long, text string, source string")
    got = collections.defaultdict(list)
    for r in secrets.find_candidates(table).collect():
        got[r.id].append(r.value)
        assert r.value == b or r.value.startswith("oauth2") or re.search("(?i)(key|secret|token|password)[a-z_]*\\W*$", r.before), r
    assert {t: got[k] for k, t in enumerate(texts)} == texts


def test_empty_tables(spark, nothing):
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "id long, label long")
    plain = nothing.selectExpr("doc_id as id", "text")
    results = [
        line_cleaning.clean_lines(nothing),
        line_dedup.drop_frequent_lines(nothing),
        decontamination.find_passages(nothing, items),
        mixing.mix_sources(nothing),
        near_duplicates.group_near_duplicates(nothing),
        language_model.score_texts(nothing, F.lit(True)),
        quality_model.score_quality(plain, quality_model.train_quality(plain, labels)),
        toxicity.score_toxicity(nothing, toxicity.train_toxicity(plain, labels)),
        secrets.scan_secrets(nothing),
    ]
    assert [r.count() for r in results] == [0] * len(results)
