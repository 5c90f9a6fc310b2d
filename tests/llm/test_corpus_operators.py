"""Operators on text corpora against plain Python, on small rows built here. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm import fingerprints, language_codes, line_quality, mixing, packing, parity_join, personal_data, url_rules
from loglens.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " \n\t ", "one", "é ü\n\nñ", "word " * 30_000, "same words in this text", "same words in this text"]


def sentence(rng, n, words="alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()):
    return " ".join(rng.choice(words) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n))


def corpus(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", ["en"] * len(texts))[i], columns.get("source", ["s"] * len(texts))[i], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    docs = corpus(spark, ODD_TEXTS)
    extra = spark.createDataFrame([(None, "no id", None, None, None), (6, ODD_TEXTS[6], "en", "s", 1)], SCHEMA)
    return docs.unionByName(extra).withColumns({"score": F.lit("x"), "size": F.lit(1), "host": F.lit(2)})


def shingle_set(text, size):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def components_by_scan(texts, size, threshold):
    sets = [shingle_set(t, size) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and common >= threshold * len(sets[i] | sets[j]) - 1e-9:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def near_copies(rng, groups=6, copies=8):
    texts = []
    for _ in range(groups):
        base = sentence(rng, rng.randint(3, 160)).split()
        for _ in range(copies):
            own = list(base)
            for _ in range(rng.randint(0, 4)):
                own[rng.randrange(len(own))] = f"new{rng.random()}"
            texts.append(" ".join(own))
    return texts


@pytest.mark.parametrize("size, threshold", [(4, 0.85), (5, 0.8)])
def test_similar_documents_match_a_scan_of_all_pairs(spark, size, threshold):
    texts = near_copies(random.Random(size)) + ["", None, "Ab cd", "ab CD"]
    found = {r.doc_id: r for r in parity_join.similar_documents(corpus(spark, texts), size, threshold).collect()}
    assert [found[i].component_id for i in range(len(texts))] == components_by_scan(texts, size, threshold)
    assert [found[i].n_shingles for i in range(len(texts))] == [len(shingle_set(t, size)) for t in texts]


def test_tiles_find_the_same_links(spark, monkeypatch):
    texts = near_copies(random.Random(9), groups=2, copies=25)
    monkeypatch.setattr(parity_join, "TILE_BYTES", 4_000)
    found = {r.doc_id: r.component_id for r in parity_join.similar_documents(corpus(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == components_by_scan(texts, 5, 0.8)


def test_split_groups_keep_every_link(spark, monkeypatch):
    rng = random.Random(12)
    shared = sentence(rng, 60)
    texts = [f"{t} {shared}" for t in near_copies(rng, groups=8, copies=5)]
    monkeypatch.setattr(parity_join, "TILE_BYTES", 2_000)
    monkeypatch.setattr(parity_join, "MOST_COPIES", 0)
    found = {r.doc_id: r.component_id for r in parity_join.similar_documents(corpus(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == components_by_scan(texts, 5, 0.8)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    groups = defaultdict(set)
    for row in connected_components(links).collect():
        groups[row.component].add(row.node)
    assert sorted(map(len, groups.values())) == [2, 201]


def test_packing_round_trip(spark):
    rng = random.Random(5)
    folder = os.environ["TOKENIZER_DIR"]
    texts = [sentence(rng, rng.choice([1, 5, 60, 300, 900])) for _ in range(120)] + [None, "", "a <|endoftext|> b"]
    found = packing.pack_documents(corpus(spark, texts), os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    assert 50256 in ids[len(texts) - 1]
    assert all(r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes()) for r in found)
    lengths = {i: len(x) for i, x in ids.items()}
    assert Counter({i: sum(r.length for r in found if r.doc_id == i) for i in lengths}) == Counter(lengths)
    filled = defaultdict(list)
    for row in found:
        filled[row.sequence_id].append((row.offset, row.length))
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(filled) <= 1.05 * sum(lengths.values()) / 1024 + 1


def test_runs_are_best_fit_decreasing():
    rng = random.Random(2)
    for _ in range(50):
        lengths = Counter(rng.randint(1, 30) for _ in range(rng.randint(1, 200)))
        gaps = []
        for length in sorted(lengths.elements(), reverse=True):
            fit = min((g for g in gaps if g >= length), default=None)
            if fit is None:
                gaps.append(30 - length)
            else:
                gaps[gaps.index(fit)] -= length
        rows = packing.best_fit_runs(dict(lengths), 30)
        assert sum(r[2] for r in rows) == lengths.total()
        assert max(r[3] + -(-r[2] // r[4]) for r in rows) == len(gaps)


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(4)
    names = ["a", "b", "c", None]
    source = [rng.choice(names) for _ in range(600)]
    texts = [sentence(rng, rng.choice([0, 3, 20, 200])) for _ in source]
    docs = corpus(spark, texts, source=source)
    rows = mixing.copies_by_source(docs, ["doc_id"]).collect()
    size = Counter()
    for name, text in zip(source, texts):
        size[name] += len(text.split())
    weight, limit, total = dict(zip(names, (5, 2, 1, 5))), {n: 2 * s for n, s in size.items()}, 1.5 * size.total()
    low, high = 0.0, float(total)
    for _ in range(200):
        rate = (low + high) / 2
        low, high = (rate, high) if sum(min(limit[n], rate * weight[n]) for n in names) < total else (low, rate)
    taken = Counter()
    for row in rows:
        taken[row.source] += row.copies * row["size"]
        assert row.target == pytest.approx(min(limit[row.source], high * weight[row.source]), rel=1e-6)
        assert row.copies <= 2
    assert all(abs(taken[r.source] - r.target) <= 0.02 * r.target + 3 for r in rows)
    assert sorted(map(tuple, mixing.copies_by_source(docs.repartition(7), ["doc_id"]).collect())) == sorted(map(tuple, rows))


def test_likeness_estimates_shingle_overlap(spark):
    rng = random.Random(8)
    texts = [sentence(rng, 400) for _ in range(30)]
    docs = corpus(spark, texts)
    pairs = {r.doc_id: r.next_text for r in fingerprints.with_next_text(docs).collect()}
    assert [pairs[i] for i in range(30)] == texts[1:] + texts[:1]
    edited = [" ".join(t.split()[: 400 - 10 * i]) + " " + sentence(rng, 10 * i) for i, t in enumerate(texts)]
    a, b = (np.concatenate([fingerprints.fingerprints(t) for _, t in fingerprints.text_slices(pa.array(x))]) for x in (texts, edited))
    true = [len(shingle_set(x, 5) & shingle_set(y, 5)) / len(shingle_set(x, 5) | shingle_set(y, 5)) for x, y in zip(texts, edited)]
    assert np.abs(fingerprints.likeness(a, b) - true).max() < 0.15
    assert abs((fingerprints.likeness(a, b) - true).mean()) < 0.03


def test_quality_is_learned_from_labels(spark):
    rng = random.Random(6)
    good = ["\n".join(sentence(rng, 12) for _ in range(4)) for _ in range(80)]
    bad = ["\n".join(sentence(rng, 12).replace(" ", "### ") for _ in range(4)) for _ in range(80)]
    docs = corpus(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(160) if i % 2], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in line_quality.score_documents(docs, line_quality.train_quality(docs, labels)).collect()}
    assert all((scores[i] >= 0.3) == (i < 80) for i in range(160))


def test_languages_are_told_apart(spark):
    rng = random.Random(7)
    words = {"en": "the and of with this".split(), "de": "der und die nicht mit".split(), "fr": "le et les des avec".split()}
    lang = [rng.choice(list(words)) for _ in range(150)]
    docs = corpus(spark, [sentence(rng, 30, words[x]) for x in lang], lang=lang)
    model = language_codes.train_languages(docs.where("doc_id < 100"))
    found = {r.doc_id: r.lang_pred for r in language_codes.identify_languages(docs, model).collect()}
    assert all(found[i] == lang[i] for i in range(100, 150))


def test_certain_spans_match_the_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choice(["a", "b.c", "@", "@x.y", ".", "-", "1", "22", "256", " ", "+1", "("]) for _ in range(rng.randint(0, 25)))
        spans = personal_data.certain_spans(text)
        assert [s[1:] for s in spans if s[0] == 0] == [m.span() for m in email.finditer(text)]
    assert personal_data.certain_spans("4111 1111 1111 1111, 10.0.0.256 +49 (30) 1234567") == [(2, 0, 19), (3, 32, 48)]


def test_long_runs_of_zeros_are_an_address():
    address = "0" * 5000 + "1.2.3.4"
    assert personal_data.certain_spans(address) == [(1, 0, len(address))]


def test_announced_numbers_are_found(spark):
    texts = ["Please call my phone 030 1234 5678 today"] * 5 + ["token 0123456789abcdef", "mail bob (at) example (dot) com now"]
    found = {r.doc_id: r for r in personal_data.find_personal_data(corpus(spark, texts)).collect()}
    assert [tuple(s) for s in found[0].spans] == [(3, 21, 34)] and not found[0].base
    assert not found[5].spans


def test_rules_run_only_where_their_token_is(spark):
    urls = [None, "", "http://A.example.NET/en/x", "http://a.net", "https://x.org/fr/?q", "ftp://casino-win.example.com/de/", "http://spam.shop.com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, url_rules.SITE_RULES + url_rules.WORD_RULES).collect()}
    assert found == {
        0: (None, "allow"), 1: (None, "allow"), 2: ("example.net/en/", "allow"), 3: (None, "allow"),
        4: ("org/fr/", "allow"), 5: ("example.com/de/", "block"), 6: ("spam", "block"),
    }
