"""Phrase counts and collocations against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loglens.llm import collocations as module

SCHEMA = "lang string, text string"
ODD_TEXTS = [None, "", " .,\n\t", "one", "a\x01b a b A\x01B a b", "é ü É\n\nñ, a b a b", "x " * 5000, "no\x0bone no\x0cone no\x0bone"]


def plain_counts(rows, longest):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for i in range(len(words)):
                counts[lang or "und"][()] += 1
                for j in range(i + 1, min(i + longest, len(words)) + 1):
                    counts[lang or "und"][tuple(words[i:j])] += 1
    return counts


def plain_collocations(rows, top, min_count, longest):
    out = []
    for lang, f in plain_counts(rows, longest).items():
        n, found = f[()], []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = set()
        for p, b in candidates.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p) and 100 * b >= 100 * f[p[i:j]]:
                        covered.add(p[i:j])
        for p, a in candidates.items():
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def random_rows(seed, n=120):
    rng = random.Random(seed)
    vocabulary = ["the", "of", "New", "york", "é", "a\x02", "a", "b"] + [f"w{i}" for i in range(25)]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    rows = []
    for _ in range(n):
        words = rng.choices(vocabulary, weights, k=rng.randint(0, 60))
        for _ in range(3):
            words[rng.randint(0, len(words)) : 0] = ["once", "upon", "a", "time"][rng.randint(0, 1) :]
        rows.append((rng.choice(["en", "de", None, "und"]), "".join(w + rng.choice([" ", " ", " ", "\t", ", ", ".\n"]) for w in words)))
    return rows + [("odd", t) for t in ODD_TEXTS]


@pytest.mark.parametrize("seed, min_count, longest, top", [(1, 3, 5, 2000), (2, 8, 4, 10), (3, 1, 2, 5)])
def test_phrases_match_plain_counting(spark, seed, min_count, longest, top):
    rows = random_rows(seed)
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"n": F.lit("x"), "phrase": F.lit(1), "score": F.lit(2)}).repartition(5)
    counts = {(r.lang, tuple(bytes(r.phrase).decode().split(" ")[:-1])): r.n for r in module.phrase_counts(docs, min_count, longest).collect()}
    wanted = {(lang, p): n for lang, f in plain_counts(rows, longest).items() for p, n in f.items() if n >= min_count or not p}
    assert counts == wanted
    assert sorted(map(tuple, module.collocations(docs, top, min_count, longest).collect())) == plain_collocations(rows, top, min_count, longest)


def test_a_small_filter_only_costs_time(spark):
    rows = random_rows(7, 40) + [("en", f"rare{i} words{i}") for i in range(30_000)]
    counts = module.phrase_counts(spark.createDataFrame(rows, SCHEMA), 4, 5, filter_bits=15)
    wanted = {(lang, p): n for lang, f in plain_counts(rows, 5).items() for p, n in f.items() if n >= 4 or not p}
    assert {(r.lang, tuple(bytes(r.phrase).decode().split(" ")[:-1])): r.n for r in counts.collect()} == wanted


def test_long_runs_of_frequent_pairs_are_only_kept_if_frequent(spark, monkeypatch):
    rng, kept = random.Random(4), []
    rows = [("en", " ".join(rng.choices("abcdefghij", k=500)) + " k l m n") for _ in range(40)]
    monkeypatch.setattr(module, "written", lambda df, label: kept.append(df.localCheckpoint()) or kept[-1])
    counts = {tuple(bytes(r.phrase).decode().split(" ")[:-1]): r.n for r in module.phrase_counts(spark.createDataFrame(rows, SCHEMA), 40).collect()}
    assert counts == {p: n for p, n in plain_counts(rows, 5)["en"].items() if n >= 40 or not p}
    # Of the 20,000 runs of five letters, hardly any comes twice; all their pairs are frequent.
    assert ("k", "l", "m", "n") in counts and kept[0].select("phrase").distinct().count() <= len(counts) < 200


def test_tasks_add_up_in_steps(monkeypatch):
    monkeypatch.setattr(module, "STEP_KEYS", 300)
    monkeypatch.setattr(module, "STEP_PHRASES", 50)
    rows = random_rows(8)
    batch = pa.record_batch([pa.array([t for _, t in rows]), pa.array([x or "und" for x, _ in rows])], ["text", "lang"])
    keys = pa.Table.from_batches(module._keys([batch.slice(i, 20) for i in range(0, len(batch), 20)]))
    assert sum(keys["n"].to_pylist()) == sum(n for f in plain_counts(rows, 2).values() for p, n in f.items() if p)
    every = SimpleNamespace(value=lambda keys: np.ones(len(keys), bool))
    found = Counter()
    for part in module._phrases(every, 5)([batch.slice(i, 20) for i in range(0, len(batch), 20)]):
        for lang, _, n in zip(*(c.to_pylist() for c in part.columns)):
            found[lang] += n
    assert found == Counter({lang: f[()] for lang, f in plain_counts(rows, 1).items()})


def test_empty_table(spark):
    assert module.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_every_document_of_the_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text").collect()]
    assert sorted(map(tuple, module.run_collocations(spark, folder).collect())) == plain_collocations(rows, 2000, 100, 5)
