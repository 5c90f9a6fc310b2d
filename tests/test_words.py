"""Tokens and word counts, and the text sink round trip."""

from __future__ import annotations

from collections import Counter

import pytest

from loglens.plans import words
from tests.helpers import lines_df

LINES = [
    "the cat  the dog ",
    " leading",
    "",
    "    ",
    "Word word WORD",
    "tab\there, (comma,paren) ünï 字 🙂",
    "the cat  the dog ",
]


def _python_tokens(line):
    trimmed = line.rstrip(" ")
    if line == "":
        return [""]
    if trimmed == "":
        return []
    return trimmed.split(" ")


def test_word_count_matches_python(spark):
    df = lines_df(spark, LINES, file="f1")
    want = Counter(t for line in LINES for t in _python_tokens(line))
    assert {r.word: r.cnt for r in words.word_count(df).collect()} == dict(want)
    assert {r.word for r in words.distinct_words(df).collect()} == set(want)
    top = [tuple(r) for r in words.top_words(df, 3).orderBy("pos").collect()]
    assert top[:2] == [(1, "", 4), (2, "the", 4)]  # the empty token ties and sorts first


def test_tokenize_positions(spark):
    rows = sorted(tuple(r) for r in words.tokenize(lines_df(spark, [" a b", "   ", ""], file="f")).collect())
    assert rows == sorted([("f", 0, ""), ("f", 1, "a"), ("f", 2, "b"), ("f", 0, "")])


def test_per_file_counts_add_up(spark):
    df = lines_df(spark, LINES, file="f1").unionByName(lines_df(spark, LINES[:3], file="f2"))
    per_file = Counter()
    for r in words.word_count_per_file(df).collect():
        per_file[r.word] += r.cnt
    assert per_file == Counter({r.word: r.cnt for r in words.word_count(df).collect()})


def test_text_sink_round_trip(spark, tmp_dir):
    df = lines_df(spark, LINES, file="f1")
    out = f"{tmp_dir}/counts"
    back = {r.word: r.cnt for r in words.write_word_count(df, out).collect()}
    assert back == {r.word: r.cnt for r in words.word_count(df).collect()}
    text = spark.read.text(out).collect()
    assert "(the,4)" in {r.value for r in text}
    with pytest.raises(Exception):
        words.write_word_count(df, out)
