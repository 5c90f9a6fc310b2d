"""Raw text files read by the line reader give the same parsed rows as the line tables."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from loglens.plans import mobility, people, words
from loglens.sources.lines import read_table, read_text_lines
from tests.helpers import bag


def _write_lines(path, lines):
    with open(path, "w", encoding="utf-8", newline="\n") as f:
        for line in lines:
            f.write(line + "\n")


def test_log_directory_round_trip_keeps_file_names(spark, data_root, tmp_dir):
    folder = os.path.join(data_root, "sf0.001")
    per_file = defaultdict(list)
    for r in read_table(spark, folder, "cell_log").collect():
        per_file[os.path.basename(r.file)].append(r.line)
    logs = os.path.join(tmp_dir, "bs_log")
    os.makedirs(logs)
    for name, lines in per_file.items():
        _write_lines(os.path.join(logs, name), lines)
    from_text = mobility.events(read_text_lines(spark, logs))
    from_table = mobility.events(read_table(spark, folder, "cell_log"))
    assert bag(from_text) == bag(from_table)
    assert bag(mobility.top_dwell_stations(from_text)) == bag(mobility.top_dwell_stations(from_table))


def test_corpus_directory_round_trip(spark, data_root, tmp_dir):
    folder = os.path.join(data_root, "sf0.001")
    table = read_table(spark, folder, "corpus_lines")
    lines = [r.line for r in table.collect()]
    path = os.path.join(tmp_dir, "corpus.txt")
    _write_lines(path, lines)
    assert bag(words.word_count(read_text_lines(spark, path))) == bag(words.word_count(table))
