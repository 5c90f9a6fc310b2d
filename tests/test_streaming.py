"""Streams replayed from files: interval counts, line capture and per-batch counts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from loglens.plans import words
from loglens.streaming.provinces import start_province_counts
from loglens.streaming.sockets import read_batch_word_counts, start_batch_word_counts
from tests.helpers import lines_df

SCHEMA = "seq bigint, arrived_at timestamp, line string"
ONCE = {"availableNow": True}
T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def _write_file(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def test_micro_batch_counts_sum_to_batch_count(spark, tmp_dir):
    src, sink, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/sink", f"{tmp_dir}/ckpt"
    texts = ["hello tom hello jerry hello tom", "hello spark", " x  y ", ""]
    for i, text in enumerate(texts):
        _write_file(spark, src, [(i, T0, text)])
    lines = _stream(spark, src).select("line")
    start_batch_word_counts(lines, sink, ckpt, trigger=ONCE).awaitTermination()
    per_batch = read_batch_word_counts(spark, sink).collect()
    assert len({r.batch_id for r in per_batch}) == 4
    assert {(r.batch_id, r.word): r.cnt for r in per_batch if r.word == "hello"} == {(0, "hello"): 3, (1, "hello"): 1}
    total = Counter()
    for r in per_batch:
        total[r.word] += r.cnt
    batch = words.word_count(lines_df(spark, texts, file="f"))
    assert total == Counter({r.word: r.cnt for r in batch.collect()})
