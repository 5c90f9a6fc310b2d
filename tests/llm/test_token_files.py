"""Token files against plain calls of the tokenizer. All texts are made up for the tests."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm import token_files
from loglens.llm.token_files import TokenFile, encode_blocks, file_content, read_token_documents, run_token_files, write_token_files

ODD_TEXTS = [None, "", " \n\t\x0b\x0c ", "It's ONE<|endoftext|>two <|startoftext|>", "Ångström é ΣΑΣ x　y z\x1c", "word " * 30_000, "twice", "twice", "٣٤ 5678 'll''s #!?", "a.b,'s it's?'ll x.,;y é. É.\u0301 e\u0301."]


def expected(rows, tokenizer, end_id):
    """(doc_id, start, n_tokens, ids_crc32) by the order of the rows."""
    out, start = [], 0
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
@pytest.mark.parametrize("file_ids", [1000, 1 << 24])
def test_documents_come_back(spark, tmp_dir, tokenizer_dir, name, by_word, file_ids):
    rows = [(None, "no id")] + [(7 * i - 20, t) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"start": F.lit("x"), "content": F.lit(1), "shard": F.lit(2)})
    path, file = f"{tmp_dir}/tokens", os.path.join(tokenizer_dir, name)
    write_token_files(docs.repartition(5), path, file, 1, by_word, file_ids)
    got = sorted(map(tuple, read_token_documents(spark, path).collect()), key=lambda r: r[1])
    assert got == expected(rows, Tokenizer.from_file(file), 1)


def test_repeated_ids_and_empty_table(spark, tmp_dir, tokenizer_dir):
    file = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "c"), (0, "d")], "doc_id long, text string")
    write_token_files(docs, f"{tmp_dir}/some", file, 1, True)
    got = sorted(map(tuple, read_token_documents(spark, f"{tmp_dir}/some").collect()), key=lambda r: r[1])
    assert [r[0] for r in got] == [0, 1, 1, 1] and sorted(r[2] for r in got) == [2, 2, 3, 3]
    assert [r[1] for r in got] == list(np.cumsum([0] + [r[2] for r in got[:-1]]))
    write_token_files(docs.limit(0), f"{tmp_dir}/none", file, 1, True)
    assert read_token_documents(spark, f"{tmp_dir}/none").collect() == []


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=700), st.data())
def test_any_ids_and_ranges_come_back(ids, data):
    ids = np.array(ids, np.uint32)
    file = TokenFile(file_content(3, 1, [None, 5], [0, len(ids)], ids) + b"\n")
    assert file.header["shard"] == "3" and file.known.tolist() == [0, 1]
    stop = data.draw(st.integers(0, len(ids)))
    start = data.draw(st.integers(0, stop))
    assert file.ids(start, stop).tolist() == ids[start:stop].tolist()


def test_rare_large_ids_do_not_widen_a_block():
    ids = np.arange(1000, 1128, dtype=np.uint32)
    ids[::20] = 4_000_000_000
    least, width, _, _, packed, exceptions = encode_blocks(ids)
    assert (least[0], width[0], len(packed), len(exceptions)) == (1001, 7, 28, 7)


def test_words_are_learned_anew_beyond_the_limit(monkeypatch, tokenizer_dir):
    import pyarrow as pa

    monkeypatch.setattr(token_files, "KNOWN_WORDS", 3)
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    encoder, texts = token_files.WordEncoder(tokenizer), ["one two", "three four two", "one"]
    for text in texts:
        ((ids, _),) = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_every_document_of_the_table(spark, data_root, tokenizer_dir):
    folder = os.path.join(data_root, "sf0.001")
    rows = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    got = run_token_files(spark, folder).orderBy("start").collect()
    assert list(map(tuple, got)) == expected(rows, Tokenizer.from_file(os.path.join(tokenizer_dir, "word_bpe_49k.json")), 1)
