"""Best-fit packing of tokenised documents into sequences of fixed length.

Documents longer than a sequence are cut; the other pieces are packed by
best fit: longest first, each into the smallest gap that holds it. The work is
done in bulk-synchronous steps. Pieces and gaps are kept sorted by size as runs
of equal ones, so that a step matches a whole run of pieces with the gaps that
succeed it in size, settles by rank which piece gets which gap, and puts the
smaller gaps back. A run needs one row however many pieces it stands for, so a
shard of any size is swept as at most ``capacity`` rows. Shards are swept in
parallel. Spark then gives every piece its place by its rank in its run.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.session import written

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the byte-level vocabulary splits a text before it merges bytes."""

SPECIAL_TOKENS = {"<|endoftext|>": 50256}
"""Names that stand for one token of their own where they occur in a text."""

SHARD_PIECES = 2_000_000
"""Pieces packed together. Each shard leaves one sequence partly filled at most."""


def vocabulary_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a file with one base64 token and its id a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoding(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=dict(ranks.value), special_tokens=SPECIAL_TOKENS)


def _cut(ranks, end_id: int, capacity: int):
    """Maps texts to their pieces: start, length and checksum of the token ids."""

    def run(batches):
        encoding = _encoding(ranks)
        for batch in batches:
            rows, piece, start, length, crc = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = encoding.encode(text.as_py() or "", allowed_special="all")
                ids.append(end_id)
                data = np.array(ids, "<u4")
                at = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
                for k, (i, j) in enumerate(zip(at, [*at[1:], len(ids)])):
                    rows.append(row)
                    piece.append(k)
                    start.append(i)
                    length.append(j - i)
                    crc.append(zlib.crc32(data[i:j].tobytes()))
            columns = [pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *columns], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) for the tokens of every text.

    ``vocabulary`` is a file of ranked byte tokens, read once by the driver. A
    text's ids are followed by ``end_id``; a null text has only that id. More
    than ``capacity`` ids are cut into pieces of that length, of which the first
    may be shorter. Names of special tokens in a text become these tokens.
    ``ids_crc32`` is taken over the ids as little-endian 32-bit numbers.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(vocabulary_ranks(vocabulary))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_cut(ranks, end_id, capacity), "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit_runs(lengths: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over runs of equal pieces.

    ``lengths`` has the number of pieces of each length. Returns rows (length,
    first rank, pieces, first sequence, pieces a sequence, offset): from its
    first rank on, a run's pieces go to consecutive sequences, so many to each,
    starting at the offset.
    """
    gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, sequences), sorted
    placed, sequences = [], 0
    for length in sorted(lengths, reverse=True):
        rank, left = 0, lengths[length]
        while left:
            at = bisect_left(gaps, (length, -1, -1))
            if at == len(gaps):
                fresh = -(-left // (capacity // length))
                insort(gaps, (capacity, sequences, fresh))
                sequences += fresh
            gap, first, count = gaps.pop(at)
            each = gap // length
            full = min(count, left // each)
            if full:
                placed.append((length, rank, full * each, first, each, capacity - gap))
                if gap > each * length:
                    insort(gaps, (gap - each * length, first, full))
                rank, left, first, count = rank + full * each, left - full * each, first + full, count - full
            if count and left:  # fewer than one more sequence takes
                placed.append((length, rank, left, first, left, capacity - gap))
                if gap > left * length:
                    insort(gaps, (gap - left * length, first, 1))
                left, first, count = 0, first + 1, count - 1
            if count:
                insort(gaps, (gap, first, count))
    return placed


def _swept(capacity: int):
    def run(runs: pd.DataFrame) -> pd.DataFrame:
        names = ["length", "first_rank", "pieces", "first_sequence", "each", "at"]
        out = pd.DataFrame(best_fit_runs(dict(zip(runs["length"], runs["n"])), capacity), columns=names, dtype="int64")
        return out.assign(shard=runs["shard"].iloc[0])[["shard", *names]]

    return run


def pack_best_fit(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with the sequence_id and the offset that each gets.

    ``pieces`` has a length from 1 to ``capacity`` and a doc_id and piece, which
    order equal lengths; rows that are equal in these are told apart by chance.
    The pieces of a sequence lie one after another from offset 0. No sequence
    holds more than ``capacity``.
    """
    shards = F.lit(pieces.count()) / SHARD_PIECES
    pieces = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.greatest(F.ceil(shards), F.lit(1))).cast("int"))
    runs = pieces.groupBy("shard", "length").agg(F.count(F.lit(1)).alias("n"))
    schema = "shard int, length long, first_rank long, pieces long, first_sequence long, each long, at long"
    places = runs.groupBy("shard").applyInPandas(_swept(capacity), schema)
    order = Window.partitionBy("shard", "length").orderBy("first_rank", "doc_id", "piece")
    # A place comes just before the piece of its first rank, so that each piece finds it by looking back.
    ranked = pieces.withColumn("rank", F.row_number().over(Window.partitionBy("shard", "length").orderBy("doc_id", "piece")) - 1)
    marks = places.select(
        "shard", "length", "first_rank", F.struct("first_rank", "first_sequence", "each", "at").alias("place")
    )
    names = [c for c in pieces.columns if c not in ("shard", "length")]
    both = ranked.withColumn("first_rank", F.col("rank")).unionByName(marks, allowMissingColumns=True)
    back = Window.partitionBy("shard", "length").orderBy("first_rank", F.col("rank").isNotNull())
    found = both.withColumn("place", F.last("place", ignorenulls=True).over(back)).where("rank is not null")
    step = F.col("rank") - F.col("place.first_rank")
    sequence = F.col("place.first_sequence") + F.floor(step / F.col("place.each"))
    return found.select(
        *names,
        "length",
        (F.col("shard").cast("long") * F.lit(1 << 32) + sequence).alias("sequence_id"),
        (F.col("place.at") + step % F.col("place.each") * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Every text's token pieces with their places in as few sequences as best fit needs.

    An empty table gives an empty result. Rows with a null or repeated doc_id
    are packed like any other.
    """
    pieces = written(token_pieces(docs, vocabulary, capacity, end_id), "token-pieces")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return pack_best_fit(pieces, capacity).select(columns)


def run_pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"))
