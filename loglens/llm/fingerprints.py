"""Document fingerprints by one-permutation MinHash.

Every shingle of a text is hashed once. The hash picks one of 256 bins, and the
bin keeps its smallest hash. Empty bins copy a full one by optimal
densification: each tries bins in an order that depends on its own number only,
so two texts copy from the same place. Eight low-order bits a bin are packed
into 256 bytes. Bins of unlike texts agree in these bits by chance, which
``likeness`` corrects for.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.textarrays import TO_LOWER, Texts, mix, shingles, span_hashes, text_slices, words
from loglens.session import written

BINS = 256
BITS = 8
SHINGLE_WORDS = 5

NEIGHBOUR_ROWS = 4_000
"""Documents in a range of ids, within which each finds the next one."""


@lru_cache(maxsize=1)
def _detours(bins: int, tries: int = 512) -> np.ndarray:
    """For each bin, the bins from which it copies when empty, in order."""
    at = np.arange(bins, dtype=np.uint64)[:, None] << np.uint64(20) | np.arange(tries, dtype=np.uint64)
    return (mix(at + np.uint64(1)) % np.uint64(bins)).astype(np.int64)


def fingerprints(texts: Texts, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """One row of ``BINS`` bytes for each text; all zero for a text without words."""
    found = words(texts)
    hashes = span_hashes(TO_LOWER[texts.data], found.start, found.end)
    hashes, owner = shingles(hashes, found.text, shingle_words)
    least = np.full(len(texts) * BINS, np.iinfo(np.uint64).max)
    np.minimum.at(least, owner * BINS + (hashes >> np.uint64(56)).astype(np.int64), hashes << np.uint64(8))
    least = least.reshape(-1, BINS)
    full = least != np.iinfo(np.uint64).max
    used = full.any(1)
    source = np.tile(np.arange(BINS), (len(texts), 1))
    row, column = np.nonzero(~full & used[:, None])
    for step in range(_detours(BINS).shape[1]):
        if not len(row):
            break
        other = _detours(BINS)[column, step]
        hit = full[row, other]
        source[row[hit], column[hit]] = other[hit]
        row, column = row[~hit], column[~hit]
    source[row, column] = full[row].argmax(1)  # practically never: the first full bin
    values = mix(np.take_along_axis(least, source, 1))
    return np.where(used[:, None], (values & np.uint64((1 << BITS) - 1)).astype(np.uint8), np.uint8(0))


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of the shingles behind rows of fingerprints, from 0 to 1.

    Texts without words are like each other (1) and unlike all others (0).
    """
    chance = 0.5**BITS
    same = (a == b).mean(1)
    empty = (a == 0).all(1) != (b == 0).all(1)
    return np.where(empty, 0.0, np.clip((same - chance) / (1 - chance), 0.0, 1.0))


def _column(prints: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in prints])


def fingerprint_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id and fingerprint: 512 hexadecimal digits.

    Equal texts have equal fingerprints. A null text counts as empty.
    """

    def run(batches):
        for batch in batches:
            prints = [fingerprints(texts, shingle_words) for _, texts in text_slices(batch.column(1))]
            if prints:
                yield pa.RecordBatch.from_arrays([batch.column(0), _column(np.concatenate(prints))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fingerprint string")


def with_next_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): each document with the text of the next larger doc_id; after the last, the first.

    Ids are cut into ranges of about ``NEIGHBOUR_ROWS`` documents. A window finds
    the next row within a range; the first row of each range is also sent to the
    range before it. So each text is shuffled about once, and no task holds more
    than a range. Rows with equal ids are in order of their text; null ids come first.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    span = docs.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count(F.lit(1)).alias("n")).first()
    low, ranges = span["low"] or 0, max(1, -(-span["n"] // NEIGHBOUR_ROWS))
    width = max(1.0, ((span["high"] or 0) - low + 1) / ranges)
    docs = docs.withColumn("range", F.coalesce(F.floor((F.col("doc_id") - low) / width).cast("int"), F.lit(-1)))
    starts = written(docs.groupBy("range").agg(F.min("doc_id").alias("start")), "range-starts")
    before = F.lag("range").over(Window.orderBy("range"))
    last = F.max("range").over(Window.partitionBy(F.lit(0)))
    heads = starts.select(F.col("range").alias("own"), F.col("start"), F.coalesce(before, last).alias("to"))
    heads = docs.join(heads, (F.col("range") == F.col("own")) & F.col("doc_id").eqNullSafe(F.col("start")))
    heads = heads.select("doc_id", "text", F.col("to").alias("range"), F.lit(True).alias("head"))
    order = Window.partitionBy("range").orderBy("head", "doc_id", "text")
    both = docs.withColumn("head", F.lit(False)).unionByName(heads)
    return both.withColumn("next_text", F.lead("text").over(order)).where("not head").select("doc_id", "text", "next_text")


def _compared(batches):
    """Fingerprints of each text, of its edited text and of the next text, and their likeness."""
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            texts, following = part.column(1).to_pylist(), part.column(2).to_pylist()
            edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, following)]
            own, changed, other = (np.concatenate([fingerprints(t) for _, t in text_slices(pa.array(x, pa.string()))]) for x in (texts, edited, following))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(map(len, texts), pa.int64()), pa.array(edited, pa.string()), _column(own), _column(changed), pa.array(likeness(own, changed)), pa.array(likeness(own, other))],
                ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )


def run_fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike fingerprints find each document and a copy whose last half the next document replaces."""
    pairs = with_next_text(spark.read.parquet(f"{data_dir}/documents.parquet"))
    schema = "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    found = pairs.mapInArrow(_compared, schema)
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")
