"""Mixing of sources to target weights by Pareto order sampling.

Every source gets a target number of words. Where that is more than the source
has, each document is first taken as many whole times as it goes. The rest is a
sample without replacement: a document ranks by the odds of a random number
divided by its inclusion odds, and documents are taken in this order until their
words reach the target. Ranks come from a hash of the document, so a rerun
takes the same ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.textarrays import text_slices, words
from loglens.session import written

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2.0
LENGTH_TILT = 0.25
"""Inclusion odds fall with this power of a document's words, so that long texts, which repeat an author most, come in less often."""

BAND_DOCUMENTS = 5_000
"""The ranks of a source are summed in bands of about so many documents; only the band with the cut is gone through in order."""


def _counted(batches):
    for batch in batches:
        size = np.zeros(len(batch), np.int64)
        for first, texts in text_slices(batch.column(0)):
            size[first : first + len(texts)] = np.bincount(words(texts).text, minlength=len(texts))
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(size)], [*batch.schema.names[1:], "size"])


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) from a table of (source, source_size).

    Sources in order of their code points, null last, have ``weights`` in turn
    and divide ``share`` of all words by them. No target exceeds ``most`` times
    its source; what is over is divided among the others again.

    Sources fill up in order of size by weight: once one is at its limit, so is
    every source with a smaller quotient. So each source's target follows from
    sums over the sources before it in that order.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    by_fill = Window.orderBy(F.col("source_size") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    full_before, weight_before = (F.coalesce(F.sum(c).over(by_fill), F.lit(0)) for c in ("source_size", "weight"))
    rate = (share * F.sum("source_size").over(everything) - most * full_before) / (F.sum("weight").over(everything) - weight_before)
    open_rate = F.max(F.when(F.col("rate") * F.col("weight") <= most * F.col("source_size"), F.struct(-F.col("fill"), "rate"))).over(everything)
    ordered = sizes.withColumn("place", place).withColumn("weight", weight).withColumn("rate", rate)
    ordered = ordered.withColumn("fill", F.row_number().over(Window.orderBy(F.col("source_size") / F.col("weight"), "place")))
    target = F.least(most * F.col("source_size"), F.coalesce(open_rate["rate"], F.lit(float("inf"))) * F.col("weight"))
    return ordered.select("source", F.col("source_size"), target.alias("target"))


def _cut(band: pd.DataFrame) -> pd.DataFrame:
    """Takes documents in order as long as they fit into what the source still needs."""
    band = band.sort_values(["rank", "key"])
    left, chosen = band["need"].iloc[0], np.zeros(len(band), np.int64)
    size = band["size"].to_numpy()
    for i, words_in in enumerate(size):
        if words_in <= left:
            left -= words_in
            chosen[i] = 1
    over = np.where((chosen == 0) & (size < 2 * left), size, np.iinfo(np.int64).max)
    if len(over) and over.min() < np.iinfo(np.int64).max:  # one more comes nearer than none
        chosen[over.argmin()] = 1
    return pd.DataFrame({"key": band["key"], "extra": chosen})


def copies_by_source(
    docs: DataFrame, keys: list[str], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES, seed: int = 0
) -> DataFrame:
    """``keys``, size, source_size, target and copies of each row of ``docs`` (text, source and the keys).

    ``size`` counts the words of the text, 0 for null. ``copies`` is how often
    the mix takes the document. Rows that are equal in ``keys`` and size are
    taken alike. A source without words has target 0.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select("source", *keys).schema)
    counted = docs.select(F.col("text").cast("string"), "source", *keys).mapInArrow(_counted, f"{schema}, size long")
    counted = written(counted, "document-sizes")
    totals = counted.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    targets = written(source_targets(totals.select("source", "source_size"), weights, share, most).join(
        totals.select(F.col("source").alias("s"), "n"), F.col("source").eqNullSafe(F.col("s"))).drop("s"), "source-targets")
    renamed = targets.withColumnRenamed("source", "s")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    placed = counted.join(renamed, F.col("source").eqNullSafe(F.col("s"))).drop("s").withColumn("whole", F.floor(ratio + 1e-9))
    part = F.least(F.greatest(ratio - F.col("whole"), F.lit(1e-9)), F.lit(1 - 1e-9))
    key = F.xxhash64(F.lit(seed), *keys, "size")
    u = (F.shiftrightunsigned(key, 11) + 0.5) / float(1 << 53)
    tilt = F.pow((F.col("size") + 1) * F.col("n") / (F.col("source_size") + F.col("n")), F.lit(-LENGTH_TILT))
    rank = _odds(u) / (_odds(part) * tilt)
    placed = placed.withColumns({"key": key, "rank": rank, "part": part})
    # Bands are even in rank / (1 + rank), which lies between 0 and 1.
    bands = F.ceil(F.col("n") / BAND_DOCUMENTS)
    placed = written(placed.withColumn("band", F.floor(F.col("rank") / (1 + F.col("rank")) * bands).cast("int")), "ranked-documents")
    sums = placed.groupBy("source", "band").agg(F.sum("size").alias("words"), F.first(F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"))
    before = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = sums.withColumn("need", F.col("rest") - before).select(F.col("source").alias("s"), F.col("band").alias("b"), "words", "need")
    ranked = placed.join(sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("band") == F.col("b"))).drop("s", "b")
    at_cut = (F.col("need") > 0) & (F.col("need") < F.col("words"))
    cut = ranked.where(at_cut).select("source", "key", "rank", "size", "need").groupBy("source").applyInPandas(_cut, "key long, extra long")
    cut = cut.groupBy("key").agg(F.max("extra").alias("extra"))
    extra = F.when(F.col("need") >= F.col("words"), 1).when(at_cut, F.coalesce("extra", F.lit(0))).otherwise(0)
    copies = F.when(F.col("size") == 0, F.greatest(F.col("whole"), F.lit(1))).otherwise(F.col("whole") + extra)
    return ranked.join(cut, "key", "left").select(*keys, "source", "size", "source_size", "target", copies.cast("long").alias("copies"))


def _odds(p: Column) -> Column:
    return p / (1 - p)


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES, seed: int = 0) -> DataFrame:
    """``docs`` mixed to the targets: a document taken twice has two rows, one left out has none."""
    taken = copies_by_source(docs, ["doc_id"], weights, share, most, seed).groupBy(F.col("doc_id").alias("__doc")).agg(F.max("copies").alias("__copies"))
    joined = docs.join(taken, docs["doc_id"].eqNullSafe(taken["__doc"])).where("__copies > 0")
    return joined.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(docs.columns)


def run_mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    found = copies_by_source(spark.read.parquet(f"{data_dir}/documents.parquet"), ["doc_id"])
    return found.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
