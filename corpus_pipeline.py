"""Turns raw documents into packed training sequences.

Each stage takes the documents that the stage before it kept and returns the
ones that it keeps; the last returns token pieces with their places in
sequences. Stages are written to the shared checkpoint folder and read again,
so a stage starts from files and not from the whole history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loglens.llm.line_dedup import drop_repeated_lines
from loglens.llm.line_quality import score_documents, train_quality
from loglens.llm.mixing import mix_documents
from loglens.llm.packing import pack_documents
from loglens.llm.parity_join import one_per_component
from loglens.session import written

LEAST_QUALITY = 0.3


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line field, trained on the labels, scores at least ``LEAST_QUALITY``."""
    field = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_documents(docs, field, "__quality").where(f"__quality >= {LEAST_QUALITY}").select(docs.columns)


def drop_line_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier line, exactly or nearly."""
    return drop_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 80% alike."""
    return one_per_component(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source comes near its target share of words."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents in sequences of 1,024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", drop_low_quality),
    ("line copies", drop_line_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after another, over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
