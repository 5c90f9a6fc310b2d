"""File sinks.

``write_layout`` writes Parquet with one folder per key value, so that readers
filtering on the key only list and scan that folder (partition pruning).  The
rows are first dealt out by key.  The cost of such a write lies in its files more
than in its bytes, so keys are spread over all shuffle partitions, however small
they are, while adaptive execution splits a key holding a large share of the rows
over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

EMPTY_FOLDER = "(empty)"
_MARK = "(="
_COALESCE = "spark.sql.adaptive.coalescePartitions.enabled"
_TUPLE_LINE = r"(?s)^\((.*),(-?[0-9]+)\)\z"


def write_tuples_text(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write one UTF-8 line ``(key,value)`` per row to a new folder; fails if it exists."""
    line = F.format_string("(%s,%d)", F.col(key), F.col(value))
    df.select(line.alias("value")).write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_tuples_text(spark: SparkSession, path: str, key: str = "word", value: str = "cnt") -> DataFrame:
    """Read lines written by :func:`write_tuples_text` back into ``(key STRING, value BIGINT)``.

    The value is the digits after the last comma, so keys may hold commas and
    parentheses.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(
        F.regexp_extract("value", _TUPLE_LINE, 1).alias(key),
        F.regexp_extract("value", _TUPLE_LINE, 2).cast("bigint").alias(value),
    )


@contextmanager
def keys_over_all_tasks(spark: SparkSession) -> Iterator[None]:
    """Writes inside keep every shuffle partition as a task of its own.

    Adaptive execution would put partitions of few bytes together, and a single
    task would then write all their files.  The session's setting is restored
    afterwards.
    """
    before = spark.conf.get(_COALESCE)
    spark.conf.set(_COALESCE, "false")
    try:
        yield
    finally:
        spark.conf.set(_COALESCE, before)


def _folder(key: Column) -> Column:
    """The key as a folder name: an empty text, or one that looks like a reserved name, is marked."""
    reserved = key.startswith("(") | key.startswith("__HIVE_DEFAULT")
    return F.when(key == "", EMPTY_FOLDER).when(reserved, F.concat(F.lit(_MARK), key)).otherwise(key)


def _key(folder: Column) -> Column:
    """The key that :func:`_folder` named."""
    marked = F.substring(folder, len(_MARK) + 1, 1 << 30)
    return F.when(folder == EMPTY_FOLDER, "").when(folder.startswith(_MARK), marked).otherwise(folder)


def write_layout(
    df: DataFrame,
    path: str,
    key: str,
    order: list[Column] | None = None,
    mode: str = "errorifexists",
    clustered: bool = False,
) -> None:
    """Write Parquet partitioned by the text column ``key``: one folder per key value, NULL in its own folder.

    ``order`` sorts rows inside each written file after the key.  With
    ``clustered`` the rows of a key already lie together in that order and are
    not shuffled again.  Read the rows back with :func:`read_written_layout`,
    which restores every key exactly.
    """
    balanced = df if clustered else df.hint("rebalance", key)
    if order and not clustered:
        balanced = balanced.sortWithinPartitions(F.col(key), *order)
    with keys_over_all_tasks(df.sparkSession):
        balanced.withColumn(key, _folder(F.col(key))).write.mode(mode).partitionBy(key).parquet(path)


def read_written_layout(spark: SparkSession, path: str, schema: str, key: str) -> DataFrame:
    """The rows given to :func:`write_layout`; ``schema`` lists their columns.

    The key is worked out from the folder names alone, so a filter on it skips
    all other folders.
    """
    return read_layout(spark, path, schema).withColumn(key, _key(F.col(key)))


def read_layout(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a layout back with an explicit schema, so key values are never re-typed.

    Without a schema, partition discovery would turn a key such as ``007`` into
    the integer 7.
    """
    return spark.read.schema(schema).option("basePath", path).parquet(path)
