"""Word counts per micro-batch of a live line stream, such as a TCP socket.

Each micro-batch is counted alone: nothing carries over between batches.
Counts are computed inside ``foreachBatch`` because a streaming aggregation
would accumulate across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions.text import split_words
from loglens.streaming.commits import read_committed, write_once

BATCH_COUNT_SCHEMA = "word STRING, cnt BIGINT"


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """An unbounded stream of ``line`` values read from a TCP socket."""
    raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return raw.select(F.col("value").alias("line"))


def _write_batch_counts(sink: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        tokens = batch.select(F.explode(split_words("line")).alias("word"))
        counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
        write_once(counts.hint("rebalance"), sink, epoch_id)

    return write


def start_batch_word_counts(
    lines: DataFrame, sink: str, checkpoint: str, interval: str = "5 seconds", trigger: dict | None = None
) -> StreamingQuery:
    """Count tokens of each micro-batch into ``sink``, committing each micro-batch exactly once."""
    writer = lines.writeStream.foreachBatch(_write_batch_counts(sink)).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": interval})).start()


def start_socket_word_count(
    spark: SparkSession, host: str, port: int, sink: str, checkpoint: str, interval: str = "5 seconds"
) -> StreamingQuery:
    """Word counts of every five-second batch of a socket stream, written per batch."""
    return start_batch_word_counts(read_socket_lines(spark, host, port), sink, checkpoint, interval)


def read_batch_word_counts(spark: SparkSession, sink: str) -> DataFrame:
    """``(batch_id, word, cnt)`` written by :func:`start_batch_word_counts`."""
    rows = read_committed(spark, sink, BATCH_COUNT_SCHEMA)
    return rows.select(F.col("epoch").alias("batch_id"), "word", "cnt")
