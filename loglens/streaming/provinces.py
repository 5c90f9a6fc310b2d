"""Visits per province for every micro-batch of a growing access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.operators.aggregates import count_by
from loglens.operators.range_join import range_lookup, validate_ranges
from loglens.plans.geoip import access, ip_numbers
from loglens.session import written
from loglens.streaming.commits import read_committed, write_once

PROVINCE_COUNT_SCHEMA = "province STRING, cnt BIGINT"


def _write_batch(rule_rows: DataFrame, sink: str, bucket_bits: int):
    def write(batch: DataFrame, epoch_id: int) -> None:
        points = ip_numbers(access(batch))
        located = range_lookup(points, "ip_num", rule_rows, "start_num", "end_num", bucket_bits=bucket_bits, validate=False)
        write_once(count_by(located, "province"), sink, epoch_id)

    return write


def start_province_counts(
    log_lines: DataFrame,
    rule_rows: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    bucket_bits: int = 16,
) -> StreamingQuery:
    """Append each micro-batch's per-province visit counts to ``sink``, once per micro-batch.

    The rules are validated once when the stream starts and written as typed
    columns, so that no batch parses them again.
    A replayed micro-batch that has committed writes nothing again.
    """
    rule_rows = written(rule_rows.select("start_num", "end_num", "province"), "stream-rules")
    validate_ranges(rule_rows, "start_num", "end_num", bucket_bits)
    writer = log_lines.writeStream.foreachBatch(_write_batch(rule_rows, sink, bucket_bits))
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "5 seconds"}))
    return writer.start()


def read_province_counts(spark: SparkSession, sink: str) -> DataFrame:
    """``(batch_id, province, cnt)`` written by :func:`start_province_counts`."""
    rows = read_committed(spark, sink, PROVINCE_COUNT_SCHEMA)
    return rows.select(F.col("epoch").alias("batch_id"), "province", "cnt")
