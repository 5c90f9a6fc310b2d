"""Groups of rows that lie close together in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def _merged(parts: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """``parts`` (keys, first, last, n) put together where one starts at most ``gap_seconds`` after the last one ended."""
    by_time = Window.partitionBy(*keys).orderBy("first")
    starts = F.coalesce(F.col("first") - F.lag("last").over(by_time) > gap_seconds, F.lit(True))
    numbered = parts.withColumn("_starts", starts.cast("int")).withColumn("_session", F.sum("_starts").over(by_time))
    together = numbered.groupBy(*keys, "_session")
    return together.agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")).drop("_session")


def sessions(df: DataFrame, keys: list[str] | str, seconds: str, gap_seconds: int) -> DataFrame:
    """``(keys, first, last, n)``: each key's rows cut wherever more than ``gap_seconds`` pass without one.

    ``seconds`` is a column of whole seconds.  Rows of one key and second are
    counted before the shuffle, then put together within each day and at last
    over days, so that the busiest key is spread over as many tasks as it has
    days and only its few sessions of each day meet in one.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    at = F.col(seconds).cast("bigint")
    counts = df.groupBy(*keys, at.alias("first")).agg(F.count(F.lit(1)).alias("n"))
    days = counts.withColumns({"last": F.col("first"), "_day": F.floor(F.col("first") / DAY_SECONDS)})
    return _merged(_merged(days, [*keys, "_day"], gap_seconds).drop("_day"), keys, gap_seconds)
