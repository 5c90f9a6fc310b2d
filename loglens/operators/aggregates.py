"""Grouped counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: list[str] | str, name: str = "cnt") -> DataFrame:
    """Rows per key as BIGINT ``name``.

    Spark combines counts map-side before the shuffle, so a key holding a
    large share of the rows costs one partial row per task, not one per row.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
