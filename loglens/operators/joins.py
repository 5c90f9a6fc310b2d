"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_keys(df: DataFrame, key: str, allowed) -> DataFrame:
    """Rows whose exact ``key`` value is on an allow-list.

    ``allowed`` is a Python collection (an ``IN`` filter that Spark can push
    down) or a DataFrame with a column named ``key``.  Spark chooses how to run
    that join from the table's size in bytes.
    """
    if isinstance(allowed, DataFrame):
        return df.join(allowed.select(key).distinct(), key, "left_semi")
    return df.where(F.col(key).isin(list(allowed)))
