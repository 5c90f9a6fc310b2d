"""Top-k per group, nesting, overall top-n and total-order positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def top_k_per_group(
    df: DataFrame, keys: list[str] | str, order: list[Column], k: int, rank_col: str = "rnk"
) -> DataFrame:
    """At most ``k`` rows per group, numbered 1..k in ``order`` as INT ``rank_col``.

    ``order`` must end with a tie-breaker that makes it total, so that the
    result does not depend on partitioning.  Spark plans a partial
    ``WindowGroupLimit`` before the shuffle, so each task ships at most k rows
    per group however skewed the groups are.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k_clustered(
    df: DataFrame, keys: list[str] | str, order: list[Column], k: int, rank_col: str = "rnk"
) -> DataFrame:
    """:func:`top_k_per_group` with each group's rows in one partition, in rank order.

    After the limit a group holds at most k rows, so clustering by the key
    cannot create a hot partition.  Writers that lay out one folder per key
    keep the rank order inside each file.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    ranked = top_k_per_group(df, keys, order, k, rank_col)
    return ranked.repartition(*keys).sortWithinPartitions(*keys, rank_col)


def nest_ranked(
    ranked: DataFrame, keys: list[str] | str, fields: list[str], rank_col: str = "rnk", name: str = "top"
) -> DataFrame:
    """One row per key with its ranked rows as ``ARRAY<STRUCT<rank_col, fields...>>`` in rank order.

    Input must already be limited to k rows per key, so each list is bounded.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    item = F.struct(F.col(rank_col), *[F.col(f) for f in fields])
    return ranked.groupBy(*keys).agg(F.sort_array(F.collect_list(item)).alias(name))


def top_n(df: DataFrame, order: list[Column], n: int, pos_col: str = "pos") -> DataFrame:
    """The first ``n`` rows in ``order`` with INT positions 1..n.

    ``orderBy().limit()`` plans a distributed ``TakeOrderedAndProject``: each
    task keeps its own top n and only those reach the final merge.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}")
    head = df.orderBy(*order).limit(n)
    return head.withColumn(pos_col, F.row_number().over(Window.orderBy(*order)))


def with_global_position(df: DataFrame, order: list[Column], pos_col: str = "pos") -> DataFrame:
    """Every row with its BIGINT 1-based position in the total ``order``, computed in parallel.

    A window without partitions would pull all rows into one task.  Instead the
    rows are range-partitioned and sorted, tagged with their partition and
    offset inside it, and written once to the checkpoint folder so that the
    per-partition counts and the final numbering see the same rows.  The counts
    (one row per partition) are turned into offsets and broadcast.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    sorted_rows = sorted_rows.checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), _ROW_BITS)
    counts = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    local = F.col("_row_id").bitwiseAND((1 << _ROW_BITS) - 1)
    numbered = sorted_rows.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.select(
        (F.col("_offset") + local + 1).alias(pos_col), *[F.col(c) for c in df.columns]
    )
