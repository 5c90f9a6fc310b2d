"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every end of ``links`` (a, b: two ids of one type).

    Every node points to the smallest id among itself and its neighbours, ids
    being compared by a hash so that no order in them makes long chains; the
    links are then drawn between the nodes pointed to, until none are left.
    Each round removes a large share of the nodes. A node with very many links
    is combined before the shuffle, and all rounds are written to the shared
    checkpoint folder. ``component`` is the id of one of the component's nodes.
    """
    steps = []
    links = links.select("a", "b").where("a <> b").distinct()
    while True:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b").alias("h"), "b")).alias("least"))
        own = F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("b"))
        step = written(nearest.select(F.col("a").alias("node"), F.least("least", own)["b"].alias("to")), "component-step")
        steps.append(step)
        left, right = step.select(F.col("node").alias("a"), F.col("to").alias("x")), step.select(F.col("node").alias("b"), F.col("to").alias("y"))
        drawn = links.join(left, "a").join(right, "b").where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b"))
        links = written(drawn.distinct(), "component-links")
        if links.isEmpty():
            break
    result = steps[0].withColumnRenamed("to", "component")
    for step in steps[1:]:
        step = step.select(F.col("node").alias("component"), F.col("to").alias("next"))
        result = result.join(step, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
    return result


def in_tiles(members: DataFrame, group: str, node: str, weight: Column, tile_weight: int) -> DataFrame:
    """``members`` with low, high and tile, so that any two rows of a group meet in one (group, low, high).

    A group is dealt into tiles of about ``tile_weight`` each, by a hash of
    ``node``. The rows of a tile go to every pair of tiles that it is part of, so
    no task holds more than two tiles, however large the group.
    """
    tiles = members.groupBy(group).agg(F.ceil(F.sum(weight) / tile_weight).cast("int").alias("tiles"))
    tiled = members.join(tiles, group).withColumn("tiles", F.greatest("tiles", F.lit(1)))
    tiled = tiled.withColumn("tile", F.pmod(F.xxhash64(node), "tiles").cast("int"))
    tiled = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    return tiled.withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}).drop("tiles", "other")


def local_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same numbers as the links (a, b): each to the least of its component."""
    names, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(names))
    while True:
        x, y = label[a], label[b]
        open_links = x != y
        if not open_links.any():
            break
        a, b, x, y = a[open_links], b[open_links], x[open_links], y[open_links]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != label[label]).any():
            label = label[label]
    moved = label != np.arange(len(names))
    return names[moved], names[label[moved]]
