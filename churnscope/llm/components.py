"""Connected components of links that are spread over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.batches import stored


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the items ``a[i]`` and ``b[i]`` in ``root``, each item's smallest member so far."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, up := root[root]):
            root = up


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` for every id in the columns ``a`` and ``b`` of ``links``.

    Ids of one component share their root, which is one of them. Each step
    draws a new random order of the ids, lets every id follow the first one
    within two links and contracts the links to what remains between the
    followed ids. Stars collapse in one step, and a constant share of any
    other links goes with each.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct())
    roots = None
    step = 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        both = both.union(both.select("a", F.col("a").alias("b")))
        ranked = F.struct(F.xxhash64("b", F.lit(step)).alias("rank"), F.col("b").alias("id"))
        near = stored(both.groupBy("a").agg(F.min(ranked).alias("first")).withColumnRenamed("a", "b"))
        follow = both.join(near, "b").groupBy("a").agg(F.min("first").alias("first"))
        follow = stored(follow.select(F.col("a").alias("id"), F.col("first.id").alias("next")))
        for end in ("a", "b"):
            links = links.join(follow.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("next", end)
        links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        if roots is None:
            roots = follow.withColumnRenamed("next", "root")
        else:
            moved = roots.join(follow.withColumnRenamed("id", "root"), "root", "left")
            roots = stored(moved.select(roots["id"], F.coalesce("next", "root").alias("root")))
        step += 1
    if roots is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
    return roots


def shared_out(rows: DataFrame, keys: list[str], item: str, most: int) -> DataFrame:
    """Split large groups so that all their pairs can be compared in small ones.

    Groups of ``keys`` with over ``most`` rows are cut into slices by a hash of
    ``item``; each pair of slices becomes a group of its own. Adds ``own`` (the
    row's slice), ``low`` and ``high`` (the pair's). A pair of rows belongs to
    exactly one group: where ``low = high``, or where their slices differ.
    """
    large = stored(rows.groupBy(*keys).count().where(F.col("count") > most))
    if large.isEmpty():
        zero = F.lit(0)
        return rows.withColumns({"own": zero, "low": zero, "high": zero})
    large = large.select(*keys, F.ceil(F.col("count") / most).cast("int").alias("slices"))
    rows = rows.join(large, keys, "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    rows = rows.withColumn("own", F.pmod(F.xxhash64(item), F.col("slices")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    rows = rows.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    return rows.drop("other", "slices")
