"""Connected components of a graph kept in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for the nodes of ``links``.

    ``links`` has ``a`` and ``b``, each pair in one direction at least. Every
    round links a node's neighbours to the smallest of them and itself, which
    halves long chains, until all that is left are stars around the smallest
    nodes. Rounds are kept in the checkpoint folder.
    """
    checkpoint_dir(links.sparkSession)
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        # Large-star: larger neighbours move to the smallest neighbour.
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        stars = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Small-star: so do the smaller ones and the node itself.
        least = stars.groupBy("a").agg(F.min("b").alias("least"))
        moved = stars.join(least, "a")
        moved = moved.select("b", "least").union(moved.select("a", "least")).toDF("a", "b").where("a <> b").distinct().checkpoint()
        if moved.exceptAll(pairs).isEmpty() and pairs.exceptAll(moved).isEmpty():
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())
        pairs = moved
