"""Mixing sources to target weights by repeating documents.

Built from Spark's own expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.batches import stored

SEED = 20_240_607
# Sampling exponent of the default targets: 1 keeps natural shares, 0 makes
# all sources equal.
TEMPER = 0.5
# Up to so many sources the rates go to every executor (a few MB); beyond it
# Spark joins them by shuffle and splits the large sources.
BROADCAST_SOURCES = 50_000


def natural_sizes(docs: DataFrame) -> DataFrame:
    """``source`` and ``size``, the characters it holds; an empty text counts one."""
    size = F.sum(F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1)).cast("double"))
    return docs.groupBy("source").agg(size.alias("size"))


def tempered_weights(sizes: DataFrame, temper: float = TEMPER) -> DataFrame:
    """Target ``weight`` of each source: its size to the power ``temper``."""
    return sizes.select("source", F.pow("size", F.lit(temper)).alias("weight"))


def poisson_count(rate: Column, uniform: Column) -> Column:
    """The Poisson count with mean ``rate`` at quantile ``uniform``, which is below 1.

    Walks up the distribution until it covers the quantile. The walk ends
    twelve standard deviations above the mean, where the chance left is less
    than a double can tell from zero.
    """
    steps = F.sequence(F.lit(1), F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int"))
    # The chance is kept as a logarithm, or a large mean would start from zero.
    start = F.struct((-rate).alias("chance"), F.exp(-rate).alias("covered"), F.lit(0).alias("count"))

    def step(state: Column, k: Column) -> Column:
        chance = state["chance"] + F.log(rate / k)
        return F.struct(
            chance.alias("chance"),
            (state["covered"] + F.exp(chance)).alias("covered"),
            (state["count"] + F.when(state["covered"] <= uniform, 1).otherwise(0)).alias("count"),
        )

    return F.aggregate(steps, start, step, lambda state: state["count"])


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, seed: int = SEED) -> DataFrame:
    """Repeat documents so that sources reach their target weights, and shuffle all.

    ``weights`` has ``source`` and a ``weight`` of any scale; by default they
    are tempered natural shares. The result has about as many characters as
    ``docs``. A document occurs as often as a Poisson distribution says whose
    mean is its source's target size over its natural size; the draw follows
    from a hash of ``seed`` and ``doc_id``, so it repeats. Returns the columns
    of ``docs``, in random order. A NULL source is a source of its own; one
    that ``weights`` lacks, or gives NULL or nothing, is left out. Rows that
    repeat a ``doc_id`` get the same count each, and so do rows without one
    that repeat a text.
    """
    sizes = stored(natural_sizes(docs))
    weights = tempered_weights(sizes) if weights is None else weights
    weights = weights.groupBy("source").agg(F.max("weight").alias("weight")).where("weight > 0")
    known = sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")))
    known = stored(known.select("s.source", "size", "weight"))
    total = known.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    rate = F.col("weight") / F.lit(total["weight"]) * F.lit(total["size"]) / F.col("size")
    rates = stored(known.select("source", rate.alias("rate")))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)

    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.xxhash64("text").cast("string")))
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("of"), key.alias("key"))
    rows = rows.join(rates, F.col("of").eqNullSafe(F.col("source")))
    # 53 bits of the hash make a uniform number below 1.
    uniform = F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 11) / F.lit(float(1 << 53))
    rows = rows.select("row", "key", poisson_count(F.col("rate"), uniform).alias("count")).where("count > 0")
    copies = rows.select("row", "key", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"))
    copies = copies.select("row", F.xxhash64("key", "copy", F.lit(seed + 1)).alias("place"))
    return copies.repartition("place").sortWithinPartitions("place").select("row.*")
