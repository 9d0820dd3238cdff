"""How sure figures per segment are: intervals from resampling persons.

Each resample gives every person a Poisson weight of mean 1, which is how often
drawing with replacement picks them. Persons of equal value in a segment get
one weight together, drawn with their number as mean. Draws are seeded by
segment and value, so the same persons give the same intervals however they are
spread over tasks; each task adds up all resamples in a single pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.operators.clv import AT_RISK_SEGMENTS, TARGET_SEGMENT

# The bounds then vary by about 1.5% of the interval's width.
RESAMPLES = 2000
BOUNDS = (0.025, 0.975)
# Values are added up as whole millionths, which no order of adding changes.
SCALE = 1_000_000


def resampled_means(values: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """``mean`` of each ``segment`` in each ``resample``.

    ``values`` has ``segment`` and a ``value`` for each person.
    """

    def draw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for segment, value, persons, seed in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                weights = np.random.Generator(np.random.Philox(seed & (2**63 - 1))).poisson(persons, resamples)
                into = sums.setdefault(segment, np.zeros((2, resamples), np.int64))
                into[0] += weights
                into[1] += weights * value
        for segment, (weights, totals) in sums.items():
            yield pa.RecordBatch.from_pydict(
                {"segment": [segment] * resamples, "resample": np.arange(resamples), "weight": weights, "total": totals}
            )

    exact = F.round(F.col("value") * SCALE).cast("long").alias("value")
    counts = values.select("segment", exact).groupBy("segment", "value").agg(F.count(F.lit(1)).alias("persons"))
    drawn = counts.select("*", F.xxhash64("segment", "value").alias("seed")).mapInArrow(draw, "segment string, resample long, weight long, total long")
    sums = drawn.groupBy("segment", "resample").agg(F.sum("weight").alias("weight"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    return sums.where("weight > 0").select("segment", "resample", (F.col("total").cast("double") / F.col("weight") / SCALE).alias("mean"))


def clv_confidence(
    clv: DataFrame,
    sources: tuple[str, ...] = AT_RISK_SEGMENTS,
    target: str = TARGET_SEGMENT,
    resamples: int = RESAMPLES,
) -> DataFrame:
    """Mean lifetime value per segment and the uplift potential, each with a 95% interval.

    ``figure`` is ``avg_clv``, or ``uplift``: what the persons of a source
    segment would gain at the mean of ``target``, for each source present and in
    ``Total``. Persons without a lifetime value are left out. ``low`` and
    ``high`` bound the middle 95% of the figure over resamples of the persons.
    """
    known = clv.where("clv IS NOT NULL").select("segment", F.col("clv").alias("value"))
    now = known.groupBy("segment").agg(F.avg("value").alias("mean"), F.count(F.lit(1)).alias("persons"))
    # Resample -1 is the data as it is.
    means = resampled_means(known, resamples).unionByName(now.select("segment", F.lit(-1).cast("long").alias("resample"), "mean"))
    goal = means.where(F.col("segment") == target).select("resample", F.col("mean").alias("goal"))
    gains = means.where(F.col("segment").isin(*sources)).join(now.select("segment", "persons"), "segment").join(goal, "resample")
    gains = gains.select("segment", "resample", (F.col("persons") * (F.col("goal") - F.col("mean"))).alias("value"))
    total = gains.groupBy("resample").agg(F.sum("value").alias("value")).select(F.lit("Total").alias("segment"), "resample", "value")
    figures = means.select(F.lit("avg_clv").alias("figure"), "segment", "resample", F.col("mean").alias("value"))
    figures = figures.unionByName(gains.unionByName(total).select(F.lit("uplift").alias("figure"), "segment", "resample", "value"))
    drawn = F.when(F.col("resample") >= 0, F.col("value"))
    low, high = (F.percentile(drawn, F.lit(bound)) for bound in BOUNDS)
    value = F.max(F.when(F.col("resample") < 0, F.col("value")))
    return figures.groupBy("figure", "segment").agg(
        value.alias("value"), F.coalesce(low, value).alias("low"), F.coalesce(high, value).alias("high")
    )
