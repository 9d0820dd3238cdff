"""Small statistical building blocks: shares, histograms and summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.exprs import pct
from churnscope.functions.ranking import exact_quantiles


def count_share(
    df: DataFrame,
    keys: Sequence[str],
    digits: int | None,
    within: Sequence[str] = (),
    n_col: str = "n",
    out_col: str = "pct",
) -> DataFrame:
    """Count rows per ``keys`` and add the share of the total.

    The share is ``round(n / total * 100, digits)``, or the unrounded fraction
    when ``digits`` is None. ``within`` names the key columns whose groups form
    the denominator; by default it is all rows. Counting happens before the
    share, so the window only ever sees the small aggregated table.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(n_col))
    return add_share(counted, digits, within, n_col, out_col)


def add_share(
    counted: DataFrame,
    digits: int | None,
    within: Sequence[str] = (),
    n_col: str = "n",
    out_col: str = "pct",
) -> DataFrame:
    """Add the share of ``n_col`` in its ``within`` group to an aggregated table."""
    if within:
        total = F.sum(n_col).over(Window.partitionBy(*within))
    else:
        total = counted.select(F.sum(n_col)).scalar()
    if digits is None:
        share = F.try_divide(F.col(n_col).cast("double"), total.cast("double"))
    else:
        share = pct(F.col(n_col), total, digits)
    return counted.withColumn(out_col, share)


def histogram(
    values: DataFrame,
    value_col: str,
    bins: int,
    group_col: str | None = None,
) -> DataFrame:
    """Equal-width histogram with ``bins`` bins, bin 0 centred on the minimum.

    width = (max - min) / (bins - 1) and x falls in ceil((x - min) / width - 0.5),
    so a value on an edge goes to the lower bin. Every bin is emitted, with
    zero counts; all-equal values give one bin at the minimum and no values
    give no rows. With ``group_col`` the bins are shared by all groups and
    each group that has values gets every bin.
    Returns ``bin, [group], bin_center, n``.
    """
    v = F.col(value_col).cast("double")
    vals = values.select(
        v.alias("_x"), *([F.col(group_col)] if group_col else [])
    ).where(F.col("_x").isNotNull())
    # One scalar subquery holds both bounds, so the values are scanned once for them.
    bounds = vals.select(F.struct(F.min("_x").alias("lo"), F.max("_x").alias("hi"))).scalar()
    lo = bounds.getField("lo")
    hi = bounds.getField("hi")
    n_bins = F.when(hi == lo, F.lit(1)).otherwise(F.lit(bins))
    width = F.when(hi == lo, F.lit(0.0)).otherwise((hi - lo) / F.lit(bins - 1))
    bin_of = F.when(hi == lo, F.lit(0)).otherwise(
        F.ceil((F.col("_x") - lo) / width - F.lit(0.5))
    )
    gcols = [group_col] if group_col else []
    counts = vals.groupBy(*gcols, bin_of.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    # The frame of all bins: one row per group (or a single row), exploded
    # into at most ``bins`` rows each.
    if group_col:
        frame = vals.select(group_col).distinct()
    else:
        frame = vals.agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 0).select()
    frame = frame.select(*gcols, F.explode(F.sequence(F.lit(0), n_bins - 1)).alias("bin"))
    out = frame.join(counts, [*gcols, "bin"], "left")
    return out.select(
        "bin",
        *gcols,
        (lo + F.col("bin") * width).alias("bin_center"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def six_number_summary(
    df: DataFrame, value_col: str, names: Sequence[str], small_domain: bool = False
) -> DataFrame:
    """One row: min, q1, median, mean, q3, max of ``value_col`` under ``names``.

    Quartiles are exact with linear interpolation. ``small_domain`` says the
    column holds few distinct values (scores), where Spark's exact
    ``percentile`` aggregate is cheapest; otherwise the quartiles come from a
    distributed rank, which holds no group in one task.
    """
    v = F.col(value_col).cast("double")
    n_min, n_q1, n_med, n_mean, n_q3, n_max = names
    basic = df.agg(
        F.min(v).alias(n_min), F.avg(v).alias(n_mean), F.max(v).alias(n_max)
    )
    if small_domain:
        qs = df.select(F.percentile(v, [0.25, 0.5, 0.75])).scalar()
        q1, med, q3 = qs[0], qs[1], qs[2]
    else:
        q = exact_quantiles(df, value_col, [0.25, 0.5, 0.75])

        def at(p: float) -> Column:
            return q.select(F.max(F.when(F.col("p") == p, F.col("value")))).scalar()

        q1, med, q3 = at(0.25), at(0.5), at(0.75)
    return basic.select(
        n_min, q1.alias(n_q1), med.alias(n_med), n_mean, q3.alias(n_q3), n_max
    )


def group_median(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    approx_accuracy: int | None = None,
) -> DataFrame:
    """Median per group as ``group_cols..., median``.

    Exact by default (the mean of the two middle values for even counts),
    which costs a distributed sort. With ``approx_accuracy`` it is one pass
    of ``percentile_approx``: a data value within 1 / accuracy of the
    median's rank, from sketches merged map-side.
    """
    if approx_accuracy is not None:
        v = F.col(value_col).cast("double")
        return (
            df.where(v.isNotNull() & ~F.isnan(v))
            .groupBy(*group_cols)
            .agg(F.percentile_approx(v, 0.5, approx_accuracy).alias("median"))
        )
    return exact_quantiles(df, value_col, [0.5], group_cols).drop("p").withColumnRenamed(
        "value", "median"
    )


def top_by_count(
    df: DataFrame, key: str, k: int, rank_col: str = "rank", n_col: str = "n"
) -> DataFrame:
    """The ``k`` most frequent values of ``key``, ties by value ascending, NULL last.

    Counting first leaves one row per value; the top-k is then a bounded
    ``TakeOrderedAndProject`` over those counts.
    """
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias(n_col))
    order = [F.col(n_col).desc(), F.col(key).asc_nulls_last()]
    top = counted.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
