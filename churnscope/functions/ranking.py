"""Exact global ranks, equal-count tiles and exact quantiles without a single task.

A window without ``partitionBy`` pulls every row into one task. These
helpers rank rows across the cluster instead: a range-partitioned sort puts
consecutive key ranges in consecutive partitions, each row gets its
position within its partition, and a tiny table of per-partition row counts
turns that into a global position.

The sorted rows are checkpointed before they are counted. Range bounds come
from a sample, so recomputing the sort (after a lost executor, or in a second
action) could move rows between partitions; reading both the counts and the
rows from one checkpoint keeps them consistent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.session import checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(df: DataFrame, order_by: Sequence[Column], rank_col: str = "_rank") -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row in ``order_by`` order.

    The order must be total (end it with a unique key) for ranks to be
    reproducible; ties are otherwise broken arbitrarily but consistently.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    ordered = df.orderBy(*order_by).withColumn("_mid", F.monotonically_increasing_id())
    stable = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = stable.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded frame, safe to order in one task and broadcast.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return (
        stable.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(
            rank_col,
            F.col("_before")
            + (F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS))
            + F.lit(1),
        )
        .drop("_mid", "_part", "_before")
    )


def tile_of_rank(rank: Column, total: Column, tiles: int) -> Column:
    """Equal-count tile (1..tiles) of a 1-based rank among ``total`` rows.

    The first ``total mod tiles`` tiles hold one row more, as SQL ``ntile`` does.
    """
    q = F.floor(total / F.lit(tiles))
    r = total - q * F.lit(tiles)
    big = r * (q + F.lit(1))
    return (
        F.when(rank <= big, F.ceil(rank / (q + F.lit(1))))
        .otherwise(r + F.ceil((rank - big) / q))
        .cast("int")
    )


def exact_ntile(df: DataFrame, tiles: int, order_by: Sequence[Column], out_col: str) -> DataFrame:
    """``ntile(tiles) OVER (ORDER BY order_by)`` computed across the cluster."""
    ranked = global_rank(df, order_by, "_tile_rank")
    total = ranked.select(F.count(F.lit(1))).scalar()
    return ranked.withColumn(out_col, tile_of_rank(F.col("_tile_rank"), total, tiles)).drop(
        "_tile_rank"
    )


def exact_ntiles(
    df: DataFrame,
    tiles: int,
    scores: Sequence[tuple[str, str, bool]],
    key_col: str,
) -> DataFrame:
    """Several ``ntile`` scores from one distributed sort.

    ``scores`` lists ``(out_col, value_col, descending)``; each score orders
    rows by its value (NULL last) and then by ``key_col`` ascending (NULL
    last), which must identify a row. The rows are copied once per score,
    tagged with the score, and all copies are ranked in a single sort and a
    single checkpoint; a group-by on ``key_col`` folds the tiles back into one
    row. That is one shuffle of the copies instead of one sort, checkpoint and
    count per score. The first copy carries the row's columns, so the result
    is read from the checkpoint alone and the input is not computed again.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    copies = []
    for i, (_, value_col, descending) in enumerate(scores):
        v = F.col(value_col).cast("double")
        # Negating turns a descending order into an ascending one; adding 0.0
        # turns -0.0 back into 0.0 so equal values stay equal.
        v = (-v + F.lit(0.0)) if descending else v
        payload = row if i == 0 else F.lit(None).cast(row_type(df))
        copies.append(
            df.select(
                F.lit(i).alias("_score"),
                v.alias("_value"),
                F.col(key_col).alias("_key"),
                payload.alias("_row"),
            )
        )
    tagged = copies[0]
    for c in copies[1:]:
        tagged = tagged.unionByName(c)
    order = [F.col("_score").asc(), F.col("_value").asc_nulls_last(), F.col("_key").asc_nulls_last()]
    ranked = global_rank(tagged, order, "_r")
    per_score = ranked.groupBy("_score").agg(
        F.min("_r").alias("_start"), F.count(F.lit(1)).alias("_total")
    )
    # One row per score: bounded, broadcast.
    local = ranked.join(F.broadcast(per_score), "_score").select(
        "_score",
        "_key",
        "_row",
        tile_of_rank(F.col("_r") - F.col("_start") + 1, F.col("_total"), tiles).alias("_tile"),
    )
    folded = local.groupBy("_key").agg(
        F.any_value("_row", ignoreNulls=True).alias("_row"),
        *[
            F.max(F.when(F.col("_score") == i, F.col("_tile"))).alias(out_col)
            for i, (out_col, _, _) in enumerate(scores)
        ],
    )
    return folded.select("_row.*", *[out for out, _, _ in scores])


def row_type(df: DataFrame) -> str:
    """The DDL type of a struct holding all of ``df``'s columns."""
    return df.select(F.struct(*[F.col(c) for c in df.columns]).alias("r")).schema["r"].dataType.simpleString()


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Exact quantiles with linear interpolation, per group if ``group_cols``.

    For m sorted non-NULL values v1..vm and probability p, the position is
    h = (m - 1) p + 1 and the result v[floor h] + (h - floor h)(v[floor h + 1] - v[floor h]).
    Returns ``group_cols..., p, value`` for groups with at least one value.
    Only the two rows around each position leave the ranked table, so a
    group of any size is handled without gathering it.
    """
    groups = list(group_cols)
    vals = df.select(*groups, F.col(value_col).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    order = [F.col(g).asc_nulls_last() for g in groups] + [F.col("_v").asc()]
    ranked = global_rank(vals, order, "_r")
    sizes = ranked.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_m"), F.min("_r").alias("_start")
    )
    wanted = sizes.select(
        *groups,
        "_m",
        "_start",
        F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"),
    ).withColumn("_h", (F.col("_m") - 1) * F.col("p") + 1)
    wanted = wanted.withColumn("_lo", F.floor("_h").cast("long")).withColumn(
        "_hi", F.least(F.col("_lo") + 1, F.col("_m"))
    )
    positions = wanted.select(
        *groups,
        "p",
        "_h",
        "_lo",
        F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_pos"),
        "_start",
    ).withColumn("_r", F.col("_start") + F.col("_pos") - 1)
    # Ranks are global and unique, so the rank alone identifies the row.
    values_at = ranked.select(F.col("_r").alias("_at"), F.col("_v").alias("_val"))
    picked = positions.join(values_at, F.col("_r") == F.col("_at")).select(
        *groups, "p", "_h", "_lo", "_pos", F.col("_val").alias("_v")
    )
    agg = picked.groupBy(*groups, "p", "_h", "_lo").agg(
        F.max(F.when(F.col("_pos") == F.col("_lo"), F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_pos") == F.col("_lo") + 1, F.col("_v"))).alias("_vhi"),
    )
    frac = F.col("_h") - F.col("_lo")
    value = F.when(
        F.col("_vhi").isNull() | (frac == 0), F.col("_vlo")
    ).otherwise(F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo")))
    return agg.select(*groups, "p", value.alias("value"))
