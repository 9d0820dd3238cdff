"""Distributed exact ranks, tiles and quantiles against brute-force versions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnscope.functions.ranking import (
    exact_ntile,
    exact_ntiles,
    exact_quantiles,
    global_rank,
    tile_of_rank,
)


def test_seven_rows_into_five_tiles(spark):
    df = spark.range(7).withColumnRenamed("id", "k")
    tiles = exact_ntile(df, 5, [F.col("k")], "t").orderBy("k").collect()
    assert [r.t for r in tiles] == [1, 1, 2, 2, 3, 4, 5]


def test_fewer_rows_than_tiles(spark):
    df = spark.range(3).withColumnRenamed("id", "k")
    tiles = exact_ntile(df, 5, [F.col("k")], "t").orderBy("k").collect()
    assert [r.t for r in tiles] == [1, 2, 3]


def test_tile_formula_matches_sql_ntile_for_many_sizes(spark):
    rows = [(n, r) for n in range(1, 40) for r in range(1, n + 1)]
    df = spark.createDataFrame(rows, "n long, r long")
    ours = df.select("n", "r", tile_of_rank(F.col("r"), F.col("n"), 5).alias("t"))
    sql = spark.createDataFrame(rows, "n long, r long").withColumn(
        "t", F.ntile(5).over(Window.partitionBy("n").orderBy("r"))
    )
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, sql.collect()))


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_ntiles_with_ties_and_nulls_match_window_ntile(spark, partitions):
    rnd = random.Random(partitions)
    rows = []
    for i in range(500):
        key = None if i == 7 else f"id{rnd.randrange(10**6):06d}-{i}"
        # Heavy ties in b, a few NULLs in c.
        rows.append((key, float(rnd.randrange(20)), rnd.choice([1, 1, 1, 2, 3]), None if i % 97 == 0 else rnd.random()))
    df = spark.createDataFrame(rows, "key string, a double, b long, c double").repartition(partitions)
    ours = exact_ntiles(df, 5, [("ta", "a", True), ("tb", "b", False), ("tc", "c", False)], "key")
    kid = F.col("key").asc_nulls_last()
    want = (
        df.withColumn("ta", F.ntile(5).over(Window.orderBy(F.col("a").desc_nulls_last(), kid)))
        .withColumn("tb", F.ntile(5).over(Window.orderBy(F.col("b").asc_nulls_last(), kid)))
        .withColumn("tc", F.ntile(5).over(Window.orderBy(F.col("c").asc_nulls_last(), kid)))
    )
    got = {r.key: (r.ta, r.tb, r.tc) for r in ours.collect()}
    exp = {r.key: (r.ta, r.tb, r.tc) for r in want.collect()}
    assert got == exp
    assert set(ours.columns) == {"key", "a", "b", "c", "ta", "tb", "tc"}


def test_global_rank_is_a_permutation(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v")).repartition(7)
    ranks = [r._r for r in global_rank(df, [F.col("v")], "_r").collect()]
    assert sorted(ranks) == list(range(1, 1001))


@pytest.mark.parametrize("probs", [[0.25, 0.5, 0.75], [0.0, 0.95, 1.0]])
def test_exact_quantiles_match_numpy_linear(spark, probs):
    rnd = np.random.default_rng(3)
    values = list(rnd.gamma(2.0, 50.0, size=301)) + [None]
    groups = ["g1" if i % 3 else "g2" for i in range(len(values))]
    df = spark.createDataFrame(list(zip(groups, [None if v is None else float(v) for v in values])), "g string, v double")
    got = {(r.g, r.p): r.value for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    for g in ("g1", "g2"):
        arr = np.array([v for gg, v in zip(groups, values) if gg == g and v is not None])
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.percentile(arr, p * 100)), rel=1e-12)


def test_exact_median_of_even_count_is_mean_of_middle(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (10.0,), (20.0,)], "v double")
    row = exact_quantiles(df, "v", [0.5]).collect()[0]
    assert row.value == 6.0
