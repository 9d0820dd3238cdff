"""Mixing sources by Poisson replication."""

from __future__ import annotations

from collections import Counter
from math import exp, factorial

import pytest
from pyspark.sql import functions as F

from churnscope.llm import mixing


def quantile(rate: float, uniform: float) -> int:
    covered, count = exp(-rate), 0
    while covered <= uniform:
        count += 1
        covered += exp(-rate) * rate**count / factorial(count)
    return count


@pytest.mark.parametrize("rate", [0.01, 0.7, 1.0, 6.5, 40.0])
def test_count_inverts_the_distribution(spark, rate):
    points = [i / 97 for i in range(97)]
    rows = spark.createDataFrame([(u,) for u in points], "u double")
    found = rows.select("u", mixing.poisson_count(F.lit(rate), F.col("u")).alias("n")).collect()
    assert {r["u"]: r["n"] for r in found} == {u: quantile(rate, u) for u in points}


def test_large_rates_stay_near_their_mean(spark):
    count = spark.range(1).select(mixing.poisson_count(F.lit(5000.0), F.lit(0.5)).alias("n")).first()["n"]
    assert abs(count - 5000) <= 1


def test_sources_reach_their_targets(spark, documents):
    texts = ["word " * 20] * 6000
    docs = documents(texts, ["big"] * 4500 + ["small"] * 1500)
    weights = spark.createDataFrame([("big", 1.0), ("small", 3.0), ("absent", 5.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    assert mixed.schema == docs.schema
    rows = mixed.collect()
    sources = Counter(r["source"] for r in rows)
    assert abs(sources["big"] - 1500) < 200 and abs(sources["small"] - 4500) < 300
    assert Counter(r["doc_id"] for r in rows) == Counter(r["doc_id"] for r in mixing.mix_sources(docs, weights).collect())
    # Shuffled: ids follow one another no more than by chance.
    assert sum(b["doc_id"] == a["doc_id"] + 1 for a, b in zip(rows, rows[1:], strict=False)) < 20


def test_odd_rows(spark):
    rows = [(i, None if i % 2 else "", None if i % 3 else "a") for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, "x", "a")], "doc_id long, text string, source string")
    found = Counter(r["source"] for r in mixing.mix_sources(docs).collect())
    assert found["a"] > 150 and found[None] > 250
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_documents_without_an_id_are_drawn_one_by_one(spark):
    rows = [(None, f"text {i:04}", "big" if i < 3600 else "small") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    found = Counter(r["source"] for r in mixing.mix_sources(docs, weights).collect())
    assert abs(found["big"] - 2000) < 250 and abs(found["small"] - 2000) < 450


def test_plan_has_no_python(documents):
    plan = mixing.mix_sources(documents(["a", "b"]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
