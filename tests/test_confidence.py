"""Intervals per segment cover what they should and don't depend on how rows are spread."""

from __future__ import annotations

import numpy as np
import pytest

from churnscope.operators.confidence import clv_confidence


def persons(spark, rows):
    return spark.createDataFrame(rows, "segment string, clv double")


def test_intervals_match_the_normal_approximation(spark):
    draw = np.random.default_rng(4)
    sizes = {"Champions": 900, "At Risk": 2500, "Cant Lose Them": 400, "Lost": 1500}
    values = {s: np.round(draw.gamma(2, 50, n), 2) for s, n in sizes.items()}
    rows = [(s, float(v)) for s, vs in values.items() for v in vs] + [("Lost", None)]
    clv = persons(spark, rows)
    found = {(r["figure"], r["segment"]): r for r in clv_confidence(clv.repartition(7)).collect()}
    error = {s: v.std() / np.sqrt(len(v)) for s, v in values.items()}
    want = {("avg_clv", s): (v.mean(), error[s]) for s, v in values.items()}
    for s in ("At Risk", "Cant Lose Them"):
        want["uplift", s] = (sizes[s] * (values["Champions"].mean() - values[s].mean()), sizes[s] * np.hypot(error["Champions"], error[s]))
    both = sizes["At Risk"] + sizes["Cant Lose Them"]
    spread = np.sqrt((both * error["Champions"]) ** 2 + sum((sizes[s] * error[s]) ** 2 for s in ("At Risk", "Cant Lose Them")))
    want["uplift", "Total"] = (want["uplift", "At Risk"][0] + want["uplift", "Cant Lose Them"][0], spread)
    assert set(found) == set(want)
    for key, (value, deviation) in want.items():
        row, width = found[key], 2 * 1.96 * deviation
        assert row["value"] == pytest.approx(value)
        assert row["low"] == pytest.approx(value - width / 2, abs=0.1 * width)
        assert row["high"] == pytest.approx(value + width / 2, abs=0.1 * width)
    again = {(r["figure"], r["segment"]): r for r in clv_confidence(clv.orderBy("clv").coalesce(2)).collect()}
    assert all((again[k]["low"], again[k]["high"]) == (found[k]["low"], found[k]["high"]) for k in found if k[0] == "avg_clv")


def test_small_and_missing_segments(spark):
    found = clv_confidence(persons(spark, [("At Risk", 5.0), ("Lost", 1.0), ("Lost", 3.0)])).collect()
    assert {(r["figure"], r["segment"]) for r in found} == {("avg_clv", "At Risk"), ("avg_clv", "Lost")}
    assert all(r["low"] <= r["high"] for r in found)
    assert clv_confidence(persons(spark, [])).count() == 0
