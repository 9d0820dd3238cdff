"""Approximate statistics within their stated error, and the learned segmentations."""

from __future__ import annotations

import bisect
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from churnscope.functions.exprs import ntz_literal
from churnscope.operators import clv, customers, fact, rfm
from churnscope.sources.tables import read_fact_inputs
from tests.conftest import data_root


@pytest.fixture(scope="module")
def built(spark):
    t = read_fact_inputs(spark, os.path.join(data_root(), "odd"))
    f = fact.order_fact_from(t)
    cust = customers.customer_churn_table(f)
    return {"reviews": t["order_reviews"], "fact": f, "customers": cust, "clv": clv.customer_clv(rfm.rfm_segmentation(cust), f)}


def _rank_ok(sorted_vals, value, p, tol=0.01):
    n = len(sorted_vals)
    lo = bisect.bisect_left(sorted_vals, value) + 1
    hi = bisect.bisect_right(sorted_vals, value)
    if lo > hi:
        return False
    return any(abs(r / n - p) <= tol for r in (lo, hi)) or (lo / n <= p <= hi / n)


def test_clv_median_per_segment_within_one_percent_of_rank(built):
    per = {}
    for r in built["clv"].where(F.col("clv").isNotNull()).collect():
        per.setdefault(r.segment, []).append(r.clv)
    for row in clv.approx_clv_median_by_segment(built["clv"]).collect():
        vals = sorted(per[row.segment])
        assert _rank_ok(vals, row.median_clv_estimate, 0.5), row


def test_approximate_segment_medians_are_close_in_rank(built):
    per = {}
    for r in built["clv"].where(F.col("clv").isNotNull()).collect():
        per.setdefault(r.segment, []).append(r.clv)
    approx = clv.clv_by_segment(built["clv"], approx_accuracy=10_000).collect()
    for row in approx:
        vals = sorted(per[row.segment])
        # The rounded estimate lies within the values around the median's rank.
        lo = vals[max(0, int(0.49 * len(vals)) - 1)]
        hi = vals[min(len(vals) - 1, int(0.51 * len(vals)) + 1)]
        assert round(lo, 2) - 0.01 <= row.median_clv <= round(hi, 2) + 0.01, row
