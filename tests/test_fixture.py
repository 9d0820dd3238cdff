"""The hand-worked fixture: values worked out by hand for every person."""

from __future__ import annotations

import datetime as dt

import pytest

from churnscope.operators import churn, clv, cohorts, customers, fact, rfm
from tests.fixture_tables import fixture_tables


@pytest.fixture(scope="module")
def built(spark):
    tables = fixture_tables(spark)
    f = fact.order_fact_from(tables)
    cust = customers.customer_churn_table(f)
    seg = rfm.rfm_segmentation(cust)
    values = clv.customer_clv(seg, f)
    return {"fact": f, "customers": cust, "segments": seg, "clv": values}


def by_person(df, key="customer_unique_id"):
    return {r[key]: r for r in df.collect()}


def test_first_payment_and_review_follow_sequence_and_dates(built):
    rows = {r.order_id: r for r in built["fact"].collect()}
    assert set(rows) == {"o1", "o2", "o3", "o4", "o5", "o6", "o7"}
    assert rows["o1"].payment_type == "voucher"
    assert rows["o1"].review_score == 2
    # Equal creation dates: the review with an answer time comes first.
    assert rows["o3"].review_score == 5
    assert rows["o4"].payment_type is None and rows["o4"].review_score is None


def test_order_values_are_null_when_a_term_is_missing(built):
    rows = {r.order_id: r for r in built["fact"].collect()}
    assert rows["o1"].order_value == 75.0 and rows["o1"].total_items == 2
    assert rows["o6"].order_value is None and rows["o6"].total_items == 2
    assert rows["o4"].order_value is None and rows["o4"].total_items is None
    assert rows["o7"].order_value == pytest.approx(49.99)


def test_delivery_delay_and_lateness(built):
    rows = {r.order_id: r for r in built["fact"].collect()}
    assert rows["o1"].delivery_delay == -2.0 and rows["o1"].is_late is False
    assert rows["o2"].delivery_delay == 0.5 and rows["o2"].is_late is True
    assert rows["o3"].delivery_delay == 0.0 and rows["o3"].is_late is False
    assert rows["o4"].delivery_delay is None and rows["o4"].is_late is None
    assert rows["o1"].order_month == dt.date(2017, 1, 1) and rows["o1"].order_year == 2017


def test_customer_rollup_and_churn(built):
    p = by_person(built["customers"])
    assert set(p) == {"A", "B", "C", "D", "E"}
    assert (p["A"].total_orders, p["A"].total_spent, p["A"].avg_order_value) == (2, 100.0, 50.0)
    assert p["A"].avg_review == 2.5 and p["A"].customer_type == "Repeat"
    assert p["C"].total_spent == 0.0 and p["C"].avg_order_value is None and p["C"].avg_review is None
    assert p["D"].total_spent == 300.0 and p["D"].avg_order_value == 300.0
    assert p["A"].days_since_last_order == 546.0
    assert p["B"].days_since_last_order == 180.0 and p["B"].churned == 0
    assert p["C"].days_since_last_order == 180.5 and p["C"].churned == 1
    assert p["D"].days_since_last_order == 143.625
    assert p["E"].days_since_last_order == 0.0 and p["E"].churn_label == "Retained"
    assert p["A"].was_late is True
    assert p["C"].was_late is False and p["B"].was_late is False


def test_rfm_tiles_split_ties_by_person(built):
    p = by_person(built["segments"])
    scores = {k: (v.r_score, v.f_score, v.m_score) for k, v in p.items()}
    assert scores == {
        "A": (1, 4, 3),
        "B": (3, 1, 4),
        "C": (2, 2, 1),
        "D": (4, 5, 5),
        "E": (5, 3, 2),
    }
    segments = {k: v.segment for k, v in p.items()}
    assert segments == {
        "A": "At Risk",
        "B": "Promising",
        "C": "Need Attention",
        "D": "Champions",
        "E": "Loyal Customers",
    }


def test_clv_uses_the_data_span(built):
    p = by_person(built["clv"])
    assert p["A"].clv == pytest.approx(100.0)
    assert round(p["B"].clv, 2) == 50.09
    assert p["C"].clv == 0.0
    assert p["D"].clv == pytest.approx(300.0)
    assert round(p["E"].clv, 2) == 16.69


def test_days_to_second_order_skips_equal_timestamps(built):
    gaps = {r.customer_unique_id: r.days_to_second for r in customers.days_to_second_order(built["fact"]).collect()}
    assert gaps == {"A": 0.5}


def test_value_bands_put_edges_in_the_upper_band(built):
    rows = churn.churn_by_value_band(built["customers"]).collect()
    bands = {(r.value_band, r.churn_label): r.n for r in rows}
    assert bands == {
        ("Medium (R$50-150)", "Churned"): 1,
        ("High (R$150-300)", "Retained"): 1,
        ("Premium (>R$300)", "Retained"): 1,
        ("Low (<R$50)", "Retained"): 1,
    }


def test_review_bucket_rounds_halves_to_even(built):
    rows = churn.churn_by_review_score(built["customers"]).collect()
    buckets = {(r.review_bucket, r.churn_label): r.n for r in rows}
    assert buckets[(2, "Churned")] == 1  # A's mean review of 2.5


def test_cohort_cells_in_the_default_window(built):
    rows = cohorts.cohort_retention(built["fact"]).collect()
    cells = {(r.cohort_label, r.month_number): (r.customers, r.retention_pct) for r in rows}
    assert cells == {
        ("Jan 2017", 0): (1, 100.0),
        ("Jan 2017", 1): (1, 100.0),
        ("Feb 2018", 0): (2, 100.0),
        ("Mar 2018", 0): (1, 100.0),
    }


def test_clv_summary_ratio_is_null_without_lost_customers(built):
    by_segment = clv.clv_by_segment(built["clv"])
    row = clv.clv_summary(built["clv"], by_segment).collect()[0]
    assert row.lost_avg_clv is None and row.champions_lost_ratio is None
    uplift = {r.segment: r.uplift for r in clv.clv_uplift(by_segment).collect()}
    assert uplift["At Risk"] == pytest.approx(200.0)
    assert uplift["Total"] == 200.0


def test_cohort_revenue_skips_null_values(built):
    rows = cohorts.cohort_revenue_retention(built["fact"]).collect()
    cells = {(r.cohort_month.isoformat(), r.month_number): (r.revenue, r.revenue_retention_pct) for r in rows}
    assert cells == {
        ("2017-01-01", 0): (75.0, 100.0),
        ("2017-01-01", 1): (25.0, 33.3),
        ("2018-02-01", 0): (150.0, 100.0),
        ("2018-03-01", 0): (300.0, 100.0),
        ("2018-08-01", 0): (49.99, 100.0),
    }
