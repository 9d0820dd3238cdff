"""Unusual days, the order forecast, and the effect of lateness, on made-up orders."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.operators.lateness import late_delivery_effect
from churnscope.operators.trends import order_forecast_by_state, unusual_order_days


def orders(spark, counts):
    """Orders from ``(state, day, n)``."""
    rows = spark.createDataFrame(counts, "customer_state string, day date, n int").where("n > 0")
    each = rows.select("customer_state", "day", F.explode(F.sequence(F.lit(1), "n")))
    return each.select("customer_state", F.col("day").cast("timestamp_ntz").alias("order_purchase_timestamp"))


def test_peaks_and_outages_stand_out(spark):
    first = dt.date(2021, 3, 1)
    counts = [("sp", first + dt.timedelta(days=i), 20 + 10 * (i % 7 == 5)) for i in range(70)]
    counts[30] = (" SP ", counts[30][1], 45)
    counts[44] = ("SP", counts[44][1], 0)
    counts += [(None, first + dt.timedelta(days=50), 40), ("RJ", first, 1)]
    found = {(r["series"], r["day"]): (r["n"], r["expected"]) for r in unusual_order_days(orders(spark, counts)).collect()}
    peak, outage, unknown = (first + dt.timedelta(days=d) for d in (30, 44, 50))
    assert found == {
        ("SP", peak): (45, 20.0),
        ("All", peak): (45, 20.0),
        ("SP", outage): (0, 20.0),
        ("All", outage): (0, 20.0),
        # Orders of an unknown state count for all orders only.
        ("All", unknown): (60, 20.0),
    }


def test_no_orders_have_no_unusual_days(spark):
    assert unusual_order_days(orders(spark, [("SP", dt.date(2021, 1, 1), 0)])).count() == 0


def test_forecast_beats_last_month_and_ignores_later_orders(spark):
    draw = np.random.default_rng(5)
    first, cutoff = dt.date(2020, 1, 1), dt.date(2021, 1, 1)
    counts = [
        (state, first + dt.timedelta(days=i), int(draw.poisson(level * (1 + i / 400))))
        for state, level in (("AA", 9), ("BB", 2), ("CC", 0.6), ("DD", 0.3), ("EE", 0.3), ("FF", 1))
        for i in range(455)
    ]
    fact = orders(spark, [*counts, ("GG", dt.date(2021, 2, 2), 3), (None, first, 5)])
    found = order_forecast_by_state(fact, cutoff).collect()
    assert {(r["customer_state"], r["order_month"]) for r in found} == {(2 * s, dt.date(2021, m, 1)) for s in "ABCDEF" for m in (1, 2, 3)}
    assert sum(abs(r["forecast"] - r["actual"]) for r in found) < sum(abs(r["last_month"] - r["actual"]) for r in found)
    assert sum(r["forecast"] for r in found) == pytest.approx(sum(r["actual"] for r in found), rel=0.1)
    early = fact.where(F.col("order_purchase_timestamp") < F.lit("2021-01-01").cast("timestamp_ntz"))
    again = {(r["customer_state"], r["order_month"]): r["forecast"] for r in order_forecast_by_state(early, cutoff).collect()}
    assert again == pytest.approx({(r["customer_state"], r["order_month"]): r["forecast"] for r in found})


def test_matching_recovers_an_effect_that_the_plain_split_gets_wrong(spark):
    """Lateness adds 0.2 to the chance to churn, but most late persons live where few churn."""
    draw = np.random.default_rng(6)
    facts, people = [], []
    for i in range(20_000):
        far = draw.random() < 0.5
        late = bool(draw.random() < (0.5 if far else 0.1))
        churned = int(draw.random() < (0.2 if far else 0.7) + 0.2 * late)
        facts.append((f"p{i}", f"o{i}", dt.datetime(2020, 1, 5), late, 80.0, dt.date(2020, 1, 1), "FAR" if far else "NEAR"))
        people.append((f"p{i}", churned))
    # A later order's lateness doesn't count, nor do persons without a value or an id.
    facts += [("p1", "o", dt.datetime(2020, 2, 5), True, 80.0, dt.date(2020, 2, 1), "FAR")]
    facts += [("none", "x", dt.datetime(2020, 1, 5), True, None, dt.date(2020, 1, 1), "FAR"), (None, "y", dt.datetime(2020, 1, 5), True, 1.0, dt.date(2020, 1, 1), "FAR")]
    schema = "customer_unique_id string, order_id string, order_purchase_timestamp timestamp_ntz, is_late boolean, order_value double, order_month date, customer_state string"
    customers = spark.createDataFrame([*people, ("none", 1), (None, 1)], "customer_unique_id string, churned int")
    found = {r["value_band"]: r for r in late_delivery_effect(spark.createDataFrame(facts, schema), customers).collect()}
    assert set(found) == {"All", "Medium (R$50-150)"}
    assert found["All"]["late_persons"] == found["All"]["matched"] == sum(f[3] for f in facts[:20_000])
    assert found["All"]["effect"] == pytest.approx(0.2, abs=0.03)
    assert found["All"]["plain_gap"] < 0.05
    nobody = late_delivery_effect(spark.createDataFrame([], schema), customers).collect()
    assert [tuple(r) for r in nobody] == [("All", 0, 0, None, None, None, None)]
