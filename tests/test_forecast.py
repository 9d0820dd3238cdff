"""The spending forecast: its probabilities, fit and accuracy."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from churnscope.operators import forecast
from churnscope.operators.forecast import PurchaseProcess


def simulated(process: PurchaseProcess, persons: int, months: int, seed: int) -> np.ndarray:
    """Whether each simulated person bought in each month."""
    draw = np.random.default_rng(seed)
    buy = draw.beta(*process.buy, persons)[:, None]
    leave = draw.beta(*process.leave, persons)[:, None]
    here = np.cumprod(draw.random((persons, months)) >= leave, axis=1).astype(bool)
    return here & (draw.random((persons, months)) < buy)


def history(bought: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    persons, months = bought.shape
    last = (bought * np.arange(1, months + 1)).max(axis=1, initial=0)
    return np.full(persons, months), bought.sum(axis=1), last


def test_chances_of_all_histories_add_up_to_one():
    process = PurchaseProcess((0.7, 3.0), (1.2, 9.0))
    for months in (0, 1, 5):
        everything = np.array(list(itertools.product([0, 1], repeat=months)), np.int64).reshape(2**months, months)
        here, total = process.chances(*history(everything))
        assert total.sum() == pytest.approx(1)
        assert here.sum() == pytest.approx(process.staying(months)[months])


def test_expected_repeats_match_a_simulation():
    process = PurchaseProcess((1.0, 4.0), (1.0, 12.0))
    bought = simulated(process, 400_000, 10, seed=1)
    months, repeats, last = history(bought[:, :6])
    expected = process.expected_repeats(months, repeats, last, 4)
    later = bought[:, 6:].sum(axis=1)
    for cell in ((0, 0), (1, 1), (1, 6), (3, 6)):
        mine = (repeats == cell[0]) & (last == cell[1])
        assert later[mine].mean() == pytest.approx(expected[mine][0], abs=0.03)


def orders(spark, rows):
    return spark.createDataFrame(rows, "customer_unique_id string, order_purchase_timestamp timestamp_ntz, order_value double")


@pytest.fixture(scope="module")
def simulated_fact(spark):
    """Invented orders of persons who all start in January 2020."""
    process = PurchaseProcess((0.8, 5.0), (1.5, 10.0))
    bought = np.concatenate([np.ones((6000, 1), bool), simulated(process, 6000, 17, seed=2)], axis=1)
    draw = np.random.default_rng(3)
    usual = draw.gamma(4, 25, 6000)
    rows = [
        (f"p{person}", dt.datetime(2020 + month // 12, month % 12 + 1, 9), round(float(usual[person] * draw.uniform(0.5, 1.5)), 2))
        for person, month in np.argwhere(bought).tolist()
    ]
    return orders(spark, rows).cache()


def test_fit_recovers_how_persons_buy_and_leave(simulated_fact):
    histories = forecast.purchase_histories(simulated_fact, forecast.ntz_literal(dt.date(2021, 7, 1)))
    process, _ = forecast.fit_purchase_process(histories)
    assert process.buy[0] / sum(process.buy) == pytest.approx(0.8 / 5.8, abs=0.03)
    assert process.leave[0] / sum(process.leave) == pytest.approx(1.5 / 11.5, abs=0.04)


def test_model_beats_past_spending(simulated_fact):
    found = {r["method"]: r for r in forecast.forecast_backtest(simulated_fact, dt.date(2021, 1, 1)).collect()}
    model = found.pop("model")
    assert model["persons"] == 6000
    assert model["expected"] == pytest.approx(model["actual"], rel=0.1)
    for other in found.values():
        assert model["root_mean_square_error"] < other["root_mean_square_error"]
        assert model["mean_error"] < other["mean_error"]
        assert model["top_share"] >= other["top_share"]


def test_later_orders_never_change_a_forecast(simulated_fact):
    cutoff = dt.date(2021, 1, 1)
    early = simulated_fact.where(simulated_fact["order_purchase_timestamp"] < forecast.ntz_literal(cutoff))
    assert sorted(forecast.forecast_spending(early, cutoff).collect()) == sorted(forecast.forecast_spending(simulated_fact, cutoff).collect())


def test_histories_count_months_not_orders(spark):
    rows = [
        ("a", dt.datetime(2020, 1, 31, 23), 10.0),
        ("a", dt.datetime(2020, 3, 1), 20.0),
        ("a", dt.datetime(2020, 3, 9), None),
        ("a", dt.datetime(2020, 5, 1), 99.0),
        ("b", dt.datetime(2020, 4, 30), None),
        (None, dt.datetime(2020, 4, 1), 5.0),
    ]
    found = forecast.purchase_histories(orders(spark, rows), forecast.ntz_literal(dt.date(2020, 5, 1))).collect()
    assert sorted(map(tuple, found)) == [("a", 3, 1, 2, 30.0, 500.0), ("b", 0, 0, 0, 0.0, 0.0)]


def test_without_orders_nobody_has_a_forecast(spark):
    assert forecast.forecast_spending(orders(spark, [])).count() == 0
    one = forecast.forecast_spending(orders(spark, [("a", dt.datetime(2020, 1, 5), 8.0)]), dt.date(2020, 2, 1)).first()
    assert one["past_spent"] == 8.0 and one["expected_spend"] >= 0
