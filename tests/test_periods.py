"""Persons per period from daily sketches, exact while small and close beyond that."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnscope.operators import periods


@pytest.fixture(scope="module")
def fact(spark):
    """Invented orders: each person buys on two days of half a year, and some orders have no person."""
    first = (F.xxhash64("id") % 180).cast("int")
    second = (F.xxhash64("id", F.lit(1)) % 180).cast("int")
    person = F.when(F.col("id") % 50 != 0, F.col("id").cast("string"))
    days = spark.range(40_000).select(person.alias("customer_unique_id"), F.explode(F.array(first, second)).alias("day"))
    moment = F.date_add(F.lit(dt.date(2020, 7, 1)), F.col("day")).cast("timestamp_ntz")
    return days.select("customer_unique_id", moment.alias("order_purchase_timestamp")).cache()


def exact(fact, start, end):
    rows = fact.where(F.to_date("order_purchase_timestamp").between(start, end))
    return {r[0] for r in rows.select("customer_unique_id").distinct().collect()}, rows.count()


@pytest.mark.parametrize(("bits", "error"), [(20, 0.0), (12, 0.05)])
def test_any_range_of_days_is_answered(fact, bits, error):
    summaries = periods.daily_summaries(fact, bits)
    for start, end in ((dt.date(2020, 2, 3), dt.date(2020, 2, 3)), (dt.date(2020, 3, 9), dt.date(2020, 11, 2)), (dt.date(2031, 1, 1), dt.date(2031, 2, 1))):
        persons, orders = exact(fact, start, end)
        row = periods.period_summary(summaries, F.lit(start), F.lit(end), bits).select("orders", periods.persons_in(F.col("persons")).alias("n")).first()
        assert row["orders"] == orders
        assert abs(row["n"] - len(persons)) <= error * len(persons)


def test_pairs_of_months(fact):
    for bits, error in ((20, 0.0), (13, 0.03)):
        found = periods.month_pairs(periods.daily_summaries(fact, bits), bits, bits).collect()
        months = sorted({r["start_month"] for r in found})
        assert len(found) == len(months) * (len(months) + 1) // 2
        by_month = {m: exact(fact, m, (m + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)) for m in months}
        for row in found:
            inside = [by_month[m] for m in months if row["start_month"] <= m <= row["end_month"]]
            ends = by_month[row["start_month"]][0], by_month[row["end_month"]][0]
            assert row["orders"] == sum(n for _, n in inside)
            everybody = set().union(*(p for p, _ in inside))
            assert abs(row["persons"] - len(everybody)) <= error * len(everybody)
            assert abs(row["persons_both"] - len(ends[0] & ends[1])) <= error * len(ends[0] | ends[1])
