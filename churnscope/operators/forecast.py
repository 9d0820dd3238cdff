"""Expected future spending per person, learned from the purchase history.

A person is taken to buy in a month with a chance of their own until, with
another chance of their own each month, they leave for good. Both chances vary
over persons by beta distributions (the beta-geometric/beta-binomial purchase
model), so what matters of a history is how many months after the first had a
purchase, when the last of these was, and how many months have passed. Persons
are counted by these three numbers; the model is fitted to the counts, of which
there are no more than the months of history allow, however many persons buy.

What a person spends in a month with a purchase is a weighted mean of their own
and everybody's average; the more months they bought in, the more their own
counts (a credibility estimate).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.exprs import first_of_month, money_sum, months_between_starts, ntz_literal
from churnscope.operators.customers import PERSON

FORECAST_MONTHS = 6
HISTORY = ("months", "repeats", "last_repeat")
SHARE_AT_TOP = 0.1
MOST_WEIGHT = 1e6


def log_rising(start: float, steps: int) -> np.ndarray:
    """Logarithms of ``start``, ``start * (start + 1)``, ... preceded by that of 1."""
    return np.concatenate([[0.0], np.cumsum(np.log(start + np.arange(steps)))])


@dataclass(frozen=True)
class PurchaseProcess:
    """How the chances to buy (``buy``) and to leave (``leave``) in a month vary over persons.

    Each is the two parameters of a beta distribution.
    """

    buy: tuple[float, float]
    leave: tuple[float, float]

    def staying(self, months: int) -> np.ndarray:
        """Chance to be still there after 0, 1, ... ``months`` months."""
        leave, stay = self.leave
        return np.exp(log_rising(stay, months) - log_rising(leave + stay, months))

    def buying(self, repeats: np.ndarray, months: np.ndarray) -> np.ndarray:
        """Chance to buy in exactly ``repeats`` given months out of ``months`` while there."""
        longest = int(np.max(months, initial=0))
        yes, no = (log_rising(start, longest) for start in self.buy)
        return np.exp(yes[repeats] + no[months - repeats] - log_rising(sum(self.buy), longest)[months])

    def chances(self, months: np.ndarray, repeats: np.ndarray, last_repeat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each history with the person still there, and in all."""
        longest = int(np.max(months, initial=0))
        staying = self.staying(longest + 1)
        here = self.buying(repeats, months) * staying[months]
        # Or they left after month m, with m from the last purchase on.
        most, after = np.meshgrid(np.arange(longest + 1), np.arange(longest + 1), indexing="ij")
        left = np.where(after >= most, self.buying(np.minimum(most, after), after) * (staying[:-1] - staying[1:])[after], 0.0)
        before = np.concatenate([np.zeros((longest + 1, 1)), np.cumsum(left, axis=1)], axis=1)
        return here, here + before[repeats, months] - before[repeats, last_repeat]

    def expected_repeats(self, months: np.ndarray, repeats: np.ndarray, last_repeat: np.ndarray, ahead: int) -> np.ndarray:
        """Months with a purchase expected among the next ``ahead``."""
        staying = self.staying(int(np.max(months, initial=0)) + ahead)
        coming = np.concatenate([[0.0], np.cumsum(staying)])
        _, total = self.chances(months, repeats, last_repeat)
        return self.buying(repeats + 1, months + 1) * (coming[months + ahead + 1] - coming[months + 1]) / total


def minimum(loss: Callable[[np.ndarray], float], start: np.ndarray, steps: int = 600, tolerance: float = 1e-9) -> np.ndarray:
    """Where ``loss`` is least, found by moving a simplex downhill from ``start``."""
    points = np.vstack([start, start + 0.5 * np.eye(len(start))])
    values = np.array([loss(p) for p in points])
    for _ in range(steps):
        order = np.argsort(values)
        points, values = points[order], values[order]
        if values[-1] - values[0] <= tolerance * (1 + abs(values[0])):
            break
        centre = points[:-1].mean(axis=0)
        tried = {reach: centre + reach * (centre - points[-1]) for reach in (1.0, 2.0, 0.5, -0.5)}
        found = {1.0: loss(tried[1.0])}
        if found[1.0] < values[0]:
            found[2.0] = loss(tried[2.0])
        elif found[1.0] >= values[-2]:
            inward = 0.5 if found[1.0] < values[-1] else -0.5
            found = {inward: loss(tried[inward])}
        reach = min(found, key=found.get)
        if found[reach] < values[-1]:
            points[-1], values[-1] = tried[reach], found[reach]
        else:
            points[1:] = (points[1:] + points[0]) / 2
            values[1:] = [loss(p) for p in points[1:]]
    return points[np.argmin(values)]


def purchase_histories(fact: DataFrame, cutoff: Column) -> DataFrame:
    """What each person had bought before ``cutoff``, the start of a month.

    Returns ``months`` since the month of the first purchase, ``repeats`` (how
    many of them had a purchase), ``last_repeat`` (the last such month, from 1;
    0 if none), ``spent`` and ``square_sum`` of the spending of single months.
    Orders without a known person are left out.
    """
    before = fact.where((F.col("order_purchase_timestamp") < cutoff) & F.col(PERSON).isNotNull())
    monthly = before.groupBy(PERSON, first_of_month("order_purchase_timestamp").alias("month")).agg(money_sum("order_value").alias("spent"))
    first, last = F.min("month"), F.max("month")
    spent = F.col("spent").cast("double")
    return monthly.groupBy(PERSON).agg(
        (months_between_starts(first, F.to_date(cutoff)) - 1).alias("months"),
        (F.count(F.lit(1)) - 1).cast("int").alias("repeats"),
        months_between_starts(first, last).alias("last_repeat"),
        F.sum("spent").cast("double").alias("spent"),
        F.sum(spent * spent).alias("square_sum"),
    )


def fit_purchase_process(histories: DataFrame) -> tuple[PurchaseProcess, np.ndarray]:
    """The likeliest model, and the different histories it was fitted to.

    The driver receives one row for each combination of ``HISTORY``, at most
    the cube of the months of history over six.
    """
    rows = histories.groupBy(*HISTORY).agg(F.count(F.lit(1)).alias("n")).orderBy(*HISTORY).collect()
    cells = np.array([tuple(r) for r in rows], np.int64).reshape(len(rows), 4)
    months, repeats, last_repeat, persons = cells.T

    def model(logs: np.ndarray) -> PurchaseProcess:
        a, b, c, d = np.exp(np.clip(logs, -12, 12)).tolist()
        return PurchaseProcess((a, b), (c, d))

    def loss(logs: np.ndarray) -> float:
        _, total = model(logs).chances(months, repeats, last_repeat)
        return float(-(persons * np.log(np.maximum(total, 1e-300))).sum() / max(1, persons.sum()))

    return model(minimum(loss, np.log([0.5, 5.0, 0.5, 2.0]))), cells[:, :3]


def spending_weights(histories: DataFrame) -> tuple[float, float]:
    """Everybody's mean spending in a month with a purchase, and how many such months
    of one's own weigh as much as it."""
    own = F.col("repeats") + 1
    sums = histories.agg(
        F.count(F.lit(1)).alias("persons"),
        F.sum(own).alias("months"),
        F.sum(own * own).alias("squares"),
        F.sum("spent").alias("spent"),
        F.sum(F.col("spent") * F.col("spent") / own).alias("between"),
        F.sum("square_sum").alias("within"),
    ).first()
    if not sums["persons"]:
        return 0.0, 1.0
    mean = sums["spent"] / sums["months"]
    repeated = sums["months"] - sums["persons"]
    noise = (sums["within"] - sums["between"]) / repeated if repeated else 0.0
    spread = sums["between"] - sums["months"] * mean**2 - (sums["persons"] - 1) * noise
    spread /= max(1e-9, sums["months"] - sums["squares"] / sums["months"])
    # Without a spread between persons only the common mean counts.
    return mean, min(noise / spread, MOST_WEIGHT) if spread > 0 else MOST_WEIGHT


def latest_month(fact: DataFrame) -> dt.date:
    """The first day of the month of the latest purchase."""
    latest = fact.agg(F.max("order_purchase_timestamp")).first()[0]
    return latest.date().replace(day=1) if latest else dt.date(1970, 1, 1)


def forecast_spending(fact: DataFrame, cutoff: dt.date | None = None, months: int = FORECAST_MONTHS) -> DataFrame:
    """What each person is expected to spend in the ``months`` months from ``cutoff`` on.

    Only purchases before ``cutoff``, the first day of a month, are used; by
    default that of the latest purchase. Returns ``past_spent``, ``months``
    since the first purchase, ``repeats`` (later months with a purchase),
    ``months_since_last``, ``active_probability`` (not gone for good),
    ``expected_months`` with a purchase, ``expected_month_spend`` in each, and
    their product ``expected_spend``. Persons without an id or without an
    earlier purchase have no row.
    """
    cutoff = cutoff or latest_month(fact)
    histories = purchase_histories(fact, ntz_literal(cutoff))
    process, cells = fit_purchase_process(histories)
    mean, weight = spending_weights(histories)
    here, total = process.chances(*cells.T)
    repeats = process.expected_repeats(*cells.T, months)
    rows = [(*cell, *found) for cell, *found in zip(cells.tolist(), (here / total).tolist(), repeats.tolist(), strict=True)]
    schema = "months int, repeats int, last_repeat int, active_probability double, expected_months double"
    known = F.broadcast(fact.sparkSession.createDataFrame(rows, schema))
    own = F.col("repeats") + 1
    month_spend = (F.col("spent") + F.lit(mean * weight)) / (own + F.lit(weight))
    return histories.join(known, list(HISTORY)).select(
        PERSON,
        F.col("spent").alias("past_spent"),
        "months",
        "repeats",
        (F.col("months") - F.col("last_repeat")).alias("months_since_last"),
        "active_probability",
        "expected_months",
        month_spend.alias("expected_month_spend"),
        (F.col("expected_months") * month_spend).alias("expected_spend"),
    )


def forecast_backtest(fact: DataFrame, cutoff: dt.date | None = None, months: int = FORECAST_MONTHS) -> DataFrame:
    """How well spending after ``cutoff`` was foretold by the model and by past spending.

    By default the cutoff is ``months`` months before that of the latest purchase.

    One row per ``method``: ``model``; ``past_rate``, a person's spending per
    month since their first purchase carried on; and ``last_period``, what they
    spent in the same number of months before. ``expected`` and ``actual`` are
    totals, the errors are per person, and ``top_share`` is the part of actual
    spending by the tenth of persons with the highest forecast.
    """
    if cutoff is None:
        ahead = latest_month(fact)
        index = ahead.year * 12 + ahead.month - 1 - months
        cutoff = dt.date(index // 12, index % 12 + 1, 1)
    start = ntz_literal(cutoff)
    end, earlier = (F.add_months(F.to_date(start), months * way).cast("timestamp_ntz") for way in (1, -1))
    ts = F.col("order_purchase_timestamp")

    def spent(name: str, since: Column, until: Column) -> DataFrame:
        rows = fact.where((ts >= since) & (ts < until) & F.col(PERSON).isNotNull())
        return rows.groupBy(PERSON).agg(money_sum("order_value").cast("double").alias(name))

    people = forecast_spending(fact, cutoff, months)
    people = people.join(spent("actual", start, end), PERSON, "left").join(spent("recent", earlier, start), PERSON, "left")
    actual = F.coalesce("actual", F.lit(0.0))
    methods = {
        "model": F.col("expected_spend"),
        "past_rate": F.col("past_spent") / (F.col("months") + 1) * months,
        "last_period": F.coalesce("recent", F.lit(0.0)),
    }
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("method"), value.alias("forecast")) for name, value in methods.items()]))
    rows = people.select(actual.alias("actual"), each.alias("_m")).select("actual", "_m.*")
    high = rows.groupBy("method").agg(F.percentile_approx("forecast", 1 - SHARE_AT_TOP, 10_000).alias("high"))
    error = F.col("forecast") - F.col("actual")
    return (
        rows.join(F.broadcast(high), "method")
        .groupBy("method")
        .agg(
            F.count(F.lit(1)).alias("persons"),
            F.sum("forecast").alias("expected"),
            F.sum("actual").alias("actual"),
            F.avg(F.abs(error)).alias("mean_error"),
            F.sqrt(F.avg(error * error)).alias("root_mean_square_error"),
            F.try_divide(F.sum(F.when(F.col("forecast") > F.col("high"), F.col("actual"))), F.sum("actual")).alias("top_share"),
        )
    )
