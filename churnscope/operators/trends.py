"""Orders over time: days that stand out, and the months to come per state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnscope.functions.exprs import ntz_literal
from churnscope.functions.sqltext import with_views
from churnscope.operators.fact import ORDER_FACT_SQL

ALL = "All"
WEEKS = 4
LEAST_SCORE = 4.0

FORECAST_CUTOFF = dt.date(2018, 6, 1)
FORECAST_MONTHS = 3
# Days after which an order weighs half as much for the present level.
HALF_LIFE = 45
# Full weeks, so that both spans hold every weekday equally often.
TREND_DAYS = 84
# Part of the growth that is counted on: spans also differ by peaks and by chance.
TREND_KEPT = 0.7


def state_code(column: str = "customer_state") -> Column:
    """A state in upper case without white space around it."""
    return F.regexp_replace(F.upper(column), r"^\s+|\s+$", "")


def daily_orders(fact: DataFrame) -> DataFrame:
    """``n`` orders per ``series`` and ``day``: each state, and ``All`` for every order."""
    series = F.explode(F.array_compact(F.array(state_code(), F.lit(ALL)))).alias("series")
    return fact.select(series, F.to_date("order_purchase_timestamp").alias("day")).groupBy("series", "day").agg(F.count(F.lit(1)).alias("n"))


def middle(values: Column) -> Column:
    """The median of an array without NULLs, NULL if it is empty."""
    ordered, size = F.sort_array(values), F.size(values)
    return F.when(size > 0, (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2)


def unusual_order_days(fact: DataFrame, weeks: int = WEEKS, least_score: float = LEAST_SCORE) -> DataFrame:
    """Days with far more or fewer orders than the same weekday in the weeks around.

    ``expected`` is the median of ``n`` over the same weekday in the ``weeks``
    before and after, as far as orders reach. ``score`` is the difference in
    standard deviations of a Poisson count, and only days beyond
    ``least_score`` either way are returned. Days without orders count as 0.
    """
    counts = daily_orders(fact)
    days = fact.agg(F.min("order_purchase_timestamp").cast("date").alias("first"), F.max("order_purchase_timestamp").cast("date").alias("last"))
    # One row per series and calendar day, whose number the time covered bounds.
    grid = counts.select("series").distinct().select("series", F.explode(F.sequence(days.select("first").scalar(), days.select("last").scalar())).alias("day"))
    daily = grid.join(counts, ["series", "day"], "left").select("series", "day", F.coalesce("n", F.lit(0)).alias("n"))
    order = Window.partitionBy("series").orderBy("day")
    around = F.array_compact(F.array(*[F.lag("n", 7 * w).over(order) for w in range(-weeks, weeks + 1) if w]))
    scored = daily.withColumn("around", around).select("series", "day", "n", middle(F.col("around")).alias("expected"))
    score = (F.col("n") - F.col("expected")) / F.sqrt(F.greatest("expected", F.lit(1.0)))
    return scored.withColumn("score", score).where(F.abs("score") > least_score)


def order_forecast_by_state(fact: DataFrame, cutoff: dt.date = FORECAST_CUTOFF, months: int = FORECAST_MONTHS) -> DataFrame:
    """Expected orders per state in the ``months`` months from ``cutoff`` on, the first day of a month.

    A state's present level is its mean of orders a day, recent days weighing
    most. All states share one trend, the growth between the last two spans of
    ``TREND_DAYS``, because single states have too few orders for their own.
    Only orders before ``cutoff`` are used for ``forecast``. ``actual`` and
    ``last_month``, the orders of the month before ``cutoff``, are there to
    compare it with. States without an earlier order have no row.
    """
    start = F.to_date(ntz_literal(cutoff))
    orders = daily_orders(fact).withColumn("age", F.datediff(start, "day"))
    before = orders.where("age > 0")
    weight = F.pow(F.lit(0.5), (F.col("age") - 0.5) / HALF_LIFE)

    total = before.where(F.col("series") == ALL).agg(
        F.max("age").alias("days"),
        F.sum(F.when(F.col("age") <= TREND_DAYS, F.col("n"))).alias("late"),
        F.sum(F.when(F.col("age").between(TREND_DAYS + 1, 2 * TREND_DAYS), F.col("n"))).alias("early"),
    )
    decay = 0.5 ** (1 / HALF_LIFE)
    days = F.col("days")
    # The weights of all days since the first order, and their weighted mean age.
    weights = decay**0.5 * (1 - F.pow(F.lit(decay), days)) / (1 - decay)
    mean_age = 1 / (1 - decay) - days * F.pow(F.lit(decay), days) / (1 - F.pow(F.lit(decay), days))
    enough = (days >= 2 * TREND_DAYS) & (F.col("early") > 0) & (F.col("late") > 0)
    growth = F.when(enough, F.greatest(F.lit(0.5), F.least(F.lit(2.0), F.col("late") / F.col("early")))).otherwise(1.0)
    total = total.select(weights.alias("weights"), mean_age.alias("mean_age"), growth.alias("growth"))

    last = F.add_months(start, -1)
    levels = before.where(F.col("series") != ALL).groupBy("series")
    levels = levels.agg(F.sum(F.col("n") * weight).alias("level"), F.coalesce(F.sum(F.when(F.col("day") >= last, F.col("n"))), F.lit(0)).alias("last_month"))
    coming = F.explode(F.array(*[F.add_months(start, i) for i in range(months)])).alias("order_month")
    rows = levels.crossJoin(F.broadcast(total)).select("*", coming)
    length = F.datediff(F.add_months("order_month", 1), "order_month")
    ahead = F.datediff("order_month", start) + length / 2
    trend = F.pow("growth", TREND_KEPT * (F.col("mean_age") + ahead) / TREND_DAYS)
    actual = orders.where("age <= 0").groupBy("series", F.trunc("day", "month").alias("order_month")).agg(F.sum("n").alias("actual"))
    return rows.join(actual, ["series", "order_month"], "left").select(
        F.col("series").alias("customer_state"),
        "order_month",
        (F.col("level") / F.col("weights") * length * trend).alias("forecast"),
        F.coalesce("actual", F.lit(0)).cast("long").alias("actual"),
        "last_month",
    )


# Reference SQL (DuckDB, raw tables as views) stating what the query returns.

UNUSUAL_ORDER_DAYS_SQL = with_views(
    """
WITH orders AS (
    SELECT upper(trim(customer_state)) AS series, CAST(order_purchase_timestamp AS DATE) AS day
    FROM order_fact WHERE customer_state IS NOT NULL
    UNION ALL
    SELECT 'All', CAST(order_purchase_timestamp AS DATE) FROM order_fact
), grid AS (
    SELECT series, CAST(unnest(generate_series((SELECT min(day) FROM orders), (SELECT max(day) FROM orders), INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT DISTINCT series FROM orders)
), daily AS (
    SELECT g.series, g.day, count(o.day) AS n
    FROM grid g LEFT JOIN orders o ON o.series = g.series AND o.day = g.day GROUP BY ALL
), scored AS (
    SELECT d.series, d.day, any_value(d.n) AS n, median(a.n) AS expected
    FROM daily d JOIN daily a ON a.series = d.series AND abs(a.day - d.day) IN (7, 14, 21, 28)
    GROUP BY d.series, d.day
)
SELECT *, (n - expected) / sqrt(greatest(expected, 1)) AS score
FROM scored WHERE abs((n - expected) / sqrt(greatest(expected, 1))) > 4
""",
    order_fact=ORDER_FACT_SQL,
)
