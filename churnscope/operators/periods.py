"""Persons who bought in any period, from one stored summary per purchase day.

A summary holds the day's orders and a theta sketch of its persons. Sketches
merge without counting anybody twice and can be intersected, so every range of
days, and every pair of periods, is answered without the orders.

A sketch holds persons exactly up to ``2 ** bits`` of them and keeps that size
beyond. The standard error is then ``1 / sqrt(2 ** bits)`` for a union; for an
intersection it is at most half that share of the union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnscope.functions.sqltext import with_views
from churnscope.operators.customers import PERSON
from churnscope.operators.fact import ORDER_FACT_SQL

# 0.02% of the union for intersections.
SKETCH_BITS = 23
# 0.4% for periods, whose sketches are merged many times.
PERIOD_BITS = 16


def daily_summaries(fact: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """``day``, its ``orders`` and ``persons``, a sketch of who bought.

    Orders without a known person count as one more person.
    """
    person = F.coalesce(F.concat(F.lit("="), PERSON), F.lit("unknown"))
    day = F.to_date("order_purchase_timestamp").alias("day")
    return fact.groupBy(day).agg(F.count(F.lit(1)).alias("orders"), F.theta_sketch_agg(person, bits).alias("persons"))


def persons_in(sketch: Column) -> Column:
    """The estimated number of persons in a sketch, 0 without one."""
    return F.coalesce(F.round(F.theta_sketch_estimate(sketch)), F.lit(0)).cast("long")


def period_summary(summaries: DataFrame, start: Column, end: Column, bits: int = SKETCH_BITS) -> DataFrame:
    """One row with the ``orders`` and the sketch of ``persons`` of all days from ``start`` to ``end``."""
    days = summaries.where(F.col("day").between(start, end))
    return days.agg(F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.theta_union_agg("persons", bits).alias("persons"))


def month_pairs(summaries: DataFrame, bits: int = SKETCH_BITS, period_bits: int = PERIOD_BITS) -> DataFrame:
    """Every period of whole months, with who bought in it and who in its first and last month.

    Returns ``start_month``, ``end_month``, ``orders`` and distinct ``persons``
    from the start of one to the end of the other, and ``persons_both``, those
    with an order in each of the two. Numbers of persons are estimates.
    """
    months = summaries.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.sum("orders").alias("orders"),
        F.theta_union_agg("persons", bits).alias("persons"),
        F.theta_union_agg("persons", period_bits).alias("few"),
    )
    starts = months.select(F.col("month").alias("start_month"), F.col("persons").alias("start_persons"))
    # As many rows as pairs of months, which the time covered bounds.
    pairs = starts.join(months, F.col("start_month") <= F.col("month"))
    so_far = Window.partitionBy("start_month").orderBy("month")
    return pairs.select(
        "start_month",
        F.col("month").alias("end_month"),
        F.sum("orders").over(so_far).alias("orders"),
        persons_in(F.theta_union_agg("few", period_bits).over(so_far)).alias("persons"),
        persons_in(F.theta_intersection("start_persons", "persons")).alias("persons_both"),
    )


# Reference SQL (DuckDB, raw tables as views) with the exact numbers of persons.

PERIOD_CUSTOMERS_SQL = with_views(
    """
SELECT s.order_month AS start_month, e.order_month AS end_month,
       (SELECT count(*) FROM order_fact f WHERE f.order_month BETWEEN s.order_month AND e.order_month) AS orders,
       (SELECT count(DISTINCT coalesce(customer_unique_id, ''))
        FROM order_fact f WHERE f.order_month BETWEEN s.order_month AND e.order_month) AS persons,
       (SELECT count(*) FROM (
            SELECT coalesce(customer_unique_id, '') FROM order_fact f WHERE f.order_month = s.order_month
            INTERSECT
            SELECT coalesce(customer_unique_id, '') FROM order_fact f WHERE f.order_month = e.order_month)) AS persons_both
FROM (SELECT DISTINCT order_month FROM order_fact) s
JOIN (SELECT DISTINCT order_month FROM order_fact) e ON s.order_month <= e.order_month
""",
    order_fact=ORDER_FACT_SQL,
)
