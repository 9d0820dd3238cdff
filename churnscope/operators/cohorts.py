"""Monthly acquisition cohorts and retention.

A person's cohort is the month of their first purchase; each order sits
``month_number`` calendar months after it. Everything is computed from the
distinct (person, purchase month) pairs: a person contributes at most one
row per month, so the per-person window that finds the cohort is bounded by
the number of months, however many orders the person placed, and counting
rows per cell counts distinct persons (the NULL-id person included).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.exprs import (
    MONEY_SUM_TYPE,
    money,
    month_label,
    months_between_starts,
    round_half_even,
    safe_div,
)
from churnscope.functions.sqltext import with_views
from churnscope.operators.customers import PERSON
from churnscope.operators.fact import ORDER_FACT_SQL

DEFAULT_START = dt.date(2017, 1, 1)
DEFAULT_END = dt.date(2018, 4, 1)
DEFAULT_MAX_MONTH = 12


def person_months(fact: DataFrame) -> DataFrame:
    """Distinct (person, purchase month) pairs with the person's cohort month."""
    pairs = fact.select(PERSON, "order_month").distinct()
    cohort = F.min("order_month").over(Window.partitionBy(PERSON))
    return pairs.withColumn("cohort_month", cohort).withColumn(
        "month_number", months_between_starts("cohort_month", "order_month")
    )


def cohort_assignment(fact: DataFrame) -> DataFrame:
    """Every order with its person's ``cohort_month`` and its ``month_number``."""
    cohorts = fact.groupBy(F.col(PERSON).alias("_p")).agg(
        F.min("order_month").alias("cohort_month")
    )
    return (
        fact.join(cohorts, F.col(PERSON).eqNullSafe(F.col("_p")), "left")
        .drop("_p")
        .withColumn("month_number", months_between_starts("cohort_month", "order_month"))
    )


def cohort_counts(fact: DataFrame) -> DataFrame:
    """Distinct persons per (cohort month, month number), with the cohort's size."""
    cells = person_months(fact).groupBy("cohort_month", "month_number").agg(
        F.count(F.lit(1)).alias("customers")
    )
    size = F.max(F.when(F.col("month_number") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return cells.select(
        "cohort_month",
        F.col("month_number").cast("int").alias("month_number"),
        F.col("customers").cast("long").alias("customers"),
        size.cast("long").alias("cohort_size"),
    )


def cohort_revenue_retention(fact: DataFrame) -> DataFrame:
    """Revenue per (cohort month, month number) and its share of the cohort's
    month-0 revenue: the money view of cohort retention, over all cohorts.

    Order values are summed exactly (NULL values skipped); the share is NULL
    when the cohort's month-0 revenue is 0. The cohort comes from a per-person
    aggregate joined back to the orders, where adaptive execution splits a
    person with very many orders.
    """
    cohorts_of = fact.groupBy(F.col(PERSON).alias("_p")).agg(F.min("order_month").alias("cohort_month"))
    cells = (
        fact.select(PERSON, "order_month", "order_value")
        .join(cohorts_of, F.col(PERSON).eqNullSafe(F.col("_p")))
        .groupBy("cohort_month", months_between_starts("cohort_month", "order_month").alias("month_number"))
        .agg(F.coalesce(F.sum(money("order_value")), F.lit(0).cast(MONEY_SUM_TYPE)).alias("_revenue"))
    )
    base = F.max(F.when(F.col("month_number") == 0, F.col("_revenue"))).over(
        Window.partitionBy("cohort_month")
    )
    return cells.select(
        "cohort_month",
        F.col("month_number").cast("int").alias("month_number"),
        F.col("_revenue").cast("double").alias("revenue"),
        base.cast("double").alias("cohort_revenue"),
        round_half_even(safe_div(F.col("_revenue"), base) * F.lit(100.0), 1).alias(
            "revenue_retention_pct"
        ),
    )


def retention_cells(
    counts: DataFrame,
    start: dt.date | str | None = DEFAULT_START,
    end: dt.date | str | None = DEFAULT_END,
    max_month: int | None = DEFAULT_MAX_MONTH,
) -> DataFrame:
    """Restrict cohort cells to cohorts in [start, end] and offsets up to ``max_month``."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("cohort_month") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("cohort_month") <= F.lit(end).cast("date"))
    if max_month is not None:
        cond = cond & (F.col("month_number") <= max_month)
    return counts.where(cond)


def cohort_retention(
    fact: DataFrame,
    start: dt.date | str | None = DEFAULT_START,
    end: dt.date | str | None = DEFAULT_END,
    max_month: int | None = DEFAULT_MAX_MONTH,
) -> DataFrame:
    """Retention(1) per non-empty cohort cell, for cohorts from ``start`` to
    ``end`` inclusive and offsets up to ``max_month``.

    The bounds apply after cohorts are assigned, so a person's cohort is
    always their first purchase in the whole fact. Empty cells are absent.
    """
    cells = retention_cells(cohort_counts(fact), start, end, max_month)
    return cells.select(
        "cohort_month",
        "month_number",
        month_label("cohort_month").alias("cohort_label"),
        "customers",
        "cohort_size",
        round_half_even(
            safe_div(F.col("customers"), F.col("cohort_size")) * F.lit(100.0), 1
        ).alias("retention_pct"),
    )


def month1_retention_ranking(retention: DataFrame, month: int = 1) -> DataFrame:
    """Cohorts ranked by their retention at ``month``, best first, ties by cohort month.

    One row per cohort at most, so the ranking window sees a small table.
    """
    at = retention.where(F.col("month_number") == month)
    order = Window.orderBy(F.col("retention_pct").desc(), F.col("cohort_month").asc())
    return at.select(
        "cohort_month",
        "cohort_label",
        "retention_pct",
        F.row_number().over(order).cast("int").alias("cohort_rank"),
    )


def month1_retention_summary(ranking: DataFrame) -> DataFrame:
    """Mean(2) of the ranked retentions with the best and the worst cohort.

    Best ties go to the earliest cohort, worst ties to the latest.
    """
    best_key = F.struct(F.col("retention_pct"), -F.datediff("cohort_month", F.lit("1970-01-01")))
    worst_key = F.struct(-F.col("retention_pct"), F.datediff("cohort_month", F.lit("1970-01-01")))
    return ranking.agg(
        F.count(F.lit(1)).cast("long").alias("cohorts"),
        round_half_even(F.avg("retention_pct"), 2).alias("mean_pct"),
        F.max_by("cohort_label", best_key).alias("best_cohort"),
        F.max_by("retention_pct", best_key).alias("best_pct"),
        F.max_by("cohort_label", worst_key).alias("worst_cohort"),
        F.max_by("retention_pct", worst_key).alias("worst_pct"),
    )


def retention_curve(retention: DataFrame) -> DataFrame:
    """Per month number: cells present and the unweighted mean(2) of their
    already rounded retention. Cohorts without a cell are left out of a
    month's mean, not counted as zero."""
    # Rounded percentages have one decimal: averaging them as exact tenths
    # keeps the mean independent of summation order.
    tenths = F.round(F.col("retention_pct") * 10).cast("long")
    return retention.groupBy("month_number").agg(
        F.count(F.lit(1)).cast("long").alias("cohorts"),
        round_half_even(F.sum(tenths) / F.count(F.lit(1)) / F.lit(10.0), 2).alias("avg_retention"),
    )


def retention_milestones(curve: DataFrame, months: tuple[int, ...] = (0, 1, 3, 6, 12)) -> DataFrame:
    """The curve at the listed months; a month without cells has a NULL value."""
    spark = curve.sparkSession
    wanted = spark.createDataFrame([(m,) for m in months], "month_number int")
    return wanted.join(curve, "month_number", "left").select("month_number", "avg_retention")


# Reference SQL (DuckDB, raw tables as views) stating what the queries return.

COHORT_COUNTS_SQL = with_views(
    """
WITH assigned AS (
    SELECT customer_unique_id, order_month,
           min(order_month) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM order_fact
), cells AS (
    SELECT cohort_month,
           CAST(date_diff('month', cohort_month, order_month) AS INTEGER) AS month_number,
           count(DISTINCT customer_unique_id)
             + max(CASE WHEN customer_unique_id IS NULL THEN 1 ELSE 0 END) AS customers
    FROM assigned GROUP BY 1, 2
)
SELECT c.cohort_month, c.month_number, c.customers, z.customers AS cohort_size
FROM cells c JOIN cells z ON z.cohort_month = c.cohort_month AND z.month_number = 0
""",
    order_fact=ORDER_FACT_SQL,
)

COHORT_RETENTION_SQL = with_views(
    """
SELECT cohort_month, month_number, strftime(cohort_month, '%b %Y') AS cohort_label,
       customers, cohort_size,
       round_even(customers * 100.0 / cohort_size, 1) AS retention_pct
FROM cohort_counts
WHERE cohort_month BETWEEN DATE '2017-01-01' AND DATE '2018-04-01' AND month_number <= 12
""",
    cohort_counts=COHORT_COUNTS_SQL,
)

MONTH1_RETENTION_RANKING_SQL = with_views(
    """
SELECT cohort_month, cohort_label, retention_pct,
       CAST(row_number() OVER (ORDER BY retention_pct DESC, cohort_month) AS INTEGER) AS cohort_rank
FROM cohort_retention WHERE month_number = 1
""",
    cohort_retention=COHORT_RETENTION_SQL,
)

MONTH1_RETENTION_SUMMARY_SQL = with_views(
    """
SELECT count(*) AS cohorts,
       round_even(avg(retention_pct), 2) AS mean_pct,
       (SELECT cohort_label FROM month1_retention_ranking
        ORDER BY retention_pct DESC, cohort_month LIMIT 1) AS best_cohort,
       max(retention_pct) AS best_pct,
       (SELECT cohort_label FROM month1_retention_ranking
        ORDER BY retention_pct ASC, cohort_month DESC LIMIT 1) AS worst_cohort,
       min(retention_pct) AS worst_pct
FROM month1_retention_ranking
""",
    month1_retention_ranking=MONTH1_RETENTION_RANKING_SQL,
)

RETENTION_CURVE_SQL = with_views(
    """
SELECT month_number, count(*) AS cohorts, round_even(avg(retention_pct), 2) AS avg_retention
FROM cohort_retention GROUP BY month_number
""",
    cohort_retention=COHORT_RETENTION_SQL,
)

RETENTION_MILESTONES_SQL = with_views(
    """
SELECT CAST(m.month_number AS INTEGER) AS month_number, c.avg_retention
FROM (VALUES (0), (1), (3), (6), (12)) m(month_number)
LEFT JOIN retention_curve c ON c.month_number = m.month_number
""",
    retention_curve=RETENTION_CURVE_SQL,
)

COHORT_ASSIGNMENT_SQL = with_views(
    """
SELECT *, CAST(date_diff('month', cohort_month, order_month) AS INTEGER) AS month_number
FROM (SELECT *, min(order_month) OVER (PARTITION BY customer_unique_id) AS cohort_month
      FROM order_fact)
""",
    order_fact=ORDER_FACT_SQL,
)

COHORT_REVENUE_RETENTION_SQL = with_views(
    """
WITH assigned AS (
    SELECT order_month, order_value,
           min(order_month) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM order_fact
), cells AS (
    SELECT cohort_month,
           CAST(date_diff('month', cohort_month, order_month) AS INTEGER) AS month_number,
           CAST(coalesce(sum(CAST(order_value AS DECIMAL(28,2))), 0) AS DOUBLE) AS revenue
    FROM assigned GROUP BY 1, 2
)
SELECT c.cohort_month, c.month_number, c.revenue, z.revenue AS cohort_revenue,
       round_even(c.revenue * 100.0 / nullif(z.revenue, 0), 1) AS revenue_retention_pct
FROM cells c JOIN cells z ON z.cohort_month = c.cohort_month AND z.month_number = 0
""",
    order_fact=ORDER_FACT_SQL,
)
