"""The dashboard's data layer: KPIs and breakdowns for one purchase year.

A year choice slices the orders. It redefines cohorts, only *selects*
customers for churn figures (their labels stay lifetime values) and leaves
RFM and CLV untouched; those rules are the dashboard's and are kept.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.exprs import count_distinct_with_null, money, ntz_literal, pct, round_half_even, safe_div
from churnscope.functions.stats import count_share
from churnscope.operators.churn import review_bucket
from churnscope.operators.cohorts import (
    DEFAULT_END,
    DEFAULT_MAX_MONTH,
    DEFAULT_START,
    cohort_counts,
    cohort_retention,
)
from churnscope.functions.sqltext import with_views
from churnscope.operators.clv import CLV_UPLIFT_SQL, CUSTOMER_CLV_SQL
from churnscope.operators.customers import CUSTOMER_CHURN_TABLE_SQL, PERSON
from churnscope.operators.fact import ORDER_FACT_SQL
from churnscope.operators.orders import delivery_status, orders_per_month, top_states

DEFAULT_YEAR = 2017
ALL_YEARS = "All"


def year_slice(fact: DataFrame, year: int | None = DEFAULT_YEAR) -> DataFrame:
    """Orders purchased in ``year``; ``None`` keeps every year.

    The time range reaches the scan of the raw orders, and the year prunes
    the partitions of a stored order fact.
    """
    if year is None:
        return fact
    ts = F.col("order_purchase_timestamp")
    inside = (ts >= ntz_literal(dt.date(year, 1, 1))) & (ts < ntz_literal(dt.date(year + 1, 1, 1)))
    return fact.where(inside & (F.col("order_year") == F.lit(year)))


def active_customers(customers: DataFrame, fact: DataFrame, year: int | None = DEFAULT_YEAR) -> DataFrame:
    """Customer-table rows of persons with an order in ``year``, lifetime values kept."""
    buyers_in_year = year_slice(fact, year).select(F.col(PERSON).alias("_p")).distinct()
    return customers.join(
        buyers_in_year, F.col(PERSON).eqNullSafe(F.col("_p")), "left_semi"
    ).select(
        PERSON,
        "total_orders",
        "total_spent",
        "customer_type",
        "days_since_last_order",
        "churned",
        "churn_label",
    )


def _dimension(df: DataFrame, name: str, value: F.Column, n: str = "n", share: F.Column | None = None):
    return df.select(
        F.lit(name).alias("dimension"),
        value.cast("string").alias("value"),
        F.col(n).cast("long").alias("n"),
        (share if share is not None else F.lit(None)).cast("double").alias("pct"),
    )


def overview_kpis(fact: DataFrame, year: int | None = DEFAULT_YEAR) -> DataFrame:
    """One row for a year choice: orders, distinct persons (the NULL-id person
    once), revenue(0) and mean order value(2)."""
    sl = year_slice(fact, year)
    return sl.agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        count_distinct_with_null(PERSON).cast("long").alias("customers"),
        round_half_even(F.coalesce(F.sum(money("order_value")), F.lit(0)), 0).alias("revenue"),
        round_half_even(F.avg("order_value"), 2).alias("avg_order_value"),
    )


def churn_kpis(customers: DataFrame, fact: DataFrame, year: int | None = DEFAULT_YEAR) -> DataFrame:
    """One row for a year choice: churn, one-time and repeat rates(1) of the
    persons active in it, from their lifetime labels."""
    active = active_customers(customers, fact, year)
    n = F.count(F.lit(1))
    return active.agg(
        pct(F.count_if(F.col("churned") == 1), n, 1).alias("churn_rate_pct"),
        pct(F.count_if(F.col("customer_type") == "One-Time"), n, 1).alias("one_time_rate_pct"),
        pct(F.count_if(F.col("customer_type") == "Repeat"), n, 1).alias("repeat_rate_pct"),
    )


def year_order_breakdowns(fact: DataFrame, year: int | None = DEFAULT_YEAR) -> DataFrame:
    """Orders of one year by month, top-10 state, payment type, review score and
    delivery status, stacked as ``dimension, value, n, pct``."""
    sl = year_slice(fact, year)
    months = _dimension(orders_per_month(sl), "order_month", F.date_format("order_month", "yyyy-MM-dd"))
    states = _dimension(top_states(sl, 10), "customer_state", F.col("customer_state"))
    pay = count_share(sl.where(F.col("payment_type").isNotNull()), ["payment_type"], 1)
    review = count_share(sl.where(F.col("review_score").isNotNull()), ["review_score"], 1)
    late = count_share(
        sl.where(F.col("is_late").isNotNull()).select(
            delivery_status(F.col("is_late")).alias("delivery_status")
        ),
        ["delivery_status"],
        1,
    )
    parts = [
        months,
        states,
        _dimension(pay, "payment_type", F.col("payment_type"), share=F.col("pct")),
        _dimension(review, "review_score", F.col("review_score"), share=F.col("pct")),
        _dimension(late, "delivery_status", F.col("delivery_status"), share=F.col("pct")),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def year_customer_breakdowns(
    customers: DataFrame, fact: DataFrame, year: int | None = DEFAULT_YEAR
) -> DataFrame:
    """Churn-label and customer-type split of the persons active in ``year``."""
    active = active_customers(customers, fact, year)
    labels = count_share(active, ["churn_label"], 1)
    types = count_share(active, ["customer_type"], 1)
    return _dimension(labels, "churn_label", F.col("churn_label"), share=F.col("pct")).unionByName(
        _dimension(types, "customer_type", F.col("customer_type"), share=F.col("pct"))
    )


def year_churn_by_review(
    fact: DataFrame, customers: DataFrame, year: int | None = DEFAULT_YEAR
) -> DataFrame:
    """Churn shares by rounded in-year mean review, with lifetime churn labels."""
    in_year = (
        year_slice(fact, year)
        .where(F.col("review_score").isNotNull())
        .groupBy(F.col(PERSON).alias("_p"))
        .agg(F.avg("review_score").alias("_avg"))
    )
    labelled = in_year.join(
        customers.select(PERSON, "churn_label"), F.col("_p").eqNullSafe(F.col(PERSON)), "left"
    ).select(review_bucket(F.col("_avg")).alias("review_bucket"), "churn_label")
    return count_share(
        labelled, ["review_bucket", "churn_label"], None, within=["review_bucket"], out_col="share"
    )


def year_cohort_retention(
    fact: DataFrame,
    year: int | None = DEFAULT_YEAR,
    start=DEFAULT_START,
    end=DEFAULT_END,
    max_month: int = DEFAULT_MAX_MONTH,
) -> DataFrame:
    """Cohort retention computed inside one year: cohorts are first purchases
    within the slice."""
    return cohort_retention(year_slice(fact, year), start, end, max_month)


def year_retention_curve(
    fact: DataFrame, year: int | None = DEFAULT_YEAR, max_month: int = DEFAULT_MAX_MONTH
) -> DataFrame:
    """Mean(2) of unrounded retention per month offset over all cohorts of the
    slice, with no cohort window; cohorts without a cell are left out."""
    cells = cohort_counts(year_slice(fact, year)).where(F.col("month_number") <= max_month)
    retention = safe_div(F.col("customers"), F.col("cohort_size")) * F.lit(100.0)
    return cells.groupBy("month_number").agg(
        F.count(F.lit(1)).cast("long").alias("cohorts"),
        round_half_even(F.avg(retention), 2).alias("avg_retention"),
    )


def segment_kpis(segments: DataFrame, uplift: DataFrame) -> DataFrame:
    """Champions count, At Risk count and the total CLV uplift (all years)."""
    counts = segments.agg(
        F.count_if(F.col("segment") == "Champions").cast("long").alias("champions"),
        F.count_if(F.col("segment") == "At Risk").cast("long").alias("at_risk"),
    )
    total = uplift.where(F.col("segment") == "Total").select(F.max("uplift")).scalar()
    return counts.select("champions", "at_risk", total.cast("double").alias("clv_uplift"))


def segment_table(segments: DataFrame) -> DataFrame:
    """Per segment: persons, revenue(0), mean revenue(2) and mean orders(2)."""
    return segments.groupBy("segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        round_half_even(F.sum(money("monetary")), 0).alias("total_revenue"),
        round_half_even(F.avg("monetary"), 2).alias("avg_revenue"),
        round_half_even(F.avg("frequency"), 2).alias("avg_orders"),
    )


def dashboard_refresh(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Headline KPIs for every year choice: ``All`` and each purchase year.

    Each order is tagged with its two year choices (its year and ``All``),
    so one aggregation serves every choice instead of one job per year.
    ``All`` has a row even without any order.
    """
    tagged = fact.select(
        PERSON,
        "order_value",
        F.explode(F.array(F.col("order_year").cast("string"), F.lit(ALL_YEARS))).alias("year_filter"),
    )
    orders = tagged.groupBy("year_filter").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        round_half_even(F.coalesce(F.sum(money("order_value")), F.lit(0)), 0).alias("revenue"),
        round_half_even(F.avg("order_value"), 2).alias("avg_order_value"),
    )
    active = tagged.select("year_filter", F.col(PERSON).alias("_p")).distinct()
    labelled = active.join(
        customers.select(PERSON, "churned", "customer_type"),
        F.col("_p").eqNullSafe(F.col(PERSON)),
        "left",
    )
    n = F.count(F.lit(1))
    people = labelled.groupBy("year_filter").agg(
        n.cast("long").alias("customers"),
        pct(F.count_if(F.col("churned") == 1), n, 1).alias("churn_rate_pct"),
        pct(F.count_if(F.col("customer_type") == "One-Time"), n, 1).alias("one_time_rate_pct"),
        pct(F.count_if(F.col("customer_type") == "Repeat"), n, 1).alias("repeat_rate_pct"),
    )
    choices = orders.select("year_filter").union(
        fact.agg(F.count(F.lit(1)).alias("_n")).where("_n = 0").select(F.lit(ALL_YEARS))
    )
    kpis = choices.join(orders, "year_filter", "left").join(people, "year_filter", "left")
    return kpis.select(
        "year_filter",
        *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("orders", "customers")),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        "avg_order_value",
        "churn_rate_pct",
        "one_time_rate_pct",
        "repeat_rate_pct",
    )


CUBE_FILTERS = ("order_year", "customer_state", "payment_type", "is_late")


def dashboard_cube(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Headline figures for every mix of the filters and every value they take together.

    ``filters`` names the filters in use, joined by commas; the others are
    NULL. An unknown value is a choice like any other. Figures are those of
    ``dashboard_refresh`` over the matching orders.

    Orders are first summed up per person and mix, then persons per mix, so
    that distinct persons need no list of them.
    """
    value = money("order_value")
    sums = [F.count(F.lit(1)).alias("_n"), F.count(value).alias("_valued"), F.sum(value).alias("_value")]
    base = fact.groupBy(PERSON, *CUBE_FILTERS).agg(*sums)
    churned = customers.select(F.col(PERSON).alias("_p"), "churned")
    base = base.join(churned, F.col(PERSON).eqNullSafe(F.col("_p")), "left").drop("_p")
    mixes = [[PERSON, *mix] for size in range(len(CUBE_FILTERS) + 1) for mix in combinations(CUBE_FILTERS, size)]
    used = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_FILTERS])
    totals = [F.sum(c).alias(c) for c in ("_n", "_valued", "_value")]
    people = base.groupingSets(mixes, PERSON, *CUBE_FILTERS).agg(used.alias("filters"), F.max("churned").alias("churned"), *totals)
    n = F.count(F.lit(1))
    return people.groupBy("filters", *CUBE_FILTERS).agg(
        F.sum("_n").alias("orders"),
        n.alias("customers"),
        round_half_even(F.coalesce(F.sum("_value"), F.lit(0)), 0).alias("revenue"),
        # Many mixes have few orders, whose figures often end in a half: divide exact sums.
        F.bround(F.try_divide(F.sum("_value"), F.sum("_valued")), 2).cast("double").alias("avg_order_value"),
        round_half_even(safe_div(F.count_if(F.col("churned") == 1) * 100, n), 1).alias("churn_rate_pct"),
    )


def year_panels(fact: DataFrame, customers: DataFrame, year: int | None = None) -> DataFrame:
    """Every chart that follows the year choice, for one choice (``None``: all years).

    One row per chart point: ``year_filter``, ``panel``, ``item``, ``series``, ``n``, ``value``.
    """
    none = F.lit(None)

    def panel(df: DataFrame, name: Column, item: Column, series: Column, n: str, value: str) -> DataFrame:
        return df.select(
            F.lit(ALL_YEARS if year is None else str(year)).alias("year_filter"),
            name.alias("panel"),
            item.cast("string").alias("item"),
            series.cast("string").alias("series"),
            F.col(n).cast("long").alias("n"),
            F.col(value).cast("double").alias("value"),
        )

    month = F.col("month_number")
    parts = [
        panel(year_order_breakdowns(fact, year), F.col("dimension"), F.col("value"), none, "n", "pct"),
        panel(year_customer_breakdowns(customers, fact, year), F.col("dimension"), F.col("value"), none, "n", "pct"),
        panel(
            year_churn_by_review(fact, customers, year),
            F.lit("churn_by_review"), F.col("review_bucket"), F.col("churn_label"), "n", "share",
        ),
        panel(
            year_cohort_retention(fact, year),
            F.lit("cohort_retention"), F.col("cohort_month"), month, "customers", "retention_pct",
        ),
        panel(year_retention_curve(fact, year), F.lit("retention_curve"), month, none, "cohorts", "avg_retention"),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def dashboard_panels(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """``year_panels`` for all years together and for each purchase year of ``fact``.

    Both tables are read once per choice and chart: pass stored ones.
    """
    years = sorted(r["order_year"] for r in fact.select("order_year").distinct().collect() if r["order_year"] is not None)
    return reduce(lambda a, b: a.unionByName(b), [year_panels(fact, customers, year) for year in (None, *years)])

# Reference SQL (DuckDB, raw tables as views) stating what the queries return,
# for the default year 2017.

ACTIVE_CUSTOMERS_SQL = with_views(
    """
SELECT c.customer_unique_id, c.total_orders, c.total_spent, c.customer_type,
       c.days_since_last_order, c.churned, c.churn_label
FROM customer_churn_table c
WHERE EXISTS (SELECT 1 FROM order_fact f
              WHERE f.order_year = 2017
                AND f.customer_unique_id IS NOT DISTINCT FROM c.customer_unique_id)
""",
    order_fact=ORDER_FACT_SQL,
    customer_churn_table=CUSTOMER_CHURN_TABLE_SQL,
)

YEAR_ORDER_BREAKDOWNS_SQL = with_views(
    """
WITH s AS (SELECT * FROM order_fact WHERE order_year = 2017)
SELECT 'order_month' AS dimension, strftime(order_month, '%Y-%m-%d') AS value,
       count(*) AS n, CAST(NULL AS DOUBLE) AS pct
FROM s GROUP BY order_month
UNION ALL
SELECT 'customer_state', customer_state, n, NULL FROM (
    SELECT customer_state, count(*) AS n FROM s GROUP BY customer_state
    ORDER BY n DESC, customer_state ASC NULLS LAST LIMIT 10)
UNION ALL
SELECT 'payment_type', payment_type, count(*),
       round_even(count(*) * 100.0 / sum(count(*)) OVER (), 1)
FROM s WHERE payment_type IS NOT NULL GROUP BY payment_type
UNION ALL
SELECT 'review_score', CAST(review_score AS VARCHAR), count(*),
       round_even(count(*) * 100.0 / sum(count(*)) OVER (), 1)
FROM s WHERE review_score IS NOT NULL GROUP BY review_score
UNION ALL
SELECT 'delivery_status', CASE WHEN is_late THEN 'Late' ELSE 'On Time' END, count(*),
       round_even(count(*) * 100.0 / sum(count(*)) OVER (), 1)
FROM s WHERE is_late IS NOT NULL GROUP BY 2
""",
    order_fact=ORDER_FACT_SQL,
)

YEAR_CUSTOMER_BREAKDOWNS_SQL = with_views(
    """
SELECT 'churn_label' AS dimension, churn_label AS value, count(*) AS n,
       round_even(count(*) * 100.0 / sum(count(*)) OVER (), 1) AS pct
FROM active_customers GROUP BY churn_label
UNION ALL
SELECT 'customer_type', customer_type, count(*),
       round_even(count(*) * 100.0 / sum(count(*)) OVER (), 1)
FROM active_customers GROUP BY customer_type
""",
    active_customers=ACTIVE_CUSTOMERS_SQL,
)

YEAR_CHURN_BY_REVIEW_SQL = with_views(
    """
WITH p AS (
    SELECT customer_unique_id, CAST(round_even(avg(review_score), 0) AS INTEGER) AS review_bucket
    FROM order_fact WHERE order_year = 2017 AND review_score IS NOT NULL
    GROUP BY customer_unique_id
)
SELECT p.review_bucket, c.churn_label, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY p.review_bucket) AS share
FROM p JOIN customer_churn_table c
  ON c.customer_unique_id IS NOT DISTINCT FROM p.customer_unique_id
GROUP BY 1, 2
""",
    order_fact=ORDER_FACT_SQL,
    customer_churn_table=CUSTOMER_CHURN_TABLE_SQL,
)

_YEAR_CELLS_SQL = """
WITH assigned AS (
    SELECT customer_unique_id, order_month,
           min(order_month) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM order_fact WHERE order_year = 2017
), cells AS (
    SELECT cohort_month,
           CAST(date_diff('month', cohort_month, order_month) AS INTEGER) AS month_number,
           count(DISTINCT customer_unique_id)
             + max(CASE WHEN customer_unique_id IS NULL THEN 1 ELSE 0 END) AS customers
    FROM assigned GROUP BY 1, 2
)
SELECT c.cohort_month, c.month_number, c.customers, z.customers AS cohort_size
FROM cells c JOIN cells z ON z.cohort_month = c.cohort_month AND z.month_number = 0
"""

YEAR_COHORT_RETENTION_SQL = with_views(
    """
SELECT cohort_month, month_number, strftime(cohort_month, '%b %Y') AS cohort_label,
       customers, cohort_size, round_even(customers * 100.0 / cohort_size, 1) AS retention_pct
FROM year_cells
WHERE cohort_month BETWEEN DATE '2017-01-01' AND DATE '2018-04-01' AND month_number <= 12
""",
    order_fact=ORDER_FACT_SQL,
    year_cells=_YEAR_CELLS_SQL,
)

YEAR_RETENTION_CURVE_SQL = with_views(
    """
SELECT month_number, count(*) AS cohorts,
       round_even(avg(customers * 100.0 / cohort_size), 2) AS avg_retention
FROM year_cells WHERE month_number <= 12 GROUP BY month_number
""",
    order_fact=ORDER_FACT_SQL,
    year_cells=_YEAR_CELLS_SQL,
)

SEGMENT_KPIS_SQL = with_views(
    """
SELECT (SELECT count(*) FROM customer_clv WHERE segment = 'Champions') AS champions,
       (SELECT count(*) FROM customer_clv WHERE segment = 'At Risk') AS at_risk,
       (SELECT uplift FROM clv_uplift WHERE segment = 'Total') AS clv_uplift
""",
    customer_clv=CUSTOMER_CLV_SQL,
    clv_uplift=CLV_UPLIFT_SQL,
)

DASHBOARD_REFRESH_SQL = with_views(
    """
WITH tagged AS (
    SELECT 'All' AS year_filter, customer_unique_id, order_value FROM order_fact
    UNION ALL
    SELECT CAST(order_year AS VARCHAR), customer_unique_id, order_value FROM order_fact
), o AS (
    SELECT year_filter, count(*) AS orders,
           round_even(CAST(coalesce(sum(CAST(order_value AS DECIMAL(28,2))), 0) AS DOUBLE), 0)
             AS revenue,
           round_even(avg(order_value), 2) AS avg_order_value
    FROM tagged GROUP BY year_filter
), a AS (
    SELECT DISTINCT year_filter, customer_unique_id FROM tagged
)
SELECT o.year_filter, o.orders, count(*) AS customers, o.revenue, o.avg_order_value,
       round_even(count(*) FILTER (WHERE c.churned = 1) * 100.0 / count(*), 1) AS churn_rate_pct,
       round_even(count(*) FILTER (WHERE c.customer_type = 'One-Time') * 100.0 / count(*), 1)
         AS one_time_rate_pct,
       round_even(count(*) FILTER (WHERE c.customer_type = 'Repeat') * 100.0 / count(*), 1)
         AS repeat_rate_pct
FROM o JOIN a ON a.year_filter = o.year_filter
JOIN customer_churn_table c ON c.customer_unique_id IS NOT DISTINCT FROM a.customer_unique_id
GROUP BY o.year_filter, o.orders, o.revenue, o.avg_order_value
""",
    order_fact=ORDER_FACT_SQL,
    customer_churn_table=CUSTOMER_CHURN_TABLE_SQL,
)

OVERVIEW_KPIS_SQL = with_views(
    """
SELECT count(*) AS orders,
       count(DISTINCT customer_unique_id)
         + max(CASE WHEN customer_unique_id IS NULL THEN 1 ELSE 0 END) AS customers,
       round_even(CAST(coalesce(sum(CAST(order_value AS DECIMAL(28,2))), 0) AS DOUBLE), 0) AS revenue,
       round_even(avg(order_value), 2) AS avg_order_value
FROM order_fact WHERE order_year = 2017
""",
    order_fact=ORDER_FACT_SQL,
)

CHURN_KPIS_SQL = with_views(
    """
SELECT round_even(count(*) FILTER (WHERE churned = 1) * 100.0 / count(*), 1) AS churn_rate_pct,
       round_even(count(*) FILTER (WHERE customer_type = 'One-Time') * 100.0 / count(*), 1)
         AS one_time_rate_pct,
       round_even(count(*) FILTER (WHERE customer_type = 'Repeat') * 100.0 / count(*), 1)
         AS repeat_rate_pct
FROM active_customers
""",
    active_customers=ACTIVE_CUSTOMERS_SQL,
)

DASHBOARD_CUBE_SQL = with_views(
    """
WITH labelled AS (
    SELECT f.*, c.churned, coalesce('=' || f.customer_unique_id, '') AS person
    FROM order_fact f JOIN customer_churn_table c ON c.customer_unique_id IS NOT DISTINCT FROM f.customer_unique_id
)
SELECT concat_ws(',', CASE WHEN grouping(order_year) = 0 THEN 'order_year' END,
                 CASE WHEN grouping(customer_state) = 0 THEN 'customer_state' END,
                 CASE WHEN grouping(payment_type) = 0 THEN 'payment_type' END,
                 CASE WHEN grouping(is_late) = 0 THEN 'is_late' END) AS filters,
       order_year, customer_state, payment_type, is_late,
       count(*) AS orders, count(DISTINCT person) AS customers,
       round_even(CAST(coalesce(sum(CAST(order_value AS DECIMAL(28,2))), 0) AS DOUBLE), 0) AS revenue,
       CAST(round_even(CAST(avg(order_value) AS DECIMAL(28,9)), 2) AS DOUBLE) AS avg_order_value,
       round_even(count(DISTINCT CASE WHEN churned = 1 THEN person END) * 100.0 / count(DISTINCT person), 1) AS churn_rate_pct
FROM labelled
GROUP BY CUBE (order_year, customer_state, payment_type, is_late)
HAVING count(*) > 0
""",
    order_fact=ORDER_FACT_SQL,
    customer_churn_table=CUSTOMER_CHURN_TABLE_SQL,
)
