"""Churn breakdowns over the customer table, and churn as of every month start."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.exprs import first_of_month, pct, round_half_even
from churnscope.functions.sqltext import with_views
from churnscope.functions.stats import count_share
from churnscope.operators.customers import CUSTOMER_CHURN_TABLE_SQL
from churnscope.operators.fact import ORDER_FACT_SQL
from churnscope.operators.customers import CHURN_DAYS, PERSON

# Average-order-value bands: label and sort order; a value on an edge
# belongs to the upper band.
VALUE_BANDS = (
    ("Low (<R$50)", 1),
    ("Medium (R$50-150)", 2),
    ("High (R$150-300)", 3),
    ("Premium (>R$300)", 4),
)


def churn_rate(customers: DataFrame, digits: int = 2) -> DataFrame:
    """Persons and their share per churn label."""
    return count_share(customers, ["churn_label"], digits)


def churn_by_state(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Churn split per state, each person in the state of their latest order.

    States are taken as spelled, NULL being one of its own. Of orders placed
    at the same moment the largest ``order_id`` decides.
    """
    latest = F.max_by("customer_state", F.struct("order_purchase_timestamp", "order_id"))
    home = fact.groupBy(F.col(PERSON).alias("_p")).agg(latest.alias("customer_state"))
    labelled = customers.select(PERSON, "churn_label").join(home, F.col(PERSON).eqNullSafe(F.col("_p")))
    return count_share(labelled, ["customer_state", "churn_label"], 2, within=["customer_state"])


def review_by_churn_status(customers: DataFrame) -> DataFrame:
    """Mean(2) of persons' average review per churn label, each person weighing
    the same; persons without a review are left out."""
    return (
        customers.where(F.col("avg_review").isNotNull())
        .groupBy("churn_label")
        .agg(
            round_half_even(F.avg("avg_review"), 2).alias("avg_review_score"),
            F.count(F.lit(1)).cast("long").alias("customers"),
        )
    )


def review_bucket(avg_review: F.Column) -> F.Column:
    """A mean review rounded to a whole score, halves to even (2.5 -> 2)."""
    return round_half_even(avg_review, 0).cast("int")


def churn_by_review_score(customers: DataFrame) -> DataFrame:
    """Churned / retained fractions within each rounded average-review bucket."""
    bucketed = customers.where(F.col("avg_review").isNotNull()).withColumn(
        "review_bucket", review_bucket(F.col("avg_review"))
    )
    return count_share(
        bucketed, ["review_bucket", "churn_label"], None, within=["review_bucket"], out_col="share"
    )


def churn_by_late_delivery(customers: DataFrame) -> DataFrame:
    """Churn split for persons ever delivered late versus never (unknown = on time)."""
    shares = count_share(customers, ["was_late", "churn_label"], 2, within=["was_late"])
    return shares.select(
        "was_late",
        "churn_label",
        F.when(F.col("was_late"), "Late Delivery").otherwise("On Time").alias("late_label"),
        "n",
        "pct",
    )


def value_band(avg_value: F.Column, edges: tuple[float, float, float] = (50, 150, 300)):
    """Band label and band order of an average order value."""
    low, mid, high = edges
    (l1, o1), (l2, o2), (l3, o3), (l4, o4) = VALUE_BANDS
    label = (
        F.when(avg_value < low, l1).when(avg_value < mid, l2).when(avg_value < high, l3).otherwise(l4)
    )
    order = (
        F.when(avg_value < low, o1).when(avg_value < mid, o2).when(avg_value < high, o3).otherwise(o4)
    )
    return label, order.cast("int")


def churn_by_value_band(
    customers: DataFrame, edges: tuple[float, float, float] = (50, 150, 300)
) -> DataFrame:
    """Churn split within bands of average order value; share(1) within band."""
    label, order = value_band(F.col("avg_order_value"), edges)
    banded = customers.where(F.col("avg_order_value").isNotNull()).select(
        label.alias("value_band"), order.alias("band_order"), "churn_label"
    )
    return count_share(
        banded, ["value_band", "band_order", "churn_label"], 1, within=["value_band"]
    ).select("value_band", "band_order", "churn_label", "n", "pct")


def churn_summary(customers: DataFrame) -> DataFrame:
    """One row: persons, churned and retained counts and shares, mean review per group."""
    ch = F.col("churned") == 1
    re = F.col("churned") == 0
    n = F.count(F.lit(1))
    return customers.agg(
        n.cast("long").alias("customers"),
        F.count_if(ch).cast("long").alias("churned"),
        F.count_if(re).cast("long").alias("retained"),
        pct(F.count_if(ch), n, 1).alias("churned_pct"),
        pct(F.count_if(re), n, 1).alias("retained_pct"),
        round_half_even(F.avg(F.when(ch, F.col("avg_review"))), 2).alias("avg_review_churned"),
        round_half_even(F.avg(F.when(re, F.col("avg_review"))), 2).alias("avg_review_retained"),
    )


def monthly_churn_snapshots(fact: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """The churn share recomputed as of midnight on the first of every month.

    Snapshots run from the month after the earliest purchase to the month
    after the latest. At snapshot s a person counts if they bought strictly
    before s, and has churned unless they bought in [s - days, s).

    Instead of pairing every person with every snapshot, each person is
    counted from the first snapshot after their first purchase (a running
    sum over the few snapshot rows), and each person-month's latest purchase
    marks the person active at the at most seven snapshots within ``days``
    after it; distinct (person, snapshot) pairs are then counted.
    """
    ts = F.col("order_purchase_timestamp")
    bounds = fact.agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"))
    snapshots = bounds.select(
        F.explode(
            F.sequence(
                F.add_months(first_of_month("_lo"), 1),
                F.add_months(first_of_month("_hi"), 1),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("snapshot_date")
    )
    # Persons enter at the first snapshot after their first purchase.
    entries = (
        fact.groupBy(PERSON)
        .agg(F.min(ts).alias("_first"))
        .groupBy(F.add_months(first_of_month("_first"), 1).alias("snapshot_date"))
        .agg(F.count(F.lit(1)).alias("_new"))
    )
    # A purchase at t keeps its person active at snapshots s with t < s <= t + days.
    # Within a month only the person's latest purchase matters (every snapshot
    # after the month is later than all of them, and the latest reaches
    # furthest), so the orders are first reduced to one row per person-month.
    horizon = (days // 28) + 2
    latest_in_month = fact.groupBy(PERSON, first_of_month(ts).alias("_month")).agg(
        F.max(ts).alias("_last")
    )
    active_pairs = (
        latest_in_month.select(
            PERSON,
            "_last",
            F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_k"),
        )
        .select(PERSON, "_last", F.add_months(first_of_month("_last"), F.col("_k")).alias("snapshot_date"))
        .where(
            F.col("snapshot_date").cast("timestamp_ntz")
            <= F.col("_last") + F.make_interval(days=F.lit(days))
        )
        .select(PERSON, "snapshot_date")
        .distinct()
    )
    active = active_pairs.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("_active"))
    running = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    per_snapshot = (
        snapshots.join(entries, "snapshot_date", "left")
        .join(active, "snapshot_date", "left")
        .select(
            "snapshot_date",
            F.sum(F.coalesce("_new", F.lit(0))).over(running).alias("customers"),
            F.coalesce("_active", F.lit(0)).alias("_active"),
        )
    )
    churned = F.col("customers") - F.col("_active")
    return per_snapshot.select(
        "snapshot_date",
        F.col("customers").cast("long").alias("customers"),
        churned.cast("long").alias("churned"),
        pct(churned, F.col("customers"), 2).alias("churn_rate_pct"),
    )


# Reference SQL (DuckDB, raw tables as views) stating what the queries return.


def _over_customers(body: str) -> str:
    return with_views(body, customer_churn_table=CUSTOMER_CHURN_TABLE_SQL)


CHURN_RATE_SQL = _over_customers(
    """
SELECT churn_label, count(*) AS n,
       round_even(count(*) * 100.0 / sum(count(*)) OVER (), 2) AS pct
FROM customer_churn_table GROUP BY churn_label
"""
)

CHURN_BY_STATE_SQL = with_views(
    """
SELECT customer_state, churn_label, count(*) AS n,
       round_even(count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY customer_state), 2) AS pct
FROM customer_churn_table c
JOIN (SELECT customer_unique_id AS person, customer_state FROM order_fact
      QUALIFY row_number() OVER (PARTITION BY customer_unique_id
                                 ORDER BY order_purchase_timestamp DESC, order_id DESC) = 1) h
  ON c.customer_unique_id IS NOT DISTINCT FROM h.person
GROUP BY customer_state, churn_label
""",
    order_fact=ORDER_FACT_SQL,
    customer_churn_table=CUSTOMER_CHURN_TABLE_SQL,
)

REVIEW_BY_CHURN_STATUS_SQL = _over_customers(
    """
SELECT churn_label, round_even(avg(avg_review), 2) AS avg_review_score, count(*) AS customers
FROM customer_churn_table WHERE avg_review IS NOT NULL GROUP BY churn_label
"""
)

CHURN_BY_REVIEW_SCORE_SQL = _over_customers(
    """
SELECT CAST(round_even(avg_review, 0) AS INTEGER) AS review_bucket, churn_label, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY CAST(round_even(avg_review, 0) AS INTEGER)) AS share
FROM customer_churn_table WHERE avg_review IS NOT NULL GROUP BY 1, 2
"""
)

CHURN_BY_LATE_DELIVERY_SQL = _over_customers(
    """
SELECT was_late, churn_label,
       CASE WHEN was_late THEN 'Late Delivery' ELSE 'On Time' END AS late_label,
       count(*) AS n,
       round_even(count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY was_late), 2) AS pct
FROM customer_churn_table GROUP BY was_late, churn_label
"""
)

CHURN_BY_VALUE_BAND_SQL = _over_customers(
    """
SELECT value_band, band_order, churn_label, count(*) AS n,
       round_even(count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY value_band), 1) AS pct
FROM (
    SELECT churn_label,
           CASE WHEN avg_order_value < 50 THEN 'Low (<R$50)'
                WHEN avg_order_value < 150 THEN 'Medium (R$50-150)'
                WHEN avg_order_value < 300 THEN 'High (R$150-300)'
                ELSE 'Premium (>R$300)' END AS value_band,
           CASE WHEN avg_order_value < 50 THEN 1 WHEN avg_order_value < 150 THEN 2
                WHEN avg_order_value < 300 THEN 3 ELSE 4 END AS band_order
    FROM customer_churn_table WHERE avg_order_value IS NOT NULL)
GROUP BY value_band, band_order, churn_label
"""
)

CHURN_SUMMARY_SQL = _over_customers(
    """
SELECT count(*) AS customers,
       count(*) FILTER (WHERE churned = 1) AS churned,
       count(*) FILTER (WHERE churned = 0) AS retained,
       round_even(count(*) FILTER (WHERE churned = 1) * 100.0 / count(*), 1) AS churned_pct,
       round_even(count(*) FILTER (WHERE churned = 0) * 100.0 / count(*), 1) AS retained_pct,
       round_even(avg(avg_review) FILTER (WHERE churned = 1), 2) AS avg_review_churned,
       round_even(avg(avg_review) FILTER (WHERE churned = 0), 2) AS avg_review_retained
FROM customer_churn_table
"""
)

MONTHLY_CHURN_SNAPSHOTS_SQL = with_views(
    """
SELECT s.snapshot_date, count(*) AS customers,
       count(*) FILTER (WHERE date_diff('microsecond', p.last_before,
                                        CAST(s.snapshot_date AS TIMESTAMP)) / 86400000000.0 > 180)
         AS churned,
       round_even(count(*) FILTER (WHERE date_diff('microsecond', p.last_before,
                                        CAST(s.snapshot_date AS TIMESTAMP)) / 86400000000.0 > 180)
                  * 100.0 / count(*), 2) AS churn_rate_pct
FROM (
    SELECT CAST(unnest(generate_series(
               date_trunc('month', min(order_purchase_timestamp)) + INTERVAL 1 MONTH,
               date_trunc('month', max(order_purchase_timestamp)) + INTERVAL 1 MONTH,
               INTERVAL 1 MONTH)) AS DATE) AS snapshot_date
    FROM order_fact) s
CROSS JOIN LATERAL (
    SELECT customer_unique_id, max(order_purchase_timestamp) AS last_before
    FROM order_fact f
    WHERE f.order_purchase_timestamp < CAST(s.snapshot_date AS TIMESTAMP)
    GROUP BY customer_unique_id) p
GROUP BY s.snapshot_date
""",
    order_fact=ORDER_FACT_SQL,
)
