"""Per-person rollup with the inactivity churn label, and customer statistics.

A person is ``customer_unique_id``; orders without a buyers row share the
NULL id and form one person. All per-person work is ``groupBy`` aggregation,
which Spark combines map-side, so a person holding a large share of the
orders does not end up as one oversized task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.exprs import (
    MICROS_PER_DAY,
    days_between,
    is_true,
    micros_between,
    money,
    pct,
    round_half_even,
    safe_div,
)
from churnscope.functions.ranking import global_rank
from churnscope.functions.sqltext import with_views
from churnscope.functions.stats import count_share, group_median, histogram
from churnscope.operators.fact import ORDER_FACT_SQL

CHURN_DAYS = 180
PERSON = "customer_unique_id"

CUSTOMER_COLUMNS = (
    "customer_unique_id",
    "total_orders",
    "total_spent",
    "avg_order_value",
    "first_order",
    "last_order",
    "avg_review",
    "customer_type",
    "days_since_last_order",
    "churned",
    "churn_label",
    "avg_delay",
    "was_late",
)


def latest_purchase(fact: DataFrame):
    """The latest purchase timestamp of the fact, as a scalar column."""
    return fact.select(F.max("order_purchase_timestamp")).scalar()


def customer_rollup(fact: DataFrame) -> DataFrame:
    """Per person: order count, spend, mean order value, first and last
    purchase, mean review, delivery profile and one-time / repeat type."""
    delay_us = micros_between("order_estimated_delivery_date", "order_delivered_customer_date")
    rolled = fact.groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(money("order_value")).alias("_spent"),
        F.count("order_value").alias("_valued"),
        F.min("order_purchase_timestamp").alias("first_order"),
        F.max("order_purchase_timestamp").alias("last_order"),
        F.avg("review_score").alias("avg_review"),
        F.sum(delay_us).alias("_delay_us"),
        F.count(delay_us).alias("_delays"),
        F.bool_or("is_late").alias("_late"),
    )
    return rolled.select(
        PERSON,
        F.col("total_orders").cast("long").alias("total_orders"),
        F.coalesce(F.col("_spent").cast("double"), F.lit(0.0)).alias("total_spent"),
        safe_div(F.col("_spent"), F.col("_valued")).alias("avg_order_value"),
        "first_order",
        "last_order",
        F.col("avg_review").cast("double").alias("avg_review"),
        F.when(F.col("total_orders") == 1, "One-Time").otherwise("Repeat").alias("customer_type"),
        (F.col("_delay_us") / F.col("_delays") / F.lit(MICROS_PER_DAY)).alias("avg_delay"),
        is_true("_late").alias("was_late"),
    )


def churn_flags(days_since: F.Column, days: int = CHURN_DAYS) -> tuple[F.Column, F.Column]:
    """``churned`` (1 if strictly more than ``days`` inactive, else 0) and its label."""
    churned = F.when(days_since > F.lit(days), 1).otherwise(0).cast("int")
    label = F.when(churned == 1, "Churned").otherwise("Retained")
    return churned, label


def churn_labels(rollup: DataFrame, as_of, days: int = CHURN_DAYS) -> DataFrame:
    """Add days since the last order as of ``as_of`` (a timestamp or a scalar
    column) and the churn flag and label to a per-person rollup."""
    as_of_col = as_of if isinstance(as_of, F.Column) else F.lit(as_of).cast("timestamp_ntz")
    since = days_between(F.col("last_order"), as_of_col)
    churned, label = churn_flags(F.col("days_since_last_order"), days)
    return (
        rollup.withColumn("days_since_last_order", since)
        .withColumn("churned", churned)
        .withColumn("churn_label", label)
    )


def customer_churn_table(fact: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """One row per person with lifetime totals, churn label and delivery profile.

    ``as_of`` is the latest purchase in the fact; a person has churned when
    strictly more than ``days`` fractional days passed between their last
    purchase and it. ``was_late`` is true if any order was late, unknown
    delivery counting as on time.
    """
    return churn_labels(customer_rollup(fact), latest_purchase(fact), days).select(
        *CUSTOMER_COLUMNS
    )


def customer_type_share(customers: DataFrame, digits: int = 2) -> DataFrame:
    """Persons and their share per customer type (One-Time / Repeat)."""
    return count_share(customers, ["customer_type"], digits)


def purchase_frequency(customers: DataFrame, max_orders: int = 10) -> DataFrame:
    """Persons per order count up to ``max_orders``; the share is of the persons kept."""
    kept = customers.where(F.col("total_orders") <= max_orders)
    return count_share(kept, ["total_orders"], 1)


def days_to_second_order(fact: DataFrame) -> DataFrame:
    """Days between each person's two earliest purchases, kept when positive.

    The two smallest timestamps are taken as a multiset, so a person whose
    first two orders share a timestamp has a gap of 0 and is left out. Done
    with two aggregations and a join rather than a per-person sorted window,
    so a person with very many orders never sits in one task.
    """
    ts = F.col("order_purchase_timestamp")
    firsts = fact.groupBy(F.col(PERSON).alias("_p")).agg(F.min(ts).alias("_first"))
    joined = (
        fact.select(PERSON, ts)
        .join(firsts, F.col(PERSON).eqNullSafe(F.col("_p")))
        .select(PERSON, ts, "_first")
    )
    per_person = joined.groupBy(PERSON, "_first").agg(
        F.count_if(ts == F.col("_first")).alias("_at_first"),
        F.min(F.when(ts > F.col("_first"), ts)).alias("_second"),
    )
    gap = days_between(F.col("_first"), F.col("_second"))
    return per_person.where((F.col("_at_first") == 1) & F.col("_second").isNotNull()).select(
        PERSON, gap.alias("days_to_second")
    )


def repeat_gap_distribution(fact: DataFrame) -> DataFrame:
    """Whole days between consecutive orders of a person, counted over all persons.

    ``share_within`` is the share of gaps of at most ``gap_days``. Orders at
    the same moment leave no gap. All orders are ranked in one distributed
    sort and joined with their successor, so that no person's orders need to
    fit one task.
    """
    ts = F.col("order_purchase_timestamp")
    moments = fact.select(PERSON, ts).distinct()
    ranked = global_rank(moments, [F.col(PERSON).asc_nulls_last(), ts.asc()], "_r")
    later = ranked.select((F.col("_r") - 1).alias("_r"), F.col(PERSON).alias("_p"), ts.alias("_next"))
    pairs = ranked.join(later, "_r").where(F.col(PERSON).eqNullSafe(F.col("_p")))
    days = F.floor(micros_between(ts, F.col("_next")) / F.lit(MICROS_PER_DAY)).cast("int")
    counts = pairs.groupBy(days.alias("gap_days")).agg(F.count(F.lit(1)).cast("long").alias("gaps"))
    # One row per day of the data's span at most.
    upto = Window.orderBy("gap_days").rowsBetween(Window.unboundedPreceding, 0)
    every = Window.orderBy("gap_days").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return counts.withColumn("share_within", F.sum("gaps").over(upto) / F.sum("gaps").over(every))


def second_order_stats(gaps: DataFrame) -> DataFrame:
    """Count, mean(1) and exact median(1) of the days to second order, uncapped."""
    median = group_median(gaps, "days_to_second").select(F.max("median")).scalar()
    return gaps.agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        round_half_even(F.avg("days_to_second"), 1).alias("mean_days"),
        round_half_even(median, 1).alias("median_days"),
    )


def second_order_histogram(gaps: DataFrame, max_days: float = 365, bins: int = 30) -> DataFrame:
    """Histogram of gaps up to ``max_days``, with the uncapped median on every row."""
    capped = gaps.where(F.col("days_to_second") <= F.lit(max_days))
    hist = histogram(capped, "days_to_second", bins)
    median = group_median(gaps, "days_to_second").select("median").scalar()
    return hist.withColumn("median_days", median)


def revenue_by_customer_type(customers: DataFrame) -> DataFrame:
    """Persons, revenue(0), mean spend(2) and revenue share(1) per customer type.

    The share is computed from the rounded totals.
    """
    per_type = customers.groupBy("customer_type").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        round_half_even(F.sum(money("total_spent")), 0).alias("total_revenue"),
        round_half_even(F.avg("total_spent"), 2).alias("avg_spent"),
    )
    total = per_type.select(F.sum("total_revenue")).scalar()
    return per_type.withColumn(
        "revenue_pct",
        round_half_even(safe_div(F.col("total_revenue"), total) * F.lit(100.0), 1),
    )


def customer_summary(customers: DataFrame) -> DataFrame:
    """One row: persons, one-time and repeat counts, repeat rate, most orders, mean spend by type."""
    one = F.col("customer_type") == "One-Time"
    rep = F.col("customer_type") == "Repeat"
    return customers.agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.count_if(one).cast("long").alias("one_time_buyers"),
        F.count_if(rep).cast("long").alias("repeat_buyers"),
        pct(F.count_if(rep), F.count(F.lit(1)), 2).alias("repeat_rate_pct"),
        F.max("total_orders").cast("long").alias("max_orders"),
        round_half_even(F.avg(F.when(one, F.col("total_spent"))), 2).alias("avg_spent_one_time"),
        round_half_even(F.avg(F.when(rep, F.col("total_spent"))), 2).alias("avg_spent_repeat"),
    )


def loyalty_uplift(customers: DataFrame, target_rate: float = 0.08) -> DataFrame:
    """Extra repeat buyers and revenue if the repeat rate rose to ``target_rate``.

    Inputs come from the data: the current repeat rate and the mean spend of
    repeat and one-time buyers. Rounding happens only at the end; both
    results are negative when the current rate is already above target.
    """
    rep = F.col("customer_type") == "Repeat"
    one = F.col("customer_type") == "One-Time"
    base = customers.agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        safe_div(F.count_if(rep), F.count(F.lit(1))).alias("current_rate"),
        F.avg(F.when(rep, F.col("total_spent"))).alias("_rep"),
        F.avg(F.when(one, F.col("total_spent"))).alias("_one"),
    )
    extra = F.col("customers") * (F.lit(float(target_rate)) - F.col("current_rate"))
    return base.select(
        "customers",
        "current_rate",
        F.lit(float(target_rate)).alias("target_rate"),
        round_half_even(extra, 0).alias("additional_repeats"),
        round_half_even(extra * (F.col("_rep") - F.col("_one")), 0).alias("revenue_uplift"),
    )


# Reference SQL (DuckDB, raw tables as views) stating what the queries return.

_CUSTOMER_TABLE_BODY = """
SELECT customer_unique_id, total_orders, total_spent, avg_order_value, first_order,
       last_order, avg_review, customer_type, days_since_last_order,
       CAST(CASE WHEN days_since_last_order > 180 THEN 1 ELSE 0 END AS INTEGER) AS churned,
       CASE WHEN days_since_last_order > 180 THEN 'Churned' ELSE 'Retained' END AS churn_label,
       avg_delay, was_late
FROM (
    SELECT customer_unique_id,
           count(*) AS total_orders,
           CAST(coalesce(sum(CAST(order_value AS DECIMAL(28,2))), 0) AS DOUBLE) AS total_spent,
           avg(order_value) AS avg_order_value,
           min(order_purchase_timestamp) AS first_order,
           max(order_purchase_timestamp) AS last_order,
           avg(review_score) AS avg_review,
           CASE WHEN count(*) = 1 THEN 'One-Time' ELSE 'Repeat' END AS customer_type,
           date_diff('microsecond', max(order_purchase_timestamp),
                     (SELECT max(order_purchase_timestamp) FROM order_fact)) / 86400000000.0
             AS days_since_last_order,
           avg(delivery_delay) AS avg_delay,
           coalesce(bool_or(is_late), false) AS was_late
    FROM order_fact GROUP BY customer_unique_id
)
"""


def customer_table_sql(order_fact_sql: str) -> str:
    """Reference SQL of the customer table over a given order-fact SQL."""
    return with_views(_CUSTOMER_TABLE_BODY, order_fact=order_fact_sql)


CUSTOMER_CHURN_TABLE_SQL = customer_table_sql(ORDER_FACT_SQL)

CUSTOMER_TYPE_SHARE_SQL = with_views(
    """
SELECT customer_type, count(*) AS n,
       round_even(count(*) * 100.0 / sum(count(*)) OVER (), 2) AS pct
FROM customer_churn_table GROUP BY customer_type
""",
    customer_churn_table=CUSTOMER_CHURN_TABLE_SQL,
)

PURCHASE_FREQUENCY_SQL = with_views(
    """
SELECT total_orders, count(*) AS n,
       round_even(count(*) * 100.0 / sum(count(*)) OVER (), 1) AS pct
FROM customer_churn_table WHERE total_orders <= 10 GROUP BY total_orders
""",
    customer_churn_table=CUSTOMER_CHURN_TABLE_SQL,
)

REPEAT_GAP_DISTRIBUTION_SQL = with_views(
    """
SELECT gap_days, gaps, sum(gaps) OVER (ORDER BY gap_days) / sum(gaps) OVER () AS share_within
FROM (
    SELECT CAST(floor(gap / 86400000000) AS INTEGER) AS gap_days, count(*) AS gaps
    FROM (SELECT date_diff('microsecond', order_purchase_timestamp,
                           lead(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id
                                                                ORDER BY order_purchase_timestamp)) AS gap
          FROM order_fact)
    WHERE gap > 0 GROUP BY 1)
""",
    order_fact=ORDER_FACT_SQL,
)

DAYS_TO_SECOND_ORDER_SQL = with_views(
    """
SELECT customer_unique_id,
       date_diff('microsecond', first_ts, second_ts) / 86400000000.0 AS days_to_second
FROM (
    SELECT customer_unique_id,
           max(CASE WHEN rn = 1 THEN order_purchase_timestamp END) AS first_ts,
           max(CASE WHEN rn = 2 THEN order_purchase_timestamp END) AS second_ts
    FROM (
        SELECT customer_unique_id, order_purchase_timestamp,
               row_number() OVER (PARTITION BY customer_unique_id
                                  ORDER BY order_purchase_timestamp) AS rn
        FROM order_fact)
    WHERE rn <= 2 GROUP BY customer_unique_id)
WHERE second_ts > first_ts
""",
    order_fact=ORDER_FACT_SQL,
)

SECOND_ORDER_STATS_SQL = with_views(
    """
SELECT count(*) AS customers,
       round_even(avg(days_to_second), 1) AS mean_days,
       round_even(quantile_cont(days_to_second, 0.5), 1) AS median_days
FROM days_to_second_order
""",
    days_to_second_order=DAYS_TO_SECOND_ORDER_SQL,
)

SECOND_ORDER_HISTOGRAM_SQL = with_views(
    """
SELECT b.bin, s.lo + b.bin * s.width AS bin_center, coalesce(c.n, 0) AS n, s.median_days
FROM (SELECT min(days_to_second) AS lo,
             CASE WHEN max(days_to_second) = min(days_to_second) THEN 0.0
                  ELSE (max(days_to_second) - min(days_to_second)) / 29 END AS width,
             CASE WHEN max(days_to_second) = min(days_to_second) THEN 1 ELSE 30 END AS nb,
             (SELECT quantile_cont(days_to_second, 0.5) FROM days_to_second_order) AS median_days
      FROM days_to_second_order WHERE days_to_second <= 365 HAVING count(*) > 0) s
CROSS JOIN LATERAL (SELECT CAST(range AS INTEGER) AS bin FROM range(s.nb)) b
LEFT JOIN (
    SELECT CASE WHEN s2.width = 0 THEN 0
                ELSE CAST(ceil((d.days_to_second - s2.lo) / s2.width - 0.5) AS INTEGER) END AS bin,
           count(*) AS n
    FROM days_to_second_order d,
         (SELECT min(days_to_second) AS lo,
                 CASE WHEN max(days_to_second) = min(days_to_second) THEN 0.0
                      ELSE (max(days_to_second) - min(days_to_second)) / 29 END AS width
          FROM days_to_second_order WHERE days_to_second <= 365) s2
    WHERE d.days_to_second <= 365 GROUP BY 1) c ON c.bin = b.bin
""",
    days_to_second_order=DAYS_TO_SECOND_ORDER_SQL,
)

REVENUE_BY_CUSTOMER_TYPE_SQL = with_views(
    """
SELECT customer_type, customers, total_revenue, avg_spent,
       round_even(total_revenue * 100.0 / nullif(sum(total_revenue) OVER (), 0), 1) AS revenue_pct
FROM (
    SELECT customer_type, count(*) AS customers,
           round_even(CAST(sum(CAST(total_spent AS DECIMAL(28,2))) AS DOUBLE), 0) AS total_revenue,
           round_even(avg(total_spent), 2) AS avg_spent
    FROM customer_churn_table GROUP BY customer_type)
""",
    customer_churn_table=CUSTOMER_CHURN_TABLE_SQL,
)

CUSTOMER_SUMMARY_SQL = with_views(
    """
SELECT count(*) AS customers,
       count(*) FILTER (WHERE customer_type = 'One-Time') AS one_time_buyers,
       count(*) FILTER (WHERE customer_type = 'Repeat') AS repeat_buyers,
       round_even(count(*) FILTER (WHERE customer_type = 'Repeat') * 100.0 / count(*), 2)
         AS repeat_rate_pct,
       max(total_orders) AS max_orders,
       round_even(avg(total_spent) FILTER (WHERE customer_type = 'One-Time'), 2) AS avg_spent_one_time,
       round_even(avg(total_spent) FILTER (WHERE customer_type = 'Repeat'), 2) AS avg_spent_repeat
FROM customer_churn_table
""",
    customer_churn_table=CUSTOMER_CHURN_TABLE_SQL,
)

LOYALTY_UPLIFT_SQL = with_views(
    """
SELECT customers, current_rate, 0.08 AS target_rate,
       round_even(customers * (0.08 - current_rate), 0) AS additional_repeats,
       round_even(customers * (0.08 - current_rate) * (rep - one), 0) AS revenue_uplift
FROM (
    SELECT count(*) AS customers,
           count(*) FILTER (WHERE customer_type = 'Repeat') / count(*) AS current_rate,
           avg(total_spent) FILTER (WHERE customer_type = 'Repeat') AS rep,
           avg(total_spent) FILTER (WHERE customer_type = 'One-Time') AS one
    FROM customer_churn_table)
""",
    customer_churn_table=CUSTOMER_CHURN_TABLE_SQL,
)
