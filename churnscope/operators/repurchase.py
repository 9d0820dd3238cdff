"""When persons buy again, and what: the basis of replenishment and win-back mails.

A person's purchases are put in order by one distributed sort of all of them,
not by a window per person, so a person with very many orders never has to fit
one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.exprs import MICROS_PER_DAY, days_between, micros_between, money_sum, ntz_literal, pct
from churnscope.functions.ranking import exact_quantiles, global_rank
from churnscope.functions.sqltext import with_views
from churnscope.operators.customers import PERSON, customer_churn_table, customer_table_sql, latest_purchase
from churnscope.operators.fact import CATEGORY_TRANSLATION_SQL, DELIVERED, ORDER_FACT_SQL, category_translation, delivered_orders
from churnscope.operators.rfm import rfm_segmentation, rfm_segmentation_sql

MOMENT = "order_purchase_timestamp"

# Days after the purchase and what the mail is for. The last goes only to
# persons who have not bought again.
POST_PURCHASE_MAILS = (
    (3, "Confirm satisfaction"),
    (7, "Drive product discovery"),
    (21, "Trigger repeat need"),
    (45, "Convert to repeat buyer"),
    (90, "Prevent full churn"),
)


def with_next_moment(purchases: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct ``keys`` and purchase moments, each with the next later ``next_moment``
    of the same keys (NULL after the last)."""
    moments = purchases.select(*keys, MOMENT).distinct()
    ranked = global_rank(moments, [*(F.col(k).asc_nulls_last() for k in keys), F.col(MOMENT).asc()], "_r")
    later = ranked.select((F.col("_r") - 1).alias("_r"), F.struct(*keys).alias("_of"), F.col(MOMENT).alias("_next"))
    same = F.struct(*keys).eqNullSafe(F.col("_of"))
    return ranked.join(later, "_r", "left").select(*keys, MOMENT, F.when(same, F.col("_next")).alias("next_moment"))


def category_purchases(
    orders: DataFrame,
    buyers: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    category_names: DataFrame,
    status: str = DELIVERED,
) -> DataFrame:
    """Distinct ``category``, person and purchase moment of the orders with ``status``.

    Several lines, or orders at the same moment, are one purchase. Orders of
    unknown persons are left out; lines without a category keep NULL.
    """
    people = buyers.where(F.col(PERSON).isNotNull()).select("customer_id", PERSON)
    known = delivered_orders(orders, status).join(people, "customer_id").select("order_id", PERSON, MOMENT)
    categories = category_translation(products, category_names).select("product_id", "category")
    bought = lines.select("order_id", "product_id").distinct().join(categories, "product_id", "left")
    return known.join(bought, "order_id").select("category", PERSON, MOMENT).distinct()


def category_repurchase(purchases: DataFrame) -> DataFrame:
    """Per category of ``category_purchases``: persons, those who bought it again,
    and the exact median of the days between one purchase of it and the next."""
    persons = purchases.groupBy("category", PERSON).agg(F.count(F.lit(1)).alias("_times"))
    counts = persons.groupBy("category").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_times") > 1).alias("repeat_customers")
    )
    gaps = with_next_moment(purchases, ["category", PERSON]).where(F.col("next_moment").isNotNull())
    gaps = gaps.select("category", days_between(MOMENT, "next_moment").alias("_days"))
    medians = exact_quantiles(gaps, "_days", [0.5], ["category"])
    medians = medians.select(F.col("category").alias("_c"), F.col("value").alias("median_days"))
    return counts.join(medians, F.col("category").eqNullSafe(F.col("_c")), "left").select(
        "category",
        "customers",
        "repeat_customers",
        pct(F.col("repeat_customers"), F.col("customers"), 2).alias("repeat_pct"),
        "median_days",
    )


def next_order_categories(purchases: DataFrame) -> DataFrame:
    """Which categories persons buy in the purchase after one with ``category``.

    ``pct`` is of the persons who bought ``category`` and bought anything
    later. A purchase's categories meet only those of the next one.
    """
    steps = with_next_moment(purchases, [PERSON]).where(F.col("next_moment").isNotNull())
    first = purchases.join(steps, [PERSON, MOMENT]).select(PERSON, "category", "next_moment")
    second = purchases.select(PERSON, F.col(MOMENT).alias("next_moment"), F.col("category").alias("next_category"))
    pairs = first.join(second, [PERSON, "next_moment"]).select("category", "next_category", PERSON).distinct()
    base = first.select("category", PERSON).distinct().groupBy(F.col("category").alias("_c")).agg(F.count(F.lit(1)).alias("_all"))
    counts = pairs.groupBy("category", "next_category").agg(F.count(F.lit(1)).alias("customers"))
    return counts.join(base, F.col("category").eqNullSafe(F.col("_c"))).select(
        "category", "next_category", "customers", pct(F.col("customers"), F.col("_all"), 2).alias("pct")
    )


def repurchase_survival(fact: DataFrame) -> DataFrame:
    """Chance of having bought again within ``day`` days (Kaplan-Meier estimate).

    A person who hasn't returned counts as at risk only up to the latest
    purchase of the data, so recent buyers don't lower the estimate. One row
    per day on which somebody returned.
    """
    ts = F.col(MOMENT)
    firsts = fact.groupBy(F.col(PERSON).alias("_p")).agg(F.min(ts).alias("_first"))
    joined = fact.select(PERSON, ts).join(firsts, F.col(PERSON).eqNullSafe(F.col("_p")))
    persons = joined.groupBy(PERSON, "_first").agg(F.min(F.when(ts > F.col("_first"), ts)).alias("_next"))
    until = F.coalesce(F.col("_next"), latest_purchase(fact))
    day = F.floor(micros_between(F.col("_first"), until) / F.lit(MICROS_PER_DAY)).cast("int")
    days = persons.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("_persons"), F.count("_next").alias("returned"))
    # One row for each day of the data's span, so these windows stay small.
    days = days.withColumn("at_risk", F.sum("_persons").over(Window.orderBy(F.desc("day"))))
    stay = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("day"))
    return days.withColumn("returned_share", 1 - stay).where("returned > 0").select("day", "at_risk", "returned", "returned_share")


def segment_backtest(fact: DataFrame, cutoff: dt.datetime | str = dt.datetime(2018, 1, 1), days: int = 180) -> DataFrame:
    """Who bought within ``days`` after ``cutoff``, per segment as known at ``cutoff``.

    Segments come from the orders before ``cutoff`` alone.
    """
    ts, cut = F.col(MOMENT), ntz_literal(cutoff)
    segments = rfm_segmentation(customer_churn_table(fact.where(ts < cut))).select(PERSON, "segment")
    later = fact.where((ts >= cut) & (ts < cut + F.make_dt_interval(F.lit(days))))
    later = later.groupBy(F.col(PERSON).alias("_p")).agg(money_sum("order_value").alias("_revenue"), F.lit(1).alias("_back"))
    found = segments.join(later, F.col(PERSON).eqNullSafe(F.col("_p")), "left").groupBy("segment")
    found = found.agg(
        F.count(F.lit(1)).alias("customers"), F.count("_back").alias("returned"), money_sum("_revenue").cast("double").alias("later_revenue")
    )
    return found.select(
        "segment", "customers", "returned", pct(F.col("returned"), F.col("customers"), 2).alias("return_pct"), "later_revenue"
    )


def post_purchase_mails(fact: DataFrame, mails: tuple[tuple[int, str], ...] = POST_PURCHASE_MAILS) -> DataFrame:
    """The mails due after each order of a known person, up to the data's latest purchase.

    The last of ``mails`` is left out if the person bought again before its
    send date began.
    """
    known = fact.where(F.col(PERSON).isNotNull()).select("order_id", PERSON, MOMENT)
    rows = known.join(with_next_moment(known, [PERSON]), [PERSON, MOMENT])
    plan = F.array(*[F.struct(F.lit(day).alias("email_day"), F.lit(goal).alias("goal")) for day, goal in mails])
    rows = rows.select("*", F.inline(plan)).withColumn("send_date", F.date_add(F.col(MOMENT).cast("date"), F.col("email_day")))
    returned = F.coalesce(F.col("next_moment") < F.col("send_date").cast("timestamp_ntz"), F.lit(False))
    rows = rows.where((F.col("email_day") != max(day for day, _ in mails)) | ~returned)
    rows = rows.where(F.col("send_date") <= latest_purchase(fact).cast("date"))
    return rows.select("order_id", "email_day", PERSON, "send_date", "goal")


# Reference SQL (DuckDB, raw tables as views) stating what the queries return.

PURCHASES_SQL = """
SELECT DISTINCT t.category, b.customer_unique_id AS person, o.order_purchase_timestamp AS ts
FROM shop_orders o
JOIN buyers b ON b.customer_id = o.customer_id AND b.customer_unique_id IS NOT NULL
JOIN order_lines l ON l.order_id = o.order_id
LEFT JOIN category_translation t ON t.product_id = l.product_id
WHERE o.order_status = 'delivered'
"""

CATEGORY_REPURCHASE_SQL = with_views(
    """
SELECT category, count(DISTINCT person) AS customers,
       count(DISTINCT CASE WHEN gap IS NOT NULL THEN person END) AS repeat_customers,
       round_even(count(DISTINCT CASE WHEN gap IS NOT NULL THEN person END) / count(DISTINCT person) * 100, 2) AS repeat_pct,
       median(gap) AS median_days
FROM (SELECT category, person,
             date_diff('microsecond', ts, lead(ts) OVER (PARTITION BY category, person ORDER BY ts)) / 86400000000 AS gap
      FROM purchases)
GROUP BY category
""",
    category_translation=CATEGORY_TRANSLATION_SQL,
    purchases=PURCHASES_SQL,
)

NEXT_CATEGORIES_BODY = """
WITH steps AS (
    SELECT person, ts, lead(ts) OVER (PARTITION BY person ORDER BY ts) AS next_ts
    FROM (SELECT DISTINCT person, ts FROM purchases)
), firsts AS (
    SELECT p.category, p.person, s.next_ts
    FROM purchases p JOIN steps s ON s.person = p.person AND s.ts = p.ts
    WHERE s.next_ts IS NOT NULL
), base AS (SELECT category, count(DISTINCT person) AS persons FROM firsts GROUP BY category)
SELECT f.category, n.category AS next_category, count(DISTINCT f.person) AS customers,
       round_even(count(DISTINCT f.person) / any_value(b.persons) * 100, 2) AS pct
FROM firsts f
JOIN purchases n ON n.person = f.person AND n.ts = f.next_ts
JOIN base b ON b.category IS NOT DISTINCT FROM f.category
GROUP BY f.category, n.category
"""

NEXT_ORDER_CATEGORIES_SQL = with_views(
    NEXT_CATEGORIES_BODY,
    category_translation=CATEGORY_TRANSLATION_SQL,
    purchases=PURCHASES_SQL,
)

REPURCHASE_SURVIVAL_SQL = with_views(
    """
WITH persons AS (
    SELECT f.first, min(o.order_purchase_timestamp) FILTER (o.order_purchase_timestamp > f.first) AS next
    FROM order_fact o
    JOIN (SELECT customer_unique_id, min(order_purchase_timestamp) AS first FROM order_fact GROUP BY 1) f
      ON f.customer_unique_id IS NOT DISTINCT FROM o.customer_unique_id
    GROUP BY f.customer_unique_id, f.first
), observed AS (
    SELECT next IS NOT NULL AS back,
           CAST(date_diff('microsecond', first, coalesce(next, (SELECT max(order_purchase_timestamp) FROM order_fact)))
                // 86400000000 AS INTEGER) AS day
    FROM persons
), days AS (
    SELECT d.day, (SELECT count(*) FROM observed o WHERE o.day >= d.day) AS at_risk, count(*) AS returned
    FROM observed d WHERE back GROUP BY d.day
)
SELECT day, at_risk, returned, 1 - product(1 - returned / at_risk) OVER (ORDER BY day) AS returned_share FROM days
""",
    order_fact=ORDER_FACT_SQL,
)

SEGMENT_BACKTEST_SQL = with_views(
    """
SELECT s.segment, count(*) AS customers, count(l.orders) AS returned,
       round_even(count(l.orders) / count(*) * 100, 2) AS return_pct, coalesce(sum(l.revenue), 0) AS later_revenue
FROM segments s
LEFT JOIN (SELECT customer_unique_id, count(*) AS orders, sum(order_value) AS revenue FROM order_fact
           WHERE order_purchase_timestamp >= TIMESTAMP '2018-01-01' AND order_purchase_timestamp < TIMESTAMP '2018-06-30'
           GROUP BY 1) l ON l.customer_unique_id IS NOT DISTINCT FROM s.customer_unique_id
GROUP BY s.segment
""",
    order_fact=ORDER_FACT_SQL,
    segments=rfm_segmentation_sql(
        customer_table_sql(ORDER_FACT_SQL.rstrip() + "\n  AND o.order_purchase_timestamp < TIMESTAMP '2018-01-01 00:00:00'")
    ),
)

POST_PURCHASE_MAILS_SQL = with_views(
    """
SELECT o.order_id, m.email_day, o.customer_unique_id,
       CAST(o.order_purchase_timestamp AS DATE) + m.email_day AS send_date, m.goal
FROM order_fact o
CROSS JOIN (VALUES (3, 'Confirm satisfaction'), (7, 'Drive product discovery'), (21, 'Trigger repeat need'),
                   (45, 'Convert to repeat buyer'), (90, 'Prevent full churn')) m(email_day, goal)
WHERE o.customer_unique_id IS NOT NULL
  AND CAST(o.order_purchase_timestamp AS DATE) + m.email_day
      <= (SELECT CAST(max(order_purchase_timestamp) AS DATE) FROM order_fact)
  AND (m.email_day <> 90 OR NOT EXISTS (
      SELECT 1 FROM order_fact n
      WHERE n.customer_unique_id = o.customer_unique_id
        AND n.order_purchase_timestamp > o.order_purchase_timestamp
        AND n.order_purchase_timestamp < CAST(CAST(o.order_purchase_timestamp AS DATE) + 90 AS TIMESTAMP)))
""",
    order_fact=ORDER_FACT_SQL,
)
