"""Why customers are unhappy: sellers, review words, and payments that don't add up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.exprs import money, money_sum, pct, round_half_even, safe_div
from churnscope.functions.sqltext import with_views
from churnscope.operators.customers import CUSTOMER_CHURN_TABLE_SQL, PERSON
from churnscope.operators.fact import ORDER_FACT_SQL

# A letter with the letters and combining marks directly after it.
WORD = r"\p{L}[\p{L}\p{M}]*"


def payment_reconciliation(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders of the fact whose payments differ from their value, or where either is unknown.

    Rows that repeat an order's payment number are copies and count once.
    """
    single = payments.groupBy("order_id", "payment_sequential").agg(F.max(money("payment_value")).alias("_value"))
    paid = single.groupBy("order_id").agg(F.sum("_value").alias("_paid"))
    difference = F.col("_paid") - money("order_value")
    rows = fact.select("order_id", "order_value").join(paid, "order_id", "left")
    return rows.where(difference.isNull() | (difference != 0)).select(
        "order_id", "order_value", F.col("_paid").cast("double").alias("paid"), difference.cast("double").alias("difference")
    )


def complaint_words(reviews: DataFrame) -> DataFrame:
    """Per word: the bad (score 1 or 2) and good (4 or 5) reviews that use it.

    ``lift`` is the word's share among bad reviews over its share among good
    ones, NULL where that is undefined. Repeated reviews count once.
    """
    rated = reviews.where(F.col("review_comment_message").isNotNull() & F.col("review_score").isin(1, 2, 4, 5))
    rated = rated.select("review_id", "order_id", (F.col("review_score") <= 2).alias("_bad"), "review_comment_message")
    rated = rated.dropDuplicates(["review_id", "order_id"])
    found = F.regexp_extract_all(F.lower("review_comment_message"), F.lit(WORD), F.lit(0))
    words = rated.select("_bad", F.explode(F.array_distinct(found)).alias("word"))
    counts = words.groupBy("word").agg(
        F.count_if(F.col("_bad")).alias("bad_reviews"), F.count_if(~F.col("_bad")).alias("good_reviews")
    )
    all_bad = rated.select(F.count_if(F.col("_bad"))).scalar()
    all_good = rated.select(F.count_if(~F.col("_bad"))).scalar()
    lift = safe_div(safe_div(F.col("bad_reviews"), all_bad), safe_div(F.col("good_reviews"), all_good))
    return counts.select("word", "bad_reviews", "good_reviews", lift.alias("lift"))


def seller_scorecard(fact: DataFrame, customers: DataFrame, lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller: orders, revenue, late share, mean review, and churn among its buyers.

    An order of several sellers counts fully for each. Rows shrink to one per
    seller and order, then one per seller and person, before they meet the
    customer table, so a large seller is never one task's work.
    """
    sold = lines.groupBy("seller_id", "order_id").agg(money_sum("price").alias("_revenue"))
    orders = fact.select("order_id", PERSON, "is_late", "review_score")
    persons = sold.join(orders, "order_id").groupBy("seller_id", PERSON).agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum("_revenue").alias("_revenue"),
        F.count_if(F.col("is_late")).alias("_late"),
        F.count("is_late").alias("_timed"),
        F.sum("review_score").alias("_stars"),
        F.count("review_score").alias("_reviews"),
    )
    labels = customers.select(F.col(PERSON).alias("_p"), "churned")
    totals = persons.join(labels, F.col(PERSON).eqNullSafe(F.col("_p")), "left").groupBy("seller_id").agg(
        F.sum("_orders").alias("orders"),
        F.sum("_revenue").cast("double").alias("revenue"),
        pct(F.sum("_late"), F.sum("_timed"), 2).alias("late_pct"),
        round_half_even(safe_div(F.sum("_stars"), F.sum("_reviews")), 2).alias("avg_review"),
        F.count(F.lit(1)).alias("customers"),
        pct(F.sum("churned"), F.count(F.lit(1)), 2).alias("churned_pct"),
    )
    states = sellers.groupBy("seller_id").agg(F.min("seller_state").alias("seller_state"))
    return totals.join(states, "seller_id", "left").select(
        "seller_id", "seller_state", "orders", "revenue", "late_pct", "avg_review", "customers", "churned_pct"
    )


# Reference SQL (DuckDB, raw tables as views) stating what the queries return.

PAYMENT_RECONCILIATION_SQL = with_views(
    """
SELECT order_id, order_value, CAST(paid AS DOUBLE) AS paid,
       CAST(paid - CAST(order_value AS DECIMAL(28, 2)) AS DOUBLE) AS difference
FROM order_fact
LEFT JOIN (SELECT order_id, sum(CAST(payment_value AS DECIMAL(18, 2))) AS paid
           FROM (SELECT DISTINCT ON (order_id, payment_sequential) * FROM order_payments) GROUP BY 1) USING (order_id)
WHERE (paid - CAST(order_value AS DECIMAL(28, 2))) IS DISTINCT FROM 0
""",
    order_fact=ORDER_FACT_SQL,
)

COMPLAINT_WORDS_SQL = r"""
WITH rated AS (
    SELECT DISTINCT ON (review_id, order_id) review_score <= 2 AS bad, review_comment_message AS message
    FROM order_reviews WHERE review_comment_message IS NOT NULL AND review_score IN (1, 2, 4, 5)
), words AS (
    SELECT bad, unnest(list_distinct(regexp_extract_all(lower(message), '\p{L}[\p{L}\p{M}]*'))) AS word FROM rated
), totals AS (SELECT count(*) FILTER (bad) AS bad, count(*) FILTER (NOT bad) AS good FROM rated)
SELECT word, count(*) FILTER (w.bad) AS bad_reviews, count(*) FILTER (NOT w.bad) AS good_reviews,
       (count(*) FILTER (w.bad) / nullif(any_value(t.bad), 0))
       / nullif(count(*) FILTER (NOT w.bad) / nullif(any_value(t.good), 0), 0) AS lift
FROM words w CROSS JOIN totals t GROUP BY word
"""

SELLER_SCORECARD_SQL = with_views(
    """
WITH sold AS (SELECT seller_id, order_id, sum(price) AS revenue FROM order_lines GROUP BY 1, 2),
joined AS (
    SELECT s.seller_id, s.revenue, f.is_late, f.review_score, f.customer_unique_id, c.churned
    FROM sold s JOIN order_fact f USING (order_id)
    LEFT JOIN customer_churn_table c ON c.customer_unique_id IS NOT DISTINCT FROM f.customer_unique_id
)
SELECT j.seller_id, (SELECT min(seller_state) FROM sellers x WHERE x.seller_id = j.seller_id) AS seller_state,
       count(*) AS orders, coalesce(sum(revenue), 0) AS revenue,
       round_even(100 * count(*) FILTER (is_late) / nullif(count(is_late), 0), 2) AS late_pct,
       round_even(avg(review_score), 2) AS avg_review,
       count(DISTINCT coalesce(customer_unique_id, '')) AS customers,
       round_even(100 * count(DISTINCT coalesce(customer_unique_id, '')) FILTER (churned = 1)
                  / count(DISTINCT coalesce(customer_unique_id, '')), 2) AS churned_pct
FROM joined j GROUP BY j.seller_id
""",
    order_fact=ORDER_FACT_SQL,
    customer_churn_table=CUSTOMER_CHURN_TABLE_SQL,
)
