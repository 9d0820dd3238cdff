"""The order-level fact table and the product category lookup.

The fact has one row per delivered order with its buyer, value, item count,
first payment type, first review and delivery delay. Lines, payments and
reviews are aggregated to one row per order *before* they are joined, so the
joins never fan out and each big table is shuffled once on ``order_id``;
Spark then joins the three order-keyed aggregates on the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.sqltext import with_views
from churnscope.functions.exprs import (
    MONEY_SUM_TYPE,
    count_distinct_with_null,
    days_between,
    first_of_month,
    money_sum,
)

DELIVERED = "delivered"

ORDER_FACT_COLUMNS = (
    "order_id",
    "customer_unique_id",
    "customer_state",
    "customer_city",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "order_value",
    "total_items",
    "payment_type",
    "review_score",
    "order_month",
    "order_year",
    "delivery_delay",
    "is_late",
)


def delivered_orders(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Orders whose status is exactly ``status`` (case and spaces count)."""
    return orders.where(F.col("order_status") == F.lit(status))


def order_totals(lines: DataFrame) -> DataFrame:
    """Per order: ``order_value`` = sum of price + freight over its lines, exact
    to the cent and NULL if any price or freight is NULL; ``total_items`` = lines."""
    term = F.col("price").cast(MONEY_SUM_TYPE) + F.col("freight_value").cast(MONEY_SUM_TYPE)
    return lines.groupBy("order_id").agg(
        F.when(F.count(term) == F.count(F.lit(1)), F.sum(term)).alias("order_value"),
        F.count(F.lit(1)).alias("total_items"),
    )


def first_payment(payments: DataFrame) -> DataFrame:
    """Per order: the ``payment_type`` of its payment with the smallest sequence number."""
    key = F.struct(F.col("payment_sequential"), F.col("payment_type"))
    return payments.groupBy("order_id").agg(F.min_by("payment_type", key).alias("payment_type"))


def first_review(reviews: DataFrame) -> DataFrame:
    """Per order: the score of its earliest review.

    Earliest by creation date, then answer time (a missing answer last), then
    review id. ``min_by`` is a plain aggregate, so Spark combines it map-side.
    """
    key = F.struct(
        F.col("review_creation_date"),
        F.col("review_answer_timestamp").isNull(),
        F.col("review_answer_timestamp"),
        F.col("review_id"),
        F.col("review_score"),
    )
    return reviews.groupBy("order_id").agg(F.min_by("review_score", key).alias("review_score"))


MASTER_COLUMNS = ORDER_FACT_COLUMNS[:11]


def order_master(
    orders: DataFrame,
    buyers: DataFrame,
    lines: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    status: str = DELIVERED,
) -> DataFrame:
    """One row per order with status exactly ``status``, with its buyer, value,
    item count, first payment type and first review (NULL where unmatched)."""
    kept = delivered_orders(orders, status).select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )
    people = buyers.select("customer_id", "customer_unique_id", "customer_state", "customer_city")
    return (
        kept.join(people, "customer_id", "left")
        .join(order_totals(lines), "order_id", "left")
        .join(first_payment(payments), "order_id", "left")
        .join(first_review(reviews), "order_id", "left")
        .select(
            "order_id",
            "customer_unique_id",
            "customer_state",
            "customer_city",
            "order_purchase_timestamp",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
            F.col("order_value").cast("double").alias("order_value"),
            F.col("total_items").cast("long").alias("total_items"),
            "payment_type",
            F.col("review_score").cast("int").alias("review_score"),
        )
    )


def order_features(master: DataFrame) -> DataFrame:
    """Add the purchase month and year, the delivery delay in fractional days
    (delivered minus estimated, negative is early) and ``is_late``."""
    delay = days_between("order_estimated_delivery_date", "order_delivered_customer_date")
    return master.select(
        *MASTER_COLUMNS,
        first_of_month("order_purchase_timestamp").alias("order_month"),
        F.year("order_purchase_timestamp").cast("int").alias("order_year"),
        delay.alias("delivery_delay"),
        (delay > 0).alias("is_late"),
    )


def order_fact(
    orders: DataFrame,
    buyers: DataFrame,
    lines: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    status: str = DELIVERED,
) -> DataFrame:
    """Build the order fact: one row per order with status exactly ``status``.

    Buyer columns come from the buyers row with the same ``customer_id`` (NULL
    without one). ``order_month`` is the first day of the purchase month,
    ``delivery_delay`` is delivered minus estimated date in fractional days
    (negative is early) and ``is_late`` is ``delivery_delay > 0``, NULL when
    the delay is unknown.
    """
    return order_features(order_master(orders, buyers, lines, payments, reviews, status))


def order_fact_from(tables: dict[str, DataFrame], status: str = DELIVERED) -> DataFrame:
    """``order_fact`` over a name -> DataFrame mapping of the raw tables."""
    return order_fact(
        tables["shop_orders"],
        tables["buyers"],
        tables["order_lines"],
        tables["order_payments"],
        tables["order_reviews"],
        status,
    )


def order_fact_check(fact: DataFrame) -> DataFrame:
    """One row checking a built fact: counts, purchase range and NULLs per derived column."""
    missing = [
        "customer_unique_id",
        "customer_state",
        "order_delivered_customer_date",
        "order_value",
        "total_items",
        "payment_type",
        "review_score",
        "delivery_delay",
    ]
    return fact.agg(
        F.count(F.lit(1)).alias("orders"),
        count_distinct_with_null("customer_unique_id").cast("long").alias("customers"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        *[F.count_if(F.col(c).isNull()).cast("long").alias(f"missing_{c}") for c in missing],
    )


def category_translation(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Every product with ``category``: the English name of its category, or the
    source-language name when there is no translation (NULL stays NULL).

    The lookup is a dimension with one row per category name; adaptive
    execution broadcasts it when its measured size is small.
    """
    names = category_names.select(
        "product_category_name", F.col("product_category_name_english").alias("_english")
    )
    return products.select("product_id", "product_category_name").join(
        names, "product_category_name", "left"
    ).select(
        "product_id",
        "product_category_name",
        F.coalesce("_english", "product_category_name").alias("category"),
    )


def category_revenue(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    category_names: DataFrame,
    status: str = DELIVERED,
) -> DataFrame:
    """Lines, distinct orders, revenue and freight of delivered orders per category.

    Lines whose product is missing or uncategorised fall in the NULL category.
    Lines are first reduced to one row per (order, product), so a popular
    product or a large order does not multiply rows through the joins.
    """
    delivered_ids = delivered_orders(orders, status).select("order_id")
    per_product = (
        lines.join(delivered_ids, "order_id", "left_semi")
        .groupBy("order_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            money_sum("price").alias("_revenue"),
            money_sum("freight_value").alias("_freight"),
        )
    )
    cats = category_translation(products, category_names).select("product_id", "category")
    per_order = (
        per_product.join(cats, "product_id", "left")
        .groupBy("category", "order_id")
        .agg(
            F.sum("_lines").alias("_lines"),
            F.sum("_revenue").alias("_revenue"),
            F.sum("_freight").alias("_freight"),
        )
    )
    return per_order.groupBy("category").agg(
        F.sum("_lines").cast("long").alias("lines"),
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("_revenue").cast("double").alias("revenue"),
        F.sum("_freight").cast("double").alias("freight"),
    )


# Reference SQL (DuckDB, raw tables as views) stating what the queries return.

ORDER_FACT_SQL = """
WITH lines AS (
    SELECT order_id,
           CASE WHEN count(price) = count(*) AND count(freight_value) = count(*)
                THEN sum(price + freight_value) END AS order_value,
           count(*) AS total_items
    FROM order_lines GROUP BY order_id
), pay AS (
    SELECT order_id, payment_type FROM (
        SELECT order_id, payment_type,
               row_number() OVER (PARTITION BY order_id
                                  ORDER BY payment_sequential, payment_type) AS rn
        FROM order_payments) WHERE rn = 1
), rev AS (
    SELECT order_id, review_score FROM (
        SELECT order_id, review_score,
               row_number() OVER (PARTITION BY order_id
                                  ORDER BY review_creation_date,
                                           review_answer_timestamp NULLS LAST,
                                           review_id, review_score) AS rn
        FROM order_reviews) WHERE rn = 1
)
SELECT o.order_id, b.customer_unique_id, b.customer_state, b.customer_city,
       o.order_purchase_timestamp, o.order_delivered_customer_date,
       o.order_estimated_delivery_date,
       CAST(l.order_value AS DOUBLE) AS order_value,
       CAST(l.total_items AS BIGINT) AS total_items,
       p.payment_type,
       CAST(r.review_score AS INTEGER) AS review_score,
       CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS order_month,
       CAST(year(o.order_purchase_timestamp) AS INTEGER) AS order_year,
       date_diff('microsecond', o.order_estimated_delivery_date,
                 o.order_delivered_customer_date) / 86400000000.0 AS delivery_delay,
       date_diff('microsecond', o.order_estimated_delivery_date,
                 o.order_delivered_customer_date) > 0 AS is_late
FROM shop_orders o
LEFT JOIN buyers b ON b.customer_id = o.customer_id
LEFT JOIN lines l ON l.order_id = o.order_id
LEFT JOIN pay p ON p.order_id = o.order_id
LEFT JOIN rev r ON r.order_id = o.order_id
WHERE o.order_status = 'delivered'
"""

ORDER_FACT_CHECK_SQL = with_views(
    """
SELECT count(*) AS orders,
       count(DISTINCT customer_unique_id)
         + max(CASE WHEN customer_unique_id IS NULL THEN 1 ELSE 0 END) AS customers,
       min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase,
       count(*) FILTER (WHERE customer_unique_id IS NULL) AS missing_customer_unique_id,
       count(*) FILTER (WHERE customer_state IS NULL) AS missing_customer_state,
       count(*) FILTER (WHERE order_delivered_customer_date IS NULL)
         AS missing_order_delivered_customer_date,
       count(*) FILTER (WHERE order_value IS NULL) AS missing_order_value,
       count(*) FILTER (WHERE total_items IS NULL) AS missing_total_items,
       count(*) FILTER (WHERE payment_type IS NULL) AS missing_payment_type,
       count(*) FILTER (WHERE review_score IS NULL) AS missing_review_score,
       count(*) FILTER (WHERE delivery_delay IS NULL) AS missing_delivery_delay
FROM order_fact
""",
    order_fact=ORDER_FACT_SQL,
)

CATEGORY_TRANSLATION_SQL = """
SELECT p.product_id, p.product_category_name,
       coalesce(c.product_category_name_english, p.product_category_name) AS category
FROM products p
LEFT JOIN category_names c ON c.product_category_name = p.product_category_name
"""

CATEGORY_REVENUE_SQL = with_views(
    """
SELECT t.category,
       count(*) AS lines,
       count(DISTINCT l.order_id) AS orders,
       CAST(coalesce(sum(l.price), 0) AS DOUBLE) AS revenue,
       CAST(coalesce(sum(l.freight_value), 0) AS DOUBLE) AS freight
FROM order_lines l
JOIN shop_orders o ON o.order_id = l.order_id AND o.order_status = 'delivered'
LEFT JOIN category_translation t ON t.product_id = l.product_id
GROUP BY t.category
""",
    category_translation=CATEGORY_TRANSLATION_SQL,
)

DELIVERED_ORDERS_SQL = "SELECT * FROM shop_orders WHERE order_status = 'delivered'"

ORDER_TOTALS_SQL = """
SELECT order_id,
       CASE WHEN count(price) = count(*) AND count(freight_value) = count(*)
            THEN sum(price + freight_value) END AS order_value,
       count(*) AS total_items
FROM order_lines GROUP BY order_id
"""

FIRST_PAYMENT_SQL = """
SELECT order_id, payment_type FROM (
    SELECT order_id, payment_type,
           row_number() OVER (PARTITION BY order_id ORDER BY payment_sequential, payment_type) AS rn
    FROM order_payments) WHERE rn = 1
"""

FIRST_REVIEW_SQL = """
SELECT order_id, review_score FROM (
    SELECT order_id, review_score,
           row_number() OVER (PARTITION BY order_id
                              ORDER BY review_creation_date, review_answer_timestamp NULLS LAST,
                                       review_id, review_score) AS rn
    FROM order_reviews) WHERE rn = 1
"""
