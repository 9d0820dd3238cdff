"""Keeping a stored customer table current from batches of changed orders.

The store has two change logs: that of the order fact, and one of customers.
A merge adds the batch to the first, finds every person who has or had one of
its orders, and computes only these persons again from their remaining orders.
So a cancelled first order moves a person's first date, and a person without
orders goes. A replayed batch computes the same rows once more.

Churn depends on the latest purchase of all, so it isn't stored but worked out
when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.batches import stored
from churnscope.llm.filters import may_be_among
from churnscope.operators.customers import CHURN_DAYS, CUSTOMER_COLUMNS, PERSON, churn_labels, customer_rollup
from churnscope.plans.upsert import REMOVED, SEQ, change_log, latest_changes, merge_batch

# What the totals of a person are made of.
TOTALLED = (
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "order_value",
    "review_score",
    "is_late",
)
CUSTOMERS = "customers"
ORDERS = "orders"


def rebuilt_customers(spark: SparkSession, orders_dir: str, order_ids: DataFrame) -> DataFrame:
    """The present totals of everybody who has or had one of the orders; ``removed`` if nothing is left."""
    log = change_log(spark, orders_dir).select("order_id", SEQ, REMOVED, PERSON, *TOTALLED)
    first, last = log.select(F.min(SEQ), F.max(SEQ)).first()
    if first == last:
        # Nobody was known before, so nobody can be left without orders.
        return customer_rollup(latest_changes(log, "order_id")).withColumn(REMOVED, F.lit(False))
    concerned = log.where(~F.col(REMOVED) & may_be_among(order_ids)("order_id")).join(order_ids, "order_id", "left_semi")
    people = stored(concerned.select(F.col(PERSON).alias("_p")).distinct())
    same = F.col(PERSON).eqNullSafe(F.col("_p"))
    # Later changes of any order stay, since they may replace one of these persons' orders.
    orders = latest_changes(log.where((F.col(SEQ) > first) | may_be_among(people)(PERSON)), "order_id")
    totals = customer_rollup(orders.join(people, same, "left_semi"))
    rows = people.join(totals, same, "left")
    return rows.select(F.col("_p").alias(PERSON), *totals.columns[1:], F.col("total_orders").isNull().alias(REMOVED))


def merge_orders(
    spark: SparkSession,
    store_dir: str,
    batch_orders: DataFrame,
    buyers: DataFrame,
    lines: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> int:
    """Bring the customer table up to date with a batch of ``shop_orders`` rows.

    A row replaces what earlier batches said about its order. Returns the
    number of the merge.
    """
    orders_dir = f"{store_dir.rstrip('/')}/{ORDERS}"
    number = merge_batch(spark, orders_dir, batch_orders, buyers, lines, payments, reviews)
    rows = rebuilt_customers(spark, orders_dir, batch_orders.select("order_id"))
    rows.write.parquet(f"{store_dir.rstrip('/')}/{CUSTOMERS}/changes/{SEQ}={number}")
    return number


def current_customers(spark: SparkSession, store_dir: str, days: int = CHURN_DAYS) -> DataFrame:
    """The customer table as of the last merge, churn labels included."""
    totals = latest_changes(change_log(spark, f"{store_dir.rstrip('/')}/{CUSTOMERS}"), PERSON)
    return churn_labels(totals, totals.select(F.max("last_order")).scalar(), days).select(*CUSTOMER_COLUMNS)
