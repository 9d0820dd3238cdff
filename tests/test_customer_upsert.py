"""The stored customer table after orders came, went and came back."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from churnscope.operators import customers, fact
from churnscope.plans.customer_upsert import current_customers, merge_orders
from churnscope.sources.tables import read_fact_inputs
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_root

OTHERS = ("buyers", "order_lines", "order_payments", "order_reviews")


@pytest.fixture(scope="module")
def tables(spark):
    return read_fact_inputs(spark, os.path.join(data_root(), "sf0.001"))


def same_as_rebuilt(spark, store, tables, orders):
    want = customers.customer_churn_table(fact.order_fact_from(tables | {"shop_orders": orders}))
    found = current_customers(spark, store)
    assert found.dtypes == want.dtypes
    assert_same_rows(want.columns, rows_of_spark(found)[1], rows_of_spark(want)[1])


def test_customers_follow_every_change_of_their_orders(spark, tables, tmp_path):
    store = str(tmp_path)
    orders = tables["shop_orders"]
    third = F.pmod(F.xxhash64("order_id"), F.lit(3))

    def merge(batch):
        return merge_orders(spark, store, batch, *(tables[name] for name in OTHERS))

    merge(orders.where(third < 2))
    same_as_rebuilt(spark, store, tables, orders.where(third < 2))
    # A third of all orders is canceled, so many persons lose their first, last or only order.
    canceled = orders.where(third == 1).withColumn("order_status", F.lit("canceled"))
    changed = canceled.unionByName(orders.where(third == 2))
    first, again = merge(changed), merge(changed)
    assert again == first + 1
    same_as_rebuilt(spark, store, tables, orders.where(third != 1))
    merge(orders.where(third == 1))
    same_as_rebuilt(spark, store, tables, orders)


def test_orders_that_change_hands_leave_their_first_buyer(spark, tables, tmp_path):
    store = str(tmp_path)
    orders = tables["shop_orders"]
    others = [tables[name] for name in OTHERS]
    merge_orders(spark, store, orders, *others)
    # Made up: each order of some now belongs to the buyer of another order.
    buyers = orders.select("order_id", "customer_id").where(F.pmod(F.xxhash64("order_id"), F.lit(5)) == 0).orderBy("order_id").collect()
    moves = [(a["order_id"], b["customer_id"]) for a, b in zip(buyers, buyers[1:] + buyers[:1], strict=True)]
    moved = spark.createDataFrame(moves, "order_id string, new_customer string")
    changed = orders.join(moved, "order_id", "left").withColumn("customer_id", F.coalesce("new_customer", "customer_id")).select(*orders.columns)
    merge_orders(spark, store, changed.join(moved, "order_id", "left_semi"), *others)
    same_as_rebuilt(spark, store, tables, changed)
    merge_orders(spark, store, changed.where(F.pmod(F.xxhash64("order_id"), F.lit(7)) == 0), *others)
    same_as_rebuilt(spark, store, tables, changed)
