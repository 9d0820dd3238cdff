"""Merging order batches into the stored fact: late deliveries, removals, replays."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from churnscope.functions.exprs import ntz_literal
from churnscope.operators.fact import order_fact_from
from churnscope.llm.filters import may_be_among
from churnscope.plans.upsert import batch_changes, compact, current_fact, merge_batch
from churnscope.sources.tables import read_fact_inputs
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_root
from tests.fixture_tables import fixture_tables


def _merge(spark, store, batch, t):
    return merge_batch(
        spark, store, batch, t["buyers"], t["order_lines"], t["order_payments"], t["order_reviews"]
    )


def test_late_delivery_replay_and_removal(spark, tmp_path):
    t = fixture_tables(spark)
    orders = t["shop_orders"]
    store = str(tmp_path / "store")
    late = F.coalesce(
        F.col("order_delivered_customer_date") >= ntz_literal(dt.datetime(2018, 3, 1)), F.lit(False)
    )
    first = orders.withColumn(
        "order_status", F.when(late, F.lit("shipped")).otherwise(F.col("order_status"))
    ).withColumn(
        "order_delivered_customer_date",
        F.when(late, F.lit(None)).otherwise(F.col("order_delivered_customer_date")),
    )
    _merge(spark, store, first, t)
    ids = {r.order_id for r in current_fact(spark, store).collect()}
    assert ids == {"o1", "o2", "o3", "o4"}
    later = orders.where(late)
    _merge(spark, store, later, t)
    _merge(spark, store, later, t)  # a replay changes nothing
    cols, got = rows_of_spark(current_fact(spark, store))
    _, want = rows_of_spark(order_fact_from(t).select(*cols))
    assert_same_rows(cols, got, want)
    # An order that is canceled after delivery leaves the table.
    _merge(spark, store, orders.where(F.col("order_id") == "o2").withColumn("order_status", F.lit("canceled")), t)
    assert "o2" not in {r.order_id for r in current_fact(spark, store).collect()}
    compact(spark, store)
    after = {r.order_id for r in current_fact(spark, store).collect()}
    assert after == {"o1", "o3", "o4", "o5", "o6", "o7"}


def test_merging_a_whole_table_equals_the_fact(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.001")
    t = read_fact_inputs(spark, data_dir)
    store = str(tmp_path / "store")
    _merge(spark, store, t["shop_orders"], t)
    cols, got = rows_of_spark(current_fact(spark, store))
    _, want = rows_of_spark(order_fact_from(t).select(*cols))
    assert_same_rows(cols, got, want)


def test_small_batches_leave_out_other_orders_before_a_shuffle(spark):
    t = fixture_tables(spark)
    keys = spark.range(3000).select(F.col("id").cast("string").alias("order_id"))
    among = may_be_among(keys)
    found = spark.range(60_000).select(F.col("id").cast("string").alias("k"), "id").where(among("k"))
    assert found.where("id < 3000").count() == 3000
    assert found.where("id >= 3000").count() < 2000
    assert spark.range(1).select(F.lit(None).cast("string").alias("k")).where(among("k")).count() == 0
    changes = batch_changes(t["shop_orders"].where("order_id = 'o2'"), t["buyers"], t["order_lines"], t["order_payments"], t["order_reviews"])
    plan = changes._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") >= 4
