"""The order fact while orders, lines, payments and reviews all still arrive.

The four streams are laid over each other and aggregated by order. Every part
of a fact row is a running aggregate: sums for lines, the first by sequence or
date for payments and reviews. So parts may come in any order and however late,
repeated payments and reviews change nothing, and each change of an order
yields its whole row again, which replaces the earlier one in the sink.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnscope.functions.exprs import MONEY_SUM_TYPE
from churnscope.operators.fact import DELIVERED, MASTER_COLUMNS, order_features
from churnscope.streaming.orders import start_state_sink
from churnscope.streaming.sinks import latest_rows, rocksdb_state


def live_fact_stream(orders: DataFrame, buyers: DataFrame, lines: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Whole fact rows of the delivered orders that a micro-batch changed.

    All arguments but ``buyers`` are streams.
    """
    people = buyers.select("customer_id", "customer_unique_id", "customer_state", "customer_city")
    price = F.col("price").cast(MONEY_SUM_TYPE) + F.col("freight_value").cast(MONEY_SUM_TYPE)
    answered = F.col("review_answer_timestamp")
    review = ("review_creation_date", answered.isNull().alias("unanswered"), answered, "review_id", "review_score")
    head = [c for c in MASTER_COLUMNS[1:7] if c not in people.columns]
    parts = [
        orders.join(people, "customer_id", "left").select("order_id", F.struct("order_status", *people.columns[1:], *head).alias("head")),
        lines.select("order_id", F.struct(price.alias("value")).alias("line")),
        payments.select("order_id", F.struct("payment_sequential", "payment_type").alias("payment")),
        reviews.select("order_id", F.struct(*review).alias("review")),
    ]
    events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    n_lines, n_values = F.count("line"), F.count("line.value")
    changed = events.groupBy("order_id").agg(
        F.max("head").alias("head"),
        F.when(n_lines == n_values, F.sum("line.value")).cast("double").alias("order_value"),
        F.when(n_lines > 0, n_lines).alias("total_items"),
        F.min("payment").alias("payment"),
        F.min("review").alias("review"),
    )
    rows = changed.where(F.col("head.order_status") == F.lit(DELIVERED))
    return order_features(rows.select("order_id", "head.*", "order_value", "total_items", "payment.payment_type", "review.review_score"))


def start_live_fact(fact_stream: DataFrame, state_dir: str, checkpoint_location: str) -> StreamingQuery:
    """Write changed fact rows to an idempotent log, until the streams are drained."""
    with rocksdb_state(fact_stream.sparkSession):
        return start_state_sink(fact_stream, state_dir, checkpoint_location)


def live_fact_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The order fact as it stands: the latest row of each order."""
    return latest_rows(spark, state_dir, ["order_id"])
