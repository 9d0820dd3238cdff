"""Streaming jobs over ``shop_orders`` arriving as files.

* The order fact as a stream: each micro-batch of orders is joined to the
  per-order lookups (buyer, value, first payment, first review) and
  appended to a parquet sink, whose commit log makes every order land
  exactly once across stops and restarts.
* Running order counts per purchase month, updated when late rows arrive.
* Per-person activity (orders, first and last purchase), kept as state.

No watermark is set: rows are accepted however late they are, so the
aggregation state keeps every key (months, persons), which is what exact
running totals need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.exprs import days_between, first_of_month
from churnscope.functions.sqltext import with_views
from churnscope.operators.customers import CHURN_DAYS, CUSTOMER_CHURN_TABLE_SQL, PERSON, churn_flags
from churnscope.operators.fact import DELIVERED, first_payment, first_review, order_totals
from churnscope.sources.schemas import RAW_SCHEMAS
from churnscope.streaming.sinks import BatchLogSink, latest_rows


def read_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Files of raw table ``name`` arriving in ``folder``, as a stream with its declared schema."""
    return (
        spark.readStream.schema(RAW_SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


def order_lookups(
    buyers: DataFrame,
    lines: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    work_dir: str,
) -> dict[str, DataFrame]:
    """Per-order and per-record lookups for the streaming fact, written once.

    A stream-static join re-runs its static side in every micro-batch.
    Writing the aggregated lookups as parquet tables under ``work_dir`` first
    means each batch scans prepared files (which Spark can prune with
    runtime filters from the batch's keys) instead of aggregating lines,
    payments and reviews again.
    """
    spark = buyers.sparkSession
    frames = {
        "buyers": buyers.select("customer_id", "customer_unique_id", "customer_state", "customer_city"),
        "totals": order_totals(lines),
        "payment": first_payment(payments),
        "review": first_review(reviews),
    }
    stored = {}
    for name, df in frames.items():
        path = f"{work_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        stored[name] = spark.read.schema(df.schema).parquet(path)
    return stored


def order_fact_stream(orders: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Fact rows for the delivered orders of a stream of ``shop_orders`` rows."""
    delay = days_between("order_estimated_delivery_date", "order_delivered_customer_date")
    return (
        orders.where(F.col("order_status") == F.lit(DELIVERED))
        .join(lookups["buyers"], "customer_id", "left")
        .join(lookups["totals"], "order_id", "left")
        .join(lookups["payment"], "order_id", "left")
        .join(lookups["review"], "order_id", "left")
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
            first_of_month("order_purchase_timestamp").alias("order_month"),
            F.year("order_purchase_timestamp").cast("int").alias("order_year"),
            delay.alias("delivery_delay"),
            (delay > 0).alias("is_late"),
        )
    )


def start_fact_sink(
    fact_stream: DataFrame, sink_dir: str, checkpoint_location: str, available_now: bool = True,
    processing_time: str | None = None,
):
    """Append the streaming fact to a parquet folder; progress lives in the checkpoint."""
    writer = (
        fact_stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=available_now
    )
    return writer.start()


def read_fact_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The committed content of a fact sink (its commit log hides partial attempts)."""
    return spark.read.parquet(sink_dir)


def orders_per_month_stream(orders: DataFrame) -> DataFrame:
    """Running delivered-order counts per purchase month."""
    return (
        orders.where(F.col("order_status") == F.lit(DELIVERED))
        .groupBy(first_of_month("order_purchase_timestamp").alias("order_month"))
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
    )


def customer_activity_stream(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Running per-person order count and first and last purchase."""
    people = buyers.select("customer_id", PERSON)
    ts = F.col("order_purchase_timestamp")
    return (
        orders.where(F.col("order_status") == F.lit(DELIVERED))
        .join(people, "customer_id", "left")
        .groupBy(PERSON)
        .agg(
            F.count(F.lit(1)).cast("long").alias("total_orders"),
            F.min(ts).alias("first_order"),
            F.max(ts).alias("last_order"),
        )
    )


def start_state_sink(aggregate: DataFrame, state_dir: str, checkpoint_location: str):
    """Write an aggregation's updated rows per batch to an idempotent log, until drained."""
    return (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(BatchLogSink(state_dir))
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )


def orders_per_month_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current month counts from the state log."""
    return latest_rows(spark, state_dir, ["order_month"]).select("order_month", "n")


def customer_activity_state(spark: SparkSession, state_dir: str, days: int = CHURN_DAYS) -> DataFrame:
    """Current per-person activity with days since the last order and the churn flag.

    Days are counted to the latest purchase over all persons, as in the
    batch customer table.
    """
    current = latest_rows(spark, state_dir, [PERSON])
    as_of = current.select(F.max("last_order")).scalar()
    since = days_between(F.col("last_order"), as_of)
    churned, _ = churn_flags(since, days)
    return current.select(
        PERSON,
        "total_orders",
        "first_order",
        "last_order",
        since.alias("days_since_last_order"),
        churned.alias("churned"),
    )


# Reference SQL (DuckDB, raw tables as views) stating what the drained streams hold.

STREAM_CUSTOMER_ACTIVITY_SQL = with_views(
    """
SELECT customer_unique_id, total_orders, first_order, last_order, days_since_last_order, churned
FROM customer_churn_table
""",
    customer_churn_table=CUSTOMER_CHURN_TABLE_SQL,
)
