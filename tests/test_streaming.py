"""Streaming jobs on small files written by the test: late rows, repeated rows,
a stop and restart, and agreement with the batch results."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from churnscope.operators import customers, fact
from churnscope.sources.tables import read_fact_inputs, read_table
from churnscope.streaming.orders import (
    customer_activity_state,
    customer_activity_stream,
    order_fact_stream,
    order_lookups,
    read_fact_sink,
    read_stream,
    start_fact_sink,
    start_state_sink,
)
from churnscope.streaming.reviews import review_daily_scores_state, review_daily_scores_stream
from churnscope.streaming.sinks import drain
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_root


def write_slices(df, folder, slices):
    """Write ``df`` as ``slices`` files holding consecutive runs of its rows."""
    ordered = df.withColumn("_pos", F.monotonically_increasing_id())
    ordered.repartitionByRange(slices, "_pos").drop("_pos").write.mode("overwrite").parquet(folder)


@pytest.fixture(scope="module")
def small_tables(spark):
    return read_fact_inputs(spark, os.path.join(data_root(), "odd"))


def test_review_stream_drops_repeated_rows_across_batches(spark, small_tables, tmp_path):
    feed = str(tmp_path / "feed")
    reviews = small_tables["order_reviews"]
    # Every row twice, the copies in other files than the originals.
    write_slices(reviews.unionByName(reviews), feed, 6)
    q = start_state_sink(
        review_daily_scores_stream(read_stream(spark, feed, "order_reviews")),
        str(tmp_path / "state"),
        str(tmp_path / "ckpt"),
    )
    drain(q)
    cols, got = rows_of_spark(review_daily_scores_state(spark, str(tmp_path / "state")))
    want_df = (
        reviews.distinct()
        .groupBy(F.to_date("review_creation_date").alias("review_day"))
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("mean_score"))
    )
    _, want = rows_of_spark(want_df.select(*cols))
    assert_same_rows(cols, got, want)


def test_customer_activity_stream_matches_customer_table(spark, small_tables, tmp_path):
    feed = str(tmp_path / "feed")
    write_slices(small_tables["shop_orders"], feed, 4)
    q = start_state_sink(
        customer_activity_stream(read_stream(spark, feed, "shop_orders"), small_tables["buyers"]),
        str(tmp_path / "state"),
        str(tmp_path / "ckpt"),
    )
    drain(q)
    cols, got = rows_of_spark(customer_activity_state(spark, str(tmp_path / "state")))
    table = customers.customer_churn_table(fact.order_fact_from(small_tables))
    _, want = rows_of_spark(table.select(*cols))
    assert_same_rows(cols, got, want)


def test_fact_stream_restarts_from_checkpoint_without_loss_or_repeats(spark, small_tables, tmp_path):
    feed = str(tmp_path / "feed")
    write_slices(small_tables["shop_orders"], feed, 6)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    lookups = order_lookups(
        small_tables["buyers"],
        small_tables["order_lines"],
        small_tables["order_payments"],
        small_tables["order_reviews"],
        str(tmp_path / "lookups"),
    )

    def stream():
        return order_fact_stream(read_stream(spark, feed, "shop_orders"), lookups)

    first = start_fact_sink(stream(), sink, ckpt, processing_time="1 second")
    deadline = time.time() + 120
    while first.isActive and sum(1 for p in first.recentProgress if p["numInputRows"] > 0) < 2:
        assert time.time() < deadline
        time.sleep(0.2)
    first.stop()
    part = read_fact_sink(spark, sink).count()
    second = start_fact_sink(stream(), sink, ckpt)
    drain(second)
    result = read_fact_sink(spark, sink)
    cols, got = rows_of_spark(result)
    _, want = rows_of_spark(fact.order_fact_from(small_tables).select(*cols))
    assert 0 < part < len(want)
    assert_same_rows(cols, got, want)
    assert result.select("order_id").distinct().count() == len(want)


def test_read_stream_uses_declared_schema(spark, tmp_path):
    feed = str(tmp_path / "feed")
    read_table(spark, os.path.join(data_root(), "sf0.001"), "buyers").write.parquet(feed)
    s = read_stream(spark, feed, "buyers")
    assert s.isStreaming and s.columns[:2] == ["customer_id", "customer_unique_id"]
