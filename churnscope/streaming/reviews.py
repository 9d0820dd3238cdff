"""Daily review counts and mean scores from ``order_reviews`` arriving as files.

A row identical in every column to one already seen is dropped, in
whatever batch it arrives. The streaming deduplication keys on a SHA-256
digest of the whole row (NULLs kept distinct from text), so the state holds
32 bytes per distinct row rather than the review text itself. There is no
watermark, so no row is ever dropped for being late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.streaming.sinks import latest_rows


def row_digest(df: DataFrame) -> F.Column:
    """SHA-256 of all columns of a row; NULL fields are written as JSON null.

    Columns become text first, because JSON would cut timestamps to milliseconds.
    """
    fields = F.struct(*[F.col(c).cast("string").alias(c) for c in df.columns])
    return F.sha2(F.to_json(fields, {"ignoreNullFields": "false"}), 256)


def review_daily_scores_stream(reviews: DataFrame) -> DataFrame:
    """Running distinct-row count and score sum per review day."""
    distinct_rows = reviews.select(
        row_digest(reviews).alias("_row"),
        F.to_date("review_creation_date").alias("review_day"),
        "review_score",
    ).dropDuplicates(["_row"])
    return distinct_rows.groupBy("review_day").agg(
        F.count(F.lit(1)).cast("long").alias("reviews"),
        F.sum("review_score").cast("long").alias("score_sum"),
        F.count("review_score").cast("long").alias("scored"),
    )


def review_daily_scores_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current per-day counts and mean scores from the state log."""
    return latest_rows(spark, state_dir, ["review_day"]).select(
        "review_day",
        "reviews",
        (F.col("score_sum") / F.col("scored")).alias("mean_score"),
    )


# Reference SQL (DuckDB, raw tables as views) stating what the drained stream holds.

STREAM_REVIEW_DAILY_SCORES_SQL = """
SELECT CAST(review_creation_date AS DATE) AS review_day, count(*) AS reviews,
       avg(review_score) AS mean_score
FROM (SELECT DISTINCT * FROM order_reviews)
GROUP BY 1
"""
