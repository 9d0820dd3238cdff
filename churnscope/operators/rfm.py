"""RFM (recency, frequency, monetary) scoring and segments.

Each score splits all persons into equal-count tiles in sort order, the
first ``N mod tiles`` tiles holding one person more, with equal values
ordered by person id; so equal values can get different scores. The tiles
come from a distributed exact rank (see ``functions.ranking``), not from a
window over the whole table in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.exprs import money, ntz_literal, round_half_even, safe_div
from churnscope.functions.ranking import exact_ntiles
from churnscope.functions.stats import count_share, six_number_summary
from churnscope.functions.sqltext import with_views
from churnscope.operators.customers import (
    CUSTOMER_CHURN_TABLE_SQL,
    PERSON,
    customer_churn_table,
    customer_table_sql,
)
from churnscope.operators.fact import ORDER_FACT_SQL

TILES = 5

# Segment rules in evaluation order: the first that holds wins.
# Each is (segment, r range, f range, m range) with inclusive bounds.
SEGMENT_RULES = (
    ("Champions", (4, 5), (4, 5), (4, 5)),
    ("Loyal Customers", (3, 5), (3, 5), (1, 5)),
    ("Potential Loyalists", (4, 5), (1, 2), (1, 5)),
    ("Promising", (3, 5), (1, 2), (3, 5)),
    ("At Risk", (1, 2), (3, 5), (1, 5)),
    ("Cant Lose Them", (1, 2), (1, 2), (3, 5)),
    ("Lost", (1, 1), (1, 1), (1, 5)),
)
DEFAULT_SEGMENT = "Need Attention"

RFM_COLUMNS = (
    "customer_unique_id",
    "recency",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "rfm_score",
    "segment",
)


def rfm_base(customers: DataFrame) -> DataFrame:
    """Per person: recency (days inactive), frequency (orders), monetary (spend)."""
    return customers.select(
        PERSON,
        F.col("days_since_last_order").alias("recency"),
        F.col("total_orders").alias("frequency"),
        F.col("total_spent").alias("monetary"),
    )


def segment_of(r: F.Column, f: F.Column, m: F.Column, rules=SEGMENT_RULES) -> F.Column:
    """The segment of a score triple under ``rules``."""
    expr = None
    for name, (r_lo, r_hi), (f_lo, f_hi), (m_lo, m_hi) in rules:
        cond = r.between(r_lo, r_hi) & f.between(f_lo, f_hi) & m.between(m_lo, m_hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(DEFAULT_SEGMENT)


def rfm_scores(base: DataFrame, tiles: int = TILES) -> DataFrame:
    """Add r, f and m tile scores and their sum to an ``rfm_base`` table."""
    scored = exact_ntiles(
        base,
        tiles,
        [("r_score", "recency", True), ("f_score", "frequency", False), ("m_score", "monetary", False)],
        PERSON,
    )
    return scored.withColumn(
        "rfm_score", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")
    )


def rfm_segmentation(customers: DataFrame, tiles: int = TILES, rules=SEGMENT_RULES) -> DataFrame:
    """Score every person of a customer table and assign a segment."""
    scored = rfm_scores(rfm_base(customers), tiles)
    return scored.withColumn(
        "segment", segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score"), rules)
    ).select(*RFM_COLUMNS)


def rfm_score_summary(segments: DataFrame) -> DataFrame:
    """Six-number summary of the combined score (a small integer domain)."""
    return six_number_summary(
        segments,
        "rfm_score",
        ("min_score", "q1", "median", "mean_score", "q3", "max_score"),
        small_domain=True,
    )


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Persons and share(1) per segment."""
    return count_share(segments, ["segment"], 1)


def segment_revenue(segments: DataFrame) -> DataFrame:
    """Per segment: persons, revenue(0), mean spend(2), recency(0), frequency(2)
    and revenue share(1) computed from the rounded totals."""
    per = segments.groupBy("segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        round_half_even(F.sum(money("monetary")), 0).alias("total_revenue"),
        round_half_even(F.avg("monetary"), 2).alias("avg_revenue"),
        round_half_even(F.avg("recency"), 0).alias("avg_recency"),
        round_half_even(F.avg("frequency"), 2).alias("avg_frequency"),
    )
    total = per.select(F.sum("total_revenue")).scalar()
    return per.withColumn(
        "revenue_pct", round_half_even(safe_div(F.col("total_revenue"), total) * F.lit(100.0), 1)
    )


def rfm_heatmap(segments: DataFrame) -> DataFrame:
    """Persons and mean spend per (r_score, f_score) pair."""
    return segments.groupBy("r_score", "f_score").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.avg("monetary").alias("avg_monetary"),
    )


def segment_comparison(segments: DataFrame, names: tuple[str, ...] = ("Champions", "Lost")) -> DataFrame:
    """Side-by-side profile of the listed segments that have persons."""
    return (
        segments.where(F.col("segment").isin(list(names)))
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).cast("long").alias("customers"),
            round_half_even(F.avg("recency"), 1).alias("avg_recency"),
            round_half_even(F.avg("frequency"), 2).alias("avg_frequency"),
            round_half_even(F.avg("monetary"), 2).alias("avg_monetary"),
            round_half_even(F.sum(money("monetary")), 0).alias("total_revenue"),
        )
    )


def rfm_summary(segments: DataFrame) -> DataFrame:
    """One row: persons, largest segment, Champions and Lost sizes and means."""
    sizes = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("_n"))
    # Largest segment, ties to the alphabetically first name.
    top = sizes.orderBy(F.col("_n").desc(), F.col("segment").asc()).limit(1)
    champ = F.col("segment") == "Champions"
    lost = F.col("segment") == "Lost"
    body = segments.agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.count_if(champ).cast("long").alias("champions"),
        round_half_even(F.avg(F.when(champ, F.col("monetary"))), 2).alias("champions_avg_spent"),
        round_half_even(F.avg(F.when(champ, F.col("frequency"))), 2).alias("champions_avg_orders"),
        F.count_if(lost).cast("long").alias("lost"),
        round_half_even(F.avg(F.when(lost, F.col("monetary"))), 2).alias("lost_avg_spent"),
    )
    largest = top.select(F.struct("segment", "_n")).scalar()
    return body.select(
        "*",
        largest.getField("segment").alias("largest_segment"),
        largest.getField("_n").cast("long").alias("largest_segment_size"),
    ).select(
        "customers",
        "largest_segment",
        "largest_segment_size",
        "champions",
        "champions_avg_spent",
        "champions_avg_orders",
        "lost",
        "lost_avg_spent",
    )


def segment_migration(
    fact: DataFrame, cutoff: dt.datetime | str = dt.datetime(2018, 1, 1)
) -> DataFrame:
    """Persons moving between segments from a snapshot at ``cutoff`` to the full fact.

    The snapshot is the whole RFM computation on orders purchased strictly
    before ``cutoff``, with its own reference date and tiles. Persons without
    an earlier order have a NULL ``segment_before``.
    """
    cut = ntz_literal(cutoff)
    before_fact = fact.where(F.col("order_purchase_timestamp") < cut)
    before = rfm_segmentation(customer_churn_table(before_fact)).select(
        F.col(PERSON).alias("_p"), F.col("segment").alias("segment_before")
    )
    after = rfm_segmentation(customer_churn_table(fact)).select(
        PERSON, F.col("segment").alias("segment_after")
    )
    return (
        after.join(before, F.col(PERSON).eqNullSafe(F.col("_p")), "left")
        .groupBy("segment_before", "segment_after")
        .agg(F.count(F.lit(1)).cast("long").alias("persons"))
    )


# Reference SQL (DuckDB, raw tables as views) stating what the queries return.

_RFM_BODY = """
SELECT customer_unique_id, recency, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score,
       CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
            WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal Customers'
            WHEN r_score >= 4 AND f_score <= 2 THEN 'Potential Loyalists'
            WHEN r_score >= 3 AND f_score <= 2 AND m_score >= 3 THEN 'Promising'
            WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
            WHEN r_score <= 2 AND f_score <= 2 AND m_score >= 3 THEN 'Cant Lose Them'
            WHEN r_score = 1 AND f_score = 1 THEN 'Lost'
            ELSE 'Need Attention' END AS segment
FROM (
    SELECT customer_unique_id,
           days_since_last_order AS recency, total_orders AS frequency, total_spent AS monetary,
           CAST(ntile(5) OVER (ORDER BY days_since_last_order DESC,
                               customer_unique_id ASC NULLS LAST) AS INTEGER) AS r_score,
           CAST(ntile(5) OVER (ORDER BY total_orders, customer_unique_id ASC NULLS LAST)
                AS INTEGER) AS f_score,
           CAST(ntile(5) OVER (ORDER BY total_spent, customer_unique_id ASC NULLS LAST)
                AS INTEGER) AS m_score
    FROM customer_churn_table)
"""


def rfm_segmentation_sql(customer_sql: str) -> str:
    """Reference SQL of the segment table over a given customer-table SQL."""
    return with_views(_RFM_BODY, customer_churn_table=customer_sql)


RFM_SEGMENTATION_SQL = rfm_segmentation_sql(CUSTOMER_CHURN_TABLE_SQL)


def _over_segments(body: str) -> str:
    return with_views(body, rfm_segmentation=RFM_SEGMENTATION_SQL)


RFM_SCORE_SUMMARY_SQL = _over_segments(
    """
SELECT CAST(min(rfm_score) AS DOUBLE) AS min_score,
       quantile_cont(rfm_score, 0.25) AS q1,
       quantile_cont(rfm_score, 0.5) AS median,
       avg(rfm_score) AS mean_score,
       quantile_cont(rfm_score, 0.75) AS q3,
       CAST(max(rfm_score) AS DOUBLE) AS max_score
FROM rfm_segmentation
"""
)

SEGMENT_DISTRIBUTION_SQL = _over_segments(
    """
SELECT segment, count(*) AS n,
       round_even(count(*) * 100.0 / sum(count(*)) OVER (), 1) AS pct
FROM rfm_segmentation GROUP BY segment
"""
)

SEGMENT_REVENUE_SQL = _over_segments(
    """
SELECT segment, customers, total_revenue, avg_revenue, avg_recency, avg_frequency,
       round_even(total_revenue * 100.0 / nullif(sum(total_revenue) OVER (), 0), 1) AS revenue_pct
FROM (
    SELECT segment, count(*) AS customers,
           round_even(CAST(sum(CAST(monetary AS DECIMAL(28,2))) AS DOUBLE), 0) AS total_revenue,
           round_even(avg(monetary), 2) AS avg_revenue,
           round_even(avg(recency), 0) AS avg_recency,
           round_even(avg(frequency), 2) AS avg_frequency
    FROM rfm_segmentation GROUP BY segment)
"""
)

RFM_HEATMAP_SQL = _over_segments(
    """
SELECT r_score, f_score, count(*) AS customers, avg(monetary) AS avg_monetary
FROM rfm_segmentation GROUP BY r_score, f_score
"""
)

SEGMENT_COMPARISON_SQL = _over_segments(
    """
SELECT segment, count(*) AS customers,
       round_even(avg(recency), 1) AS avg_recency,
       round_even(avg(frequency), 2) AS avg_frequency,
       round_even(avg(monetary), 2) AS avg_monetary,
       round_even(CAST(sum(CAST(monetary AS DECIMAL(28,2))) AS DOUBLE), 0) AS total_revenue
FROM rfm_segmentation WHERE segment IN ('Champions', 'Lost') GROUP BY segment
"""
)

RFM_SUMMARY_SQL = _over_segments(
    """
SELECT count(*) AS customers,
       (SELECT segment FROM rfm_segmentation GROUP BY segment
        ORDER BY count(*) DESC, segment LIMIT 1) AS largest_segment,
       (SELECT count(*) FROM rfm_segmentation GROUP BY segment
        ORDER BY count(*) DESC, segment LIMIT 1) AS largest_segment_size,
       count(*) FILTER (WHERE segment = 'Champions') AS champions,
       round_even(avg(monetary) FILTER (WHERE segment = 'Champions'), 2) AS champions_avg_spent,
       round_even(avg(frequency) FILTER (WHERE segment = 'Champions'), 2) AS champions_avg_orders,
       count(*) FILTER (WHERE segment = 'Lost') AS lost,
       round_even(avg(monetary) FILTER (WHERE segment = 'Lost'), 2) AS lost_avg_spent
FROM rfm_segmentation
"""
)

SEGMENT_TABLE_SQL = _over_segments(
    """
SELECT segment, count(*) AS customers,
       round_even(CAST(sum(CAST(monetary AS DECIMAL(28,2))) AS DOUBLE), 0) AS total_revenue,
       round_even(avg(monetary), 2) AS avg_revenue,
       round_even(avg(frequency), 2) AS avg_orders
FROM rfm_segmentation GROUP BY segment
"""
)

AT_RISK_PROFILE_SQL = _over_segments(
    """
SELECT count(*) AS customers,
       round_even(avg(recency), 0) AS avg_days_inactive,
       round_even(avg(monetary), 2) AS avg_spent,
       round_even(CAST(coalesce(sum(CAST(monetary AS DECIMAL(28,2))), 0) AS DOUBLE), 0) AS total_revenue
FROM rfm_segmentation WHERE segment = 'At Risk'
"""
)

CHAMPIONS_PROFILE_SQL = _over_segments(
    """
SELECT count(*) AS customers,
       round_even(avg(frequency), 2) AS avg_orders,
       round_even(avg(monetary), 2) AS avg_spent,
       round_even(avg(recency), 0) AS avg_recency,
       round_even(CAST(coalesce(sum(CAST(monetary AS DECIMAL(28,2))), 0) AS DOUBLE), 0) AS total_revenue
FROM rfm_segmentation WHERE segment = 'Champions'
"""
)

CLV_FIXED_SPAN_SQL = _over_segments(
    """
SELECT segment, count(*) AS customers,
       round_even(avg((monetary / frequency) * (frequency / 1.95)
                      * CASE WHEN frequency = 1 THEN 0.5 ELSE 1.95 END), 2) AS avg_clv
FROM rfm_segmentation GROUP BY segment
"""
)

SEGMENT_MIGRATION_SQL = with_views(
    """
SELECT b.segment AS segment_before, a.segment AS segment_after, count(*) AS persons
FROM seg_after a
LEFT JOIN seg_before b ON b.customer_unique_id IS NOT DISTINCT FROM a.customer_unique_id
GROUP BY 1, 2
""",
    seg_after=RFM_SEGMENTATION_SQL,
    seg_before=rfm_segmentation_sql(
        customer_table_sql(
            ORDER_FACT_SQL.rstrip()
            + "\n  AND o.order_purchase_timestamp < TIMESTAMP '2018-01-01 00:00:00'"
        )
    ),
)
