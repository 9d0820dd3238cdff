"""Customer lifetime value (CLV) and what it implies per segment.

clv = average order value x orders per year x lifespan, where orders per
year use the whole data span Y (latest minus earliest purchase, in years of
365 days) and the lifespan is half a year for one-time buyers and Y for
repeat buyers. As written, this makes a repeat buyer's CLV equal to their
past spend and a one-time buyer's equal to spend x 0.5 / Y; the formula is
kept as the report defines it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.exprs import days_between, money, round_half_even, safe_div
from churnscope.functions.ranking import exact_quantiles
from churnscope.functions.stats import group_median, histogram, six_number_summary
from churnscope.functions.sqltext import with_views
from churnscope.operators.customers import PERSON
from churnscope.operators.fact import ORDER_FACT_SQL
from churnscope.operators.rfm import RFM_SEGMENTATION_SQL

ONE_TIME_YEARS = 0.5
AT_RISK_SEGMENTS = ("At Risk", "Cant Lose Them")
TARGET_SEGMENT = "Champions"
DASHBOARD_SPAN_YEARS = 1.95

CLV_COLUMNS = (
    "customer_unique_id",
    "frequency",
    "monetary",
    "segment",
    "avg_order_value",
    "frequency_per_year",
    "lifespan_years",
    "clv",
)


def data_span_years(fact: DataFrame):
    """Latest minus earliest purchase of the fact in years of 365 days (a scalar column)."""
    ts = F.col("order_purchase_timestamp")
    return fact.select(days_between(F.min(ts), F.max(ts)) / F.lit(365.0)).scalar()


def clv_columns(span_years: F.Column, one_time_years: float = ONE_TIME_YEARS) -> list[F.Column]:
    """Per-person CLV columns over ``frequency`` and ``monetary`` for a data span."""
    aov = safe_div(F.col("monetary"), F.col("frequency"))
    fpy = safe_div(F.col("frequency"), span_years)
    life = F.when(F.col("frequency") == 1, F.lit(float(one_time_years))).otherwise(
        span_years.cast("double")
    )
    return [
        aov.alias("avg_order_value"),
        fpy.alias("frequency_per_year"),
        life.alias("lifespan_years"),
        (aov * fpy * life).alias("clv"),
    ]


def customer_clv(
    segments: DataFrame,
    fact: DataFrame,
    one_time_years: float = ONE_TIME_YEARS,
    span_years: float | None = None,
) -> DataFrame:
    """CLV per person of an RFM segment table; Y comes from the fact unless
    ``span_years`` fixes it. A zero span gives NULL frequency per year and CLV."""
    span = data_span_years(fact) if span_years is None else F.lit(float(span_years))
    return segments.select(
        PERSON, "frequency", "monetary", "segment", *clv_columns(span, one_time_years)
    )


def clv_distribution_summary(clv: DataFrame) -> DataFrame:
    """Person count and exact six-number summary of non-NULL CLV."""
    summary = six_number_summary(
        clv, "clv", ("min_clv", "q1", "median_clv", "mean_clv", "q3", "max_clv")
    )
    persons = clv.select(F.count(F.lit(1)).cast("long")).scalar()
    return summary.select(persons.alias("persons"), *summary.columns)


def clv_by_segment(clv: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Per segment: persons, mean(2), median(2) and total(0) CLV, mean spend(2).

    The median is exact unless ``approx_accuracy`` asks for the one-pass
    estimate (see ``functions.stats.group_median``).
    """
    per = clv.groupBy("segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        round_half_even(F.avg("clv"), 2).alias("avg_clv"),
        round_half_even(F.coalesce(F.sum("clv"), F.lit(0.0)), 0).alias("total_clv"),
        round_half_even(F.avg("monetary"), 2).alias("avg_monetary"),
    )
    medians = group_median(clv, "clv", ["segment"], approx_accuracy)
    return per.join(medians, "segment", "left").select(
        "segment",
        "customers",
        "avg_clv",
        round_half_even("median", 2).alias("median_clv"),
        "total_clv",
        "avg_monetary",
    )


def clv_segment_means(clv: DataFrame) -> DataFrame:
    """Per segment: persons and mean CLV(2) -- the part of ``clv_by_segment``
    that uplift and summaries need, without the median's distributed sort."""
    return clv.groupBy("segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        round_half_even(F.avg("clv"), 2).alias("avg_clv"),
    )


def revenue_at_risk(clv: DataFrame, segments: tuple[str, ...] = AT_RISK_SEGMENTS) -> DataFrame:
    """One row over the persons of the listed segments: count, CLV total(0) and
    mean(2), past revenue(0)."""
    at_risk = clv.where(F.col("segment").isin(list(segments)))
    return at_risk.agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        round_half_even(F.coalesce(F.sum("clv"), F.lit(0.0)), 0).alias("total_clv"),
        round_half_even(F.avg("clv"), 2).alias("avg_clv"),
        round_half_even(F.coalesce(F.sum(money("monetary")), F.lit(0)), 0).alias("total_revenue"),
    )


def clv_uplift(
    by_segment: DataFrame,
    sources: tuple[str, ...] = AT_RISK_SEGMENTS,
    target: str = TARGET_SEGMENT,
) -> DataFrame:
    """CLV gained if each source segment reached the target's mean CLV.

    Uses the 2-decimal means of ``clv_by_segment`` (or ``clv_segment_means``); each source row is
    unrounded and a ``Total`` row rounds the sum. All NULL if the target
    segment is empty.
    """
    cents = "decimal(24,2)"
    target_avg = by_segment.where(F.col("segment") == target).select(
        F.max(F.col("avg_clv").cast(cents))
    ).scalar()
    per = by_segment.where(F.col("segment").isin(list(sources))).select(
        "segment",
        "customers",
        ((target_avg - F.col("avg_clv").cast(cents)) * F.col("customers")).alias("_uplift"),
    )
    rows = per.select("segment", "customers", F.col("_uplift").cast("double").alias("uplift"))
    total = per.agg(
        F.lit("Total").alias("segment"),
        F.coalesce(F.sum("customers"), F.lit(0)).cast("long").alias("customers"),
        round_half_even(F.sum("_uplift"), 0).alias("uplift"),
    )
    return rows.unionByName(total)


def clv_histogram(clv: DataFrame, q: float = 0.95, bins: int = 40) -> DataFrame:
    """Per segment counts of CLV strictly below its exact ``q`` quantile, in bins
    shared by all segments."""
    cut = exact_quantiles(clv, "clv", [q]).select(F.max("value")).scalar()
    below = clv.where(F.col("clv") < cut)
    return histogram(below, "clv", bins, group_col="segment").select(
        "bin", "segment", "bin_center", "n"
    )


def clv_summary(
    clv: DataFrame, by_segment: DataFrame, approx_accuracy: int | None = None
) -> DataFrame:
    """One row: mean(2), median(2) and total(0) CLV, Champions and Lost means and
    their ratio(1) from the rounded means. The median is exact unless
    ``approx_accuracy`` is given."""
    median = group_median(clv, "clv", approx_accuracy=approx_accuracy).select(
        F.max("median")
    ).scalar()

    def segment_mean(name: str) -> F.Column:
        return by_segment.select(F.max(F.when(F.col("segment") == name, F.col("avg_clv")))).scalar()

    champions, lost = segment_mean("Champions"), segment_mean("Lost")
    return clv.agg(
        round_half_even(F.avg("clv"), 2).alias("avg_clv"),
        round_half_even(median, 2).alias("median_clv"),
        round_half_even(F.sum("clv"), 0).alias("total_clv"),
        champions.alias("champions_avg_clv"),
        lost.alias("lost_avg_clv"),
        round_half_even(safe_div(champions, lost), 1).alias("champions_lost_ratio"),
    )


def clv_fixed_span(segments: DataFrame, span_years: float = DASHBOARD_SPAN_YEARS) -> DataFrame:
    """Mean CLV(2) per segment with a fixed data span, as the dashboard shows it."""
    per_person = segments.select("segment", *clv_columns(F.lit(float(span_years))))
    return per_person.groupBy("segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        round_half_even(F.avg("clv"), 2).alias("avg_clv"),
    )


def approx_clv_median_by_segment(clv: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Persons and an approximate median CLV per segment.

    ``percentile_approx`` returns one of the data's values whose rank is
    within 1 / ``accuracy`` of the median's; its sketch is merged map-side,
    so a large segment is never gathered in one task.
    """
    return clv.groupBy("segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.percentile_approx("clv", 0.5, accuracy).alias("median_clv_estimate"),
    )


# Reference SQL (DuckDB, raw tables as views) stating what the queries return.

CUSTOMER_CLV_SQL = with_views(
    """
SELECT customer_unique_id, frequency, monetary, segment,
       monetary / frequency AS avg_order_value,
       frequency / nullif(y, 0) AS frequency_per_year,
       CASE WHEN frequency = 1 THEN 0.5 ELSE y END AS lifespan_years,
       (monetary / frequency) * (frequency / nullif(y, 0))
         * CASE WHEN frequency = 1 THEN 0.5 ELSE y END AS clv
FROM rfm_segmentation,
     (SELECT date_diff('microsecond', min(order_purchase_timestamp),
                       max(order_purchase_timestamp)) / 86400000000.0 / 365.0 AS y
      FROM order_fact) span
""",
    order_fact=ORDER_FACT_SQL,
    rfm_segmentation=RFM_SEGMENTATION_SQL,
)


def _over_clv(body: str, **more: str) -> str:
    return with_views(body, customer_clv=CUSTOMER_CLV_SQL, **more)


CLV_DISTRIBUTION_SUMMARY_SQL = _over_clv(
    """
SELECT count(*) AS persons, min(clv) AS min_clv, quantile_cont(clv, 0.25) AS q1,
       quantile_cont(clv, 0.5) AS median_clv, avg(clv) AS mean_clv,
       quantile_cont(clv, 0.75) AS q3, max(clv) AS max_clv
FROM customer_clv
"""
)

CLV_BY_SEGMENT_SQL = _over_clv(
    """
SELECT segment, count(*) AS customers,
       round_even(avg(clv), 2) AS avg_clv,
       round_even(quantile_cont(clv, 0.5), 2) AS median_clv,
       round_even(coalesce(sum(clv), 0), 0) AS total_clv,
       round_even(avg(monetary), 2) AS avg_monetary
FROM customer_clv GROUP BY segment
"""
)

REVENUE_AT_RISK_SQL = _over_clv(
    """
SELECT count(*) AS customers,
       round_even(coalesce(sum(clv), 0), 0) AS total_clv,
       round_even(avg(clv), 2) AS avg_clv,
       round_even(CAST(coalesce(sum(CAST(monetary AS DECIMAL(28,2))), 0) AS DOUBLE), 0) AS total_revenue
FROM customer_clv WHERE segment IN ('At Risk', 'Cant Lose Them')
"""
)

CLV_UPLIFT_SQL = with_views(
    """
WITH src AS (
    SELECT segment, customers,
           customers * ((SELECT max(avg_clv) FROM clv_by_segment WHERE segment = 'Champions')
                        - avg_clv) AS uplift
    FROM clv_by_segment WHERE segment IN ('At Risk', 'Cant Lose Them')
)
SELECT segment, customers, uplift FROM src
UNION ALL
SELECT 'Total', coalesce(sum(customers), 0), round_even(sum(uplift), 0) FROM src
""",
    clv_by_segment=CLV_BY_SEGMENT_SQL,
)

CLV_HISTOGRAM_SQL = _over_clv(
    """
WITH vals AS (
    SELECT segment, clv FROM customer_clv
    WHERE clv < (SELECT quantile_cont(clv, 0.95) FROM customer_clv)
), s AS (
    SELECT min(clv) AS lo,
           CASE WHEN max(clv) = min(clv) THEN 0.0 ELSE (max(clv) - min(clv)) / 39 END AS width,
           CASE WHEN max(clv) = min(clv) THEN 1 ELSE 40 END AS nb
    FROM vals HAVING count(*) > 0
), counted AS (
    SELECT v.segment,
           CASE WHEN s.width = 0 THEN 0
                ELSE CAST(ceil((v.clv - s.lo) / s.width - 0.5) AS INTEGER) END AS bin,
           count(*) AS n
    FROM vals v, s GROUP BY 1, 2
)
SELECT b.bin, g.segment, s.lo + b.bin * s.width AS bin_center, coalesce(c.n, 0) AS n
FROM s
CROSS JOIN LATERAL (SELECT CAST(range AS INTEGER) AS bin FROM range(s.nb)) b
CROSS JOIN (SELECT DISTINCT segment FROM vals) g
LEFT JOIN counted c ON c.bin = b.bin AND c.segment = g.segment
"""
)

CLV_SUMMARY_SQL = _over_clv(
    """
SELECT round_even(avg(clv), 2) AS avg_clv,
       round_even(quantile_cont(clv, 0.5), 2) AS median_clv,
       round_even(sum(clv), 0) AS total_clv,
       (SELECT max(avg_clv) FROM clv_by_segment WHERE segment = 'Champions') AS champions_avg_clv,
       (SELECT max(avg_clv) FROM clv_by_segment WHERE segment = 'Lost') AS lost_avg_clv,
       round_even((SELECT max(avg_clv) FROM clv_by_segment WHERE segment = 'Champions')
                  / nullif((SELECT max(avg_clv) FROM clv_by_segment WHERE segment = 'Lost'), 0), 1)
         AS champions_lost_ratio
FROM customer_clv
""",
    clv_by_segment=CLV_BY_SEGMENT_SQL,
)
