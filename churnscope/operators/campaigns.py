"""Campaign sizing: segment profiles and the report's headline findings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.exprs import money, round_half_even, safe_div
from churnscope.functions.sqltext import with_views
from churnscope.operators.clv import AT_RISK_SEGMENTS, CLV_UPLIFT_SQL, CUSTOMER_CLV_SQL
from churnscope.operators.cohorts import COHORT_RETENTION_SQL
from churnscope.operators.customers import CUSTOMER_CHURN_TABLE_SQL

FINDINGS = (
    "one_time_rate_pct",
    "churn_rate_pct",
    "month1_retention_pct",
    "repeat_avg_spent",
    "one_time_avg_spent",
    "champions_lost_clv_ratio",
    "revenue_at_risk",
    "clv_uplift_potential",
)


def at_risk_profile(segments: DataFrame, segment: str = "At Risk") -> DataFrame:
    """Size, mean inactivity(0), mean spend(2) and revenue(0) of one segment.

    The segment table carries each person's lifetime values (recency is the
    days since the last order, monetary the total spend), so no join back to
    the customer table is needed.
    """
    return segments.where(F.col("segment") == segment).agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        round_half_even(F.avg("recency"), 0).alias("avg_days_inactive"),
        round_half_even(F.avg("monetary"), 2).alias("avg_spent"),
        round_half_even(F.coalesce(F.sum(money("monetary")), F.lit(0)), 0).alias("total_revenue"),
    )


def champions_profile(segments: DataFrame, segment: str = "Champions") -> DataFrame:
    """Size, mean orders(2), spend(2), recency(0) and revenue(0) of one segment."""
    return segments.where(F.col("segment") == segment).agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        round_half_even(F.avg("frequency"), 2).alias("avg_orders"),
        round_half_even(F.avg("monetary"), 2).alias("avg_spent"),
        round_half_even(F.avg("recency"), 0).alias("avg_recency"),
        round_half_even(F.coalesce(F.sum(money("monetary")), F.lit(0)), 0).alias("total_revenue"),
    )


def key_findings(
    customers: DataFrame,
    clv: DataFrame,
    retention: DataFrame,
    uplift: DataFrame,
    at_risk: tuple[str, ...] = AT_RISK_SEGMENTS,
) -> DataFrame:
    """The report's headline metrics as ``finding, value`` rows, computed from
    the data rather than typed in."""
    n = F.count(F.lit(1))
    one = F.col("customer_type") == "One-Time"
    rep = F.col("customer_type") == "Repeat"
    people = customers.agg(
        round_half_even(safe_div(F.count_if(one), n) * F.lit(100.0), 2).alias("one_time_rate_pct"),
        round_half_even(safe_div(F.count_if(F.col("churned") == 1), n) * F.lit(100.0), 2).alias(
            "churn_rate_pct"
        ),
        round_half_even(F.avg(F.when(rep, F.col("total_spent"))), 2).alias("repeat_avg_spent"),
        round_half_even(F.avg(F.when(one, F.col("total_spent"))), 2).alias("one_time_avg_spent"),
    )
    month1 = retention.where(F.col("month_number") == 1).select(
        round_half_even(F.avg("retention_pct"), 2)
    ).scalar()
    seg = clv.agg(
        round_half_even(F.avg(F.when(F.col("segment") == "Champions", F.col("clv"))), 2).alias("_ch"),
        round_half_even(F.avg(F.when(F.col("segment") == "Lost", F.col("clv"))), 2).alias("_lost"),
        round_half_even(
            F.coalesce(
                F.sum(F.when(F.col("segment").isin(list(at_risk)), money("monetary"))), F.lit(0)
            ),
            0,
        ).alias("revenue_at_risk"),
    ).select(
        round_half_even(safe_div(F.col("_ch"), F.col("_lost")), 1).alias("champions_lost_clv_ratio"),
        "revenue_at_risk",
    )
    total_uplift = uplift.where(F.col("segment") == "Total").select(F.max("uplift")).scalar()
    ch_lost = seg.select(F.struct(*seg.columns)).scalar()
    wide = people.select(
        "*",
        month1.alias("month1_retention_pct"),
        ch_lost.getField("champions_lost_clv_ratio").alias("champions_lost_clv_ratio"),
        ch_lost.getField("revenue_at_risk").alias("revenue_at_risk"),
        total_uplift.alias("clv_uplift_potential"),
    )
    return wide.select(*[F.col(c).cast("double").alias(c) for c in FINDINGS]).unpivot(
        [], list(FINDINGS), "finding", "value"
    )


# Reference SQL (DuckDB, raw tables as views) stating what the query returns.

KEY_FINDINGS_SQL = with_views(
    """
WITH people AS (
    SELECT round_even(count(*) FILTER (WHERE customer_type = 'One-Time') * 100.0 / count(*), 2)
             AS one_time_rate_pct,
           round_even(count(*) FILTER (WHERE churned = 1) * 100.0 / count(*), 2) AS churn_rate_pct,
           round_even(avg(total_spent) FILTER (WHERE customer_type = 'Repeat'), 2) AS repeat_avg_spent,
           round_even(avg(total_spent) FILTER (WHERE customer_type = 'One-Time'), 2)
             AS one_time_avg_spent
    FROM customer_churn_table
), seg AS (
    SELECT round_even(round_even(avg(clv) FILTER (WHERE segment = 'Champions'), 2)
                      / nullif(round_even(avg(clv) FILTER (WHERE segment = 'Lost'), 2), 0), 1)
             AS champions_lost_clv_ratio,
           round_even(CAST(coalesce(sum(CAST(monetary AS DECIMAL(28,2)))
                               FILTER (WHERE segment IN ('At Risk', 'Cant Lose Them')), 0) AS DOUBLE), 0)
             AS revenue_at_risk
    FROM customer_clv
)
SELECT 'one_time_rate_pct' AS finding, one_time_rate_pct AS value FROM people
UNION ALL SELECT 'churn_rate_pct', churn_rate_pct FROM people
UNION ALL SELECT 'month1_retention_pct',
                 (SELECT round_even(avg(retention_pct), 2) FROM cohort_retention WHERE month_number = 1)
UNION ALL SELECT 'repeat_avg_spent', repeat_avg_spent FROM people
UNION ALL SELECT 'one_time_avg_spent', one_time_avg_spent FROM people
UNION ALL SELECT 'champions_lost_clv_ratio', champions_lost_clv_ratio FROM seg
UNION ALL SELECT 'revenue_at_risk', revenue_at_risk FROM seg
UNION ALL SELECT 'clv_uplift_potential', (SELECT uplift FROM clv_uplift WHERE segment = 'Total')
""",
    customer_churn_table=CUSTOMER_CHURN_TABLE_SQL,
    customer_clv=CUSTOMER_CLV_SQL,
    cohort_retention=COHORT_RETENTION_SQL,
    clv_uplift=CLV_UPLIFT_SQL,
)
