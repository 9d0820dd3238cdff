"""What a late first delivery does to churn, between persons who are otherwise alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.exprs import round_half_even, safe_div
from churnscope.functions.sqltext import with_views
from churnscope.operators.churn import value_band
from churnscope.operators.customers import CUSTOMER_CHURN_TABLE_SQL, PERSON
from churnscope.operators.fact import ORDER_FACT_SQL

ALL = "All"


def first_orders(fact: DataFrame) -> DataFrame:
    """Each known person's earliest order, of orders at the same moment that with the smallest id."""
    first = F.min(F.struct("order_purchase_timestamp", "order_id", "is_late", "order_value", "order_month", "customer_state"))
    return fact.where(F.col(PERSON).isNotNull()).groupBy(PERSON).agg(first.alias("first")).select(PERSON, "first.*")


def late_delivery_effect(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """The churn that late first deliveries add, per band of order value and over all.

    Late persons are compared with on-time persons whose first order was in the
    same month, state and value band. Persons without such a counterpart are in
    ``late_persons`` but not ``matched``. ``effect`` is the churned share of the
    matched less that of their counterparts; ``plain_gap`` compares all late
    with all on-time persons instead. Shares are NULL over nobody.

    Persons are only counted per month, state and band, so nobody is paired up
    and a group of any size is a single row.
    """
    band, _ = value_band(F.col("order_value"))
    people = first_orders(fact).where("is_late IS NOT NULL AND order_value IS NOT NULL").join(customers.select(PERSON, "churned"), PERSON)
    late = F.col("is_late")
    alike = people.groupBy(band.alias("value_band"), "order_month", "customer_state").agg(
        F.count_if(late).alias("late"),
        F.count_if(late & (F.col("churned") == 1)).alias("late_churned"),
        F.count_if(~late).alias("on_time"),
        F.count_if(~late & (F.col("churned") == 1)).alias("on_time_churned"),
    )
    matched = F.col("on_time") > 0
    rows = alike.withColumn("value_band", F.explode(F.array("value_band", F.lit(ALL))))
    sums = rows.groupBy("value_band").agg(
        *[F.sum(c).alias(c) for c in ("late", "late_churned", "on_time", "on_time_churned")],
        F.sum(F.when(matched, F.col("late")).otherwise(0)).alias("matched"),
        F.sum(F.when(matched, F.col("late_churned"))).alias("matched_churned"),
        F.sum(F.when(matched, F.col("late") * F.col("on_time_churned") / F.col("on_time"))).alias("expected_churned"),
    )
    everybody = fact.sparkSession.range(1).select(F.lit(ALL).alias("value_band"))
    sums = sums.where("late > 0 OR value_band = 'All'").join(everybody, "value_band", "full")
    late_churn, expected = (safe_div(F.col(c), F.col("matched")) for c in ("matched_churned", "expected_churned"))
    gap = safe_div(F.col("late_churned"), F.col("late")) - safe_div(F.col("on_time_churned"), F.col("on_time"))
    return sums.select(
        "value_band",
        F.coalesce("late", F.lit(0)).alias("late_persons"),
        F.coalesce("matched", F.lit(0)).alias("matched"),
        late_churn.alias("late_churn"),
        expected.alias("expected_churn"),
        round_half_even(late_churn - expected, 6).alias("effect"),
        round_half_even(gap, 6).alias("plain_gap"),
    )


# Reference SQL (DuckDB, raw tables as views) stating what the query returns.

LATE_DELIVERY_EFFECT_SQL = with_views(
    """
WITH firsts AS (
    SELECT f.*, row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS rank
    FROM order_fact f WHERE customer_unique_id IS NOT NULL
), people AS (
    SELECT f.is_late, f.order_month, f.customer_state, c.churned,
           CASE WHEN order_value < 50 THEN 'Low (<R$50)' WHEN order_value < 150 THEN 'Medium (R$50-150)'
                WHEN order_value < 300 THEN 'High (R$150-300)' ELSE 'Premium (>R$300)' END AS value_band
    FROM firsts f JOIN customer_churn_table c USING (customer_unique_id)
    WHERE rank = 1 AND is_late IS NOT NULL AND order_value IS NOT NULL
), late AS (
    SELECT *, (SELECT avg(o.churned) FROM people o
               WHERE NOT o.is_late AND o.order_month = p.order_month AND o.value_band = p.value_band
                 AND o.customer_state IS NOT DISTINCT FROM p.customer_state) AS alike
    FROM people p WHERE is_late
), bands AS (
    SELECT DISTINCT value_band FROM late UNION ALL SELECT 'All'
)
SELECT b.value_band, count(l.is_late) AS late_persons, count(l.alike) AS matched,
       avg(l.churned) FILTER (WHERE l.alike IS NOT NULL) AS late_churn, avg(l.alike) AS expected_churn,
       round(avg(l.churned) FILTER (WHERE l.alike IS NOT NULL) - avg(l.alike), 6) AS effect,
       round(avg(l.churned) - (SELECT avg(churned) FROM people o WHERE NOT o.is_late AND b.value_band IN ('All', o.value_band)), 6) AS plain_gap
FROM bands b LEFT JOIN late l ON b.value_band IN ('All', l.value_band)
GROUP BY b.value_band
""",
    order_fact=ORDER_FACT_SQL,
    customer_churn_table=CUSTOMER_CHURN_TABLE_SQL,
)
