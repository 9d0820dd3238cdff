"""The win-back campaign: what to send to persons at risk, and when to give up on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.exprs import ntz_literal
from churnscope.functions.sqltext import with_views
from churnscope.operators.customers import PERSON, customer_churn_table, customer_table_sql
from churnscope.operators.fact import CATEGORY_TRANSLATION_SQL, ORDER_FACT_SQL
from churnscope.operators.repurchase import MOMENT, NEXT_CATEGORIES_BODY, PURCHASES_SQL, next_order_categories
from churnscope.operators.rfm import rfm_segmentation, rfm_segmentation_sql

CAMPAIGN_START = dt.datetime(2018, 1, 1)
TARGET = "At Risk"
# Days after the start; the last action is only for those who have not come back.
ACTIONS = ((1, "We miss you"), (15, "Top picks"), (30, "Final offer"), (45, "Move to Lost"))
PICKS_DAY, PICKS = 15, 3


def top_picks(purchases: DataFrame, last: DataFrame, picks: int = PICKS) -> DataFrame:
    """Categories to offer each person of ``last`` after their last purchase, best first.

    ``purchases`` are all ``category_purchases`` to learn from, and ``last`` has
    each person and the moment of their last order. A category ranks by how many
    persons bought it right after one of those the person just bought. Persons
    who last bought the same categories share one ranking.
    """
    bought = last.join(purchases, [PERSON, MOMENT], "left").groupBy(PERSON)
    bought = bought.agg(F.sort_array(F.collect_set("category")).alias("bought"))
    following = next_order_categories(purchases).where("next_category IS NOT NULL").select("category", "next_category", "customers")
    choices = bought.select("bought").distinct().select("bought", F.explode("bought").alias("category")).join(following, "category")
    ranked = choices.groupBy("bought", "next_category").agg((-F.sum("customers")).alias("rank"))
    best = F.slice(F.sort_array(F.collect_list(F.struct("rank", "next_category"))), 1, picks)
    lists = ranked.groupBy("bought").agg(F.transform(best, lambda c: c["next_category"]).alias("picks"))
    nothing = F.array().cast("array<string>")
    return bought.join(lists, "bought", "left").select(PERSON, F.coalesce("picks", nothing).alias("picks"))


def win_back_campaign(fact: DataFrame, purchases: DataFrame, start: dt.datetime = CAMPAIGN_START) -> DataFrame:
    """The actions for every known person who was at risk when the campaign began.

    Segments and picks come from orders before ``start`` alone. Returns
    ``campaign_day``, ``action_date``, ``action``, and ``picks`` on the day of
    top picks. Who buys between the start and the day of the last action isn't
    moved to the lost.
    """
    begin = ntz_literal(start)
    earlier = fact.where(F.col(MOMENT) < begin)
    people = customer_churn_table(earlier)
    risk = rfm_segmentation(people).where((F.col("segment") == TARGET) & F.col(PERSON).isNotNull()).select(PERSON)
    last = people.select(PERSON, F.col("last_order").alias(MOMENT)).join(risk, PERSON, "left_semi")
    back = fact.where(F.col(MOMENT) >= begin).groupBy(PERSON).agg(F.min(MOMENT).alias("back"))
    rows = top_picks(purchases.where(F.col(MOMENT) < begin), last).join(back, PERSON, "left")
    plan = F.array(*[F.struct(F.lit(day).alias("campaign_day"), F.lit(action).alias("action")) for day, action in ACTIONS])
    rows = rows.select("*", F.inline(plan)).withColumn("action_date", F.date_add(F.to_date(begin), F.col("campaign_day")))
    returned = F.coalesce(F.col("back") < F.col("action_date").cast("timestamp_ntz"), F.lit(False))
    rows = rows.where((F.col("campaign_day") != ACTIONS[-1][0]) | ~returned)
    picks = F.when(F.col("campaign_day") == PICKS_DAY, F.col("picks")).alias("picks")
    return rows.select(PERSON, "campaign_day", "action_date", "action", picks)


# Reference SQL (DuckDB, raw tables as views) stating what the query returns.

_EARLIER = "\n  AND o.order_purchase_timestamp < TIMESTAMP '2018-01-01 00:00:00'"

WIN_BACK_CAMPAIGN_SQL = with_views(
    """
WITH people AS (
    SELECT customer_unique_id AS person, (SELECT max(ts) FROM earlier e WHERE e.person = customer_unique_id) AS ts
    FROM segments WHERE segment = 'At Risk' AND customer_unique_id IS NOT NULL
), ranked AS (
    SELECT p.person, n.next_category, sum(n.customers) AS customers
    FROM people p JOIN purchases b ON b.person = p.person AND b.ts = p.ts
    JOIN next_categories n ON n.category = b.category
    WHERE n.next_category IS NOT NULL GROUP BY ALL
), picked AS (
    SELECT person, list(next_category ORDER BY customers DESC, next_category)[1:3] AS picks FROM ranked GROUP BY person
), plan AS (
    SELECT * FROM (VALUES (1, 'We miss you'), (15, 'Top picks'), (30, 'Final offer'), (45, 'Move to Lost')) v(campaign_day, action)
)
SELECT person AS customer_unique_id, campaign_day, DATE '2018-01-01' + campaign_day AS action_date, action,
       CASE WHEN campaign_day = 15 THEN coalesce(picks, []) END AS picks
FROM people CROSS JOIN plan LEFT JOIN picked USING (person)
WHERE campaign_day < 45 OR NOT EXISTS (
    SELECT 1 FROM order_fact f WHERE f.customer_unique_id = person
    AND f.order_purchase_timestamp >= TIMESTAMP '2018-01-01' AND f.order_purchase_timestamp < TIMESTAMP '2018-02-15')
""",
    order_fact=ORDER_FACT_SQL,
    earlier="SELECT customer_unique_id AS person, order_purchase_timestamp AS ts FROM order_fact WHERE order_purchase_timestamp < TIMESTAMP '2018-01-01'",
    segments=rfm_segmentation_sql(customer_table_sql(ORDER_FACT_SQL.rstrip() + _EARLIER)),
    category_translation=CATEGORY_TRANSLATION_SQL,
    purchases=PURCHASES_SQL.rstrip() + _EARLIER,
    next_categories=NEXT_CATEGORIES_BODY,
)
