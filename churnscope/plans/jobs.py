"""Ready-to-run jobs: each reads the raw tables under ``data_dir`` and returns
one result DataFrame with default parameters.

Jobs whose result is a table others read (the order fact, customer,
segment, CLV and cohort tables and the dashboard KPIs) also write it under the
shared storage and return it as stored. A complete run becomes the result's
current version (``churnscope.sources.versions``); no run touches another's
files. The ``*_of`` builders give the same results without writing.

These are what a scheduler or notebook calls; the operators they compose
live in ``churnscope.operators`` and take DataFrames, so they can also run
on tables from anywhere else.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import (
    campaigns,
    churn,
    cities,
    clv,
    cohorts,
    confidence,
    customers,
    dashboard,
    fact,
    forecast,
    lateness,
    models,
    orders,
    periods,
    profile,
    repurchase,
    rfm,
    service,
    trends,
    winback,
)
from churnscope.plans.report import store
from churnscope.session import checkpoint_dir
from churnscope.sources.tables import read_fact_inputs, read_table, read_tables
from churnscope.sources.versions import new_version

HISTORY_COLUMNS = (
    "customer_unique_id",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "order_value",
    "review_score",
    "order_month",
    "is_late",
)


def written(spark: SparkSession, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write a job's table as its new current version and return it as stored."""
    with new_version(spark, name) as folder:
        return store(df, folder, name, partition_by)


# ---------------------------------------------------------------- shared steps


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` kept in the shared checkpoint folder, for a job that reads it several times."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def order_fact_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact.order_fact_from(read_fact_inputs(spark, data_dir))


def order_history_of(spark: SparkSession, data_dir: str, more: Iterable[str] = ()) -> DataFrame:
    """What customer and cohort results read of the order fact, and ``more`` columns, computed once."""
    return computed_once(order_fact_of(spark, data_dir).select(*dict.fromkeys((*HISTORY_COLUMNS, *more))))


def customers_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_churn_table(order_fact_of(spark, data_dir))


def segments_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segmentation(customers_of(spark, data_dir))


def clv_of(spark: SparkSession, data_dir: str) -> DataFrame:
    f = order_fact_of(spark, data_dir)
    return clv.customer_clv(rfm.rfm_segmentation(customers.customer_churn_table(f)), f)


def retention_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention(order_fact_of(spark, data_dir))


# ---------------------------------------------------------------- profiling


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_row_counts(read_tables(spark, data_dir))


def table_glimpse(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_glimpse(read_tables(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_value_profile(read_tables(spark, data_dir))


def order_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.order_time_range(read_table(spark, data_dir, "shop_orders"))


def order_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.order_status_distribution(read_table(spark, data_dir, "shop_orders"))


def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.key_cardinality(read_fact_inputs(spark, data_dir))


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.orphan_key_report(read_tables(spark, data_dir))


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_row_report(read_tables(spark, data_dir))


# ---------------------------------------------------------------- order fact


def order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact, written partitioned by purchase year."""
    return written(spark, order_fact_of(spark, data_dir), "order_fact", "order_year")


def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact.delivered_orders(read_table(spark, data_dir, "shop_orders"))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact.order_totals(read_table(spark, data_dir, "order_lines"))


def first_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact.first_payment(read_table(spark, data_dir, "order_payments"))


def first_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact.first_review(read_table(spark, data_dir, "order_reviews"))


def order_fact_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact.order_fact_check(order_fact_of(spark, data_dir))


def category_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ["products", "category_names"])
    return fact.category_translation(t["products"], t["category_names"])


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ["shop_orders", "order_lines", "products", "category_names"])
    return fact.category_revenue(
        t["shop_orders"], t["order_lines"], t["products"], t["category_names"]
    )


# ---------------------------------------------------------------- orders


def orders_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.orders_per_month(order_fact_of(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.top_states(order_fact_of(spark, data_dir))


def order_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_value_histogram(order_fact_of(spark, data_dir))


def payment_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.payment_type_share(order_fact_of(spark, data_dir))


def review_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.review_score_distribution(order_fact_of(spark, data_dir))


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.delivery_performance(order_fact_of(spark, data_dir))


def order_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_summary_stats(order_fact_of(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.approx_order_value_quantiles(order_fact_of(spark, data_dir))


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.approx_distinct_customers_by_month(order_fact_of(spark, data_dir))


# ---------------------------------------------------------------- customers


def customer_churn_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table, written."""
    return written(spark, customers_of(spark, data_dir), "customer_churn_table")


def customer_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_type_share(customers_of(spark, data_dir))


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.purchase_frequency(customers_of(spark, data_dir))


def days_to_second_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.days_to_second_order(order_fact_of(spark, data_dir))


def repeat_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.repeat_gap_distribution(order_fact_of(spark, data_dir))


def second_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.second_order_stats(customers.days_to_second_order(order_fact_of(spark, data_dir)))


def second_order_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.second_order_histogram(
        customers.days_to_second_order(order_fact_of(spark, data_dir))
    )


def revenue_by_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.revenue_by_customer_type(customers_of(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_summary(customers_of(spark, data_dir))


def loyalty_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.loyalty_uplift(customers_of(spark, data_dir))


# ---------------------------------------------------------------- churn


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_rate(customers_of(spark, data_dir))


def churn_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    f = order_fact_of(spark, data_dir)
    return churn.churn_by_state(customers.customer_churn_table(f), f)


def review_by_churn_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.review_by_churn_status(customers_of(spark, data_dir))


def churn_by_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_by_review_score(customers_of(spark, data_dir))


def churn_by_late_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_by_late_delivery(customers_of(spark, data_dir))


def churn_by_value_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_by_value_band(customers_of(spark, data_dir))


def churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_summary(customers_of(spark, data_dir))


def monthly_churn_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.monthly_churn_snapshots(order_fact_of(spark, data_dir))


# ---------------------------------------------------------------- cohorts


def cohort_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_assignment(order_fact_of(spark, data_dir))


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_counts(order_fact_of(spark, data_dir))


def cohort_revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_revenue_retention(order_fact_of(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort table, written."""
    return written(spark, retention_of(spark, data_dir), "cohort_retention")


def month1_retention_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.month1_retention_ranking(retention_of(spark, data_dir))


def month1_retention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.month1_retention_summary(
        cohorts.month1_retention_ranking(retention_of(spark, data_dir))
    )


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.retention_curve(retention_of(spark, data_dir))


def retention_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.retention_milestones(cohorts.retention_curve(retention_of(spark, data_dir)))


# ---------------------------------------------------------------- RFM


def rfm_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment table, written."""
    return written(spark, segments_of(spark, data_dir), "rfm_segmentation")


def rfm_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_score_summary(segments_of(spark, data_dir))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_distribution(segments_of(spark, data_dir))


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_revenue(segments_of(spark, data_dir))


def rfm_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_heatmap(segments_of(spark, data_dir))


def segment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_comparison(segments_of(spark, data_dir))


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_summary(segments_of(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_migration(order_history_of(spark, data_dir))


# ---------------------------------------------------------------- CLV


def customer_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CLV table, written."""
    return written(spark, clv_of(spark, data_dir), "customer_clv")


def clv_distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.clv_distribution_summary(clv_of(spark, data_dir))


def clv_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.clv_by_segment(clv_of(spark, data_dir))


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.revenue_at_risk(clv_of(spark, data_dir))


def clv_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.clv_uplift(clv.clv_segment_means(clv_of(spark, data_dir)))


def clv_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.clv_histogram(clv_of(spark, data_dir))


def clv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    c = clv_of(spark, data_dir)
    return clv.clv_summary(c, clv.clv_segment_means(c))


def clv_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How sure the lifetime value per segment and the uplift are."""
    return confidence.clv_confidence(computed_once(clv_of(spark, data_dir).select("segment", "clv")))


def clv_fixed_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.clv_fixed_span(segments_of(spark, data_dir))


def approx_clv_median_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.approx_clv_median_by_segment(clv_of(spark, data_dir))


def period_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who bought in every period of whole months, answered from stored daily summaries."""
    summaries = periods.daily_summaries(order_fact_of(spark, data_dir))
    return periods.month_pairs(written(spark, summaries, "daily_persons"))


# ---------------------------------------------------------------- campaigns


def at_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.at_risk_profile(segments_of(spark, data_dir))


def champions_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.champions_profile(segments_of(spark, data_dir))


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    f = order_history_of(spark, data_dir)
    cust = computed_once(customers.customer_churn_table(f))
    c = clv.customer_clv(rfm.rfm_segmentation(cust), f)
    return campaigns.key_findings(
        cust, c, cohorts.cohort_retention(f), clv.clv_uplift(clv.clv_segment_means(c))
    )


# ---------------------------------------------------------------- dashboard


def active_customers(spark: SparkSession, data_dir: str, year: int | None = dashboard.DEFAULT_YEAR) -> DataFrame:
    f = order_fact_of(spark, data_dir)
    return dashboard.active_customers(customers.customer_churn_table(f), f, year=year)


def overview_kpis(spark: SparkSession, data_dir: str, year: int | None = dashboard.DEFAULT_YEAR) -> DataFrame:
    return dashboard.overview_kpis(order_fact_of(spark, data_dir), year=year)


def churn_kpis(spark: SparkSession, data_dir: str, year: int | None = dashboard.DEFAULT_YEAR) -> DataFrame:
    f = order_fact_of(spark, data_dir)
    return dashboard.churn_kpis(customers.customer_churn_table(f), f, year=year)


def year_order_breakdowns(spark: SparkSession, data_dir: str, year: int | None = dashboard.DEFAULT_YEAR) -> DataFrame:
    columns = ("customer_state", "payment_type", "order_year")
    return dashboard.year_order_breakdowns(order_history_of(spark, data_dir, columns), year=year)


def year_customer_breakdowns(spark: SparkSession, data_dir: str, year: int | None = dashboard.DEFAULT_YEAR) -> DataFrame:
    f = order_fact_of(spark, data_dir)
    return dashboard.year_customer_breakdowns(customers.customer_churn_table(f), f, year=year)


def year_churn_by_review(spark: SparkSession, data_dir: str, year: int | None = dashboard.DEFAULT_YEAR) -> DataFrame:
    f = order_fact_of(spark, data_dir)
    return dashboard.year_churn_by_review(f, customers.customer_churn_table(f), year=year)


def year_cohort_retention(spark: SparkSession, data_dir: str, year: int | None = dashboard.DEFAULT_YEAR) -> DataFrame:
    return dashboard.year_cohort_retention(order_fact_of(spark, data_dir), year=year)


def year_retention_curve(spark: SparkSession, data_dir: str, year: int | None = dashboard.DEFAULT_YEAR) -> DataFrame:
    return dashboard.year_retention_curve(order_fact_of(spark, data_dir), year=year)


def segment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    f = order_fact_of(spark, data_dir)
    seg = rfm.rfm_segmentation(customers.customer_churn_table(f))
    return dashboard.segment_kpis(seg, clv.clv_uplift(clv.clv_segment_means(clv.customer_clv(seg, f))))


def segment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.segment_table(segments_of(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One KPI row per year choice, written for the dashboard to read."""
    f = order_fact_of(spark, data_dir)
    kpis = dashboard.dashboard_refresh(f, customers.customer_churn_table(f))
    return written(spark, kpis, "dashboard_refresh")


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures for every mix of filters, written for the dashboard to read."""
    f = order_history_of(spark, data_dir, dashboard.CUBE_FILTERS)
    return written(spark, dashboard.dashboard_cube(f, customers.customer_churn_table(f)), "dashboard_cube")


# ---------------------------------------------------------------- trends and effects


def unusual_order_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.unusual_order_days(order_history_of(spark, data_dir, ["customer_state"]))


def order_forecast_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.order_forecast_by_state(order_history_of(spark, data_dir, ["customer_state"]))


def late_delivery_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    f = order_history_of(spark, data_dir, ["order_id", "customer_state"])
    return lateness.late_delivery_effect(f, customers.customer_churn_table(f))


# ---------------------------------------------------------------- models


def rfm_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.rfm_kmeans_segments(customers_of(spark, data_dir))


def churn_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = read_table(spark, data_dir, "order_reviews")
    return models.churn_propensity_scores(models.with_review_dates(order_fact_of(spark, data_dir), reviews))


def clv_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each person will probably spend in the coming months."""
    return forecast.forecast_spending(order_history_of(spark, data_dir))


def clv_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast of the last months, made from what was known before, against past spending."""
    return forecast.forecast_backtest(order_history_of(spark, data_dir))


# ---------------------------------------------------------------- repurchases and service


def category_purchases_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each person bought by category and moment, computed once."""
    names = ["shop_orders", "buyers", "order_lines", "products", "category_names"]
    return computed_once(repurchase.category_purchases(*read_tables(spark, data_dir, names).values()))


def category_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return repurchase.category_repurchase(category_purchases_of(spark, data_dir))


def next_order_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return repurchase.next_order_categories(category_purchases_of(spark, data_dir))


def repurchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return repurchase.repurchase_survival(order_history_of(spark, data_dir))


def segment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return repurchase.segment_backtest(order_history_of(spark, data_dir))


def post_purchase_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mailing list, stored by send date so that one day can be read alone."""
    mails = repurchase.post_purchase_mails(computed_once(order_fact_of(spark, data_dir)))
    return written(spark, mails, "post_purchase_emails", "send_date")


def win_back_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign's actions, stored by date so that one day can be read alone."""
    actions = winback.win_back_campaign(order_history_of(spark, data_dir), category_purchases_of(spark, data_dir))
    return written(spark, actions, "win_back_campaign", "action_date")


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return service.payment_reconciliation(order_fact_of(spark, data_dir), read_table(spark, data_dir, "order_payments"))


def complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return service.complaint_words(read_table(spark, data_dir, "order_reviews"))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = computed_once(order_fact_of(spark, data_dir))
    t = read_tables(spark, data_dir, ["order_lines", "sellers"])
    return service.seller_scorecard(facts, customers.customer_churn_table(facts), t["order_lines"], t["sellers"])


def city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ["buyers", "sellers"])
    return cities.city_spellings(t["buyers"], t["sellers"])


# ---------------------------------------------------------------- several results at once


def dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points of every chart under every year choice, written for the dashboard to read."""
    facts = written(spark, order_fact_of(spark, data_dir), "order_fact", "order_year")
    people = computed_once(customers.customer_churn_table(facts))
    return written(spark, dashboard.dashboard_panels(facts, people), "dashboard_panels", "year_filter")


def report_details_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data checks and second-order results, each as its own table, and
    list their figures as ``result``, ``item``, ``value``."""
    gaps = computed_once(customers.days_to_second_order(order_history_of(spark, data_dir)))

    def figures(name: str, df: DataFrame, item: Column, value: str) -> DataFrame:
        return df.select(F.lit(name).alias("result"), item.alias("item"), F.col(value).cast("double").alias("value"))

    def place(column: str) -> Column:
        return F.concat_ws(".", "table_name", column)

    with new_version(spark, "report_details") as folder:
        stats = store(customers.second_order_stats(gaps), folder, "second_order_stats")
        parts = [figures("second_order_stats", stats, F.lit(c), c) for c in ("customers", "mean_days", "median_days")]
        for name, df, item, value in (
            ("table_row_counts", table_row_counts(spark, data_dir), F.col("table_name"), "n_rows"),
            ("missing_value_profile", missing_value_profile(spark, data_dir), place("column_name"), "missing_count"),
            ("order_time_range", order_time_range(spark, data_dir), F.lit("total_days"), "total_days"),
            ("order_status_distribution", order_status_distribution(spark, data_dir), F.col("order_status"), "n"),
            ("key_cardinality", key_cardinality(spark, data_dir), place("key_column"), "distinct_values"),
            ("second_order_histogram", customers.second_order_histogram(gaps), F.col("bin").cast("string"), "n"),
        ):
            parts.append(figures(name, store(df, folder, name), item, value))
    return reduce(lambda a, b: a.unionByName(b), parts)
