"""The whole retention report as one job, and publishing results for a BI tool.

Stages are written as they are built and the next stage reads the written
table, so the order fact, the customer table and the segment table are each
computed once however many results use them; the written tables also cut
the lineage, so a lost executor recomputes from storage, not from the raw
tables. Writes replace earlier output: a rerun leaves the same tables.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import (
    campaigns,
    churn,
    clv,
    cohorts,
    customers,
    dashboard,
    fact,
    orders,
    profile,
    rfm,
)
from churnscope.sources.tables import read_fact_inputs, read_tables
from churnscope.sources.versions import new_version

# Summary results the report writes, each from the stored stage it needs.
SUMMARIES: dict[str, tuple[str, Callable[..., DataFrame]]] = {
    "orders_per_month": ("order_fact", orders.orders_per_month),
    "top_states": ("order_fact", orders.top_states),
    "order_value_histogram": ("order_fact", orders.order_value_histogram),
    "payment_type_share": ("order_fact", orders.payment_type_share),
    "review_score_distribution": ("order_fact", orders.review_score_distribution),
    "delivery_performance": ("order_fact", orders.delivery_performance),
    "order_summary_stats": ("order_fact", orders.order_summary_stats),
    "order_fact_check": ("order_fact", fact.order_fact_check),
    "monthly_churn_snapshots": ("order_fact", churn.monthly_churn_snapshots),
    "cohort_counts": ("order_fact", cohorts.cohort_counts),
    "customer_type_share": ("customer_churn_table", customers.customer_type_share),
    "purchase_frequency": ("customer_churn_table", customers.purchase_frequency),
    "revenue_by_customer_type": ("customer_churn_table", customers.revenue_by_customer_type),
    "customer_summary": ("customer_churn_table", customers.customer_summary),
    "loyalty_uplift": ("customer_churn_table", customers.loyalty_uplift),
    "churn_rate": ("customer_churn_table", churn.churn_rate),
    "review_by_churn_status": ("customer_churn_table", churn.review_by_churn_status),
    "churn_by_review_score": ("customer_churn_table", churn.churn_by_review_score),
    "churn_by_late_delivery": ("customer_churn_table", churn.churn_by_late_delivery),
    "churn_by_value_band": ("customer_churn_table", churn.churn_by_value_band),
    "churn_summary": ("customer_churn_table", churn.churn_summary),
    "month1_retention_ranking": ("cohort_retention", cohorts.month1_retention_ranking),
    "retention_curve": ("cohort_retention", cohorts.retention_curve),
    "rfm_score_summary": ("rfm_segmentation", rfm.rfm_score_summary),
    "segment_distribution": ("rfm_segmentation", rfm.segment_distribution),
    "segment_revenue": ("rfm_segmentation", rfm.segment_revenue),
    "rfm_heatmap": ("rfm_segmentation", rfm.rfm_heatmap),
    "segment_comparison": ("rfm_segmentation", rfm.segment_comparison),
    "rfm_summary": ("rfm_segmentation", rfm.rfm_summary),
    "segment_table": ("rfm_segmentation", dashboard.segment_table),
    "clv_fixed_span": ("rfm_segmentation", clv.clv_fixed_span),
    "at_risk_profile": ("rfm_segmentation", campaigns.at_risk_profile),
    "champions_profile": ("rfm_segmentation", campaigns.champions_profile),
    "clv_distribution_summary": ("customer_clv", clv.clv_distribution_summary),
    "clv_by_segment": ("customer_clv", clv.clv_by_segment),
    "revenue_at_risk": ("customer_clv", clv.revenue_at_risk),
    "clv_histogram": ("customer_clv", clv.clv_histogram),
}


def _path(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def write(df: DataFrame, out_dir: str, name: str, partition_by: str | None = None) -> int:
    """Write ``df`` as table ``name``, replacing an earlier version.

    Returns the rows that the result had on its way to the files.
    """
    seen = Observation()
    writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(_path(out_dir, name))
    return seen.get.get("rows", 0)


def store(
    df: DataFrame, out_dir: str, name: str, partition_by: str | None = None, rows: dict[str, int] | None = None
) -> DataFrame:
    """Write ``df`` as table ``name`` (replacing it) and return the stored table.

    ``rows`` receives the result's row count.
    """
    count = write(df, out_dir, name, partition_by)
    if rows is not None:
        rows[name] = count
    stored = df.sparkSession.read.schema(df.schema).parquet(_path(out_dir, name))
    # Partition columns come back last; keep the column order of the result.
    return stored.select(*df.columns)


def build_core_tables(
    spark: SparkSession, data_dir: str, out_dir: str, rows: dict[str, int] | None = None
) -> dict[str, DataFrame]:
    """Write the order fact, customer, segment, CLV and cohort tables; return them as stored."""
    raw = read_fact_inputs(spark, data_dir)
    stored: dict[str, DataFrame] = {}
    stored["order_fact"] = store(fact.order_fact_from(raw), out_dir, "order_fact", "order_year", rows)
    stored["customer_churn_table"] = store(
        customers.customer_churn_table(stored["order_fact"]), out_dir, "customer_churn_table", rows=rows
    )
    stored["rfm_segmentation"] = store(
        rfm.rfm_segmentation(stored["customer_churn_table"]), out_dir, "rfm_segmentation", rows=rows
    )
    stored["customer_clv"] = store(
        clv.customer_clv(stored["rfm_segmentation"], stored["order_fact"]), out_dir, "customer_clv", rows=rows
    )
    stored["cohort_retention"] = store(
        cohorts.cohort_retention(stored["order_fact"]), out_dir, "cohort_retention", rows=rows
    )
    return stored


def write_all(tables: dict[str, DataFrame], out_dir: str, parallel: int = 8) -> dict[str, int]:
    """Write independent result tables concurrently.

    Each write is its own Spark job; submitting them from a few driver
    threads lets Spark run the small ones side by side instead of one after
    another. No rows pass through the driver. Returns each table's row count.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(write, df, out_dir, name) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def data_checks(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The checks of the raw tables that open the report."""
    raw = read_tables(spark, data_dir)
    return {
        "table_row_counts": profile.table_row_counts(raw),
        "missing_value_profile": profile.missing_value_profile(raw),
        "order_time_range": profile.order_time_range(raw["shop_orders"]),
        "order_status_distribution": profile.order_status_distribution(raw["shop_orders"]),
        "key_cardinality": profile.key_cardinality(raw),
    }


def run_report(spark: SparkSession, data_dir: str, out_dir: str, parallel: int = 8) -> DataFrame:
    """Run the whole report: write every table and return the headline findings."""
    core = build_core_tables(spark, data_dir, out_dir)
    gaps = store(customers.days_to_second_order(core["order_fact"]), out_dir, "days_to_second_order")
    summaries = {name: op(core[source]) for name, (source, op) in SUMMARIES.items()}
    summaries["second_order_stats"] = customers.second_order_stats(gaps)
    summaries["second_order_histogram"] = customers.second_order_histogram(gaps)
    write_all(summaries | data_checks(spark, data_dir), out_dir, parallel)
    by_segment = spark.read.parquet(_path(out_dir, "clv_by_segment"))
    uplift = store(clv.clv_uplift(by_segment), out_dir, "clv_uplift")
    ranking = spark.read.parquet(_path(out_dir, "month1_retention_ranking"))
    curve = spark.read.parquet(_path(out_dir, "retention_curve"))
    write_all(
        {
            "clv_summary": clv.clv_summary(core["customer_clv"], by_segment),
            "month1_retention_summary": cohorts.month1_retention_summary(ranking),
            "retention_milestones": cohorts.retention_milestones(curve),
            "segment_kpis": dashboard.segment_kpis(core["rfm_segmentation"], uplift),
            "dashboard_refresh": dashboard.dashboard_refresh(
                core["order_fact"], core["customer_churn_table"]
            ),
        },
        out_dir,
        parallel,
    )
    findings = campaigns.key_findings(
        core["customer_churn_table"], core["customer_clv"], core["cohort_retention"], uplift
    )
    return store(findings, out_dir, "key_findings")


def churn_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report as its new current version under the session's shared storage."""
    with new_version(spark, "churn_report_run") as folder:
        return run_report(spark, data_dir, folder)


PUBLISHED = (
    "order_fact",
    "customer_churn_table",
    "rfm_segmentation",
    "customer_clv",
    "cohort_retention",
    "segment_revenue",
    "clv_by_segment",
    "revenue_at_risk",
    "dashboard_refresh",
)


def checked_rows(result: DataFrame, out_dir: str, name: str, expected: int) -> int:
    """Count a written table; an error if it doesn't hold the ``expected`` rows."""
    written = result.sparkSession.read.schema(result.schema).parquet(_path(out_dir, name)).count()
    if written != expected:
        raise RuntimeError(f"{name}: wrote {written} rows, result has {expected}")
    return written


def publish(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the tables a BI tool reads and return ``table_name, n_rows`` per table.

    ``n_rows`` is counted from the written table and checked against the rows
    that went into it.
    """
    expected: dict[str, int] = {}
    core = build_core_tables(spark, data_dir, out_dir, expected)
    results = dict(core)
    results["segment_revenue"] = rfm.segment_revenue(core["rfm_segmentation"])
    results["clv_by_segment"] = clv.clv_by_segment(core["customer_clv"])
    results["revenue_at_risk"] = clv.revenue_at_risk(core["customer_clv"])
    results["dashboard_refresh"] = dashboard.dashboard_refresh(
        core["order_fact"], core["customer_churn_table"]
    )
    expected |= write_all({name: results[name] for name in PUBLISHED if name not in core}, out_dir)
    counts = [(name, checked_rows(results[name], out_dir, name, expected[name])) for name in PUBLISHED]
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish as the new current version under the session's shared storage."""
    with new_version(spark, "publish_tables") as folder:
        return publish(spark, data_dir, folder)


def read_published(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A published table as a BI tool reads it."""
    return spark.read.parquet(_path(out_dir, name))



# Reference SQL (DuckDB, raw tables as views) stating what publishing returns.

PUBLISH_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS n_rows"
    for name, sql in (
        ("order_fact", fact.ORDER_FACT_SQL),
        ("customer_churn_table", customers.CUSTOMER_CHURN_TABLE_SQL),
        ("rfm_segmentation", rfm.RFM_SEGMENTATION_SQL),
        ("customer_clv", clv.CUSTOMER_CLV_SQL),
        ("cohort_retention", cohorts.COHORT_RETENTION_SQL),
        ("segment_revenue", rfm.SEGMENT_REVENUE_SQL),
        ("clv_by_segment", clv.CLV_BY_SEGMENT_SQL),
        ("revenue_at_risk", clv.REVENUE_AT_RISK_SQL),
        ("dashboard_refresh", dashboard.DASHBOARD_REFRESH_SQL),
    )
)
