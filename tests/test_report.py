"""The whole report run and publishing, written to a folder made by the test."""

from __future__ import annotations

import os

import pytest

from churnscope.plans import jobs
from churnscope.plans.report import PUBLISHED, SUMMARIES, checked_rows, publish, read_published, run_report
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_root


def test_report_run_writes_every_table_and_reruns_the_same(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.001")
    out = str(tmp_path / "report")
    findings = {r.finding: r.value for r in run_report(spark, data_dir, out).collect()}
    assert len(findings) == 8
    expected = {r.finding: r.value for r in jobs.key_findings(spark, data_dir).collect()}
    assert findings == expected
    for name in list(SUMMARIES) + [
        "order_fact",
        "customer_clv",
        "clv_uplift",
        "key_findings",
        "days_to_second_order",
        "second_order_stats",
        "second_order_histogram",
        "table_row_counts",
        "missing_value_profile",
        "order_time_range",
        "order_status_distribution",
        "key_cardinality",
    ]:
        assert os.path.isdir(os.path.join(out, name)), name
    cols, first = rows_of_spark(read_published(spark, out, "rfm_segmentation"))
    run_report(spark, data_dir, out)
    _, second = rows_of_spark(read_published(spark, out, "rfm_segmentation").select(*cols))
    assert_same_rows(cols, second, first)
    years = sorted(p for p in os.listdir(os.path.join(out, "order_fact")) if p.startswith("order_year="))
    assert years == ["order_year=2016", "order_year=2017", "order_year=2018"]


def test_publish_counts_match_results(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.001")
    out = str(tmp_path / "bi")
    counts = {r.table_name: r.n_rows for r in publish(spark, data_dir, out).collect()}
    assert list(counts) == list(PUBLISHED)
    assert counts["order_fact"] == jobs.order_fact(spark, data_dir).count()
    assert counts["customer_churn_table"] == jobs.customer_churn_table(spark, data_dir).count()
    for name in PUBLISHED:
        assert read_published(spark, out, name).count() == counts[name]


def test_a_missing_row_is_noticed(spark, tmp_path):
    spark.range(4).write.parquet(str(tmp_path / "t"))
    assert checked_rows(spark.range(4), str(tmp_path), "t", 4) == 4
    with pytest.raises(RuntimeError):
        checked_rows(spark.range(5), str(tmp_path), "t", 5)


def test_earlier_results_stay_readable(spark):
    small, other = (os.path.join(data_root(), name) for name in ("sf0.001", "odd"))
    results = [jobs.customer_churn_table(spark, d) for d in (small, other, small)]
    first, second, third = (r.count() for r in results)
    assert first == third != second
