"""Physical plans: filters and column pruning reach the scans, work stays in the
JVM, and no whole-table window gathers the customers in one task."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from churnscope.plans import jobs
from tests.conftest import data_root

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.001")


def test_order_fact_pushes_status_filter_and_prunes_columns(spark, data_dir):
    text = plan_text(jobs.order_fact_of(spark, data_dir))
    assert "EqualTo(order_status,delivered)" in text
    assert "ReadSchema: struct<order_id:string,price:decimal(12,2),freight_value:decimal(12,2)>" in text
    assert "review_comment_message" not in text


def test_customer_table_drops_unused_joins(spark, data_dir):
    text = plan_text(jobs.customers_of(spark, data_dir))
    # The payment type is not used by the customer table, so payments are never read.
    assert "order_payments" not in text


@pytest.mark.parametrize(
    "name",
    [
        "order_fact_of",
        "customers_of",
        "retention_of",
        "monthly_churn_snapshots",
        "days_to_second_order",
        "dashboard_refresh",
        "category_revenue",
        "orphan_key_report",
        "segments_of",
        "clv_by_segment",
    ],
)
def test_no_python_in_plans(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir))
    assert not any(op in text for op in PYTHON_OPERATORS)


def test_rfm_tiles_do_not_use_a_whole_table_window(spark, data_dir):
    text = plan_text(jobs.segments_of(spark, data_dir))
    assert "ntile" not in text.lower()
