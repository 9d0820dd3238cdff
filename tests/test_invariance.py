"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

import os

import pytest

from churnscope.plans import jobs
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_root


@pytest.mark.parametrize("name", ["segments_of", "clv_by_segment", "cohort_counts", "monthly_churn_snapshots"])
def test_same_result_with_one_or_many_partitions(spark, name):
    data_dir = os.path.join(data_root(), "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        cols, one = rows_of_spark(getattr(jobs, name)(spark, data_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        _, many = rows_of_spark(getattr(jobs, name)(spark, data_dir).select(*cols))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(cols, many, one, tol=1e-12)
