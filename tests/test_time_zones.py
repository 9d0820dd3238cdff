"""Day differences and timestamp literals do not depend on any time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnscope.functions.exprs import days_between, ntz_literal


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_fractional_days_are_wall_clock_differences(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        row = spark.sql(
            "SELECT timestamp_ntz'2018-03-10 12:00:00' a, timestamp_ntz'2018-03-11 12:00:00' b, "
            "timestamp_ntz'2018-03-11 02:30:00.000001' c, timestamp_ntz'2017-11-05 01:30:00' d"
        ).select(
            days_between("a", "b").alias("ab"),
            days_between("a", "c").alias("ac"),
            days_between("c", "a").alias("ca"),
            days_between("d", "a").alias("da"),
            ntz_literal(dt.datetime(2018, 1, 1)).alias("lit"),
            ntz_literal("2018-01-01 06:30:00").alias("lit_text"),
        ).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.ab == 1.0
    assert row.ac == pytest.approx((14.5 * 3600 + 0.000001) / 86400, abs=1e-15)
    assert row.ca == -row.ac
    assert row.da == pytest.approx(125 + 10.5 / 24, abs=1e-12)
    assert row.lit == dt.datetime(2018, 1, 1)
    assert row.lit_text == dt.datetime(2018, 1, 1, 6, 30)


def test_null_timestamps_give_null_days(spark):
    row = spark.sql("SELECT CAST(NULL AS timestamp_ntz) a, timestamp_ntz'2018-01-01 00:00:00' b").select(
        days_between("a", "b").alias("d")
    ).collect()[0]
    assert row.d is None
