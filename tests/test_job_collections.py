"""Jobs that gather several results agree with the results they gather."""

from __future__ import annotations

import os

from churnscope.plans import jobs
from tests.conftest import data_root


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_panels_hold_each_chart_of_each_year_choice(spark):
    folder = os.path.join(data_root(), "sf0.001")
    panels = jobs.dashboard_panels(spark, folder).cache()
    keys = panels.select("year_filter", "panel", "item", "series")
    assert keys.distinct().count() == panels.count()
    years = {str(r[0]) for r in jobs.order_fact_of(spark, folder).select("order_year").distinct().collect()}
    assert {r[0] for r in panels.select("year_filter").distinct().collect()} == years | {"All"}
    for choice, year in (("All", None), ("2018", 2018)):
        chosen = panels.where(panels["year_filter"] == choice)
        curve = jobs.year_retention_curve(spark, folder, year).selectExpr("string(month_number)", "cohorts", "avg_retention")
        assert rows(chosen.where("panel = 'retention_curve'").select("item", "n", "value")) == rows(curve)
        cells = jobs.year_cohort_retention(spark, folder, year)
        cells = cells.selectExpr("string(cohort_month)", "string(month_number)", "customers", "retention_pct")
        assert rows(chosen.where("panel = 'cohort_retention'").select("item", "series", "n", "value")) == rows(cells)
        split = jobs.year_order_breakdowns(spark, folder, year).select("dimension", "value", "n", "pct")
        dimensions = [r[0] for r in split.select("dimension").distinct().collect()]
        found = chosen.where(panels["panel"].isin(dimensions)).select("panel", "item", "n", "value")
        assert rows(found) == rows(split)
    panels.unpersist()


def test_report_details_list_every_figure(spark):
    folder = os.path.join(data_root(), "odd")
    found = {(r["result"], r["item"]): r["value"] for r in jobs.report_details_run(spark, folder).collect()}
    stats = jobs.second_order_stats(spark, folder).first()
    for name in ("customers", "mean_days", "median_days"):
        assert found["second_order_stats", name] == stats[name]
    for row in jobs.missing_value_profile(spark, folder).collect():
        assert found["missing_value_profile", f"{row['table_name']}.{row['column_name']}"] == row["missing_count"]
    assert found["order_time_range", "total_days"] == jobs.order_time_range(spark, folder).first()["total_days"]
    assert len({name for name, _ in found}) == 7
