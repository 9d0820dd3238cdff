"""The command line lists jobs and writes a job's result."""

from __future__ import annotations

import os

from churnscope.__main__ import job_names, main
from tests.conftest import data_root


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out.split()
    assert printed == job_names()
    assert {"order_fact", "rfm_segmentation", "churn_rate", "key_findings"} <= set(printed)
    assert not any(name.endswith("_of") for name in printed)


def test_query_writes_the_result(spark, tmp_path, capsys):
    out = str(tmp_path / "out")
    assert main(["query", "churn_rate", os.path.join(data_root(), "sf0.001"), out]) == 0
    stored = {r.churn_label: r.n for r in spark.read.parquet(os.path.join(out, "churn_rate")).collect()}
    assert set(stored) == {"Churned", "Retained"}
    assert "Churned" in capsys.readouterr().out
