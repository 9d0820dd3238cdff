"""The current version of stored results."""

from __future__ import annotations

import pytest

from churnscope.plans.jobs import written
from churnscope.sources.versions import current_folder, current_table, new_version, superseded_folders


def test_latest_complete_run_is_current_and_earlier_ones_stay_readable(spark):
    assert current_folder(spark, "numbers") is None
    with pytest.raises(FileNotFoundError):
        current_table(spark, "numbers")
    first = written(spark, spark.range(3), "numbers")
    second = written(spark, spark.range(5), "numbers")
    written(spark, spark.range(9), "numbers-again")
    assert current_table(spark, "numbers").count() == 5
    assert (first.count(), second.count()) == (3, 5)
    assert len(superseded_folders(spark, "numbers")) == 1
    with pytest.raises(ValueError, match="stopped"), new_version(spark, "numbers") as folder:
        spark.range(7).write.parquet(f"{folder}/numbers")
        raise ValueError("stopped on purpose")
    assert current_table(spark, "numbers").count() == 5
    assert len(superseded_folders(spark, "numbers")) == 2
