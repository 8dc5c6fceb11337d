"""Plans keep to the shuffles they need and push filters to the scan."""

import pytest

from streamlens.plans import sensor_jobs
from tests.conftest import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["tumbling_window_max", "tumbling_window_min", "processing_time_tumbling_min"])
def test_window_extremes_shuffle_once(spark, job):
    assert plan(getattr(sensor_jobs, job)(spark, data_dir("sf0.001"))).count("Exchange hashpartitioning") == 1


def test_sensor_filter_reaches_the_scan(spark):
    assert "EqualTo(id,sensor_1)" in plan(sensor_jobs.select_sensor_readings(spark, data_dir("sf0.001")))


def test_copies_are_removed_by_hash(spark):
    assert "SortAggregate" not in plan(sensor_jobs.dedupe_readings(spark, data_dir("sf0.001")))


@pytest.mark.parametrize("job", ["global_running_count", "event_time_watermark", "late_readings_dropped"])
def test_values_over_all_readings_gather_block_summaries_only(spark, job):
    text = plan(getattr(sensor_jobs, job)(spark, data_dir("sf0.001")))
    gathered = [part.split("Exchange")[0] for part in text.split("Exchange SinglePartition")[1:]]
    # Only the last row of each block has no row after it.
    assert gathered and all("Filter isnull(_we" in part for part in gathered)
