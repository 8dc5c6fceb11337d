"""Splitting keys into blocks gives the same rows as one window per key.

Runs each order-dependent operator on the odd-rows tables (nulls, copies,
repeated keys) with many blocks, so hot keys span them, and with one.
"""

import re

import pytest
from pyspark.sql import functions as F

from streamlens.operators import alerts, lateness, ordered, running, watermark, windows, words
from streamlens.sources.tables import readings, text_lines
from tests.conftest import _close, _key, _norm, data_dir

MANY = 25
OPERATORS = {
    "keyed_running_count": lambda r, b: running.keyed_running_count(r, blocks=b),
    "global_running_count": lambda r, b: running.global_running_count(r, blocks=b),
    "rolling_max_reading": lambda r, b: running.rolling_max_reading(r, blocks=b),
    "rolling_max_latest_time": lambda r, b: running.rolling_max_latest_time(r, blocks=b),
    "retract_changelog_counts": lambda r, b: running.retract_changelog_counts(r, blocks=b),
    "jump_alerts": lambda r, b: alerts.jump_alerts(r, 10.0, blocks=b),
    "rising_processing_time": lambda r, b: alerts.rising_alerts_processing_time(r, 10, blocks=b),
    "rising_event_time": lambda r, b: alerts.rising_alerts_event_time(r, 10, blocks=b),
    "sessions_processing_time": lambda r, b: windows.processing_time_sessions(r, 60, blocks=b),
    "sessions_event_time": lambda r, b: windows.event_time_sessions(r, 60, blocks=b),
    "count_window_min": lambda r, b: windows.count_window_min(r, 10, 2, blocks=b),
    "over_rows_count_avg": lambda r, b: windows.over_rows_count_avg(r, 2, blocks=b),
    "watermarks": lambda r, b: watermark.watermarks(r, 1, blocks=b),
    "delay_report": lambda r, b: lateness.delay_report(r, blocks=b),
    "incomplete_hours": lambda r, b: lateness.incomplete_hours(r, blocks=b),
    "late_readings": lambda r, b: watermark.late_readings(r, 15, 1, blocks=b),
    "on_time_window_max": lambda r, b: watermark.on_time_window_max(r, 15, 1, blocks=b),
}


def rows(df):
    return sorted((tuple(_norm(x, 12) for x in r) for r in df.collect()), key=_key)


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_blocked_equals_unblocked(spark, name):
    src = readings(spark, data_dir("odd"))
    whole = rows(OPERATORS[name](src, 1))
    split = rows(OPERATORS[name](src, MANY))
    assert len(whole) == len(split) and all(_close(a, b) for a, b in zip(whole, split))


#: Operators whose tasks hold few rows however large the table is.
BOUNDED = [
    "rising_event_time",
    "rising_processing_time",
    "count_window_min",
    "sessions_processing_time",
    "sessions_event_time",
    "rolling_max_reading",
    "over_rows_count_avg",
    "rolling_max_latest_time",
    "jump_alerts",
    "watermarks",
    "on_time_window_max",
    "incomplete_hours",
    "late_readings",
    "delay_report",
    "keyed_running_count",
    "retract_changelog_counts",
]


@pytest.mark.parametrize("name", BOUNDED)
def test_large_tables_take_more_tasks(spark, monkeypatch, name):
    monkeypatch.setattr(ordered, "BLOCK_ROWS", 50, raising=False)
    src = spark.range(600).selectExpr(
        "id AS seq", "concat('sensor_', id % 7 % 3) AS id", "1700000000 + id * 3 AS timestamp",
        "pmod(hash(id), 500) / 10D AS temperature", "timestamp_seconds(1700000000 + id * 3) AS arrived_at")
    found = OPERATORS[name](src, None)
    dealt = re.findall(r"RepartitionByExpression \[.*_blk#\d+\], (\d+)", found._jdf.queryExecution().optimizedPlan().toString())
    assert dealt and set(dealt) == {"12"}
    assert rows(found) == rows(OPERATORS[name](src, 1))


def test_values_carried_between_blocks_take_more_tasks_too(spark, monkeypatch):
    monkeypatch.setattr(ordered, "BLOCK_ROWS", 50)
    src = spark.range(600).selectExpr("id AS seq", "concat('sensor_', id % 3) AS id")
    plan = running.keyed_running_count(src)._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"RepartitionByExpression \[id#\d+\], (\d+)", plan) == ["12"]


@pytest.mark.parametrize("name", ["watermarks", "on_time_window_max", "incomplete_hours", "late_readings", "delay_report"])
def test_tasks_without_a_key_hold_about_equal_shares(spark, monkeypatch, name):
    monkeypatch.setattr(ordered, "BLOCK_ROWS", 100)
    dealt, prepare = [], ordered.prepare
    monkeypatch.setattr(ordered, "prepare", lambda *a, **k: dealt.append(prepare(*a, **k)) or dealt[-1])
    src = spark.range(6_000).selectExpr(
        "id AS seq", "'sensor_1' AS id", "1700000000 + id AS timestamp", "20D AS temperature", "timestamp_seconds(1700000000 + id) AS arrived_at")
    OPERATORS[name](src, None)
    sizes = [r["count"] for r in dealt[0][0].groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 6_000 and max(sizes) < 300


def test_running_word_count_blocked(spark):
    lines = text_lines(spark, data_dir("odd"))
    whole = rows(words.running_word_count(lines, blocks=1))
    split = rows(words.running_word_count(lines, blocks=MANY))
    assert whole == split


def test_one_far_timestamp_leaves_blocks_balanced(spark):
    # Made up: one reading whose clock counted milliseconds instead of seconds.
    src = spark.range(10_000).select(F.when(F.col("id") == 7, 1_700_000_000_000).otherwise(
        F.lit(1_700_000_000) + F.col("id")).alias("timestamp"))
    sizes = [r["count"] for r in ordered.with_blocks(src, "timestamp", 10).groupBy(ordered.BLOCK).count().collect()]
    assert len(sizes) == 10 and max(sizes) < 1_500


def test_blocks_of_an_empty_table(spark):
    src = readings(spark, data_dir("odd")).limit(0)
    assert running.keyed_running_count(src).count() == 0
