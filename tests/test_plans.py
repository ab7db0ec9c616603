"""Physical plans: native jobs stay in the JVM, scans prune and push down,
and ordered scans of large groups are split into blocks."""

import re

import pytest
from pyspark.sql import functions as F

from tideline.functions.timeseries import MINUTE
from tideline.operators.windows import sliding_counts
from tideline.plans import behavior, clicks, patterns, running
from tideline.plans.lateness import event_time_audit, hot_items_with_late_rows
from tideline.plans.running import running_sum_per_key
from tideline.sources.tables import read_table

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "InPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    behavior.hot_items_top3, behavior.hot_items_sql_top3, behavior.unique_visitors_hourly,
    behavior.buy_view_interval_join, clicks.dynamic_rule_filter, running.running_pv_per_user,
    patterns.login_fail_three_in_row,
])
def test_native_jobs_have_no_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns_and_pushes_the_filter(spark, sf001):
    plan = _plan(behavior.hot_items_top3(spark, sf001))
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)]" in plan
    assert "ReadSchema: struct<item_id:string,behavior:string,ts:timestamp>" in plan


def test_pane_counts_aggregate_before_the_shuffle(spark, sf001):
    plan = _plan(behavior.hot_items_top3(spark, sf001))
    assert "partial_count" in plan and "WindowGroupLimit" in plan


def test_large_groups_are_scanned_in_blocks(spark, sf001):
    rows = read_table(spark, sf001, "click_log").select("seq", "ts")
    blocked = _plan(event_time_audit(rows, "seq", "ts", 0, rows_per_block=500))
    assert "hashpartitioning(_blk" in blocked
    readings = read_table(spark, sf001, "sensor_readings").where("temperature IS NOT NULL")
    per_key = running_sum_per_key(readings.select("seq", "sensor_id", "temperature"), "sensor_id", "seq",
                                  "temperature", "s", rows_per_block=100)
    assert "hashpartitioning(sensor_id#" in _plan(per_key) and "_blk" in _plan(per_key)


def test_sliding_counts_are_written_as_they_are_spread_over_windows(spark, sf001):
    above = _plan(behavior.sliding_item_counts(spark, sf001)).split("Generate explode")[0]
    assert "Exchange" not in above and "Aggregate" not in above


@pytest.mark.parametrize("job", [behavior.sliding_item_counts, behavior.sliding_user_counts])
def test_panes_are_shuffled_without_the_first_start_of_their_windows(spark, sf001, job):
    _, below = _plan(job(spark, sf001)).split("REPARTITION_BY_COL")
    assert "_n#" in below and "_lo#" not in below


def test_sliding_counts_take_null_keys_and_repeated_rows(spark):
    minutes = [("a", 0), ("a", 0), ("a", 7), (None, 7), (None, 7), (None, -1)]
    rows = spark.createDataFrame(minutes, "item string, m long").selectExpr("item", "timestamp_seconds(m * 60) AS ts")
    got = sliding_counts(rows, "ts", 10 * MINUTE, 5 * MINUTE, ["item"])
    start = F.unix_micros("window_start") / MINUTE
    assert sorted(map(tuple, got.select(start.cast("int"), F.coalesce("item", F.lit("-")), "cnt").collect())) == [
        (-10, "-", 1), (-5, "-", 1), (-5, "a", 2), (0, "-", 2), (0, "a", 3), (5, "-", 2), (5, "a", 1)]


@pytest.mark.parametrize("job", [
    behavior.hot_items_top3, behavior.hot_items_report, behavior.hot_items_sql_top3, hot_items_with_late_rows,
])
def test_rankings_hold_no_row_per_item_and_window(spark, sf001, job):
    assert not re.search(r"keys=\[item_id#\d+, (_start_us|hop_start)#", _plan(job(spark, sf001)))


@pytest.mark.parametrize("job", [behavior.hot_items_top3, behavior.hot_items_report])
def test_places_are_told_from_the_leaders_of_each_pane(spark, sf001, job):
    assert re.search(r"WindowGroupLimit \[_lo#\d+L, _hi#\d+L\]", _plan(job(spark, sf001)))
