"""Sensor-feed jobs: projections, per-task transforms, window means and
extremes, and event-time follow-ups."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.timeseries import MINUTE, SECOND, shift
from tideline.operators.hooks import map_with_setup, rows_at_window_max, window_aggregate
from tideline.operators.transforms import duplicate_column
from tideline.sources.tables import read_table


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_readings")


def temperature_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's temperature projected into two equal columns."""
    rows = readings(spark, folder).select("seq", "temperature")
    return duplicate_column(rows, "temperature", ["first", "second"]).select("seq", "first", "second")


def _open_task() -> dict:
    """Per-task setup: a row counter, logged when the task closes."""
    from pyspark import TaskContext

    return {"task": TaskContext.get().partitionId(), "rows": 0}


def _square(batch: pd.DataFrame, resource: dict) -> pd.DataFrame:
    t = batch["temperature"].astype("Int64")
    resource["rows"] += len(batch)
    return pd.DataFrame({"seq": batch["seq"], "squared": t * t})


def _close_task(resource: dict) -> None:
    import logging

    logging.getLogger("tideline.tasks").info("task %d squared %d rows", resource["task"], resource["rows"])


def temperature_squares(spark: SparkSession, folder: str) -> DataFrame:
    """Squares of temperatures in a per-task transform reporting its task index.

    Each task opens its resource once before its first batch and closes it
    (logging its row count) after its last.
    """
    rows = readings(spark, folder).select("seq", "temperature")
    return map_with_setup(rows, _square, "seq bigint, squared bigint, task int", _open_task, _close_task)


def sensor_window_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and mean temperature per sensor and 10-second window."""
    rows = readings(spark, folder).select("sensor_id", "temperature", "ts")
    t = F.col("temperature").cast("bigint")
    out = window_aggregate(
        rows, "ts", 10 * SECOND, ["sensor_id"],
        [F.count(t).alias("readings"), F.sum(t).alias("_sum")],
    )
    mean = F.when(F.col("readings") > 0, F.col("_sum") / F.col("readings"))
    return out.select(
        "sensor_id", "window_start", "window_end", "readings", mean.cast("double").alias("mean_temperature")
    )


def sensor_window_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading equal to its sensor's highest temperature of the minute."""
    rows = readings(spark, folder).select("seq", "sensor_id", "temperature", "ts")
    top = rows_at_window_max(rows, "ts", MINUTE, ["sensor_id"], "temperature")
    return top.select("sensor_id", "window_start", "window_end", "seq", "temperature")


def event_time_followups(spark: SparkSession, folder: str, delay_us: int = 5 * SECOND) -> DataFrame:
    """One follow-up per sensor and instant, ``delay`` of event time after each reading."""
    rows = readings(spark, folder).select("sensor_id", shift("ts", delay_us).alias("fire_ts"))
    return rows.distinct()


_EPOCH = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"

# DuckDB statements stating what the jobs above return.
TEMPERATURE_PAIRS_SQL = "SELECT seq, temperature AS first, temperature AS second FROM sensor_readings"

TEMPERATURE_SQUARES_SQL = """
SELECT seq, CAST(temperature AS BIGINT) * temperature AS squared FROM sensor_readings
"""

TEN_SECOND_MEAN_SQL = f"""
SELECT sensor_id, {_EPOCH} + to_microseconds(w) AS window_start,
       {_EPOCH} + to_microseconds(w + 10000000) AS window_end,
       count(temperature) AS readings, avg(temperature) AS mean_temperature
FROM (SELECT sensor_id, temperature, epoch_us(ts) - epoch_us(ts) % 10000000 AS w FROM sensor_readings)
GROUP BY sensor_id, w
"""

MINUTE_MAX_READINGS_SQL = f"""
WITH m AS (
  SELECT seq, sensor_id, temperature, epoch_us(ts) - epoch_us(ts) % 60000000 AS w,
         max(temperature) OVER (PARTITION BY sensor_id, epoch_us(ts) - epoch_us(ts) % 60000000) AS mx
  FROM sensor_readings)
SELECT sensor_id, {_EPOCH} + to_microseconds(w) AS window_start,
       {_EPOCH} + to_microseconds(w + 60000000) AS window_end, seq, temperature
FROM m WHERE temperature = mx
"""

SENSOR_FOLLOWUPS_SQL = "SELECT DISTINCT sensor_id, ts + INTERVAL 5 SECOND AS fire_ts FROM sensor_readings"


def non_null_readings(spark: SparkSession, folder: str) -> DataFrame:
    return readings(spark, folder).where(F.col("temperature").isNotNull()) \
        .select("seq", "sensor_id", "temperature", "arrival_ts")


def throttled_average(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, a 10-second timer armed by a reading when none is pending;
    each firing emits the mean of all the sensor's readings so far."""
    from tideline.operators.timers import throttled_means

    return throttled_means(non_null_readings(spark, folder), "sensor_id", "seq", "arrival_ts",
                           "temperature", 10 * SECOND)


def rising_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts when a sensor's temperature rose and did not fall within a second."""
    from tideline.operators.timers import rise_alerts

    return rise_alerts(non_null_readings(spark, folder), "sensor_id", "seq", "arrival_ts",
                       "temperature", SECOND)
