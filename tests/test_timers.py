"""Timer jobs equal a plain sequential walk of each sensor's readings."""

import pytest
from pyspark.sql import functions as F

from tests import brute
from tideline.functions.timeseries import SECOND
from tideline.operators.timers import rise_alerts, throttled_means
from tideline.plans import sensors


def _rows(spark, folder):
    df = sensors.non_null_readings(spark, folder).select(
        "seq", "sensor_id", "temperature", F.unix_micros("arrival_ts").alias("clock")
    )
    return [r.asDict() for r in df.collect()]


def _micros(df, col):
    return df.withColumn(col, F.unix_micros(col))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_throttled_average_matches_walk(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = sorted(tuple(r) for r in _micros(sensors.throttled_average(spark, folder), "fire_ts").collect())
    want = brute.throttled(_rows(spark, folder), "sensor_id", "clock", "temperature", 10 * SECOND)
    assert len(got) == len(want) > 0
    for g, w in zip(got, want):
        assert g[:2] == w[:2] and abs(g[2] - w[2]) < 1e-9


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rising_alert_matches_walk(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = sorted(tuple(r) for r in _micros(sensors.rising_alert(spark, folder), "alert_ts").collect())
    want = brute.rises(_rows(spark, folder), "sensor_id", "clock", "temperature", SECOND)
    assert got == want and len(got) > 0


def test_small_blocks_and_partitions_agree(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = sensors.non_null_readings(spark, folder)
    a = throttled_means(rows, "sensor_id", "seq", "arrival_ts", "temperature", 10 * SECOND,
                        partitions=3, rows_per_block=20)
    b = rise_alerts(rows, "sensor_id", "seq", "arrival_ts", "temperature", SECOND,
                    partitions=5, rows_per_block=15)
    assert sorted(a.collect()) == sorted(sensors.throttled_average(spark, folder).collect())
    assert sorted(b.collect()) == sorted(sensors.rising_alert(spark, folder).collect())


def test_fixture_cases(spark):
    # Readings made up for the test: values at times in ms, one sensor.
    def frame(points):
        rows = [(i, "s", v, t * 1000) for i, (v, t) in enumerate(points)]
        df = spark.createDataFrame(rows, "seq long, sensor_id string, temperature int, us long")
        return df.withColumn("arrival_ts", F.timestamp_micros("us")).drop("us")

    rising = frame([(1, 100), (2, 400), (2, 700), (3, 1000), (0, 1600)])
    got = [r[0] for r in _micros(rise_alerts(rising, "sensor_id", "seq", "arrival_ts", "temperature", SECOND),
                                 "alert_ts").select("alert_ts").collect()]
    assert got == [1400 * 1000]
    falling = frame([(1, 100), (2, 400), (1, 700)])
    assert rise_alerts(falling, "sensor_id", "seq", "arrival_ts", "temperature", SECOND).count() == 0
    means = frame([(2, 1000), (4, 5000), (9, 20000)])
    got = sorted(tuple(r) for r in _micros(
        throttled_means(means, "sensor_id", "seq", "arrival_ts", "temperature", 10 * SECOND), "fire_ts"
    ).select("fire_ts", "avg_temperature").collect())
    assert got == [(11_000_000, 3.0), (30_000_000, 5.0)]
