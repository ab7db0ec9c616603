"""Stateful streams agree with the batch jobs on what they have decided.

The feeds are read as one micro-batch, so the stream's final watermark is
the largest event time minus the delay; rows after it stay buffered.
"""

from pyspark.sql import functions as F

from tideline.plans import patterns
from tideline.sources.tables import read_table
from tideline.streaming import jobs


def _top_us(spark, folder, table):
    return read_table(spark, folder, table).agg(F.max(F.unix_micros("ts"))).first()[0]


def _keyed(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_login_alert_stream_matches_batch_up_to_watermark(spark, sf001):
    streamed = jobs.login_alert_stream(spark, sf001)
    wm = _top_us(spark, sf001, "login_events") - 5_000_000
    batch = patterns.login_fail_state_alerts(spark, sf001).where(F.unix_micros("ts") <= wm)
    assert _keyed(streamed, "user", "seq") == _keyed(batch, "user", "seq")
    assert streamed.count() > 0


def test_order_timeout_stream_decisions_match_batch(spark, sf001):
    streamed = _keyed(jobs.order_timeout_stream(spark, sf001), "create_seq", "status")
    batch_df = patterns.order_pay_timeout(spark, sf001)
    batch = _keyed(batch_df, "create_seq", "status")
    assert streamed and streamed <= batch
    wm = _top_us(spark, sf001, "order_events") - 5_000_000
    settled = _keyed(batch_df.where(F.unix_micros("create_ts") + 5_000_000 <= wm), "create_seq", "status")
    assert settled <= streamed


def test_late_row_stream_keeps_every_row(spark, sf001):
    tagged = jobs.late_row_split_stream(spark, sf001)
    assert tagged.count() == read_table(spark, sf001, "sensor_readings").count()
    assert {r.route for r in tagged.select("route").distinct().collect()} <= {"main", "late"}


def test_allowed_lateness_stream_fires_each_window_once_first(spark, sf001):
    out = jobs.allowed_lateness_stream(spark, sf001)
    firsts = out.where("firing = 'first'").groupBy("key", "window_start").count()
    assert out.count() > 0 and firsts.where("count > 1").count() == 0
    assert out.where("cnt <= 0").count() == 0
