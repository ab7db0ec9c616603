"""Streams that take each key's rows in order of time: cut into batches, they give what the batch jobs give.

All rows are made up for the tests. The last batch takes event time far ahead, which settles everything before it."""

import random

from pyspark.sql import functions as F

from tests.test_late_streams import SECOND, START, _stream
from tideline.plans.patterns import failure_alerts, pay_outcomes
from tideline.streaming.in_order import failure_alerts_stream_of, pay_outcomes_stream_of

DELAY = 5 * SECOND


def _batches(keys, kinds, n=60, seed=3):
    """Batches of rows up to 20 seconds out of order, and those of them that no earlier batch had passed."""
    rng = random.Random(seed)
    batches, on_time, passed, seq = [], [], None, 0
    for b in range(5):
        rows = []
        for _ in range(n):
            rows.append((rng.choice(keys), seq, rng.choice(kinds), START + (10 * b + rng.randrange(20)) * SECOND))
            seq += 1
        batches.append(rows)
        fresh = [r for r in rows if passed is None or r[3] > passed]
        on_time += fresh
        passed = max([passed or 0, *(r[3] - DELAY for r in fresh)])
    end = [("end", seq, None, START + 3600 * SECOND)]
    assert len(on_time) < 5 * n
    return [*batches, end], on_time + end


def _frame(spark, rows, key):
    df = spark.createDataFrame(rows, f"{key} string, seq bigint, event_type string, us bigint")
    return df.select(key, "seq", "event_type", F.timestamp_micros("us").alias("ts"))


def _rows(df):
    return sorted(map(repr, df.where("ts_ < 1700003000").drop("ts_").collect()))


def _same(streamed, batch, ts):
    """Equal rows; those of the last batch's own row are not settled yet."""
    streamed, batch = (df.withColumn("ts_", F.unix_seconds(ts)) for df in (streamed, batch))
    assert _rows(streamed) == _rows(batch) != []


def test_pay_outcomes_over_several_batches(spark, tmp_path):
    batches, on_time = _batches("abcdefgh", ["create", "create", "pay", None])
    stream = _stream(spark, tmp_path / "in", batches, ["order_id", "seq", "event_type", "ts"])
    out = str(tmp_path / "out")
    _same(pay_outcomes_stream_of(stream, out), pay_outcomes(_frame(spark, on_time, "order_id")), F.col("create_ts"))
    late = spark.read.parquet(f"{out}/rows").where("late").count()
    assert late == sum(map(len, batches)) - len(on_time)


def test_login_alerts_over_several_batches(spark, tmp_path):
    batches, on_time = _batches("abcdefgh", ["fail", "fail", "fail", "success", None], seed=5)
    stream = _stream(spark, tmp_path / "in", batches, ["user", "seq", "event_type", "ts"])
    _same(failure_alerts_stream_of(stream, str(tmp_path / "out")), failure_alerts(_frame(spark, on_time, "user")), F.col("ts"))


def test_many_orders_need_no_work_per_order(spark, tmp_path):
    n = 200_000
    rows = [(f"o{i}", i, "create", START + i) for i in range(n)] + [("end", n, "pay", START + 60 * SECOND)]
    out = str(tmp_path / "out")
    results = pay_outcomes_stream_of(_stream(spark, tmp_path / "in", [rows], ["order_id", "seq", "event_type", "ts"]), out)
    assert results.where("status = 'timeout'").count() == n
