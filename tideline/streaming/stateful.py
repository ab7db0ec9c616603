"""Stateful streaming jobs built on ``applyInPandasWithState``: timers on the wall clock and
counts per key.

Python is called once per key and batch, which suits some thousands of keys. Jobs over many
keys whose result depends on event time are in :mod:`tideline.streaming.in_order`.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tideline.session import ship_package


# --- processing-time timers -----------------------------------------------

def _now_ms() -> int:
    return int(time.time() * 1000)


THROTTLE_STATE = "total bigint, n bigint, due_ms bigint"


def _throttle(period_ms: int):
    def step(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        total, n, due = (state.get if state.exists else (0, 0, None))
        out = []
        if state.hasTimedOut and due is not None:
            out.append((due, total / n))
            due = None
        for p in pdfs:
            p = p.sort_values("seq")
            now = _now_ms()
            if due is not None and now > due:
                out.append((due, total / n))
                due = None
            total += int(p["temperature"].sum())
            n += len(p)
            if due is None and len(p):
                due = now + period_ms
        state.update((total, n, due))
        if due is not None:
            state.setTimeoutDuration(max(due - _now_ms(), 1))
        if out:
            yield pd.DataFrame({"sensor_id": key[0], "fire_ms": [o[0] for o in out],
                                "avg_temperature": [o[1] for o in out]})

    return step


def throttled_average_live(readings: DataFrame, period_ms: int = 10_000) -> DataFrame:
    """Per sensor, the mean of all readings so far, at most once per period of
    wall-clock time after a reading arms the timer."""
    ship_package(readings.sparkSession)
    rows = readings.where(F.col("temperature").isNotNull()).select("sensor_id", "seq", "temperature")
    out = rows.groupBy("sensor_id").applyInPandasWithState(
        _throttle(period_ms), "sensor_id string, fire_ms bigint, avg_temperature double",
        THROTTLE_STATE, "append", GroupStateTimeout.ProcessingTimeTimeout,
    )
    return out.select("sensor_id", F.timestamp_millis("fire_ms").alias("fire_ts"), "avg_temperature")


RISE_STATE = "last int, due_ms bigint"


def _rise(period_ms: int):
    def step(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, due = (state.get if state.exists else (None, None))
        out = []
        if state.hasTimedOut and due is not None:
            out.append(due)
            due = None
        parts = [p[["seq", "temperature"]] for p in pdfs]
        if parts:
            # A sensor's rows may come in several chunks; their order runs across all of them.
            now = _now_ms()
            if due is not None and now > due:
                out.append(due)
                due = None
            for v in pd.concat(parts).sort_values("seq")["temperature"]:
                v = int(v)
                if last is not None:
                    if v < last:
                        due = None
                    elif v > last and due is None:
                        due = now + period_ms
                last = v
        state.update((last, due))
        if due is not None:
            state.setTimeoutDuration(max(due - _now_ms(), 1))
        if out:
            yield pd.DataFrame({"sensor_id": key[0], "alert_ms": out})

    return step


def rising_alert_live(readings: DataFrame, period_ms: int = 1_000) -> DataFrame:
    """Alert when a sensor's temperature rose and did not fall within
    ``period`` of wall-clock time."""
    ship_package(readings.sparkSession)
    rows = readings.where(F.col("temperature").isNotNull()).select("sensor_id", "seq", "temperature")
    out = rows.groupBy("sensor_id").applyInPandasWithState(
        _rise(period_ms), "sensor_id string, alert_ms bigint", RISE_STATE, "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    )
    return out.select("sensor_id", F.timestamp_millis("alert_ms").alias("alert_ts"))


# --- per-user count changelog ------------------------------------------------

def _count_changes(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    old = int(state.get[0]) if state.exists else None
    added = 0
    for p in pdfs:
        added += int(p["has_url"].sum())
    new = (old or 0) + added
    if old is None:
        out = {"op": ["+I"], "cnt": [new]}
    elif new != old:
        out = {"op": ["-U", "+U"], "cnt": [old, new]}
    else:
        out = None
    state.update((new,))
    if out:
        yield pd.DataFrame({"user": key[0], **out})


def url_count_changelog_stream(clicks: DataFrame) -> DataFrame:
    """Per-user count of clicks with a URL as a changelog stream: ``+I`` for a
    new user, then ``-U`` (old count) and ``+U`` (new count) pairs whenever a
    micro-batch changes it. The state is one count per user."""
    ship_package(clicks.sparkSession)
    rows = clicks.select("user", F.col("url").isNotNull().cast("int").alias("has_url"))
    return rows.groupBy("user").applyInPandasWithState(
        _count_changes, "user string, op string, cnt bigint", "cnt bigint", "append",
        GroupStateTimeout.NoTimeout,
    )


# --- acknowledgements and wall-clock follow-ups ------------------------------

FOLLOWUP_STATE = "due array<bigint>"
FOLLOWUP_OUT = "user string, kind string, seq bigint, at_ms bigint"


def _acks_and_followups(delay_ms: int):
    def step(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        due = sorted(set(state.get[0])) if state.exists else []
        now = _now_ms()
        out_kind, out_seq, out_at = [], [], []
        for p in pdfs:
            for seq in p["seq"]:
                out_kind.append("ack"), out_seq.append(int(seq)), out_at.append(now)
            due = sorted(set(due) | {now + delay_ms})
        fired = [d for d in due if d <= now]
        for d in fired:
            out_kind.append("followup"), out_seq.append(None), out_at.append(d)
        due = [d for d in due if d > now]
        if due:
            state.update((due,))
            state.setTimeoutDuration(max(due[0] - now, 1))
        else:
            state.remove()
        if out_kind:
            yield pd.DataFrame({"user": key[0], "kind": out_kind,
                                "seq": pd.array(out_seq, dtype="Int64"), "at_ms": out_at})

    return step


def arrival_followups_live(clicks: DataFrame, delay_ms: int = 10_000) -> DataFrame:
    """Acknowledge every click when it arrives (``kind = 'ack'``) and fire a
    follow-up per user ``delay`` of wall-clock time later (``kind =
    'followup'``); follow-ups due at the same instant merge."""
    ship_package(clicks.sparkSession)
    rows = clicks.select("user", "seq")
    out = rows.groupBy("user").applyInPandasWithState(
        _acks_and_followups(delay_ms), FOLLOWUP_OUT, FOLLOWUP_STATE, "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    )
    return out.select("user", "kind", "seq", F.timestamp_millis("at_ms").alias("at_ts"))
