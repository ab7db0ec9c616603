"""Per-key processing-time timers in batch: throttled averages and rise alerts.

A key's rows are taken in arrival (``seq``) order with ``clock`` as the
time. A timer due at ``T`` fires just before the key's first later row whose
clock is past ``T``, or at the end of the input.

Timers never outlive a silence: when a row's clock is more than the timer
period after every earlier clock of its key, any pending timer has already
fired and the key's timer state starts afresh. Such rows start a *segment*.
Segments are found with the blocked scan (a running maximum of the clock),
so the sequential timer logic only ever runs within a segment: rows are
hash-partitioned by ``(key, segment)``, sorted, and walked once per
partition in a vectorised Python task. A busy key is spread over as many
tasks as it has segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.timeseries import micros
from tideline.operators.scan import ROWS_PER_BLOCK, neighbours, running, scan_plan
from tideline.session import ship_package, task_partitions


def with_segments(df: DataFrame, key: str, seq: str, clock: str, period_us: int,
                  extra: dict | None = None, rows_per_block: int | None = None) -> DataFrame:
    """Add ``_seg`` (segment number within the key) and ``_clock`` (microseconds),
    plus running aggregates ``extra`` (inclusive, by seq)."""
    staged = df.withColumn("_clock", micros(clock))
    width = scan_plan(staged, [key], F.col(seq), rows_per_block or ROWS_PER_BLOCK)
    seen = running(staged, [key], [F.col(seq)], F.col(seq), {"_maxc": ("max", F.col("_clock"))},
                   inclusive=False, width=width)
    starts = seen.withColumn(
        "_start", (F.col("_maxc").isNull() | (F.col("_clock") > F.col("_maxc") + F.lit(period_us))).cast("int")
    ).drop("_maxc")
    aggs = {"_seg": ("sum", F.col("_start"))}
    aggs.update(extra or {})
    return running(starts, [key], [F.col(seq)], F.col(seq), aggs, width=width).drop("_start")


def _walk(df: DataFrame, key: str, seq: str, step, schema: str, partitions: int | None) -> DataFrame:
    ship_package(df.sparkSession)
    n = partitions or task_partitions(df.sparkSession)
    ordered = df.repartition(n, key, "_seg").sortWithinPartitions(key, "_seg", seq)
    return ordered.mapInPandas(step, schema)


def throttled_means(rows: DataFrame, key: str, seq: str, clock: str, value: str,
                    period_us: int, partitions: int | None = None,
                    rows_per_block: int | None = None) -> DataFrame:
    """One row per firing: ``key``, ``fire_ts`` and the mean of all the key's
    values up to the firing (never reset).

    A row arms a timer at ``clock + period`` when none is pending.
    """
    staged = with_segments(
        rows, key, seq, clock, period_us,
        {"_sum": ("sum", F.col(value).cast("bigint")), "_cnt": ("count", F.col(value))},
        rows_per_block,
    ).select(key, seq, "_seg", "_clock", "_sum", "_cnt")

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, due, last_sum, last_cnt = None, None, 0, 0
        for b in batches:
            keys, segs = b[key].to_numpy(), b["_seg"].to_numpy()
            clocks = b["_clock"].to_numpy()
            sums, cnts = b["_sum"].to_numpy(), b["_cnt"].to_numpy()
            out_k, out_t, out_m = [], [], []
            for i in range(len(b)):
                g = (keys[i], segs[i])
                if g != group:
                    if group is not None:
                        out_k.append(group[0]), out_t.append(due), out_m.append(last_sum / last_cnt)
                    group, due = g, clocks[i] + period_us
                elif clocks[i] > due:
                    out_k.append(group[0]), out_t.append(due), out_m.append(last_sum / last_cnt)
                    due = clocks[i] + period_us
                last_sum, last_cnt = sums[i], cnts[i]
            if out_k:
                yield pd.DataFrame({key: out_k, "_fire": np.array(out_t, dtype="int64"), "avg": out_m})
        if group is not None:
            yield pd.DataFrame({key: [group[0]], "_fire": np.array([due], dtype="int64"),
                                "avg": [last_sum / last_cnt]})

    fired = _walk(staged, key, seq, step, f"{key} string, _fire long, avg double", partitions)
    return fired.select(key, F.timestamp_micros("_fire").alias("fire_ts"), F.col("avg").alias("avg_temperature"))


def rise_alerts(rows: DataFrame, key: str, seq: str, clock: str, value: str,
                period_us: int, partitions: int | None = None,
                rows_per_block: int | None = None) -> DataFrame:
    """Alerts when a key's value rose and did not fall within ``period``.

    A fall cancels the pending timer; a rise with none pending arms one at
    ``clock + period``; an equal value, or a rise with a timer pending, does
    nothing. A firing emits an alert at its due time.
    """
    with_prev = neighbours(rows, [key], [F.col(seq)], F.col(seq), previous=[value], rows_per_block=rows_per_block)
    staged = with_segments(with_prev, key, seq, clock, period_us, rows_per_block=rows_per_block) \
        .select(key, seq, "_seg", "_clock", value, f"prev_{value}")

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, due = None, None
        for b in batches:
            keys, segs = b[key].to_numpy(), b["_seg"].to_numpy()
            clocks = b["_clock"].to_numpy()
            vals = b[value].to_numpy()
            prev = b[f"prev_{value}"].to_numpy()
            has_prev = ~pd.isna(b[f"prev_{value}"]).to_numpy()
            out_k, out_t = [], []
            for i in range(len(b)):
                g = (keys[i], segs[i])
                if g != group:
                    if group is not None and due is not None:
                        out_k.append(group[0]), out_t.append(due)
                    group, due = g, None
                elif due is not None and clocks[i] > due:
                    out_k.append(group[0]), out_t.append(due)
                    due = None
                if has_prev[i]:
                    if vals[i] < prev[i]:
                        due = None
                    elif vals[i] > prev[i] and due is None:
                        due = clocks[i] + period_us
            if out_k:
                yield pd.DataFrame({key: out_k, "_fire": np.array(out_t, dtype="int64")})
        if group is not None and due is not None:
            yield pd.DataFrame({key: [group[0]], "_fire": np.array([due], dtype="int64")})

    fired = _walk(staged, key, seq, step, f"{key} string, _fire long", partitions)
    return fired.select(key, F.timestamp_micros("_fire").alias("alert_ts"))
