"""Event-time window counts: tumbling and sliding, batch and stream.

Sliding windows are built from panes. Rows are first counted per key and
pane (one slide wide) with a map-side partial aggregate, and only the pane
counts are fanned out to the ``size / slide`` windows that contain them. At
scale this hashes every raw row once instead of once per window, and a hot
key (one item in a tenth of all rows) collapses into a few pane rows before
any shuffle.

The pane counts are not added up window by window. A pane raises the count of
its key at the first window that contains it and lowers it after the last one,
so a running sum over these two changes gives all counts, and a task holds two
rows per pane instead of one per window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.timeseries import align_down, from_micros, micros


def _keys(keys: Sequence[str | Column]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def tumbling_aggregate(
    df: DataFrame,
    ts: str,
    size_us: int,
    keys: Sequence[str | Column],
    aggs: Sequence[Column],
) -> DataFrame:
    """Aggregate per key and epoch-aligned tumbling window ``[start, end)``."""
    start_us = align_down(micros(ts), size_us)
    out = df.groupBy(*_keys(keys), start_us.alias("_start_us")).agg(*aggs)
    return out.withColumns({
        "window_start": from_micros(F.col("_start_us")),
        "window_end": from_micros(F.col("_start_us") + F.lit(size_us)),
    }).drop("_start_us")


def tumbling_counts(
    df: DataFrame, ts: str, size_us: int, keys: Sequence[str | Column], name: str = "cnt"
) -> DataFrame:
    return tumbling_aggregate(df, ts, size_us, keys, [F.count(F.lit(1)).alias(name)])


def sliding_counts(
    df: DataFrame,
    ts: str,
    size_us: int,
    slide_us: int,
    keys: Sequence[str],
    name: str = "cnt",
) -> DataFrame:
    """Rows per key in every window of ``size_us`` sliding by ``slide_us``.

    Each row belongs to the ``size_us / slide_us`` windows whose start is a
    multiple of ``slide_us`` and that contain its time; windows without rows
    give nothing.
    """
    runs = equal_runs(pane_spans(df, ts, size_us, slide_us, keys), keys, slide_us)
    counts = counts_per_start(runs, keys, slide_us, name)
    return counts.select(
        from_micros(F.col("_start_us")).alias("window_start"),
        from_micros(F.col("_start_us") + F.lit(size_us)).alias("window_end"),
        *keys,
        name,
    )


def pane_spans(df: DataFrame, ts: str, size_us: int, slide_us: int, keys: Sequence[str]) -> DataFrame:
    """Rows per key and pane in ``_n``, with the first and last start of the windows that contain the pane."""
    if size_us % slide_us:
        raise ValueError("window size must be a whole number of slides")
    panes = df.groupBy(*keys, align_down(micros(ts), slide_us).alias("_hi")).agg(F.count(F.lit(1)).alias("_n"))
    # Dealt out by key before the first start is added, so that it is not shuffled.
    return panes.repartition(*keys).withColumn("_lo", F.col("_hi") - F.lit(size_us - slide_us))


def equal_runs(spans: DataFrame, keys: Sequence[str], slide_us: int) -> DataFrame:
    """Add up counts ``_n`` that each hold for the window starts from ``_lo`` to ``_hi``.

    Returns runs of successive starts with the same count above 0: ``_from``, ``_until`` (after the last) and ``_sum``."""
    changes = F.array(
        F.struct(F.col("_lo").alias("_from"), F.col("_n").alias("_change")),
        # An empty span, with its end before its start, changes nothing.
        F.struct(F.greatest(F.col("_hi") + F.lit(slide_us), "_lo").alias("_from"), (-F.col("_n")).alias("_change")),
    )
    # Spans are dealt out by key before each of them becomes two changes.
    steps = spans.select(*keys, "_lo", "_hi", "_n").repartition(*keys) \
        .select(*keys, F.inline(changes))
    along = Window.partitionBy(*keys).orderBy("_from")
    return steps.select(
        *keys, "_from", F.lead("_from").over(along).alias("_until"),
        F.sum("_change").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_sum"),
    ).where((F.col("_from") < F.col("_until")) & (F.col("_sum") > 0))


def counts_per_start(runs: DataFrame, keys: Sequence[str], slide_us: int, name: str) -> DataFrame:
    """One row per key and window start (``_start_us``) of :func:`equal_runs`."""
    starts = F.sequence(F.col("_from"), F.col("_until") - F.lit(slide_us), F.lit(slide_us))
    return runs.select(*keys, F.explode(starts).alias("_start_us"), F.col("_sum").alias(name))
