"""Distinct counts per event-time window: exact, and a mergeable estimate.

The exact form deduplicates ``(window, value)`` pairs with a partial
aggregate before counting, so a value seen a million times in one window
(a crawler) costs one row after the map side. The estimate keeps one
HyperLogLog sketch per window: its size is fixed by ``lg_k`` whatever the
number of users, and sketches of partial inputs union into the sketch of the
whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.timeseries import align_down, from_micros, micros

# 2^14 registers: about 0.8 % relative standard error, 16 KiB per window.
SKETCH_LG_K = 16


def _window_cols(size_us: int) -> list:
    return [
        from_micros(F.col("_w")).alias("window_start"),
        from_micros(F.col("_w") + F.lit(size_us)).alias("window_end"),
    ]


def distinct_per_window(
    df: DataFrame, ts: str, size_us: int, value: str, name: str
) -> DataFrame:
    """Exact number of distinct ``value`` per tumbling window."""
    pairs = df.select(align_down(micros(ts), size_us).alias("_w"), F.col(value)).distinct()
    counts = pairs.groupBy("_w").agg(F.count(F.col(value)).alias(name))
    return counts.select(*_window_cols(size_us), F.col(name))


def window_sketches(
    df: DataFrame, ts: str, size_us: int, value: str, lg_k: int = SKETCH_LG_K
) -> DataFrame:
    """One HyperLogLog sketch (binary) per tumbling window, mergeable later."""
    return df.groupBy(align_down(micros(ts), size_us).alias("_w")).agg(
        F.hll_sketch_agg(F.col(value), lg_k).alias("sketch")
    )


def merge_sketches(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Union sketches of partial inputs into the sketch of their union."""
    return sketches.groupBy(*keys).agg(F.hll_union_agg("sketch", True).alias("sketch"))


def distinct_per_window_estimate(
    df: DataFrame, ts: str, size_us: int, value: str, name: str, lg_k: int = SKETCH_LG_K
) -> DataFrame:
    """Estimated distinct ``value`` per tumbling window, from sketches."""
    sketches = window_sketches(df, ts, size_us, value, lg_k)
    return sketches.select(
        *_window_cols(size_us), F.hll_sketch_estimate("sketch").cast("double").alias(name)
    )
