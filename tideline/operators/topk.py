"""Exact top-N per sliding window.

Every window is counted in full, but hardly any count is sorted:

* Counts per key come as runs of windows with the same count (see
  :func:`tideline.operators.windows.equal_runs`), without an aggregate over
  the ``size / slide`` windows of every row.
* The keys that lead a pane are few. Their views in the panes they lead give
  each window a count that its N-th place reaches at least: a window with N keys
  or more has N such keys, and none of them is counted too high.
* Only keys that reach that count are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.timeseries import from_micros
from tideline.operators.windows import counts_per_start, equal_runs, pane_spans


def top_n_per_sliding_window(
    df: DataFrame, ts: str, key: str, size_us: int, slide_us: int, n: int, prune: bool = True
) -> DataFrame:
    """Top ``n`` keys by row count in every window of ``size_us`` sliding by
    ``slide_us`` (count descending, key ascending).

    Without ``prune`` all counts of a window are ranked; the result is the same."""
    spans = pane_spans(df, ts, size_us, slide_us, [key])
    # Ties stay, so that every pane keeps n keys or all it has.
    leads = F.rank().over(Window.partitionBy("_lo", "_hi").orderBy(F.desc("_n"))) <= n
    leading = spans.select(key, "_lo", "_hi", "_n").repartition(key).withColumn("_leads", leads).where("_leads").drop("_leads")
    return top_n_of_spans(spans, key, size_us, slide_us, n, prune, leading)


def top_n_of_spans(spans: DataFrame, key: str, size_us: int, slide_us: int, n: int, prune: bool = True,
                   leading: DataFrame | None = None) -> DataFrame:
    """As :func:`top_n_per_sliding_window`, for counts that each hold in a span of window starts.

    ``leading`` are spans that tell how high each window's ``n``-th place is at least, by default all."""
    counts_of = lambda some: counts_per_start(equal_runs(some, [key], slide_us), [key], slide_us, "cnt")
    counts = counts_of(spans)
    if prune:
        counts = _reaching_place(counts, counts if leading is None else counts_of(leading), n)
    best = Window.partitionBy("_start_us").orderBy(F.desc("cnt"), F.asc(key))
    return counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        from_micros(F.col("_start_us")).alias("window_start"),
        from_micros(F.col("_start_us") + F.lit(size_us)).alias("window_end"),
        "rank", key, "cnt",
    )


def _reaching_place(counts: DataFrame, known: DataFrame, n: int) -> DataFrame:
    """Counts that are at least as high as the ``n``-th highest ``known`` count of their window."""
    tally = known.groupBy("_start_us", "cnt").agg(F.count(F.lit(1)).alias("_keys"))
    higher = Window.partitionBy("_start_us").orderBy(F.desc("cnt")).rowsBetween(Window.unboundedPreceding, -1)
    places = tally.withColumn("_above", F.coalesce(F.sum("_keys").over(higher), F.lit(0))) \
        .where(F.col("_above") < n).groupBy("_start_us").agg(F.min("cnt").alias("_least"))
    # The lowest place of all drops most counts before they are spread over their windows.
    counts = counts.where(F.col("cnt") >= places.agg(F.min("_least")).scalar())
    # One row per window.
    return counts.join(F.broadcast(places), "_start_us").where(F.col("cnt") >= F.col("_least")).drop("_least")
