"""User-code hooks: row transforms with per-task setup, mergeable window
aggregates and per-window functions.

``map_with_setup`` runs a vectorised function over Arrow batches with
``setup`` before a task's first batch and ``teardown`` after its last,
reporting the task's partition index. Window aggregates are expressed as
Spark aggregate expressions, which Spark already splits into partial and
final steps, so partial results of a window always merge.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.timeseries import align_down, from_micros, micros
from tideline.session import ship_package


def map_with_setup(
    df: DataFrame,
    fn: Callable[[pd.DataFrame, object], pd.DataFrame],
    schema: str,
    setup: Callable[[], object] = lambda: None,
    teardown: Callable[[object], None] = lambda resource: None,
    task_col: str = "task",
) -> DataFrame:
    """Apply ``fn(batch, resource)`` to every Arrow batch of every task.

    ``setup()`` runs once per task before its first batch and its result is
    passed to ``fn``; ``teardown(resource)`` runs after the last batch, also
    when the task fails. The output gains the task's partition index.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        resource = setup()
        try:
            for batch in batches:
                out = fn(batch, resource)
                out[task_col] = task
                yield out
        finally:
            teardown(resource)

    ship_package(df.sparkSession)
    return df.mapInPandas(run, schema)


def window_aggregate(
    df: DataFrame, ts: str, size_us: int, keys: Sequence[str], aggs: Sequence[Column]
) -> DataFrame:
    """Aggregates per key and tumbling window, from mergeable partial states."""
    start = align_down(micros(ts), size_us)
    out = df.groupBy(*keys, start.alias("_w")).agg(*aggs)
    return out.withColumns({
        "window_start": from_micros(F.col("_w")),
        "window_end": from_micros(F.col("_w") + F.lit(size_us)),
    }).drop("_w")


def rows_at_window_max(
    df: DataFrame, ts: str, size_us: int, keys: Sequence[str], value: str
) -> DataFrame:
    """Every row equal to the largest non-null ``value`` of its key and window.

    The maximum is a window function over ``(key, window)``, so rows are not
    joined back; each partition group is one key's window, bounded by time.
    """
    start = align_down(micros(ts), size_us)
    with_w = df.withColumn("_w", start)
    w = Window.partitionBy(*keys, "_w")
    top = with_w.withColumn("_max", F.max(value).over(w)).where(F.col(value) == F.col("_max"))
    return top.withColumns({
        "window_start": from_micros(F.col("_w")),
        "window_end": from_micros(F.col("_w") + F.lit(size_us)),
    }).drop("_w", "_max")


def window_apply(
    df: DataFrame,
    ts: str,
    size_us: int,
    keys: Sequence[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Run ``fn`` over all rows of each key and tumbling window.

    ``fn`` gets one pandas frame per ``(key, window)`` with the columns of
    ``df`` plus ``window_start``/``window_end`` and may return any number of
    rows. A group is one key's rows within one window, so its size is bounded
    by the window length, not by the key.
    """
    ship_package(df.sparkSession)
    start = align_down(micros(ts), size_us)
    staged = df.withColumns({
        "window_start": from_micros(start),
        "window_end": from_micros(start + F.lit(size_us)),
    })
    return staged.groupBy(*keys, "window_start").applyInPandas(fn, schema)


def keyed_process(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Run ``fn`` over each key's rows sorted by ``order``.

    For logic that needs a key's whole history in order (value, list or map
    state, timers computed from the rows). A key is handled by one task, so
    this hook suits bounded keys; the timer and sequence operators of this
    package split hot keys instead.
    """
    ship_package(df.sparkSession)

    def sorted_fn(pdf: pd.DataFrame) -> pd.DataFrame:
        return fn(pdf.sort_values(list(order), kind="stable").reset_index(drop=True))

    return df.groupBy(*keys).applyInPandas(sorted_fn, schema)


def co_process(
    first: DataFrame,
    second: DataFrame,
    keys: Sequence[str],
    fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Run ``fn`` over the rows of both inputs that share a key, together.

    Both inputs are co-grouped by ``keys``; ``fn`` receives one pandas frame
    per input (either may be empty) and returns any number of rows.
    """
    ship_package(first.sparkSession)
    return first.groupBy(*keys).cogroup(second.groupBy(*keys)).applyInPandas(fn, schema)
