"""Event-sequence detection per key, without per-key groups.

Every key's rows get a row number along ``(ts, seq)`` from the blocked scan. A
match of ``n`` adjacent rows is then a small group of its own, so a key with a
third of all rows spreads over every task like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.timeseries import micros
from tideline.operators.scan import ROWS_PER_BLOCK, number_rows, running, scan_plan


def ordered(df: DataFrame, key: str, ts: str, seq: str, rows_per_block: int | None = None,
            rn: str = "_rn", extra_order: Sequence[Column] = (), width="auto") -> DataFrame:
    """Add the 1-based position of each row in its key's ``(ts, [extra], seq)`` order.

    ``width`` may carry a :func:`~tideline.operators.scan.scan_plan` of the
    same rows, so that several scans of them measure the groups once.
    """
    t = micros(ts)
    return number_rows(df, [key], [t, *extra_order, F.col(seq)], t, rn, rows_per_block, width)


def adjacent_matches(df: DataFrame, key: str, rn: str, steps: int, columns: Sequence[str]) -> DataFrame:
    """Runs of ``steps`` consecutive row numbers present in ``df`` per key.

    ``df`` holds only rows that satisfy the step condition; a run is a match
    of ``steps`` adjacent rows. Columns of step ``i`` are named
    ``s{i}_<column>``, step 0 being the first row.

    Each row is listed under the ``steps`` match starts it could belong to
    (its row number minus 0 .. steps-1) and rows are grouped by key and
    start: one shuffle with a partial aggregate, groups of at most ``steps``
    rows, and a match is a group with all its steps present.
    """
    listed = df.select(
        key, F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("_step"), rn, *columns
    ).withColumn("_start", F.col(rn) - F.col("_step"))
    picks = [
        F.max(F.when(F.col("_step") == i, F.col(c))).alias(f"s{i}_{c}") for i in range(steps) for c in columns
    ]
    grouped = listed.groupBy(key, "_start").agg(F.count(F.lit(1)).alias("_n"), *picks)
    return grouped.where(F.col("_n") == steps).withColumnRenamed("_start", rn).drop("_n")


def consecutive_run(df: DataFrame, key: str, ts: str, seq: str, condition: Column,
                    rows_per_block: int | None = None) -> DataFrame:
    """Length of the run of rows satisfying ``condition`` that ends at each row
    (0 when the row itself does not), per key in ``(ts, seq)`` order."""
    t = micros(ts)
    plan = scan_plan(df, [key], t, rows_per_block or ROWS_PER_BLOCK)
    numbered = ordered(df.withColumn("_ok", condition), key, ts, seq, rows_per_block, width=plan)
    scanned = running(
        numbered, [key], [t, F.col(seq)], t,
        {"_last_break": ("max", F.when(~F.col("_ok"), F.col("_rn")))},
        rows_per_block=rows_per_block, width=plan,
    )
    run = F.when(F.col("_ok"), F.col("_rn") - F.coalesce(F.col("_last_break"), F.lit(0))).otherwise(0)
    return scanned.withColumn("run", run).drop("_last_break", "_ok")
