"""Top-N per window and text leaderboards.

``row_number() <= n`` over a window partition is planned by Spark as a
``WindowGroupLimit`` before the exchange, so each task keeps only its own
top ``n`` per window and the shuffle carries at most ``n`` rows per window
and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.timeseries import MILLISECOND, shift, utc_text


def top_n(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each partition under a total order."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_n_per_window(
    counts: DataFrame, key: str, n: int = 3, count_col: str = "cnt", rank_col: str = "rank"
) -> DataFrame:
    """Rank keys in each window by count descending, then key ascending."""
    ranked = top_n(
        counts, ["window_start", "window_end"], [F.desc(count_col), F.asc(key)], n, rank_col
    )
    return ranked.select("window_start", "window_end", rank_col, key, count_col)


def leaderboard_text(
    ranked: DataFrame, key: str, count_col: str = "cnt", rank_col: str = "rank"
) -> DataFrame:
    """One text report per window from its ranked rows.

    The header is the window end minus one millisecond (the last instant the
    window covers), then one ``No.<rank>: item <key>, views <count>`` line per
    rank. Each window has at most ``n`` ranked rows, so the per-window array
    is bounded.
    """
    line = F.format_string(
        "No.%d: item %s, views %d", F.col(rank_col), F.col(key), F.col(count_col)
    )
    per_window = ranked.groupBy("window_end").agg(
        F.sort_array(F.collect_list(F.struct(F.col(rank_col).alias("r"), line.alias("l")))).alias(
            "_lines"
        )
    )
    header = F.concat(F.lit("window end: "), utc_text(shift("window_end", -MILLISECOND)))
    body = F.transform(F.col("_lines"), lambda s: s["l"])
    report = F.array_join(F.concat(F.array(header), body), "\n")
    return per_window.select("window_end", report.alias("report"))
