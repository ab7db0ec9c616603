"""Stream-style joins expressed as Spark joins.

* ``history_join``: inner equi-join over all history (many-to-many).
* ``interval_join``: equi-join with ``l.ts + lo <= r.ts <= l.ts + hi``. Both
  sides are cut into time buckets at least as wide as the interval, the left
  row is copied to the (at most two) buckets its interval touches, and the
  join key becomes ``(key, bucket)``. A key with a third of all rows is thus
  spread over all its buckets instead of landing in one task.
* ``window_join``: pairs sharing a key and a tumbling window.
* ``skew_join``: a many-to-many equi-join that salts keys with too many rows
  on one side and replicates the other side's rows of those keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.timeseries import align_down, from_micros, micros
from tideline.session import row_count_at_most

# Longest list of hot keys broadcast to every task; longer ones are shuffled.
BROADCAST_ROWS = 1_000_000


# Rows of one key on the left side handled by one join task before the key is split.
ROWS_PER_SPLIT = 1_000_000


def history_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Inner equi-join of all history (many-to-many), split for hot keys."""
    return skew_join(left, right, keys, rows_per_split)


def skew_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
              rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Inner equi-join that splits keys with many left rows.

    A key with more than ``rows_per_split`` left rows gets
    ``ceil(rows / rows_per_split)`` salts: its left rows are spread over the
    salts by a hash of the row, and its right rows are copied once per salt,
    so every pair is produced exactly once and no task joins more than about
    ``rows_per_split`` left rows of a key. The hot-key table has at most
    ``rows / rows_per_split`` rows and is broadcast after a size check;
    without hot keys this is a plain join.
    """
    keys = list(keys)
    hot = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_split) \
        .select(*keys, F.ceil(F.col("_n") / F.lit(rows_per_split)).cast("int").alias("_salts")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    if hot.limit(1).count() == 0:
        hot.unpersist()
        return left.join(right, keys, "inner")
    hot = F.broadcast(hot) if row_count_at_most(hot, BROADCAST_ROWS) else hot
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    l_s = left.join(hot, keys, "left").withColumn(
        "_salt", F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(F.pmod(row_hash, F.col("_salts")))
    ).drop("_salts")
    r_s = right.join(hot, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))
    ).drop("_salts")
    return l_s.join(r_s, [*keys, "_salt"], "inner").drop("_salt")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_ts: str,
    right_ts: str,
    lo_us: int,
    hi_us: int,
    bucket_us: int | None = None,
) -> DataFrame:
    """Pairs with equal keys and ``left_ts + lo <= right_ts <= left_ts + hi``.

    Column names of the two sides must not collide except for ``keys``.
    """
    if lo_us > hi_us:
        raise ValueError("lower bound above upper bound")
    width = bucket_us or max(hi_us - lo_us, 1)
    width = max(width, hi_us - lo_us, 1)
    lb = align_down(micros(left_ts) + F.lit(lo_us), width)
    ub = align_down(micros(left_ts) + F.lit(hi_us), width)
    l_b = left.withColumn("_b", F.explode(F.sequence(lb, ub, F.lit(width))))
    r_b = right.withColumn("_b", align_down(micros(right_ts), width))
    cond = [l_b[k] == r_b[k] for k in keys] + [
        l_b["_b"] == r_b["_b"],
        micros(r_b[right_ts]) >= micros(l_b[left_ts]) + F.lit(lo_us),
        micros(r_b[right_ts]) <= micros(l_b[left_ts]) + F.lit(hi_us),
    ]
    joined = l_b.join(r_b, cond, "inner")
    right_cols = [c for c in right.columns if c not in keys]
    left_cols = [l_b[c] for c in left.columns]
    return joined.select(*left_cols, *[r_b[c] for c in right_cols])


def window_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_ts: str,
    right_ts: str,
    size_us: int,
) -> DataFrame:
    """Pairs with equal keys whose times fall in the same tumbling window."""
    l_w = left.withColumn("_w", align_down(micros(left_ts), size_us))
    r_w = right.withColumn("_w", align_down(micros(right_ts), size_us))
    joined = l_w.join(r_w, [*keys, "_w"], "inner")
    return joined.withColumns({
        "window_start": from_micros(F.col("_w")),
        "window_end": from_micros(F.col("_w") + F.lit(size_us)),
    }).drop("_w")
