"""Ordered scans that stay parallel: running aggregates, row numbers and
neighbouring rows, per key or over a whole feed.

A plain ``Window.orderBy(seq)`` moves a whole feed into one task, and
``Window.partitionBy(key)`` moves a hot key (a crawler, a test order, a
sensor with a twentieth of all rows) into one task.

One aggregate pass first measures the groups. When every key (or, for a
scan without keys, the whole input) fits in one block of
``ROWS_PER_BLOCK`` rows, a plain window per key is already bounded and is
used directly. Otherwise rows are cut into *blocks* along the scan order:
ranges of an integer order column, sized so that a block holds about one
block's worth of rows. Without keys one width serves the whole input; with
keys, only keys larger than a block get a width of their own (a small,
broadcast table) and every other key stays a single block. The scan then
runs in three steps:

1. a running aggregate inside each ``(key, block)``, a bounded window group;
2. a summary per ``(key, block)``, itself scanned per key over blocks to give
   the carry-in of each block (one row per key and block);
3. the carry-in joined back and combined with the in-block value (broadcast when
   the scan has no keys, as it then has few blocks whatever the input's size).

Row numbers are running counts. The rows right before and after a row are read
beside it in its block, and across the border from the first and last row of each block.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.session import row_count_at_most

# Target number of rows in one block of a scan.
ROWS_PER_BLOCK = 2_000_000
# Largest summary broadcast to every task; larger ones are joined by shuffle. A scan
# without keys never has more blocks.
BROADCAST_BLOCKS = 200_000


def _add(carry: Column, local: Column) -> Column:
    total = F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    return F.when(carry.isNull() & local.isNull(), None).otherwise(total)


_COMBINE = {
    "sum": _add,
    "count": lambda carry, local: F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0)),
    "max": F.greatest,
    "min": F.least,
}
_AGG = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_MERGE = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def _width(lo, hi, n, rows_per_block: int) -> int:
    if not n:
        return 1
    return max(1, math.ceil((hi - lo + 1) * max(rows_per_block / n, 1 / (BROADCAST_BLOCKS - 1))))


def block_of(column: str | Column, width: int) -> Column:
    """Block number of an integer order column (floor division, any sign)."""
    c = F.col(column) if isinstance(column, str) else column
    return ((c - F.pmod(c, F.lit(width))) / F.lit(width)).cast("bigint")


def scan_plan(df: DataFrame, keys: Sequence[str], block_source: Column,
              rows_per_block: int = ROWS_PER_BLOCK) -> int | DataFrame | None:
    """Decide how to scan ``df``.

    Returns ``None`` when every key (or, without keys, the whole input) has
    at most ``rows_per_block`` rows: one window group per key is then
    bounded. Without keys, returns the block width for the whole input.
    With keys, returns a table of the keys larger than one block with a
    block width of their own (their range times ``rows_per_block`` over
    their row count); all other keys stay in a single block. That table has
    at most ``rows / rows_per_block`` rows and is persisted, so the pass
    that finds it runs once (a lost copy is recomputed from its lineage).
    """
    if not keys:
        lo, hi, n = df.agg(F.min(block_source), F.max(block_source), F.count(F.lit(1))).first()
        return None if not n or n <= rows_per_block else _width(lo, hi, n, rows_per_block)
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min(block_source).alias("lo"), F.max(block_source).alias("hi")
    )
    big = per_key.where(F.col("n") > rows_per_block).select(
        *keys,
        F.greatest(
            F.lit(1), F.ceil((F.col("hi") - F.col("lo") + 1) * (F.lit(float(rows_per_block)) / F.col("n")))
        ).cast("bigint").alias("_width"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    if big.count():
        return big
    big.unpersist()
    return None


def with_blocks(df: DataFrame, keys: Sequence[str], block_source: Column, width: int | DataFrame) -> DataFrame:
    """Add ``_blk``, the block each row falls in under a :func:`scan_plan`."""
    if isinstance(width, int):
        return df.withColumn("_blk", block_of(block_source, width))
    sized = join_null_safe(df, width, keys, broadcast=row_count_at_most(width, BROADCAST_BLOCKS))
    own = ((block_source - F.pmod(block_source, F.col("_width"))) / F.col("_width")).cast("bigint")
    return sized.withColumn("_blk", F.when(F.col("_width").isNull(), F.lit(0)).otherwise(own)).drop("_width")


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    block_source: Column,
    aggs: Mapping[str, tuple[str, Column]],
    inclusive: bool = True,
    rows_per_block: int | None = None,
    width: int | DataFrame | None | str = "auto",
) -> DataFrame:
    """Add running aggregates ``name -> (op, expr)`` along ``order`` per key.

    ``op`` is ``sum``, ``count``, ``max`` or ``min``. With ``inclusive`` the
    row itself counts; otherwise only earlier rows do (null when none).
    ``block_source`` is an integer expression that never decreases along
    ``order`` within a key (the order's leading column); blocks are ranges
    of it. ``width`` may be passed from an earlier :func:`scan_plan` of the
    same input to skip the statistics pass.
    """
    keys = list(keys)
    rpb = rows_per_block or ROWS_PER_BLOCK
    if width == "auto":
        width = scan_plan(df, keys, block_source, rpb)
    base = df
    for name, (op, expr) in aggs.items():
        base = base.withColumn(f"_v_{name}", expr)
    upper = Window.currentRow if inclusive else -1
    if width is None:
        spec = (Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)) \
            .rowsBetween(Window.unboundedPreceding, upper)
        out = base
        for name, (op, _) in aggs.items():
            out = out.withColumn(name, _AGG[op](f"_v_{name}").over(spec))
        return out.drop(*[f"_v_{n}" for n in aggs])

    base = with_blocks(base, keys, block_source, width)
    part = keys + ["_blk"]
    in_block = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    staged = base
    for name, (op, _) in aggs.items():
        staged = staged.withColumn(f"_l_{name}", _AGG[op](f"_v_{name}").over(in_block))

    totals = base.groupBy(*part).agg(
        *[_AGG[op](f"_v_{name}").alias(f"_t_{name}") for name, (op, _) in aggs.items()]
    )
    by_block = Window.partitionBy(*keys).orderBy("_blk") if keys else Window.orderBy("_blk")
    before = by_block.rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *part,
        *[_MERGE[op](f"_t_{name}").over(before).alias(f"_c_{name}") for name, (op, _) in aggs.items()],
    )
    # Both sides stay in one query, so that Spark shuffles what they have in common once.
    out = join_null_safe(staged, carry, part, broadcast=not keys)
    for name, (op, _) in aggs.items():
        out = out.withColumn(name, _COMBINE[op](F.col(f"_c_{name}"), F.col(f"_l_{name}")))
    drop = ["_blk"] + [f"_{p}_{n}" for n in aggs for p in ("v", "l", "c")]
    return out.drop(*drop)


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], block_source: Column, name: str = "rn",
    rows_per_block: int | None = None, width: int | DataFrame | None | str = "auto",
) -> DataFrame:
    """1-based position of each row in its key's order."""
    return running(df, keys, order, block_source, {name: ("count", F.lit(1))},
                   rows_per_block=rows_per_block, width=width)


def neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    block_source: Column,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    rows_per_block: int | None = None,
    width: int | DataFrame | None | str = "auto",
) -> DataFrame:
    """Add ``prev_<column>`` and ``next_<column>`` of the rows right before and right after
    each row along ``order`` in its key; null where there is none.

    Inside a block the neighbour is the row beside it. Only the first and last row of each
    block pass to the blocks around it. ``block_source`` and ``width`` are as in :func:`running`.
    """
    keys = list(keys)
    if width == "auto":
        width = scan_plan(df, keys, block_source, rows_per_block or ROWS_PER_BLOCK)
    wanted = {"prev": previous, "next": following}
    wanted = {side: F.struct(*names) for side, names in wanted.items() if names}
    shift = {"prev": F.lag, "next": F.lead}
    edge = {"prev": F.max_by, "next": F.min_by}
    base = df if width is None else with_blocks(df, keys, block_source, width)
    part = keys if width is None else [*keys, "_blk"]
    beside = Window.partitionBy(*part).orderBy(*order)
    out = base.withColumns({f"_{side}": shift[side](row, 1).over(beside) for side, row in wanted.items()})
    if width is not None:
        edges = base.groupBy(*part).agg(
            *[edge[side](row, F.struct(*order)).alias(f"_e_{side}") for side, row in wanted.items()])
        by_block = Window.partitionBy(*keys).orderBy("_blk")
        carry = edges.select(*part, *[shift[side](f"_e_{side}", 1).over(by_block).alias(f"_c_{side}") for side in wanted])
        out = join_null_safe(out, carry, part)
        out = out.withColumns({f"_{side}": F.coalesce(f"_{side}", f"_c_{side}") for side in wanted})
    found = {f"prev_{c}": F.col(f"_prev.{c}") for c in previous} | {f"next_{c}": F.col(f"_next.{c}") for c in following}
    return out.select(*df.columns, *[column.alias(name) for name, column in found.items()])


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str],
                    broadcast: bool = False) -> DataFrame:
    """Left join on columns, treating null keys as equal; keeps left's key columns.

    With ``broadcast`` the right side (already checked to be small) is
    broadcast to every task instead of shuffled."""
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") if c in on else F.col(c) for c in right.columns]
    )
    if broadcast:
        renamed = F.broadcast(renamed)
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in on]
    return left.join(renamed, cond, "left").drop(*[f"_r_{c}" for c in on])
