"""Row-level operators: project, filter, repeat, route, shard, union, connect.

All are narrow (no shuffle) except where noted, and the same calls work on
batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_equal(df: DataFrame, column: str, value: object) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case and spaces matter)."""
    return df.where(F.col(column) == F.lit(value))


def repeat_by_value(
    df: DataFrame, column: str, copies: Mapping[str, int], copy_col: str = "copy"
) -> DataFrame:
    """Zero or more copies of each row, by the exact value of ``column``.

    Values missing from ``copies`` (and nulls) give no row; copies are
    numbered from 1.
    """
    n = F.lit(0)
    for value, count in copies.items():
        n = F.when(F.col(column) == F.lit(value), F.lit(count)).otherwise(n)
    with_n = df.withColumn("_n", n).where(F.col("_n") > 0)
    return with_n.withColumn(copy_col, F.explode(F.sequence(F.lit(1), F.col("_n")))).drop("_n")


def duplicate_column(df: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """One-to-one projection of ``column`` into several equal columns."""
    return df.select("*", *[F.col(column).alias(n) for n in names])


def route(df: DataFrame, condition: Column, side: str, main: str = "main") -> DataFrame:
    """Label each row with the output it belongs to; no row is lost."""
    return df.withColumn("route", F.when(condition, F.lit(side)).otherwise(F.lit(main)))


def assign_shards(df: DataFrame, n: int, shard_col: str = "shard") -> DataFrame:
    """Round-robin shard numbers in ``[0, n)`` without a shuffle.

    Each input partition deals its rows out in turn, starting at an offset
    derived from the partition index, so every shard's count is within one
    row per input partition of the mean. The numbers depend only on the
    partition index and the row's position in it, so a retried task assigns
    the same shards.
    """
    rid = F.monotonically_increasing_id()
    position = rid.bitwiseAND(F.lit((1 << 33) - 1))
    partition = F.shiftright(rid, 33)
    return df.withColumn(shard_col, F.pmod(position + partition * F.lit(7919), F.lit(n)).cast("int"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def connect(first: DataFrame, second: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Carry two inputs of different shapes together, tagged by ``side``.

    Columns missing on one side are null; filtering on ``side`` gives each
    input back.
    """
    a = first.withColumn("side", F.lit(names[0]))
    b = second.withColumn("side", F.lit(names[1]))
    return a.unionByName(b, allowMissingColumns=True)
