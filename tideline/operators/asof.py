"""Looking up what was in force at a time, by one ordered scan over both feeds.

The rows and the control feed are merged in order of time, and the newest control row so
far is carried forward. Work grows with the sum of both feeds, however many control rows
there are and however often one value recurs, and a busy key is cut into blocks of time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.timeseries import micros
from tideline.operators.scan import running


def as_of_join(rows: DataFrame, control: DataFrame, keys: Sequence[str], ts: str, tie: Sequence[str],
               values: Sequence[str], rows_per_block: int | None = None,
               width: int | DataFrame | None | str = "auto") -> DataFrame:
    """``rows`` with ``values`` of the latest row of ``control`` that has the same ``keys`` and a ``ts``
    not after theirs; null where there is none.

    Without ``keys`` the whole control feed holds for every row. Among control rows of one time the
    one with the greatest ``tie`` columns holds. Null keys are equal; rows without a time find nothing.
    ``width`` is as in :func:`tideline.operators.scan.running`, for times in microseconds."""
    keys = list(keys)
    state = F.struct(micros(ts).alias("us"), *tie, *[F.col(v).alias(f"_{v}") for v in values])
    # Columns of their own, as Spark leaves out those that nothing reads later.
    held = {c: f"_of_{c}" for c in rows.columns}
    changes = control.where(F.col(ts).isNotNull()).select(
        *keys, micros(ts).alias("_us"), F.lit(0).alias("_side"), state.alias("_state"))
    asked = rows.select(*keys, micros(ts).alias("_us"), F.lit(1).alias("_side"), *[F.col(c).alias(name) for c, name in held.items()])
    merged = changes.unionByName(asked, allowMissingColumns=True)
    # Times rise along the scan, so the greatest state so far is the latest one.
    scanned = running(merged, keys, [F.col("_us"), F.col("_side")], F.col("_us"), {"_latest": ("max", F.col("_state"))},
                      rows_per_block=rows_per_block, width=width)
    return scanned.where("_side = 1").select(
        *[F.col(name).alias(c) for c, name in held.items()], *[F.col(f"_latest._{v}").alias(v) for v in values])


def rule_filter(rows: DataFrame, value: str, ts: str, rules: DataFrame, rule: str = "rule", seq: str = "seq",
                initial: str = "", rows_per_block: int | None = None) -> DataFrame:
    """Rows whose ``value`` equals the rule in force at their ``ts``, with its ``rule_seq``.

    Before the first rule, ``initial`` is in force and ``rule_seq`` is null."""
    control = rules.select(F.col(ts), F.col(rule).alias("_rule"), F.col(seq).alias("rule_seq"))
    found = as_of_join(rows, control, [], ts, ["rule_seq"], ["_rule", "rule_seq"], rows_per_block)
    in_force = F.when(F.col("rule_seq").isNull(), F.lit(initial)).otherwise(F.col("_rule"))
    return found.where(F.col(value) == in_force).drop("_rule")
