"""Table-driven state machines per key, run in order, split for hot keys.

A machine is a table ``state -> {event: (next state, alert)}`` plus, per
state, what any other event (null included) does. Each key starts in the
initial state and takes its rows in order; a row whose transition carries
``alert`` is emitted.

The machine only has a handful of states, so the effect of a run of rows is
a small table ``entry state -> exit state``, and such tables compose. A key
with more rows than one block is cut into blocks along its order
(:func:`tideline.operators.scan.scan_plan`):

1. each block's effect table is computed by walking the block once;
2. per key, the effect tables are composed over the blocks in order, giving
   each block's entry state (one row per block);
3. each block is walked again from its entry state, emitting alerts.

Walks run in vectorised Python tasks over ``(key, block)``-partitioned,
sorted rows, so no task holds more than a block of one key.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.operators.scan import ROWS_PER_BLOCK, block_of, join_null_safe, scan_plan
from tideline.session import row_count_at_most, ship_package, task_partitions


@dataclass(frozen=True)
class Machine:
    """``transitions[state][event] = (next_state, alert)``; ``otherwise[state]``
    applies to every other event, null included."""

    states: tuple[str, ...]
    initial: str
    transitions: Mapping[str, Mapping[str, tuple[str, bool]]]
    otherwise: Mapping[str, tuple[str, bool]]

    def events(self) -> list[str]:
        return sorted({e for row in self.transitions.values() for e in row})

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Next-state and alert tables indexed ``[event code, state code]``;
        the last event code stands for any other event."""
        idx = {s: i for i, s in enumerate(self.states)}
        events = self.events()
        nxt = np.zeros((len(events) + 1, len(self.states)), dtype=np.int64)
        alert = np.zeros((len(events) + 1, len(self.states)), dtype=bool)
        for si, s in enumerate(self.states):
            for ei, e in enumerate(events):
                to, al = self.transitions.get(s, {}).get(e, self.otherwise[s])
                nxt[ei, si], alert[ei, si] = idx[to], al
            to, al = self.otherwise[s]
            nxt[len(events), si], alert[len(events), si] = idx[to], al
        return nxt, alert

    def event_code(self, event: Column) -> Column:
        code = F.lit(len(self.events()))
        for i, e in reversed(list(enumerate(self.events()))):
            code = F.when(event == F.lit(e), F.lit(i)).otherwise(code)
        return code.cast("int")


# The login machine: three failures in a row alert, as does each further one;
# anything else returns to INITIAL.
LOGIN_MACHINE = Machine(
    states=("INITIAL", "S1", "S2"),
    initial="INITIAL",
    transitions={
        "INITIAL": {"fail": ("S1", False)},
        "S1": {"fail": ("S2", False)},
        "S2": {"fail": ("S2", True)},
    },
    otherwise={"INITIAL": ("INITIAL", False), "S1": ("INITIAL", False), "S2": ("INITIAL", False)},
)


def _walk(df: DataFrame, key: str, step, schema: str) -> DataFrame:
    ship_package(df.sparkSession)
    n = task_partitions(df.sparkSession)
    ordered = df.repartition(n, key, "_blk").sortWithinPartitions(key, "_blk", "_o1", "_o2")
    return ordered.mapInPandas(step, schema)


def run_machine(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    event: str,
    machine: Machine,
    keep: Sequence[str] = (),
    rows_per_block: int | None = None,
) -> DataFrame:
    """Rows at which ``machine`` raises an alert, per ``key`` in ``order``
    (two columns: a time and a tie-breaker, both integer or timestamp).

    Returns ``key`` and the ``keep`` columns of the alerting rows.
    """
    nxt, alert = machine.tables()
    start = machine.states.index(machine.initial)
    o1, o2 = order
    types = dict(df.dtypes)

    def as_long(c: str) -> Column:
        return F.unix_micros(F.col(c)) if types[c] == "timestamp" else F.col(c).cast("bigint")

    rows = df.select(
        key, *keep, as_long(o1).alias("_o1"), as_long(o2).alias("_o2"),
        machine.event_code(F.col(event)).alias("_e"),
    )
    plan = scan_plan(rows, [key], F.col("_o1"), rows_per_block or ROWS_PER_BLOCK)
    if plan is None:
        staged = rows.withColumn("_blk", F.lit(0).cast("bigint")).withColumn("_entry", F.lit(start))
    else:
        staged = _with_entry_states(rows, key, plan, nxt, start)
    keep_schema = ", ".join(f"{c} {t}" for c, t in df.select(*keep).dtypes)
    key_type = dict(df.dtypes)[key]
    schema = f"{key} {key_type}" + (f", {keep_schema}" if keep else "")
    out_cols = [key, *keep]

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, state = None, start
        for b in batches:
            keys, blks, codes = b[key].to_numpy(), b["_blk"].to_numpy(), b["_e"].to_numpy()
            entries = b["_entry"].to_numpy()
            hits = np.zeros(len(b), dtype=bool)
            for i in range(len(b)):
                g = (keys[i], blks[i])
                if g != group:
                    group, state = g, int(entries[i])
                hits[i] = alert[codes[i], state]
                state = nxt[codes[i], state]
            if hits.any():
                yield b.loc[hits, out_cols]

    return _walk(staged, key, emit, schema)


def _with_entry_states(rows: DataFrame, key: str, plan, nxt: np.ndarray, start: int) -> DataFrame:
    """Add ``_blk`` and ``_entry``: each row's block and the state its key is
    in when that block begins."""
    if isinstance(plan, int):
        rows = rows.withColumn("_blk", block_of(F.col("_o1"), plan))
    else:
        rows = join_null_safe(rows, plan, [key], broadcast=row_count_at_most(plan, 1_000_000))
        blk = F.when(F.col("_width").isNull(), F.lit(0)).otherwise(
            ((F.col("_o1") - F.pmod(F.col("_o1"), F.col("_width"))) / F.col("_width")).cast("bigint")
        )
        rows = rows.withColumn("_blk", blk).drop("_width")
    n_states = nxt.shape[1]
    effect_cols = ", ".join(f"_x{s} bigint" for s in range(n_states))

    def effects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, cur = None, None
        out = []
        for b in batches:
            keys, blks, codes = b[key].to_numpy(), b["_blk"].to_numpy(), b["_e"].to_numpy()
            for i in range(len(b)):
                g = (keys[i], blks[i])
                if g != group:
                    if group is not None:
                        out.append((*group, *cur))
                    group, cur = g, np.arange(n_states)
                cur = nxt[codes[i]][cur]
        if group is not None:
            out.append((*group, *cur))
        if out:
            yield pd.DataFrame(out, columns=[key, "_blk", *[f"_x{s}" for s in range(n_states)]])

    block_effects = _walk(rows, key, effects,
                          f"{key} {dict(rows.dtypes)[key]}, _blk bigint, {effect_cols}")

    def entries(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_blk")
        table = pdf[[f"_x{s}" for s in range(n_states)]].to_numpy()
        state, seen = start, []
        for row in table:
            seen.append(state)
            state = int(row[state])
        return pd.DataFrame({key: pdf[key], "_blk": pdf["_blk"], "_entry": seen})

    ship_package(rows.sparkSession)
    entry_schema = f"{key} {dict(rows.dtypes)[key]}, _blk bigint, _entry long"
    entry = block_effects.groupBy(key).applyInPandas(entries, entry_schema)
    return join_null_safe(rows, entry, [key, "_blk"])
