"""State machines whose transitions are data, all run over a feed in one pass.

A key's machines move together: the tuple of their states is one state of a larger
machine, whose transitions are worked out when they first occur. A run of rows turns every state
into another, whatever came before, so the rows of a busy key are cut into blocks, each
block's effect is found on its own, and the effects in a row give the states in which
each block begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.timeseries import micros
from tideline.operators.scan import ROWS_PER_BLOCK, join_null_safe, scan_plan
from tideline.session import ship_package, task_partitions

INITIAL = "INITIAL"


class MachineTable:
    """Transitions of several machines over numbered (machine, state) pairs and event types.

    ``entries`` are (machine, state, event type, next state, alert). What has no entry leads back to
    ``INITIAL`` without an alert."""

    def __init__(self, entries: list[tuple[str, str, str, str, bool]]):
        self.machines = sorted({e[0] for e in entries})
        self.nodes = sorted({(m, s) for m, state, _, to, _ in entries for s in (INITIAL, state, to)})
        self.events = sorted({e[2] for e in entries})
        place = {node: i for i, node in enumerate(self.nodes)}
        self.start = tuple(place[m, INITIAL] for m in self.machines)
        home = [place[m, INITIAL] for m, _ in self.nodes]
        self.next = np.array([home] * (len(self.events) + 1))
        self.alert = np.zeros(self.next.shape, bool)
        for machine, state, event, to, alert in entries:
            at = self.events.index(event), place[machine, state]
            self.next[at], self.alert[at] = place[machine, to], alert
        self.known: dict[tuple, tuple] = {}

    def step(self, states: tuple[int, ...], event: int) -> tuple[tuple[int, ...], tuple[int, ...]]:
        """The states that follow, and the places of those in which the event raises an alert."""
        found = self.known.get((states, event))
        if found is None:
            at = list(states)
            found = tuple(self.next[event, at].tolist()), tuple(np.flatnonzero(self.alert[event, at]).tolist())
            self.known[states, event] = found
        return found


def run_machines(rows: DataFrame, transitions: DataFrame, key: str, ts: str = "ts", seq: str = "seq",
                 event: str = "event_type", rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Every alert of every machine over each key's ``rows``, in order of ``ts`` and ``seq``.

    ``transitions`` has ``machine``, ``state``, ``event_type``, ``next_state``, ``alert`` and ``seq``; of
    several entries for one case the newest holds. They describe machines, not data: every task gets them all. Returns
    ``machine``, ``key``, ``seq``, ``ts``, ``state`` and ``next_state``."""
    newest = transitions.groupBy("machine", "state", "event_type").agg(
        F.max_by(F.struct("next_state", "alert"), "seq").alias("to"))
    table = MachineTable([tuple(r) for r in newest.select("machine", "state", "event_type", "to.*").collect()])
    ship_package(rows.sparkSession)
    codes = F.create_map(*[F.lit(x) for pair in enumerate(table.events) for x in reversed(pair)]) if table.events else None
    code = F.lit(0) if codes is None else F.coalesce(codes[F.col(event)], F.lit(len(table.events)))
    staged = rows.select(F.col(key).alias("key"), F.col(seq).alias("seq"), micros(ts).alias("us"), code.alias("event"))
    big = scan_plan(staged, ["key"], F.col("us"), rows_per_block)
    if big is None:
        blocks = staged.withColumn("block", F.lit(0).cast("bigint"))
    else:
        blocks = join_null_safe(staged, big, ["key"]).withColumn(
            "block", F.coalesce(F.floor(F.col("us") / F.col("_width")), F.lit(0))).drop("_width")
    key_type = dict(rows.dtypes)[key]

    def walked(df: DataFrame, walk, schema: str) -> DataFrame:
        return df.repartition(task_partitions(df.sparkSession), "key", "block").sortWithinPartitions(
            "key", "block", "us", "seq").mapInPandas(walk, schema)

    def effects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, states = None, ()
        for batch in batches:
            ended = []
            for key, block, event in zip(batch["key"], batch["block"], batch["event"]):
                if (key, block) != group:
                    if group:
                        ended.append((*group, states))
                    group, states = (key, block), tuple(range(len(table.nodes)))
                states = table.step(states, event)[0]
            yield pd.DataFrame(ended, columns=["key", "block", "effect"])
        if group:
            yield pd.DataFrame([(*group, states)], columns=["key", "block", "effect"])

    def entries(blocks: pd.DataFrame) -> pd.DataFrame:
        states, found = table.start, []
        blocks = blocks.sort_values("block")
        for effect in blocks["effect"]:
            found.append(states)
            states = tuple(int(effect[s]) for s in states)
        return blocks[["key", "block"]].assign(entry=found)

    def alerts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, states = None, ()
        for batch in batches:
            found = []
            starts = batch["entry"] if "entry" in batch else [None] * len(batch)
            for key, block, seq, us, event, entry in zip(*(batch[c] for c in ("key", "block", "seq", "us", "event")), starts):
                if (key, block) != group:
                    group, states = (key, block), table.start if entry is None else tuple(map(int, entry))
                then, raised = table.step(states, event)
                found += [(table.machines[m], key, seq, us, table.nodes[states[m]][1], table.nodes[then[m]][1])
                          for m in raised]
                states = then
            yield pd.DataFrame(found, columns=["machine", "key", "seq", "us", "state", "next_state"])

    if big is not None:
        found = walked(blocks.join(big.select("key"), "key", "left_semi"), effects,
                       f"key {key_type}, block bigint, effect array<bigint>")
        blocks = join_null_safe(blocks, found.groupBy("key").applyInPandas(
            entries, f"key {key_type}, block bigint, entry array<bigint>"), ["key", "block"])
    return walked(blocks, alerts, f"machine string, key {key_type}, seq bigint, us bigint, state string, next_state string") \
        .select("machine", F.col("key").alias(key), "seq", F.timestamp_micros("us").alias("ts"), "state", "next_state")
