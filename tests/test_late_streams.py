"""Streaming windows over several micro-batches with late rows, against a walk over the same batches."""

import os
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from tideline.sources.tables import stream_folder
from tideline.streaming.late_windows import hot_items_stream_of, window_firings_stream_of

MINUTE, SECOND = 60_000_000, 1_000_000
START = 1_700_000_400 * SECOND


def _stream(spark, folder, batches, columns):
    """A stream that takes each of ``batches`` (lists of rows) as one micro-batch."""
    types = {"ts": pa.timestamp("us", "UTC"), "seq": pa.int64()}
    schema = pa.schema([(c, types.get(c, pa.string())) for c in columns])
    os.makedirs(folder)
    for i, rows in enumerate(batches):
        path = f"{folder}/part-{i}.parquet"
        pq.write_table(pa.Table.from_pylist([dict(zip(columns, r)) for r in rows], schema), path)
        os.utime(path, (1_000_000 + 60 * i, 1_000_000 + 60 * i))
    ddl = ", ".join(f"{c} {({'ts': 'timestamp', 'seq': 'bigint'}).get(c, 'string')}" for c in columns)
    return stream_folder(spark, str(folder), ddl, max_files_per_trigger=1)


def _us(ts):
    return round(ts.timestamp() * SECOND)


def test_late_views_count_in_every_window_still_open(spark, tmp_path):
    rng = random.Random(5)
    size, slide = 60 * MINUTE, 5 * MINUTE
    # Time moves on by 20 minutes a batch; views lie up to 90 minutes behind it. One batch has only a row without time.
    batches = [[(rng.choice("abcd"), START + (20 * b - rng.randrange(90)) * MINUTE) for _ in range(40)]
               for b in range(6)]
    batches.insert(3, [("a", None)])
    counts, ranked, late, top = defaultdict(Counter), {}, 0, None
    for rows in batches:
        before = top
        for item, ts in rows:
            if ts is None:
                continue
            pane = ts - ts % slide
            missed = 0
            for start in range(pane - size + slide, pane + 1, slide):
                if before is not None and start + size <= before:
                    missed += 1
                else:
                    counts[start][item] += 1
            late += missed
            top = ts if top is None else max(top, ts)
        for start in [s for s in counts if s + size <= top and s not in ranked]:
            ranked[start] = sorted(counts[start].items(), key=lambda x: (-x[1], x[0]))[:3]
    out = str(tmp_path / "out")
    got = defaultdict(list)
    rows = hot_items_stream_of(_stream(spark, tmp_path / "in", batches, ["item_id", "ts"]), out).collect()
    for r in sorted(rows, key=lambda r: r["rank"]):
        got[_us(r.window_start)].append((r.item_id, r.cnt))
    assert dict(got) == ranked
    assert late > 0
    assert spark.read.parquet(f"{out}/late").selectExpr("sum(n * windows_missed)").first()[0] == late


def test_window_corrections_lose_no_row(spark, tmp_path):
    rng = random.Random(6)
    size = bound = grace = 5 * SECOND
    seq = iter(range(10_000))
    # Time moves on by 4 seconds a batch; rows lie up to 25 seconds behind it.
    batches = [[(rng.choice("ab"), next(seq), START + (4 * b - rng.randrange(26)) * SECOND) for _ in range(15)]
               for b in range(9)]
    counts, fired, firings, expired, top = Counter(), set(), [], set(), None
    for rows in batches:
        before = None if top is None else top - bound
        for key, n, ts in rows:
            w = ts - ts % size
            if before is None or w + size > before:
                counts[key, w] += 1
            elif w + size + grace > before:
                counts[key, w] += 1
                firings.append((key, w, "first" if counts[key, w] == 1 else "update", counts[key, w], n))
            else:
                expired.add(n)
            top = ts if top is None else max(top, ts)
        for key, w in list(counts):
            if w + size <= top - bound and (before is None or w + size > before):
                firings.append((key, w, "first", counts[key, w], None))
    out = str(tmp_path / "out")
    rows = window_firings_stream_of(_stream(spark, tmp_path / "in", batches, ["key", "seq", "ts"]), out).collect()
    order = lambda f: (f[0], f[1], f[3])
    assert sorted(((r.key, _us(r.window_start), r.firing, r.cnt, r.trigger_seq) for r in rows), key=order) == sorted(
        firings, key=order)
    assert {"first", "update"} == {f[2] for f in firings} and expired
    assert {r.seq for r in spark.read.parquet(f"{out}/expired").collect()} == expired
