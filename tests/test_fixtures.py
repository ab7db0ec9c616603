"""Small hand-made inputs with known answers, including edge cases.

Times are milliseconds after 2026-03-02 00:00 UTC unless noted. All rows
here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tideline.functions.timeseries import HOUR, MINUTE, SECOND
from tideline.operators.asof import rule_filter
from tideline.operators.joins import interval_join, window_join
from tideline.operators.ranking import top_n_per_window
from tideline.operators.topk import top_n_of_spans
from tideline.operators.transforms import assign_shards, connect, repeat_by_value, union_all
from tideline.operators.windows import sliding_counts, tumbling_counts
from tideline.plans.lateness import allowed_lateness_of, event_time_audit, merged_audit
from tideline.plans.patterns import failure_alerts, pay_outcomes, three_in_a_row, three_times
from tideline.plans.running import count_changelog, running_average, running_clicks_per_user
from tideline.plans.running import word_count_trace_of

BASE = dt.datetime(2026, 3, 2)  # UTC wall clock; the test session runs in UTC


def at(ms: int) -> dt.datetime:
    return BASE + dt.timedelta(milliseconds=ms)


def ms(ts: dt.datetime) -> int:
    return int((ts - BASE).total_seconds() * 1000)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_word_count_trace_counts_in_line_order(spark):
    lines = spark.createDataFrame([(4, "tide tide"), (9, "ebb tide")], "seq long, value string")
    got = rows(word_count_trace_of(lines, rows_per_block=1), "seq", "pos", "word", "cnt")
    assert got == [(4, 0, "tide", 1), (4, 1, "tide", 2), (9, 0, "ebb", 1), (9, 1, "tide", 3)]


def test_running_average_and_pv_per_user(spark):
    nums = spark.createDataFrame([(1, 2), (2, 4), (3, 9)], "seq long, v int")
    assert rows(running_average(nums, "seq", "v", "avg", rows_per_block=1), "seq", "avg") == [
        (1, 2.0), (2, 3.0), (3, 5.0)
    ]
    users = spark.createDataFrame([(1, "ana"), (2, "ana"), (3, "ana"), (4, "ivo")], "seq long, user string")
    got = rows(running_clicks_per_user(users, "seq", "user", rows_per_block=2), "seq", "pv_per_user")
    assert got == [(1, 1.0), (2, 2.0), (3, 3.0), (4, 2.0)]


def test_changelog_inserts_then_update_pairs(spark):
    clicks = spark.createDataFrame(
        [(1, "ana", "/a"), (2, "ivo", "/b"), (3, "ana", "/c"), (4, "uma", None), (5, "uma", None)],
        "seq long, user string, url string",
    )
    got = rows(count_changelog(clicks, "seq", "user", "url", rows_per_block=1), "seq", "op", "user", "cnt")
    assert got == [
        (1, "+I", "ana", 1), (2, "+I", "ivo", 1), (3, "+U", "ana", 2), (3, "-U", "ana", 1), (4, "+I", "uma", 0)
    ]


def test_tumbling_window_boundaries(spark):
    df = spark.createDataFrame([("a", at(1000)), ("a", at(4999)), ("a", at(5000))], "k string, ts timestamp")
    got = rows(tumbling_counts(df, "ts", 5 * SECOND, ["k"]), "window_start", "cnt")
    assert got == [(at(0), 2), (at(5000), 1)]


def test_one_row_falls_in_twelve_sliding_windows(spark):
    df = spark.createDataFrame([("i", at(12 * 60 * 60 * 1000 + 2 * 60 * 1000))], "item_id string, ts timestamp")
    got = sliding_counts(df, "ts", HOUR, 5 * MINUTE, ["item_id"])
    ends = sorted(ms(r.window_end) for r in got.collect())
    assert len(ends) == 12
    assert ends[0] == (12 * 60 + 5) * 60 * 1000 and ends[-1] == 13 * 60 * 60 * 1000


def test_overlapping_spans_add_up_and_ties_go_to_the_smaller_key(spark):
    # Made up: spans of window starts 0 to 30, as several batches of a stream leave them; the last one is empty.
    spans = spark.createDataFrame(
        [("b", 0, 10, 2), ("b", 10, 20, 1), ("b", 10, 10, 1), ("a", 10, 20, 4), ("c", 10, 10, 4), (None, 30, 30, 1), ("d", 20, 10, 9)],
        "item_id string, _lo long, _hi long, _n long")
    for prune in (True, False):
        got = top_n_of_spans(spans, "item_id", 30, 10, 2, prune).select(F.unix_micros("window_start"), "rank", "item_id", "cnt")
        assert sorted(map(tuple, got.collect())) == [
            (0, 1, "b", 2), (10, 1, "a", 4), (10, 2, "b", 4), (20, 1, "a", 4), (20, 2, "b", 1), (30, 1, None, 1)]


def test_top_n_breaks_ties_by_key_and_keeps_short_windows(spark):
    counts = spark.createDataFrame(
        [(at(0), at(10), "i1", 3), (at(0), at(10), "i3", 2), (at(0), at(10), "i2", 2), (at(0), at(10), "i4", 2),
         (at(10), at(20), "i1", 1)],
        "window_start timestamp, window_end timestamp, item_id string, cnt long",
    )
    got = rows(top_n_per_window(counts, "item_id", 3), "window_start", "rank", "item_id")
    assert got == [(at(0), 1, "i1"), (at(0), 2, "i2"), (at(0), 3, "i3"), (at(10), 1, "i1")]


def test_repeat_union_connect_and_shards(spark):
    themes = spark.createDataFrame([(1, "white"), (2, "black"), (3, "gray"), (4, None), (5, "White")],
                                   "seq long, theme string")
    assert rows(repeat_by_value(themes, "theme", {"white": 1, "black": 2}), "seq", "copy") == [
        (1, 1), (2, 1), (2, 2)
    ]
    a, b, c = (spark.createDataFrame([(x,)] * n, "v int") for x, n in ((8, 2), (None, 1), (8, 1)))
    assert union_all([a, b, c]).groupBy("v").count().sort("v").collect() == [(None, 1), (8, 3)]
    first = spark.createDataFrame([(70,), (80,)], "v int")
    second = spark.createDataFrame([("x",), (None,)], "w string")
    both = connect(first, second, ("first", "second"))
    assert rows(both.where("side = 'first'"), "v") == [(70,), (80,)]
    assert {r.w for r in both.where("side = 'second'").collect()} == {"x", None}
    shards = assign_shards(spark.range(0, 7, numPartitions=1), 2)
    sizes = sorted(r["count"] for r in shards.groupBy("shard").count().collect())
    assert sizes == [3, 4] and shards.count() == 7


def test_interval_and_window_joins(spark):
    # Both bounds belong to the interval; a millisecond beyond either does not.
    minute, centre = 60_000, 95 * 60_000
    times = [centre - 10 * minute - 1, centre - 10 * minute, centre, centre + 5 * minute, centre + 5 * minute + 1]
    left = spark.createDataFrame([("w", 1, at(centre)), ("v", 2, at(0))], "user string, lseq long, lts timestamp")
    right = spark.createDataFrame(
        [("w", s + 1, at(t)) for s, t in enumerate(times)],
        "user string, rseq long, rts timestamp",
    )
    got = rows(interval_join(left, right, ["user"], "lts", "rts", -10 * MINUTE, 5 * MINUTE), "rseq")
    assert got == [(2,), (3,), (4,)]
    mirror = rows(interval_join(right, left, ["user"], "rts", "lts", -5 * MINUTE, 10 * MINUTE), "rseq")
    assert mirror == got
    # Windows meet at 15 seconds: 14,999 ms pairs with earlier rows only, 15,000 ms with later ones.
    a = spark.createDataFrame([("p", at(14_999)), ("q", at(15_000))], "k string, ta timestamp")
    b = spark.createDataFrame([(k, at(t)) for k in "pqr" for t in (10_000, 19_999)], "k string, tb timestamp")
    assert rows(window_join(a, b, ["k"], "ta", "tb", 5 * SECOND), "k", "tb") == [
        ("p", at(10_000)), ("q", at(19_999))
    ]


def test_rule_in_force_filter(spark):
    rules = spark.createDataFrame([(1, "/sale", at(700)), (2, "/help", at(900))], "seq long, rule string, ts timestamp")
    clicks = spark.createDataFrame(
        [(1, "/sale", at(699)), (2, "/sale", at(899)), (3, "/sale", at(901)), (4, "/help", at(90_000)),
         (5, "", at(500)), (6, None, at(100))],
        "seq long, url string, ts timestamp",
    )
    got = rows(rule_filter(clicks, "url", "ts", rules), "seq", "rule_seq")
    assert got == [(2, 1), (4, 2), (5, None)]


def test_login_patterns(spark):
    # Another user's attempts in between, even at the same moment, break no row of failures.
    events = [("kim", 1, "fail", 50), ("lee", 2, "success", 50), ("kim", 3, "fail", 50), ("lee", 5, "fail", 60),
              ("kim", 6, "fail", 9_000_000)]
    df = spark.createDataFrame([(u, s, e, at(t)) for u, s, e, t in events],
                               "user string, seq long, event_type string, ts timestamp")
    assert rows(three_in_a_row(df), "first_seq", "third_seq") == [(1, 6)]
    four = df.unionByName(spark.createDataFrame([("kim", 8, "fail", at(9_000_001))], df.schema))
    assert rows(three_times(four), "first_seq") == [(1,), (3,)]
    assert rows(failure_alerts(four), "seq") == [(6,), (8,)]
    broken = [("u", 1, "fail", 1000), ("u", 2, "fail", 2000), ("u", 3, "success", 3000), ("u", 4, "fail", 4000),
              ("u", 5, None, 4500), ("u", 6, "FAIL", 4600)]
    b = spark.createDataFrame([(u, s, e, at(t)) for u, s, e, t in broken], df.schema)
    assert three_in_a_row(b).count() == 0
    assert rows(three_times(b), "first_seq", "third_seq") == [(1, 4)]
    assert failure_alerts(b).count() == 0


def test_pay_outcomes(spark):
    def run(events):
        df = spark.createDataFrame([(k, s, e, at(t)) for k, s, e, t in events],
                                   "order_id string, seq long, event_type string, ts timestamp")
        return rows(pay_outcomes(df), "order_id", "status")

    assert run([("quick", 3, "create", 0), ("quick", 4, "pay", 1), ("never", 7, "create", 0)]) == [
        ("never", "timeout"), ("quick", "paid")
    ]
    assert run([("o1", 1, "create", 1000), ("o1", 2, "pay", 6000)]) == [("o1", "timeout")]
    assert run([("o1", 1, "create", 1000), ("o1", 2, "pay", 5999)]) == [("o1", "paid")]
    assert run([("o1", 1, "create", 1000), ("o1", 2, "cancel", 2000), ("o1", 3, "pay", 3000)]) == []


def test_watermark_audits(spark):
    df = spark.createDataFrame([(1, at(2000)), (2, at(1999)), (3, at(1998))], "seq long, ts timestamp")
    got = rows(event_time_audit(df, "seq", "ts", 0, rows_per_block=1), "seq", "late")
    assert got == [(1, False), (2, False), (3, True)]
    a = spark.createDataFrame([(1, at(1000), at(1)), (2, at(9000), at(2)), (4, at(20000), at(4))],
                              "seq long, ts timestamp, arrival timestamp")
    b = spark.createDataFrame([(3, at(3000), at(3))], "seq long, ts timestamp, arrival timestamp")
    merged = merged_audit({"A": a, "B": b}, "arrival", "seq", "ts", 0, rows_per_block=1)
    got = sorted((r.seq, None if r.wm is None else ms(r.wm)) for r in merged.collect())
    assert got == [(1, None), (2, None), (3, None), (4, 2999)]


def test_allowed_lateness_firings(spark):
    # Window 0-5 s fires at progress 5 s, takes one more row in its grace, and refuses the last.
    times = [0, 4999, 4998, 10_001, 2500, 15_001, 2501]
    df = spark.createDataFrame([(i, "z", at(t)) for i, t in enumerate(times)], "seq long, key string, ts timestamp")
    out = allowed_lateness_of(df, 5 * SECOND, 5 * SECOND, 5 * SECOND)
    got = sorted((ms(r.window_start), r.firing, r.cnt) for r in out.collect())
    assert got == [(0, "first", 3), (0, "update", 4), (10000, "first", 1), (15000, "first", 1)]


def test_map_with_setup_runs_setup_and_teardown_once_per_task(spark, tmp_path):
    import os

    import pandas as pd

    from tideline.operators.hooks import map_with_setup

    marks = str(tmp_path)

    def setup():
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        open(os.path.join(marks, f"open-{task}"), "a").write("x")
        return task

    def teardown(task):
        open(os.path.join(marks, f"close-{task}"), "a").write("x")

    def square(batch: pd.DataFrame, task) -> pd.DataFrame:
        return pd.DataFrame({"v": batch["v"] * batch["v"]})

    df = spark.createDataFrame([(v,) for v in (1, 2, 3)], "v long").repartition(2)
    out = map_with_setup(df, square, "v long, task int", setup, teardown)
    assert sorted(r.v for r in out.collect()) == [1, 4, 9]
    names = os.listdir(marks)
    opens = [n for n in names if n.startswith("open-")]
    assert opens and all(open(os.path.join(marks, n)).read() == "x" for n in names)
    assert sorted(n.split("-")[1] for n in opens) == sorted(
        n.split("-")[1] for n in names if n.startswith("close-"))


def test_skew_join_splits_hot_keys_without_losing_pairs(spark):
    from tideline.operators.joins import skew_join

    # Made-up orders: one hot key with many rows on both sides, a few cold keys, a null key.
    left = spark.createDataFrame(
        [("hot", i) for i in range(40)] + [("a", 100), ("b", 101), (None, 102)], "k string, l long"
    )
    right = spark.createDataFrame(
        [("hot", j) for j in range(7)] + [("a", 200), ("c", 201), (None, 202)], "k string, r long"
    )
    got = rows(skew_join(left, right, ["k"], rows_per_split=6), "k", "l", "r")
    want = rows(left.join(right, ["k"], "inner"), "k", "l", "r")
    assert got == want and len(got) == 40 * 7 + 1


def test_blocked_and_plain_scans_agree_under_skew(spark):
    from tideline.operators.scan import number_rows, running

    # Made-up feed: one key with a third of the rows, many small keys, a null key.
    data = [(i, "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"k{i % 11}"), i % 7) for i in range(1, 901)]
    df = spark.createDataFrame(data, "seq long, key string, v int")
    aggs = {"s": ("sum", F.col("v").cast("bigint")), "m": ("max", F.col("v")), "c": ("count", F.col("v"))}
    plain = running(df, ["key"], [F.col("seq")], F.col("seq"), aggs)
    blocked = running(df, ["key"], [F.col("seq")], F.col("seq"), aggs, rows_per_block=25)
    cols = ("seq", "key", "s", "m", "c")
    assert rows(blocked, *cols) == rows(plain, *cols)
    before = running(df, [], [F.col("seq")], F.col("seq"), {"p": ("max", F.col("v"))}, inclusive=False,
                     rows_per_block=40)
    assert rows(before, "seq", "p") == rows(
        running(df, [], [F.col("seq")], F.col("seq"), {"p": ("max", F.col("v"))}, inclusive=False), "seq", "p")
    numbered = number_rows(df, ["key"], [F.col("seq")], F.col("seq"), "rn", rows_per_block=10)
    hot = sorted(r.rn for r in numbered.where("key = 'hot'").collect())
    assert hot == list(range(1, 301))


@pytest.mark.parametrize("rows_per_block", [None, 7])
def test_table_driven_machine_matches_closed_form(spark, data_root, rows_per_block):
    from tideline.operators.automaton import LOGIN_MACHINE, run_machine
    from tideline.plans.patterns import logins

    folder = f"{data_root}/sf0.001"
    events = logins(spark, folder)
    got = run_machine(events, "user", ["ts", "seq"], "event_type", LOGIN_MACHINE, keep=["seq"],
                      rows_per_block=rows_per_block)
    want = failure_alerts(events)
    assert rows(got, "user", "seq") == rows(want, "user", "seq")
    assert got.count() > 0


def test_machine_with_other_table(spark):
    from tideline.operators.automaton import Machine, run_machine

    # A made-up lock-out machine: alert on the second failure, 'reset' clears, others keep the state.
    machine = Machine(
        states=("OK", "WARN", "LOCKED"), initial="OK",
        transitions={"OK": {"fail": ("WARN", False)}, "WARN": {"fail": ("LOCKED", True), "reset": ("OK", False)},
                     "LOCKED": {"reset": ("OK", False)}},
        otherwise={"OK": ("OK", False), "WARN": ("WARN", False), "LOCKED": ("LOCKED", False)},
    )
    events = [("u", 1, "fail"), ("u", 2, "ping"), ("u", 3, "fail"), ("u", 4, "fail"), ("u", 5, "reset"),
              ("u", 6, "fail"), ("u", 7, None), ("u", 8, "fail"), ("v", 9, "fail")]
    df = spark.createDataFrame([(k, s, e, at(s * 1000)) for k, s, e in events],
                               "user string, seq long, event_type string, ts timestamp")
    for rpb in (None, 2):
        got = run_machine(df, "user", ["ts", "seq"], "event_type", machine, keep=["seq"], rows_per_block=rpb)
        assert rows(got, "seq") == [(3,), (8,)]
