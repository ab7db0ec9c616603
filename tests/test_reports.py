"""Reports over orders, visits and shoppers, scans cut into small blocks, and machines against a plain walk."""

import random
import re
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck, spark_rows
from tideline.operators.asof import as_of_join
from tideline.operators.machines import run_machines
from tideline.plans import patterns, settlement, shoppers, visits
from tideline.sources.tables import SCHEMAS, read_table

CASES = [
    (settlement.payment_settlement_daily, settlement.PAYMENT_SETTLEMENT_SQL),
    (settlement.checkout_times_daily, settlement.CHECKOUT_TIMES_SQL),
    (visits.click_sessions, visits.CLICK_SESSIONS_SQL),
    (visits.search_word_success, visits.SEARCH_WORDS_SQL),
    (visits.ad_slot_report, visits.AD_SLOT_SQL),
    (shoppers.item_purchase_funnel, shoppers.ITEM_FUNNEL_SQL),
    (shoppers.visitor_retention_daily, shoppers.RETENTION_SQL),
]
START = datetime(2026, 3, 2, tzinfo=timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_their_statements(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert assert_same(job(spark, folder), folder, sql) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_visitors_are_near_the_exact_number(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = spark_rows(shoppers.unique_visitors_daily_merge(spark, folder)).set_index("window_start")["uv_estimate"]
    want = duck(folder, shoppers.DAILY_VISITORS_SQL).set_index("window_start")["users"]
    got, want = got.sort_index(), want.sort_index()
    assert list(got.index) == list(want.index) and ((got - want).abs() <= 0.03 * want).all()


def made_up_feed(pick, n, values):
    return [(i, pick.choice(["a", "a", "a", "b", None]), START + timedelta(seconds=pick.randrange(60)),
             pick.choice(values)) for i in range(n)]


@pytest.mark.parametrize("keys", [[], ["k"]])
@pytest.mark.parametrize("block", [7, None])
def test_as_of_join_finds_the_latest_row(spark, keys, block):
    pick = random.Random(len(keys))
    asked, control = made_up_feed(pick, 80, ["x"]), made_up_feed(pick, 40, ["p", "q", None])
    schema = "seq bigint, k string, ts timestamp, v string"
    rows = spark.createDataFrame(asked, schema)
    held = spark.createDataFrame(control, schema).withColumnRenamed("v", "rule")
    got = {r["seq"]: r["rule"] for r in as_of_join(rows, held, keys, "ts", ["seq"], ["rule"], block).collect()}
    want = {}
    for seq, k, ts, _ in asked:
        before = [(t, s, v) for s, c, t, v in control if t <= ts and (not keys or c == k)]
        want[seq] = max(before, key=lambda x: x[:2])[2] if before else None
    assert got == want


def test_the_slot_report_shuffles_the_clicks_once(spark, sf001, monkeypatch):
    monkeypatch.setattr(visits, "SLOT_BLOCK", 500)
    report = visits.ad_slot_report(spark, sf001)
    assert_same(report, sf001, visits.AD_SLOT_SQL)
    report.collect()
    plan = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    by_click = [line for line in plan.splitlines() if re.search(r"Exchange hashpartitioning\(user#\d+, url#\d+, theme#", line)]
    assert "_blk" in plan and "InMemoryTableScan" not in plan
    assert sum("ReusedExchange" not in line for line in by_click) == 1


@pytest.mark.parametrize("block", [2, 250_000])
def test_the_slot_report_takes_odd_rows_and_redeliveries(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(visits, "SLOT_BLOCK", block)
    at = lambda second: START + timedelta(seconds=second)
    auctions = [(1, "/a", 5, at(10)), (2, "/b", 7, at(20)), (3, "/b", 7, at(20)), (4, "", 1, at(40)), (5, "/a", 3, at(50)),
                (6, "/c", 2, at(50)), (7, "/d", None, at(90)), (8, None, 4, at(95))]
    clicks = [("u", "/a", 5), ("u", "/a", 10), ("u", "/a", 10), ("v", "/a", 19), ("u", "/a", 20), (None, "/b", 39), ("u", "/b", 30),
              ("u", "", 45), ("v", None, 45), ("u", "/c", 60), ("u", "/c", 61), ("u", "/a", 60), ("w", "/d", 90), ("w", None, 99)]
    spark.createDataFrame(auctions, SCHEMAS["slot_auctions"]).write.parquet(f"{tmp_path}/slot_auctions.parquet")
    spark.createDataFrame([(i, user, url, None, at(t), at(t)) for i, (user, url, t) in enumerate(clicks)],
                          SCHEMAS["click_log"]).write.parquet(f"{tmp_path}/click_log.parquet")
    got = visits.ad_slot_report(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == [
        ("/a", 2, 8, 2, 2, 4.0), ("/b", 1, 7, 2, 1, 3.5), ("/c", 1, 2, 2, 1, 1.0), ("/d", 1, None, 1, 1, None)]


@pytest.mark.parametrize("block", [3, None])
def test_a_late_click_joins_two_visits(spark, block):
    at = lambda minute: START + timedelta(minutes=minute)
    clicks = [("u", "/a", 0, 1), ("u", "/b", 29, 2), ("u", None, 59, 3), ("u", "/d", 88, 4), ("u", "/e", 80, 9),
              ("v", "/x", 0, 5), *[("w", f"/{i}", 20 * i, 10 + i) for i in range(30)]]
    df = spark.createDataFrame([(u, url, at(m), s) for u, url, m, s in clicks], "user string, url string, ts timestamp, seq long")
    got = visits.sessions_of(df.withColumn("us", F.unix_micros("ts")), rows_per_block=block).collect()
    minute = lambda t: round((t.timestamp() - START.timestamp()) / 60)
    assert sorted((r["user"], minute(r["session_start"]), minute(r["session_end"]), r["clicks"], r["entry_url"],
                   r["exit_url"]) for r in got) == [
        ("u", 0, 29, 2, "/a", "/b"), ("u", 59, 88, 3, None, "/d"), ("v", 0, 0, 1, "/x", "/x"), ("w", 0, 580, 30, "/0", "/29")]


def plain_alerts(logins, transitions):
    newest = {(m, s, e): (to, alert) for _, m, s, e, to, alert in sorted(transitions)}
    found = []
    for machine in {t[1] for t in transitions}:
        state = {}
        for user, ts, seq, event in sorted(logins, key=lambda r: (r[1], r[2])):
            now = state.get(user, "INITIAL")
            to, alert = newest.get((machine, now, event), ("INITIAL", False))
            state[user] = to
            if alert:
                found.append((machine, user, seq, ts, now, to))
    return sorted(found)


@pytest.mark.parametrize("scale,block", [("sf0.01", 50), ("odd", None)])
def test_machines_equal_a_plain_walk(spark, data_root, scale, block):
    folder = f"{data_root}/{scale}"
    logins, transitions = (read_table(spark, folder, t) for t in ("login_events", "login_transitions"))
    got = run_machines(logins, transitions, "user", rows_per_block=block) if block else patterns.login_state_machines(
        spark, folder)
    want = plain_alerts([tuple(r) for r in logins.select("user", F.unix_micros("ts"), "seq", "event_type").collect()],
                        [tuple(r) for r in transitions.collect()])
    assert len(want) > 20
    assert sorted(map(tuple, got.withColumn("ts", F.unix_micros("ts")).collect())) == want


def test_the_three_in_a_row_machine_gives_the_failure_alerts(spark, sf001):
    transitions = spark.createDataFrame(
        [(1, "m", "INITIAL", "fail", "S1", False), (2, "m", "S1", "fail", "S2", False), (3, "m", "S2", "fail", "S2", True)],
        "seq long, machine string, state string, event_type string, next_state string, alert boolean")
    got = run_machines(read_table(spark, sf001, "login_events"), transitions, "user").select("seq").collect()
    assert sorted(got) == sorted(patterns.login_fail_state_alerts(spark, sf001).select("seq").collect()) != []
