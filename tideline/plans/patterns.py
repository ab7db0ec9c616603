"""Login-failure patterns and order payment timeouts.

Per key, rows are ordered by ``(ts, seq)``; other keys never interrupt a
pattern. Event types are compared exactly: ``'FAIL'``, ``'locked'`` and
null are not failures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.timeseries import SECOND, micros
from tideline.operators.machines import run_machines
from tideline.operators.scan import neighbours
from tideline.operators.sequences import adjacent_matches, consecutive_run, ordered
from tideline.session import run_dir
from tideline.sources.tables import read_table


def logins(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "login_events").select("seq", "user", "event_type", "ts")


def _three_rows(numbered_fails: DataFrame) -> DataFrame:
    m = adjacent_matches(numbered_fails, "user", "_rn", 3, ["seq", "ts"])
    return m.select(
        "user",
        F.col("s0_seq").alias("first_seq"),
        F.col("s0_ts").alias("first_ts"),
        F.col("s1_ts").alias("second_ts"),
        F.col("s2_ts").alias("third_ts"),
        F.col("s2_seq").alias("third_seq"),
    )


def three_in_a_row(rows: DataFrame, fail: str = "fail") -> DataFrame:
    """Three adjacent rows of one user that are all failures (matches overlap)."""
    numbered = ordered(rows, "user", "ts", "seq")
    return _three_rows(numbered.where(F.col("event_type") == fail))


def three_times(rows: DataFrame, fail: str = "fail") -> DataFrame:
    """Every three consecutive failures of a user, other rows in between skipped."""
    numbered = ordered(rows.where(F.col("event_type") == fail), "user", "ts", "seq")
    return _three_rows(numbered)


def login_fail_three_in_row(spark: SparkSession, folder: str) -> DataFrame:
    """Three failed logins in a row per user, with their times."""
    return three_in_a_row(logins(spark, folder))


def login_fail_times_three(spark: SparkSession, folder: str) -> DataFrame:
    """Every three consecutive failed logins per user, other attempts in between skipped."""
    return three_times(logins(spark, folder))


def failure_alerts(rows: DataFrame, fail: str = "fail", threshold: int = 3) -> DataFrame:
    """Rows at which the login state machine alerts.

    The machine counts consecutive failures and saturates at its last state,
    so it alerts exactly when the run of failures ending at a row is at least
    ``threshold`` long; any other event (null included) resets the run. That
    closed form runs as column expressions; the same table run by
    :func:`tideline.operators.automaton.run_machine` gives the same alerts.
    """
    runs = consecutive_run(rows, "user", "ts", "seq", F.coalesce(F.col("event_type") == fail, F.lit(False)))
    return runs.where(F.col("run") >= threshold).select("user", "seq", "ts")


def login_fail_state_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Logins at which the per-user failure state machine alerts."""
    return failure_alerts(logins(spark, folder))


def with_pay_outcomes(orders: DataFrame, limit_us: int = 5 * SECOND) -> DataFrame:
    """All rows, with the time of their order's next row in ``next_ts``. A ``create`` has the
    ``status`` ``paid`` (and ``pay_ts``) when that row is a ``pay`` less than ``limit`` later,
    ``timeout`` when no row follows within the limit, else none."""
    rows = orders.withColumn("_us", micros("ts"))
    with_next = neighbours(rows, ["order_id"], [F.col("_us"), F.col("seq")], F.col("_us"), following=["event_type", "ts"])
    gap = micros("next_ts") - micros("ts")
    within = F.col("next_ts").isNotNull() & (gap < F.lit(limit_us))
    status = F.when(F.col("event_type") == "create", F.when(~within, F.lit("timeout")).when(
        F.col("next_event_type") == "pay", F.lit("paid")))
    return with_next.withColumn("status", status).withColumn(
        "pay_ts", F.when(F.col("status") == "paid", F.col("next_ts")))


def pay_outcomes(orders: DataFrame, limit_us: int = 5 * SECOND) -> DataFrame:
    """The outcome of each ``create`` that has one (see :func:`with_pay_outcomes`)."""
    return with_pay_outcomes(orders, limit_us).where(F.col("status").isNotNull()).select(
        "order_id", F.col("seq").alias("create_seq"), F.col("ts").alias("create_ts"), "status", "pay_ts")


def login_state_machines(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of every login state machine that the ``login_transitions`` table describes, over all users."""
    return run_machines(read_table(spark, folder, "login_events"), read_table(spark, folder, "login_transitions"), "user")


def order_pay_timeout(spark: SparkSession, folder: str) -> DataFrame:
    """Paid and timed-out orders; timeouts are also written to a side output."""
    orders = read_table(spark, folder, "order_events").select("seq", "order_id", "event_type", "ts")
    out = run_dir(spark, "pay-timeout")
    pay_outcomes(orders).write.mode("overwrite").partitionBy("status").parquet(out)
    stored = spark.read.parquet(out)
    return stored.select("order_id", "create_seq", "create_ts", "status", "pay_ts")


# DuckDB statements stating what the jobs above return.
_ORDERED_LOGINS = """
WITH o AS (SELECT seq, user, event_type, ts,
                  lead(event_type, 1) OVER w AS e1, lead(event_type, 2) OVER w AS e2,
                  lead(ts, 1) OVER w AS t1, lead(ts, 2) OVER w AS t2, lead(seq, 2) OVER w AS q2
           FROM {src} WINDOW w AS (PARTITION BY user ORDER BY ts, seq))
"""

THREE_FAILS_IN_A_ROW_SQL = _ORDERED_LOGINS.format(src="login_events") + """
SELECT user, seq AS first_seq, ts AS first_ts, t1 AS second_ts, t2 AS third_ts, q2 AS third_seq
FROM o WHERE event_type = 'fail' AND e1 = 'fail' AND e2 = 'fail'
"""

THREE_FAILS_SQL = _ORDERED_LOGINS.format(
    src="(SELECT * FROM login_events WHERE event_type = 'fail')"
) + """
SELECT user, seq AS first_seq, ts AS first_ts, t1 AS second_ts, t2 AS third_ts, q2 AS third_seq
FROM o WHERE e2 IS NOT NULL
"""

FAILURE_ALERTS_SQL = """
WITH o AS (SELECT seq, user, ts, event_type,
                  lag(event_type, 1) OVER w AS p1, lag(event_type, 2) OVER w AS p2
           FROM login_events WINDOW w AS (PARTITION BY user ORDER BY ts, seq))
SELECT user, seq, ts FROM o WHERE event_type = 'fail' AND p1 = 'fail' AND p2 = 'fail'
"""

PAY_OUTCOMES_SQL = """
WITH o AS (SELECT seq, order_id, event_type, ts,
                  lead(event_type) OVER w AS ne, lead(ts) OVER w AS nt
           FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY ts, seq))
SELECT order_id, seq AS create_seq, ts AS create_ts,
       CASE WHEN nt IS NULL OR nt >= ts + INTERVAL 5 SECOND THEN 'timeout' ELSE 'paid' END AS status,
       CASE WHEN nt IS NOT NULL AND nt < ts + INTERVAL 5 SECOND THEN nt END AS pay_ts
FROM o
WHERE event_type = 'create'
  AND (nt IS NULL OR nt >= ts + INTERVAL 5 SECOND OR ne = 'pay')
"""
