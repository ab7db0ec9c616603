"""Streams whose results depend on the order of each key's rows.

Rows may come out of order, so a row counts only once event time has passed it by the
delay. Each micro-batch takes up what the batch before left waiting, works out the
results of all keys at once with the operators of the batch jobs, and stores those that
no later row can change. What waits is a few rows per key, however many keys there are.

Every write is keyed by the batch id and follows from what the batch before stored, so a
batch that is repeated after a failure writes the same again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.timeseries import SECOND, micros
from tideline.operators.scan import join_null_safe
from tideline.operators.sequences import consecutive_run
from tideline.plans.patterns import with_pay_outcomes
from tideline.plans.reconcile import RESULT_COLUMNS, settled_results
from tideline.streaming.runner import read_batches, run, start

WAITING = "waiting"
# Event time before the first row, in microseconds.
NEVER = -(1 << 62)


def settle_in_order(rows: DataFrame, out: str, delay_us: int, label: str, schema: str,
                    settle: Callable[[DataFrame, Column], DataFrame],
                    reopen: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run ``settle`` over each batch of ``rows`` (with a time ``ts``) and what waits; returns all results.

    ``settle`` takes the rows and how far event time has come (µs), and returns rows of ``schema``, whose column
    ``label`` is ``waiting`` where later rows may still change them. ``reopen`` turns these back into rows for the
    next batch. Each label has a folder of its own. Rows that earlier batches had already passed are late: they stay
    in ``out/rows``, marked so, and change nothing. Rows without a time are left out.
    """
    spark = rows.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        passed, before = NEVER, None
        if batch_id:
            passed = spark.read.parquet(f"{out}/passed/batch={batch_id - 1}").first()[0]
            before = spark.read.schema(schema).parquet(f"{out}/table/batch={batch_id - 1}")
        arrived = f"{out}/rows/batch={batch_id}"
        batch.where(F.col("ts").isNotNull()).withColumn("late", micros("ts") <= F.lit(passed)) \
            .write.mode("overwrite").parquet(arrived)
        fresh = spark.read.parquet(arrived).where(~F.col("late")).drop("late")
        last = fresh.agg(F.max(micros("ts"))).first()[0]
        if last is not None:
            passed = max(passed, last - delay_us)
        if before is not None:
            fresh = fresh.unionByName(reopen(before.where(F.col(label) == WAITING)))
        settle(fresh, F.lit(passed)).write.mode("overwrite").partitionBy(label).parquet(f"{out}/table/batch={batch_id}")
        spark.range(1).select(F.lit(passed).alias("us")).coalesce(1).write.mode("overwrite") \
            .parquet(f"{out}/passed/batch={batch_id}")

    run(start(rows, f"{out}/_checkpoint", for_each_batch=write))
    return read_batches(spark, f"{out}/table", schema).where(F.col(label) != WAITING)


def pay_outcomes_stream_of(orders: DataFrame, out: str, delay_us: int = 5 * SECOND,
                           limit_us: int = 5 * SECOND) -> DataFrame:
    """``paid`` or ``timeout`` for order creations (``order_id, seq, event_type, ts``), as event time passes."""
    columns = ["order_id", "seq", "event_type", "ts"]

    def settle(rows: DataFrame, passed: Column) -> DataFrame:
        judged = with_pay_outcomes(rows, limit_us)
        followed = F.coalesce(micros("next_ts") <= passed, F.lit(False))
        undecided = (F.col("event_type") == "create") & (micros("ts") + F.lit(limit_us) > passed) & ~followed
        waits = (micros("ts") > passed) | F.coalesce(undecided, F.lit(False))
        return judged.withColumn("status", F.when(waits, WAITING).otherwise(F.col("status"))) \
            .where(F.col("status").isNotNull()).select(*columns, "pay_ts", "status")

    results = settle_in_order(
        orders.select(*columns), out, delay_us, "status",
        "order_id string, seq bigint, event_type string, ts timestamp, pay_ts timestamp, status string",
        settle, lambda waiting: waiting.select(*columns))
    return results.select("order_id", F.col("seq").alias("create_seq"), F.col("ts").alias("create_ts"), "status", "pay_ts")


def reconcile_stream_of(orders: DataFrame, payments: DataFrame, out: str, delay_us: int = 5 * SECOND,
                        tolerance_us: int = 5 * SECOND) -> DataFrame:
    """Orders matched with payments (both ``order_id, seq, ts``), each result as soon as event time settles it."""
    both = orders.select("order_id", "seq", "ts", F.lit("order").alias("side")).unionByName(
        payments.select("order_id", "seq", "ts", F.lit("payment").alias("side")))

    def settle(rows: DataFrame, passed: Column) -> DataFrame:
        results = settled_results(rows.where("side = 'order'"), rows.where("side = 'payment'"), tolerance_us)
        output = F.when(F.col("settled_us") > passed, WAITING) \
            .when(F.col("status").startswith("matched"), "matched").otherwise("unmatched")
        return results.select(*RESULT_COLUMNS, output.alias("output"))

    def reopen(waiting: DataFrame) -> DataFrame:
        sides = F.array(*[F.struct(F.col(f"{s}_seq").alias("seq"), F.col(f"{s}_ts").alias("ts"), F.lit(s).alias("side"))
                          for s in ("order", "payment")])
        return waiting.select("order_id", F.inline(sides)).where(F.col("seq").isNotNull())

    results = settle_in_order(
        both, out, delay_us, "output",
        "order_id string, status string, order_seq bigint, order_ts timestamp, payment_seq bigint, "
        "payment_ts timestamp, output string", settle, reopen)
    return results.select(*RESULT_COLUMNS)


def failure_alerts_stream_of(logins: DataFrame, out: str, delay_us: int = 5 * SECOND, threshold: int = 3) -> DataFrame:
    """Each failure that is the ``threshold``-th or later in a row of its user (``user, seq, event_type, ts``)."""
    columns = ["user", "seq", "event_type", "ts"]

    def settle(rows: DataFrame, passed: Column) -> DataFrame:
        runs = consecutive_run(rows, "user", "ts", "seq", F.coalesce(F.col("event_type") == "fail", F.lit(False)))
        due = micros("ts") <= passed
        last = runs.where(due).groupBy("user").agg(F.max(F.struct("_rn", "run")).alias("last"))
        # The failures with which a user's rows end so far count in the next run, as many as can matter.
        ending = F.col("_rn") > F.col("last._rn") - F.least(F.col("last.run"), F.lit(threshold - 1))
        outputs = F.array_compact(F.array(F.when(due & (F.col("run") >= threshold), "alert"),
                                          F.when(~due | ending, WAITING)))
        return join_null_safe(runs, last, ["user"]).select(*columns, F.explode(outputs).alias("output"))

    results = settle_in_order(
        logins.select(*columns), out, delay_us, "output",
        "user string, seq bigint, event_type string, ts timestamp, output string",
        settle, lambda waiting: waiting.select(*columns))
    return results.select("user", "seq", "ts")
