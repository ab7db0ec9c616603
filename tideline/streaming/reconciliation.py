"""Orders matched with payments over all history, while rows arrive late and again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.timeseries import SECOND
from tideline.operators.scan import join_null_safe
from tideline.plans.reconcile import RESULT_COLUMNS, reconcile_rows
from tideline.streaming.runner import read_batches, run, start

ROW_SCHEMA = "kind int, order_id string, channel string, amount_cents bigint, ts timestamp, seq bigint"
RESULT_SCHEMA = "order_id string, status string, order_seq bigint, order_ts timestamp, payment_seq bigint, payment_ts timestamp"
# Folders over which the history is spread by order, so that a small batch reads only some of it.
BUCKETS = 16


def reconcile_history_of(orders: DataFrame, payments: DataFrame, out: str, tolerance_us: int = 5 * SECOND) -> DataFrame:
    """Reconcile streams of order events and payments; returns the result table so far.

    All rows are kept. A batch works out the results of the orders it touches anew, from all their
    rows, and these replace the earlier ones: late rows count as if on time. A row that equals one of its feed with a
    lower ``seq`` in all else was delivered again; it matches nothing and goes to ``out/ignored``. Results follow from the
    rows alone, so batches may be cut anywhere and repeated after a stop.
    """
    spark = orders.sparkSession
    created = orders.where("event_type = 'create'").select(
        F.lit(0).alias("kind"), "order_id", F.lit(None).cast("string").alias("channel"),
        F.lit(None).cast("bigint").alias("amount_cents"), "ts", "seq")
    confirmed = payments.select(F.lit(1).alias("kind"), "order_id", "channel", "amount_cents", "ts", "seq")
    content = ["kind", "order_id", "channel", "amount_cents", "ts"]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("bucket", F.pmod(F.xxhash64("order_id"), F.lit(BUCKETS))).write.mode("overwrite") \
            .partitionBy("bucket").parquet(f"{out}/rows/batch={batch_id}")
        history = read_batches(spark, f"{out}/rows", f"{ROW_SCHEMA}, batch int, bucket int")
        if "bucket" not in history.columns:  # only empty batches so far
            return
        fresh = history.where(F.col("batch") == batch_id)
        buckets = [r["bucket"] for r in fresh.select("bucket").distinct().collect()]
        rows = history.where((F.col("batch") <= batch_id) & F.col("bucket").isin(buckets)).join(
            fresh.select("order_id").distinct(), "order_id", "left_semi").persist()
        first = rows.groupBy(*content).agg(F.min("seq").alias("seq"))
        reconcile_rows(first.where("kind = 0"), first.where("kind = 1"), tolerance_us).write.mode("overwrite").parquet(
            f"{out}/results/batch={batch_id}")
        again = join_null_safe(rows, first.withColumnRenamed("seq", "first_seq"), content).where("seq > first_seq")
        again.select("order_id", F.when(F.col("kind") == 0, "order").otherwise("payment").alias("feed"), "seq", "first_seq") \
            .write.mode("overwrite").parquet(f"{out}/ignored/batch={batch_id}")
        rows.unpersist()

    run(start(created.unionByName(confirmed), f"{out}/_checkpoint", for_each_batch=write))
    return newest_results(read_batches(spark, f"{out}/results", f"{RESULT_SCHEMA}, batch int")).select(*RESULT_COLUMNS)


def newest_results(results: DataFrame) -> DataFrame:
    """Each order's rows from the last batch that touched it."""
    return results.join(results.groupBy("order_id").agg(F.max("batch").alias("batch")), ["order_id", "batch"])

