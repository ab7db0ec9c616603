"""Order and payment jobs: union, connect, history and window joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.timeseries import SECOND
from tideline.operators.joins import history_join, window_join
from tideline.operators.transforms import connect, union_all
from tideline.sources.tables import read_table


def orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_events")


def payments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "payment_events")


def order_payment_union(spark: SparkSession, folder: str) -> DataFrame:
    """Order events and payment confirmations as one feed of one shape."""
    o = orders(spark, folder).select("order_id", "event_type", "ts")
    p = payments(spark, folder).select("order_id", F.lit("payment").alias("event_type"), "ts")
    return union_all([o, p])


def order_payment_connect(spark: SparkSession, folder: str) -> DataFrame:
    """Both feeds carried together, each row tagged by its source side."""
    o = orders(spark, folder).select("seq", "order_id", "event_type", "ts")
    p = payments(spark, folder).select("seq", "order_id", "channel", "amount_cents", "ts")
    both = connect(o, p, ("order", "payment"))
    return both.select("side", "seq", "order_id", "event_type", "channel", "amount_cents", "ts")


def order_payment_history_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every pairing of an order event with a payment of the same order.

    The recurring test order pairs each of its events with each of its
    payments; orders with that many events are split over several tasks.
    """
    o = orders(spark, folder).select(
        "order_id", F.col("seq").alias("order_seq"), "event_type", F.col("ts").alias("order_ts")
    )
    p = payments(spark, folder).select(
        "order_id", F.col("seq").alias("payment_seq"), "channel", "amount_cents",
        F.col("ts").alias("payment_ts"),
    )
    return history_join(o, p, ["order_id"]).select(
        "order_id", "order_seq", "event_type", "order_ts",
        "payment_seq", "channel", "amount_cents", "payment_ts",
    )


def order_payment_window_join(spark: SparkSession, folder: str) -> DataFrame:
    """Order creations and payments of the same order in the same 5-second window."""
    o = orders(spark, folder).where(F.col("event_type") == "create").select(
        "order_id", F.col("seq").alias("order_seq"), F.col("ts").alias("order_ts")
    )
    p = payments(spark, folder).select(
        "order_id", F.col("seq").alias("payment_seq"), F.col("ts").alias("payment_ts")
    )
    joined = window_join(o, p, ["order_id"], "order_ts", "payment_ts", 5 * SECOND)
    return joined.select(
        "order_id", "window_start", "window_end", "order_seq", "order_ts", "payment_seq", "payment_ts"
    )


_EPOCH = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"

# DuckDB statements stating what the jobs above return.
ORDER_PAYMENT_UNION_SQL = """
SELECT order_id, event_type, ts FROM order_events
UNION ALL
SELECT order_id, 'payment' AS event_type, ts FROM payment_events
"""

ORDER_PAYMENT_CONNECT_SQL = """
SELECT 'order' AS side, seq, order_id, event_type, CAST(NULL AS VARCHAR) AS channel,
       CAST(NULL AS BIGINT) AS amount_cents, ts FROM order_events
UNION ALL
SELECT 'payment', seq, order_id, NULL, channel, amount_cents, ts FROM payment_events
"""

ORDER_PAYMENT_PAIRS_SQL = """
SELECT o.order_id, o.seq AS order_seq, o.event_type, o.ts AS order_ts,
       p.seq AS payment_seq, p.channel, p.amount_cents, p.ts AS payment_ts
FROM order_events o JOIN payment_events p ON o.order_id = p.order_id
"""

SAME_WINDOW_ORDER_PAYMENT_PAIRS_SQL = f"""
WITH o AS (SELECT order_id, seq, ts, epoch_us(ts) - epoch_us(ts) % 5000000 AS w
           FROM order_events WHERE event_type = 'create'),
p AS (SELECT order_id, seq, ts, epoch_us(ts) - epoch_us(ts) % 5000000 AS w FROM payment_events)
SELECT o.order_id, {_EPOCH} + to_microseconds(o.w) AS window_start,
       {_EPOCH} + to_microseconds(o.w + 5000000) AS window_end,
       o.seq AS order_seq, o.ts AS order_ts, p.seq AS payment_seq, p.ts AS payment_ts
FROM o JOIN p ON o.order_id = p.order_id AND o.w = p.w
"""
