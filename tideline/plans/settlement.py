"""Daily reports on orders and their payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.timeseries import SECOND, micros
from tideline.operators.asof import as_of_join
from tideline.operators.joins import skew_join
from tideline.sources.tables import read_table

# Of two changes at the same instant, the later in this list holds.
ORDER_STATES = ["create", "pay", "cancel"]
IN_TIME = 5 * SECOND


def utc_day(us: Column) -> Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(us / F.lit(86_400 * SECOND)).cast("int"))


def payment_settlement_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed payments and money per day, channel and state that the order was in when it was confirmed.

    Confirmations delivered again count once. The state is ``none`` before an order's first event."""
    changes = read_table(spark, folder, "order_events").where(F.col("event_type").isin(ORDER_STATES)).withColumn(
        "step", F.array_position(F.array(*map(F.lit, ORDER_STATES)), F.col("event_type")))
    confirmed = read_table(spark, folder, "payment_events").select("order_id", "channel", "amount_cents", "ts").distinct()
    stated = as_of_join(confirmed, changes, ["order_id"], "ts", ["step"], ["event_type"])
    return stated.groupBy(utc_day(micros("ts")).alias("day"), "channel",
                          F.coalesce("event_type", F.lit("none")).alias("order_state")).agg(
        F.count(F.lit(1)).alias("confirmations"), F.sum("amount_cents").alias("amount_cents"))


def checkout_times_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Orders created, paid, paid within 5 seconds and confirmed per day, and how long customers took to pay."""
    events = read_table(spark, folder, "order_events").select("order_id", "event_type", micros("ts").alias("us"))
    created = events.where("event_type = 'create'").groupBy("order_id").agg(F.min("us").alias("created"))
    pays = events.where("event_type = 'pay'").select("order_id", "us").distinct()
    paid = skew_join(pays, created, ["order_id"]).where("us >= created").groupBy("order_id").agg(
        F.min("us").alias("paid"))
    confirmed = read_table(spark, folder, "payment_events").select("order_id").distinct().withColumn("known", F.lit(True))
    orders = created.join(paid, "order_id", "left").join(confirmed, "order_id", "left").withColumn(
        "wait", F.col("paid") - F.col("created"))
    return orders.groupBy(utc_day(F.col("created")).alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.count("wait").alias("paid"),
        F.count_if(F.col("wait") < IN_TIME).alias("paid_in_time"),
        F.count_if(F.col("wait").isNotNull() & F.col("known")).alias("confirmed"),
        *(F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY wait)").cast("double").alias(name)
          for share, name in ((0.5, "median"), (0.95, "p95"))),
    ).select("day", "orders", "paid", "paid_in_time", "confirmed", (F.col("median") / SECOND).alias("median_wait"),
             (F.col("p95") / SECOND).alias("p95_wait"))


# DuckDB statements stating what the jobs above return.
PAYMENT_SETTLEMENT_SQL = """
WITH p AS (SELECT DISTINCT order_id, channel, amount_cents, ts FROM payment_events),
s AS (SELECT p.*, (SELECT event_type FROM order_events o
                   WHERE o.order_id = p.order_id AND o.ts <= p.ts AND event_type IN ('create', 'pay', 'cancel')
                   ORDER BY o.ts DESC, list_position(['create', 'pay', 'cancel'], event_type) DESC LIMIT 1) AS state
      FROM p)
SELECT CAST(ts AS DATE) AS day, channel, coalesce(state, 'none') AS order_state, count(*) AS confirmations,
       CAST(sum(amount_cents) AS BIGINT) AS amount_cents
FROM s GROUP BY ALL
"""

CHECKOUT_TIMES_SQL = """
WITH c AS (SELECT order_id, min(ts) AS created FROM order_events WHERE event_type = 'create' GROUP BY 1),
o AS (SELECT c.order_id, created, (epoch_us(min(ts)) - epoch_us(created)) / 1e6 AS wait,
             c.order_id IN (SELECT order_id FROM payment_events) AS known
      FROM c LEFT JOIN (SELECT order_id, ts FROM order_events WHERE event_type = 'pay') p
        ON p.order_id = c.order_id AND ts >= created
      GROUP BY c.order_id, created)
SELECT CAST(created AS DATE) AS day, count(*) AS orders, count(wait) AS paid, count(*) FILTER (wait < 5) AS paid_in_time,
       count(*) FILTER (wait IS NOT NULL AND known) AS confirmed,
       quantile_disc(wait, 0.5) AS median_wait, quantile_disc(wait, 0.95) AS p95_wait
FROM o GROUP BY 1
"""
