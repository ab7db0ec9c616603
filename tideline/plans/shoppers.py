"""What the shop's visitors do over time: buying what they viewed, and coming back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.timeseries import HOUR, align_down, from_micros, micros
from tideline.operators.distinct import merge_sketches, window_sketches
from tideline.session import run_dir
from tideline.sources.tables import read_table

DAY = 24 * HOUR


def item_purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """How many viewers of each item later put it in the cart, and how many later bought it.

    A user's first view and last cart and purchase of an item say it all, so one mergeable
    aggregate per user and item replaces any ordering of their rows."""
    rows = read_table(spark, folder, "user_behavior").where(F.col("behavior").isin("pv", "cart", "buy"))
    last = lambda kind: F.max(F.when(F.col("behavior") == kind, F.col("ts")))
    steps = rows.groupBy("item_id", "user_id").agg(
        F.min(F.when(F.col("behavior") == "pv", F.col("ts"))).alias("viewed"), last("cart").alias("carted"),
        last("buy").alias("bought"))
    return steps.where("viewed IS NOT NULL").groupBy("item_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("carted") >= F.col("viewed")).alias("carters"),
        F.count_if(F.col("bought") >= F.col("viewed")).alias("buyers"),
    ).withColumn("conversion", F.col("buyers") / F.col("viewers"))


def visitor_retention_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Of the users first seen on a day, how many come back on each later day."""
    days = read_table(spark, folder, "user_behavior").where("behavior = 'pv'").select(
        "user_id", F.floor(micros("ts") / F.lit(DAY)).cast("int").alias("day")).distinct()
    visits = days.groupBy("user_id").agg(F.min("day").alias("first"), F.collect_set("day").alias("days"))
    counts = visits.select("first", F.explode("days").alias("day")).groupBy(
        "first", (F.col("day") - F.col("first")).alias("days_later")).agg(F.count(F.lit(1)).alias("users"))
    # Everyone is there on the first day.
    cohort = F.max("users").over(Window.partitionBy("first"))
    return counts.select(F.date_add(F.lit("1970-01-01").cast("date"), F.col("first")).alias("cohort_day"), "days_later",
                         cohort.alias("cohort_users"), "users", (F.col("users") / cohort).alias("retention"))


def store_hourly_visitors(views: DataFrame, path: str) -> None:
    """Write one sketch of the distinct users for each hour with views. Its size does not depend on their number."""
    window_sketches(views, "ts", HOUR, "user_id").select(
        from_micros(F.col("_w")).alias("window_start"), "sketch").write.parquet(path)


def daily_visitors(hourly: DataFrame) -> DataFrame:
    """Estimated distinct users per day, from the stored sketches of its hours alone."""
    day = align_down(micros("window_start"), DAY)
    return merge_sketches(hourly.withColumn("day", day), ["day"]).select(
        from_micros(F.col("day")).alias("window_start"), from_micros(F.col("day") + F.lit(DAY)).alias("window_end"),
        F.hll_sketch_estimate("sketch").cast("double").alias("uv_estimate"))


def unique_visitors_daily_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct viewers per day within 3 %, merged from hourly sketches that are stored first."""
    hourly = run_dir(spark, "hourly-visitors")
    store_hourly_visitors(read_table(spark, folder, "user_behavior").where("behavior = 'pv'"), hourly)
    return daily_visitors(spark.read.parquet(hourly))


# DuckDB statements stating what the jobs above return.
ITEM_FUNNEL_SQL = """
WITH s AS (SELECT item_id, user_id, min(ts) FILTER (behavior = 'pv') AS v, max(ts) FILTER (behavior = 'cart') AS c,
                  max(ts) FILTER (behavior = 'buy') AS b FROM user_behavior GROUP BY ALL)
SELECT item_id, count(*) AS viewers, count(*) FILTER (c >= v) AS carters, count(*) FILTER (b >= v) AS buyers,
       count(*) FILTER (b >= v) / count(*) AS conversion
FROM s WHERE v IS NOT NULL GROUP BY item_id
"""

RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM user_behavior WHERE behavior = 'pv'),
f AS (SELECT user_id, min(day) AS first FROM d GROUP BY 1),
n AS (SELECT first, count(*) AS cohort_users FROM f GROUP BY 1)
SELECT first AS cohort_day, CAST(day - first AS INTEGER) AS days_later, any_value(cohort_users) AS cohort_users,
       count(*) AS users, count(*) / any_value(cohort_users) AS retention
FROM d JOIN f USING (user_id) JOIN n USING (first) GROUP BY 1, 2
"""

DAILY_VISITORS_SQL = """
SELECT date_trunc('day', ts) AS window_start, count(DISTINCT user_id) AS users
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""
