"""Click-feed jobs: filters, repeats, views, hourly and arrival-time counts,
sharded output, follow-ups and the dynamic rule filter.

User names and URLs are compared exactly as stored: ``'mary'`` and
``' Mary'`` are not ``'Mary'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.timeseries import SECOND, shift
from tideline.operators.asof import rule_filter
from tideline.operators.transforms import assign_shards, keep_equal, repeat_by_value
from tideline.operators.windows import tumbling_counts
from tideline.session import run_dir
from tideline.sources.tables import read_table

CLICK_COLUMNS = ["seq", "user", "url", "theme", "ts", "arrival_ts"]

# Copies per page theme: white once, black twice, anything else none.
THEME_COPIES = {"white": 1, "black": 2}


def clicks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "click_log")


def filter_mary_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks of the user ``Mary``, every column unchanged."""
    return keep_equal(clicks(spark, folder), "user", "Mary").select(*CLICK_COLUMNS)


def theme_repeat(spark: SparkSession, folder: str) -> DataFrame:
    """Zero, one or two rows per click by page theme."""
    rows = clicks(spark, folder).select("seq", "theme")
    return repeat_by_value(rows, "theme", THEME_COPIES).select(
        "seq", "theme", F.col("copy").cast("int")
    )


def register_click_view(
    spark: SparkSession, folder: str, view: str = "clicks", watermark: str = "0 seconds"
) -> str:
    """Register the click feed as a view of ``user, url, ts`` with ``ts`` as event time.

    ``ts`` is declared as the event-time column through a watermark whose
    delay is the tolerated disorder; a batch query ignores it, a streaming
    query over the same view uses it.
    """
    rows = clicks(spark, folder).select("user", "url", "ts").withWatermark("ts", watermark)
    rows.createOrReplaceTempView(view)
    return view


def click_stream_view(spark: SparkSession, folder: str) -> DataFrame:
    """The click feed read back through its registered view."""
    view = register_click_view(spark, folder)
    return spark.table(view)


HOURLY_URL_COUNT_SQL = """
SELECT user, window.end AS window_end, count(url) AS cnt
FROM {view}
GROUP BY user, window(ts, '1 hour')
"""


def user_hourly_url_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks with a URL per user per hour, as Spark SQL over the click view."""
    view = register_click_view(spark, folder, "clicks_hourly")
    return spark.sql(HOURLY_URL_COUNT_SQL.format(view=view))


def click_arrival_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user in 5-second windows of arrival (processing) time."""
    rows = clicks(spark, folder).select("user", "arrival_ts")
    counts = tumbling_counts(rows, "arrival_ts", 5 * SECOND, ["user"])
    return counts.select("user", "window_start", "window_end", "cnt")


def shard_rows(df: DataFrame, n: int, path: str) -> DataFrame:
    """Write ``df`` split into ``n`` even shards, one folder per shard.

    Every task writes its own part of each shard, so no shard funnels
    through one task.
    """
    sharded = assign_shards(df, n)
    sharded.write.mode("overwrite").partitionBy("shard").parquet(path)
    return df.sparkSession.read.parquet(path)


def shard_click_output(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """The click feed spread over ``n`` output shards, content unchanged."""
    out = shard_rows(clicks(spark, folder), n, run_dir(spark, "click-shards"))
    return out.select(*CLICK_COLUMNS, F.col("shard").cast("int"))


def arrival_followups(spark: SparkSession, folder: str, delay_us: int = 10 * SECOND) -> DataFrame:
    """One follow-up per user and instant, ``delay`` after each click arrived.

    Every click is first acknowledged: an ``ack`` row (seq, user, arrival
    time) is written for it to the job's acknowledgement output.
    """
    rows = clicks(spark, folder)
    rows.select("seq", "user", "arrival_ts").write.mode("overwrite").parquet(run_dir(spark, "click-acks"))
    return rows.select("user", shift("arrival_ts", delay_us).alias("fire_ts")).distinct()


def dynamic_rule_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks whose URL equals the rule in force at their time."""
    rows = clicks(spark, folder).where("url IS NOT NULL").select("seq", "user", "url", "ts")
    return rule_filter(rows, "url", "ts", read_table(spark, folder, "url_rules")).select("seq", "user", "url", "ts", "rule_seq")


_EPOCH = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"

# DuckDB statements stating what the jobs above return.
MARY_CLICKS_SQL = "SELECT seq, user, url, theme, ts, arrival_ts FROM click_log WHERE user = 'Mary'"

THEME_COPIES_SQL = """
SELECT seq, theme, CAST(c AS INTEGER) AS copy
FROM click_log, range(1, 3) r(c)
WHERE (theme = 'white' AND c = 1) OR theme = 'black'
"""

CLICK_VIEW_SQL = "SELECT user, url, ts FROM click_log"

HOURLY_USER_URL_COUNTS_SQL = f"""
SELECT user, {_EPOCH} + to_microseconds(h + 3600000000) AS window_end, count(url) AS cnt
FROM (SELECT user, url, epoch_us(ts) - epoch_us(ts) % 3600000000 AS h FROM click_log)
GROUP BY user, h
"""

ARRIVAL_WINDOW_COUNTS_SQL = f"""
SELECT user, {_EPOCH} + to_microseconds(w) AS window_start,
       {_EPOCH} + to_microseconds(w + 5000000) AS window_end, count(*) AS cnt
FROM (SELECT user, epoch_us(arrival_ts) - epoch_us(arrival_ts) % 5000000 AS w FROM click_log)
GROUP BY user, w
"""

ARRIVAL_FOLLOWUPS_SQL = """
SELECT DISTINCT user, arrival_ts + INTERVAL 10 SECOND AS fire_ts FROM click_log
"""

RULE_FILTERED_CLICKS_SQL = """
WITH r AS (
  SELECT c.seq, c.user, c.url, c.ts,
         (SELECT u.seq FROM url_rules u WHERE u.ts <= c.ts ORDER BY u.ts DESC, u.seq DESC LIMIT 1) AS rule_seq
  FROM click_log c
)
SELECT r.seq, r.user, r.url, r.ts, r.rule_seq
FROM r LEFT JOIN url_rules u ON u.seq = r.rule_seq
WHERE r.url = coalesce(u.rule, '')
"""
