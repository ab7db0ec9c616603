"""Shop behaviour log jobs: hot items, sliding counts, unique visitors, metrics.

Each job takes a Spark session and the folder that holds the feeds and
returns a lazy DataFrame. Behaviour values are compared exactly as stored:
``'PV'`` and ``'pv '`` are not page views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.timeseries import HOUR, MINUTE
from tideline.operators.distinct import distinct_per_window, distinct_per_window_estimate
from tideline.operators.ranking import leaderboard_text
from tideline.operators.topk import top_n_per_sliding_window
from tideline.operators.windows import sliding_counts
from tideline.sources.tables import read_table

WINDOW = HOUR
SLIDE = 5 * MINUTE
TOP = 3


def page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour rows whose behaviour is exactly ``pv``."""
    return read_table(spark, folder, "user_behavior").where(F.col("behavior") == "pv")


def sliding_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Views per item in every 1-hour window sliding by 5 minutes."""
    pv = page_views(spark, folder).select("item_id", "ts")
    return sliding_counts(pv, "ts", WINDOW, SLIDE, ["item_id"])


def sliding_user_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Actions of any behaviour per user in every 1-hour window sliding by 5 minutes."""
    rows = read_table(spark, folder, "user_behavior").select("user_id", "ts")
    return sliding_counts(rows, "ts", WINDOW, SLIDE, ["user_id"])


def hot_items_top3(spark: SparkSession, folder: str, prune: bool = True) -> DataFrame:
    """The three most viewed items of every sliding window (count desc, item asc).

    Only items that reach the count of a window's third place are ranked (see
    :mod:`tideline.operators.topk`); without ``prune`` all are, with the same result.
    """
    pv = page_views(spark, folder).select("item_id", "ts")
    return top_n_per_sliding_window(pv, "ts", "item_id", WINDOW, SLIDE, TOP, prune)


def category_hot_top3(spark: SparkSession, folder: str, prune: bool = True) -> DataFrame:
    """The three most viewed categories of every sliding window."""
    pv = page_views(spark, folder).where(F.col("category_id").isNotNull()).select("category_id", "ts")
    return top_n_per_sliding_window(pv, "ts", "category_id", WINDOW, SLIDE, TOP, prune)


def hot_items_report(spark: SparkSession, folder: str) -> DataFrame:
    """One leaderboard text per sliding window with page views."""
    ranked = hot_items_top3(spark, folder)
    return leaderboard_text(ranked, "item_id")


HOT_ITEMS_SQL = """
WITH pane AS (
  SELECT /*+ REPARTITION(item_id) */ item_id, pane.start AS start, n
  FROM (SELECT item_id, window(ts, '5 minutes') AS pane, count(*) AS n FROM {view} GROUP BY item_id, window(ts, '5 minutes'))
), change AS (
  SELECT item_id, inline(array(struct(start - INTERVAL 55 MINUTES AS since, n AS views),
                               struct(start + INTERVAL 5 MINUTES AS since, -n AS views)))
  FROM pane
), run AS (
  SELECT item_id, since, lead(since) OVER (PARTITION BY item_id ORDER BY since) AS until,
         sum(views) OVER (PARTITION BY item_id ORDER BY since ROWS UNBOUNDED PRECEDING) AS item_count
  FROM change
), hop AS (
  SELECT item_id, item_count, explode(sequence(since, until - INTERVAL 5 MINUTES, INTERVAL 5 MINUTES)) AS hop_start
  FROM run WHERE since < until AND item_count > 0
), tally AS (
  SELECT hop_start, item_count, count(*) AS items FROM hop GROUP BY hop_start, item_count
), third AS (
  SELECT hop_start, min(item_count) AS least
  FROM (SELECT hop_start, item_count,
               sum(items) OVER (PARTITION BY hop_start ORDER BY item_count DESC ROWS UNBOUNDED PRECEDING) - items AS above
        FROM tally)
  WHERE above < 3 GROUP BY hop_start
)
SELECT item_id, item_count, hop_start + INTERVAL 1 HOUR AS window_end, row_num
FROM (
  SELECT /*+ BROADCAST(third) */ item_id, item_count, hop_start,
         row_number() OVER (PARTITION BY hop_start ORDER BY item_count DESC, item_id ASC) AS row_num
  FROM hop JOIN third USING (hop_start)
  WHERE item_count >= least
)
WHERE row_num <= 3
"""


def hot_items_sql_top3(spark: SparkSession, folder: str, view: str = "behavior_pv") -> DataFrame:
    """The hot-items ranking as one Spark SQL statement over a registered view.

    The statement counts 5-minute panes first. A running sum over what each pane
    adds to an item's count, and takes away an hour later, gives the counts of all
    hopping windows. Only items that reach a window's third-highest count are numbered.

    The view holds the page-view rows with ``ts`` declared as their event-time
    column (a zero-delay watermark, which a batch query ignores and a
    streaming source of the same view would use).
    """
    page_views(spark, folder).select("user_id", "item_id", "category_id", "ts") \
        .withWatermark("ts", "0 seconds").createOrReplaceTempView(view)
    out = spark.sql(HOT_ITEMS_SQL.format(view=view))
    return out.select(
        "item_id", "item_count", "window_end", F.col("row_num").cast("int").alias("row_num")
    )


def unique_visitors_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct viewers per hour."""
    pv = page_views(spark, folder).select("user_id", "ts")
    return distinct_per_window(pv, "ts", HOUR, "user_id", "uv")


def unique_visitors_hourly_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct viewers per hour from a fixed-size, mergeable HyperLogLog sketch."""
    pv = page_views(spark, folder).select("user_id", "ts")
    return distinct_per_window_estimate(pv, "ts", HOUR, "user_id", "uv_estimate")


def hourly_shop_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Views, distinct viewers, purchases and distinct buyers per hour.

    Rows are first reduced to one row per hour and user (partial aggregates
    before the shuffle), so both distinct counts come from a second, small
    aggregate without the row fan-out Spark uses for several distinct
    aggregates in one pass.
    """
    from tideline.functions.timeseries import align_down, from_micros, micros

    rows = read_table(spark, folder, "user_behavior").select("user_id", "behavior", "ts")
    hour_us = align_down(micros("ts"), HOUR)
    per_user = rows.groupBy(hour_us.alias("_h"), "user_id").agg(
        F.count_if(F.col("behavior") == "pv").alias("_pv"),
        F.count_if(F.col("behavior") == "buy").alias("_buy"),
    )
    per_hour = per_user.groupBy("_h").agg(
        F.sum("_pv").alias("pv_rows"),
        F.count_if(F.col("_pv") > 0).alias("unique_visitors"),
        F.sum("_buy").alias("buy_rows"),
        F.count_if(F.col("_buy") > 0).alias("buyers"),
    )
    return per_hour.select(
        from_micros(F.col("_h")).alias("window_start"),
        from_micros(F.col("_h") + F.lit(HOUR)).alias("window_end"),
        F.col("pv_rows").cast("bigint"),
        F.col("unique_visitors").cast("bigint"),
        F.col("buy_rows").cast("bigint"),
        F.col("buyers").cast("bigint"),
    )


# DuckDB statements stating what the jobs above return, over views named
# after the feeds. Tests compare each job with its statement.

_EPOCH = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"

SLIDING_ITEM_VIEW_COUNTS_SQL = f"""
WITH pane AS (
  SELECT item_id, epoch_us(ts) - epoch_us(ts) % 300000000 AS pane_us
  FROM user_behavior WHERE behavior = 'pv'
)
SELECT {_EPOCH} + to_microseconds(pane_us - i * 300000000) AS window_start,
       {_EPOCH} + to_microseconds(pane_us - i * 300000000 + 3600000000) AS window_end,
       item_id, count(*) AS cnt
FROM pane, range(0, 12) r(i)
GROUP BY ALL
"""

SLIDING_USER_ACTION_COUNTS_SQL = f"""
WITH pane AS (
  SELECT user_id, epoch_us(ts) - epoch_us(ts) % 300000000 AS pane_us FROM user_behavior
)
SELECT {_EPOCH} + to_microseconds(pane_us - i * 300000000) AS window_start,
       {_EPOCH} + to_microseconds(pane_us - i * 300000000 + 3600000000) AS window_end,
       user_id, count(*) AS cnt
FROM pane, range(0, 12) r(i)
GROUP BY ALL
"""

TOP3_ITEMS_PER_SLIDING_WINDOW_SQL = f"""
WITH counts AS ({SLIDING_ITEM_VIEW_COUNTS_SQL})
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, item_id, cnt
FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, item_id) AS rank
      FROM counts)
WHERE rank <= 3
"""

TOP3_CATEGORIES_PER_SLIDING_WINDOW_SQL = f"""
WITH pane AS (
  SELECT category_id, epoch_us(ts) - epoch_us(ts) % 300000000 AS pane_us
  FROM user_behavior WHERE behavior = 'pv' AND category_id IS NOT NULL
), counts AS (
  SELECT {_EPOCH} + to_microseconds(pane_us - i * 300000000) AS window_start,
         {_EPOCH} + to_microseconds(pane_us - i * 300000000 + 3600000000) AS window_end,
         category_id, count(*) AS cnt
  FROM pane, range(0, 12) r(i)
  GROUP BY ALL
)
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, category_id, cnt
FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, category_id) AS rank
      FROM counts)
WHERE rank <= 3
"""

HOT_ITEMS_LEADERBOARD_SQL = f"""
WITH ranked AS ({TOP3_ITEMS_PER_SLIDING_WINDOW_SQL})
SELECT window_end,
       'window end: ' || strftime(timezone('UTC', window_end - INTERVAL 1 MILLISECOND), '%Y-%m-%d %H:%M:%S.%g') || chr(10) ||
       string_agg('No.' || rank || ': item ' || item_id || ', views ' || cnt, chr(10) ORDER BY rank) AS report
FROM ranked
GROUP BY window_end
"""

TOP3_ITEMS_ROW_NUM_SQL = f"""
WITH ranked AS ({TOP3_ITEMS_PER_SLIDING_WINDOW_SQL})
SELECT item_id, cnt AS item_count, window_end, rank AS row_num FROM ranked
"""

HOURLY_UNIQUE_VIEWERS_SQL = f"""
SELECT {_EPOCH} + to_microseconds(h) AS window_start,
       {_EPOCH} + to_microseconds(h + 3600000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM (SELECT epoch_us(ts) - epoch_us(ts) % 3600000000 AS h, user_id
      FROM user_behavior WHERE behavior = 'pv')
GROUP BY h
"""

HOURLY_SHOP_METRICS_SQL = f"""
SELECT {_EPOCH} + to_microseconds(h) AS window_start,
       {_EPOCH} + to_microseconds(h + 3600000000) AS window_end,
       count(*) FILTER (WHERE behavior = 'pv') AS pv_rows,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS unique_visitors,
       count(*) FILTER (WHERE behavior = 'buy') AS buy_rows,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers
FROM (SELECT epoch_us(ts) - epoch_us(ts) % 3600000000 AS h, user_id, behavior FROM user_behavior)
GROUP BY h
"""


def buy_view_interval_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase paired with the same user's views from 10 minutes before
    to 5 minutes after it (both ends inclusive)."""
    from tideline.operators.joins import interval_join

    rows = read_table(spark, folder, "user_behavior")
    buys = rows.where(F.col("behavior") == "buy").select(
        "user_id", F.col("seq").alias("buy_seq"), F.col("ts").alias("buy_ts"),
        F.col("item_id").alias("buy_item_id"),
    )
    views = rows.where(F.col("behavior") == "pv").select(
        "user_id", F.col("seq").alias("view_seq"), F.col("ts").alias("view_ts"),
        F.col("item_id").alias("view_item_id"),
    )
    pairs = interval_join(buys, views, ["user_id"], "buy_ts", "view_ts", -10 * MINUTE, 5 * MINUTE)
    return pairs.select(
        "user_id", "buy_seq", "buy_ts", "buy_item_id", "view_seq", "view_ts", "view_item_id"
    )


BUY_VIEW_PAIRS_SQL = """
SELECT b.user_id, b.seq AS buy_seq, b.ts AS buy_ts, b.item_id AS buy_item_id,
       v.seq AS view_seq, v.ts AS view_ts, v.item_id AS view_item_id
FROM user_behavior b JOIN user_behavior v
  ON b.user_id = v.user_id
 AND v.ts BETWEEN b.ts - INTERVAL 10 MINUTE AND b.ts + INTERVAL 5 MINUTE
WHERE b.behavior = 'buy' AND v.behavior = 'pv'
"""


def user_hot_top3(spark: SparkSession, folder: str) -> DataFrame:
    """The three most active users of every sliding window, all behaviours.

    The ranking a hot-items job produces when it is keyed by user and counts
    every action: crawlers and heavy users stand out per window.
    """
    rows = read_table(spark, folder, "user_behavior").select("user_id", "ts")
    return top_n_per_sliding_window(rows, "ts", "user_id", WINDOW, SLIDE, TOP)


TOP3_USERS_PER_SLIDING_WINDOW_SQL = f"""
WITH counts AS ({SLIDING_USER_ACTION_COUNTS_SQL})
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, user_id, cnt
FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, user_id) AS rank
      FROM counts)
WHERE rank <= 3
"""
