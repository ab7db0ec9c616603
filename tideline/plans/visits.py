"""Visits to the shop, what visitors searched for, and what its advertising slot brought in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.timeseries import MINUTE, from_micros, micros
from tideline.operators.asof import as_of_join
from tideline.operators.scan import running, scan_plan
from tideline.sources.tables import read_table

SILENCE = 30 * MINUTE
SEARCH, PRODUCT = "/search?q=", "/prod?id="
# One slot serves all visitors, so its scan has no key and is cut into blocks of this many rows.
SLOT_BLOCK = 250_000


def distinct_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks without redeliveries; each keeps its lowest ``seq``. ``us`` is its time."""
    return read_table(spark, folder, "click_log").groupBy("user", "url", "theme", "ts").agg(
        F.min("seq").alias("seq")).withColumn("us", micros("ts"))


def sessions_of(clicks: DataFrame, silence_us: int = SILENCE, rows_per_block: int | None = None) -> DataFrame:
    """Each user's clicks (``user, url, us, seq``) cut into visits at silences of ``silence_us`` or more.

    Both scans run in blocks of time and hand over at the borders, so a visit may last any time and a
    user who never pauses is spread over tasks."""
    plan = scan_plan(clicks, ["user"], F.col("us"), *([rows_per_block] if rows_per_block else []))
    order = [F.col("us"), F.col("seq")]
    scan = lambda df, name, op, value, inclusive: running(
        df, ["user"], order, F.col("us"), {name: (op, value)}, inclusive, rows_per_block, plan)
    after = scan(clicks, "previous", "max", F.col("us"), False)
    opens = F.coalesce(F.col("us") - F.col("previous") >= silence_us, F.lit(True))
    visits = scan(after.withColumn("opens", opens.cast("int")), "visit", "sum", F.col("opens"), True)
    at = F.struct("us", "seq")
    return visits.groupBy("user", "visit").agg(
        F.min("us").alias("first"), F.max("us").alias("last"), F.count(F.lit(1)).alias("clicks"),
        F.min_by(F.struct("url"), at).alias("entry"), F.max_by(F.struct("url"), at).alias("exit"),
    ).select("user", from_micros(F.col("first")).alias("session_start"), from_micros(F.col("last")).alias("session_end"),
             "clicks", F.col("entry.url").alias("entry_url"), F.col("exit.url").alias("exit_url"))


def click_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every visit: its length, clicks, first and last page."""
    return sessions_of(distinct_clicks(spark, folder))


def search_word_success(spark: SparkSession, folder: str) -> DataFrame:
    """How often each word is searched for, and how often the searcher's next click is a product page."""
    clicks = distinct_clicks(spark, folder)
    # Backwards in time, the greatest (-time, -seq) so far belongs to the next click.
    followed = running(
        clicks, ["user"], [F.desc("us"), F.desc("seq")], -F.col("us"),
        {"next": ("max", F.struct(-F.col("us"), -F.col("seq"), F.coalesce(F.startswith("url", F.lit(PRODUCT)), F.lit(False)).alias(
            "product")))}, inclusive=False)
    words = F.split(F.element_at(F.split(F.substring("url", len(SEARCH) + 1, 2**31 - 1), "&"), 1), r"\+")
    return followed.where(F.startswith("url", F.lit(SEARCH))).select(
        F.explode(F.array_distinct(words)).alias("word"), F.coalesce("next.product", F.lit(False)).alias("success"),
    ).where("word != ''").groupBy("word").agg(
        F.count(F.lit(1)).alias("searches"), F.count_if("success").alias("successes"),
    ).withColumn("success_rate", F.col("successes") / F.col("searches"))


def ad_slot_report(spark: SparkSession, folder: str) -> DataFrame:
    """Auctions won, money spent, clicks on the page while it held the slot, and cost per click, for each page."""
    auctions = read_table(spark, folder, "slot_auctions").groupBy("url", "price_cents", "ts").agg(
        F.min("seq").alias("seq"))
    clicks = distinct_clicks(spark, folder).where("url != ''").select("user", "url", "ts")
    # Blocks are sized by all deliveries, whose times are read without a shuffle.
    times = [read_table(spark, folder, feed).select(micros("ts").alias("us")) for feed in ("click_log", "slot_auctions")]
    width = scan_plan(times[0].union(times[1]), [], F.col("us"), SLOT_BLOCK)
    shown = as_of_join(
        clicks, auctions.withColumnRenamed("url", "shown"), [], "ts", ["seq"], ["shown"], SLOT_BLOCK, width)
    hits = shown.where("url = shown").groupBy("url").agg(
        F.count(F.lit(1)).alias("hits"), F.countDistinct("user").alias("users"))
    spent = auctions.where("url != ''").groupBy("url").agg(
        F.count(F.lit(1)).alias("auctions"), F.sum("price_cents").alias("spend_cents"))
    return spent.join(hits, "url", "left").select(
        "url", "auctions", "spend_cents", F.coalesce("hits", F.lit(0)).alias("hits"),
        F.coalesce("users", F.lit(0)).alias("users"), (F.col("spend_cents") / F.col("hits")).alias("cost_per_hit"))


# DuckDB statements stating what the jobs above return.
_CLICKS = "c AS (SELECT user, url, theme, ts, min(seq) AS seq FROM click_log GROUP BY ALL)"

CLICK_SESSIONS_SQL = f"""
WITH {_CLICKS},
g AS (SELECT *, coalesce(ts - lag(ts) OVER w >= INTERVAL 30 MINUTE, true) AS opens FROM c
      WINDOW w AS (PARTITION BY user ORDER BY ts, seq)),
v AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user ORDER BY ts, seq) AS visit FROM g)
SELECT user, min(ts) AS session_start, max(ts) AS session_end, count(*) AS clicks,
       (list(url ORDER BY ts, seq))[1] AS entry_url, (list(url ORDER BY ts DESC, seq DESC))[1] AS exit_url
FROM v GROUP BY user, visit
"""

SEARCH_WORDS_SQL = f"""
WITH {_CLICKS},
n AS (SELECT url, lead(url) OVER (PARTITION BY user ORDER BY ts, seq) AS next FROM c),
s AS (SELECT unnest(list_distinct(string_split(string_split(substr(url, 11), '&')[1], '+'))) AS word,
             coalesce(starts_with(next, '/prod?id='), false) AS success
      FROM n WHERE starts_with(url, '/search?q='))
SELECT word, count(*) AS searches, count(*) FILTER (success) AS successes,
       count(*) FILTER (success) / count(*) AS success_rate
FROM s WHERE word <> '' GROUP BY word
"""

AD_SLOT_SQL = f"""
WITH {_CLICKS},
a AS (SELECT url, price_cents, ts, min(seq) AS seq FROM slot_auctions GROUP BY ALL),
held AS (SELECT ts, arg_max(url, seq) AS url FROM a GROUP BY ts),
h AS (SELECT c.url, c.user FROM c ASOF JOIN held ON c.ts >= held.ts WHERE c.url = held.url AND c.url <> ''),
k AS (SELECT url, count(*) AS hits, count(DISTINCT user) AS users FROM h GROUP BY url)
SELECT a.url, count(*) AS auctions, CAST(sum(price_cents) AS BIGINT) AS spend_cents,
       coalesce(any_value(hits), 0) AS hits, coalesce(any_value(users), 0) AS users,
       sum(price_cents) / any_value(hits) AS cost_per_hit
FROM a LEFT JOIN k ON k.url = a.url WHERE a.url <> '' GROUP BY a.url
"""
