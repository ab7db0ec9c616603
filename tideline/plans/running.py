"""Running values after each row: per-key sums, feed-wide averages, clicks
per user, word-count traces and per-user count changelogs.

Every job is an ordered scan from :mod:`tideline.operators.scan`, so neither
a whole feed nor a hot key is ever moved into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.scan import running
from tideline.plans.text import tokens
from tideline.sources.tables import read_table


def running_sum_per_key(
    df: DataFrame, key: str, seq: str, value: str, name: str, rows_per_block: int | None = None
) -> DataFrame:
    """Sum of ``value`` over the key's rows up to and including each row (by seq)."""
    return running(
        df, [key], [F.col(seq)], F.col(seq),
        {name: ("sum", F.col(value).cast("bigint"))}, rows_per_block=rows_per_block,
    )


def running_temperature_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, the running sum of temperatures in arrival order."""
    rows = read_table(spark, folder, "sensor_readings").where(F.col("temperature").isNotNull())
    out = running_sum_per_key(rows.select("seq", "sensor_id", "temperature"), "sensor_id", "seq",
                              "temperature", "running_sum")
    return out.select("seq", "sensor_id", "running_sum")


def running_average(df: DataFrame, seq: str, value: str, name: str,
                    rows_per_block: int | None = None) -> DataFrame:
    """Mean of ``value`` over all rows up to and including each row (by seq)."""
    scanned = running(
        df, [], [F.col(seq)], F.col(seq),
        {"_s": ("sum", F.col(value).cast("bigint")), "_n": ("count", F.col(value))},
        rows_per_block=rows_per_block,
    )
    return scanned.withColumn(name, (F.col("_s") / F.col("_n")).cast("double")).drop("_s", "_n")


def running_temperature_average(spark: SparkSession, folder: str) -> DataFrame:
    """The cumulative mean of all temperatures so far, after each reading."""
    rows = read_table(spark, folder, "sensor_readings").where(F.col("temperature").isNotNull())
    out = running_average(rows.select("seq", "temperature"), "seq", "temperature", "running_avg")
    return out.select("seq", "running_avg")


def running_clicks_per_user(df: DataFrame, seq: str, user: str,
                            rows_per_block: int | None = None) -> DataFrame:
    """After each row: rows so far, distinct users so far and their ratio.

    A user's first row is found by an aggregate (min seq per user); those
    first-row markers are scanned together with the rows, so no per-user
    group or join is needed.
    """
    firsts = df.groupBy(user).agg(F.min(seq).alias(seq)).select(
        F.col(seq), F.lit(0).alias("_row"), F.lit(1).alias("_first")
    )
    marks = df.select(F.col(seq), F.lit(1).alias("_row"), F.lit(0).alias("_first"))
    both = marks.unionByName(firsts)
    scanned = running(
        both, [], [F.col(seq), F.col("_row")], F.col(seq),
        {"clicks": ("sum", F.col("_row").cast("bigint")), "users": ("sum", F.col("_first").cast("bigint"))},
        rows_per_block=rows_per_block,
    )
    out = scanned.where(F.col("_row") == 1)
    return out.select(
        seq, "clicks", "users", (F.col("clicks") / F.col("users")).cast("double").alias("pv_per_user")
    )


def running_pv_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """After each click: clicks so far divided by distinct users so far."""
    rows = read_table(spark, folder, "click_log").select("seq", "user")
    return running_clicks_per_user(rows, "seq", "user")


def word_count_trace_of(lines: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """For each word occurrence, the count of that word so far in line order."""
    toks = tokens(lines)
    scanned = running(
        toks, ["word"], [F.col("seq"), F.col("pos")], F.col("seq"),
        {"cnt": ("count", F.lit(1))}, rows_per_block=rows_per_block,
    )
    return scanned.select("seq", F.col("pos").cast("int"), "word", F.col("cnt").cast("bigint"))


def word_count_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of each word at each of its occurrences, in line order."""
    return word_count_trace_of(read_table(spark, folder, "text_lines"))


def count_changelog(df: DataFrame, seq: str, user: str, value: str,
                    rows_per_block: int | None = None) -> DataFrame:
    """Changelog of the per-user count of non-null ``value`` in seq order.

    A user's first row emits ``+I``; a later row that changes the count emits
    ``-U`` with the old count and ``+U`` with the new; other rows emit
    nothing.
    """
    scanned = running(
        df, [user], [F.col(seq)], F.col(seq),
        {"_rn": ("count", F.lit(1)), "cnt": ("count", F.col(value))}, rows_per_block=rows_per_block,
    )
    inc = F.col(value).isNotNull().cast("bigint")
    changes = F.when(
        F.col("_rn") == 1, F.array(F.struct(F.lit("+I").alias("op"), F.col("cnt").alias("c")))
    ).when(
        inc == 1,
        F.array(
            F.struct(F.lit("-U").alias("op"), (F.col("cnt") - 1).alias("c")),
            F.struct(F.lit("+U").alias("op"), F.col("cnt").alias("c")),
        ),
    )
    out = scanned.where(changes.isNotNull()).select(seq, user, F.explode(changes).alias("_e"))
    return out.select(seq, F.col("_e.op").alias("op"), user, F.col("_e.c").cast("bigint").alias("cnt"))


def user_url_count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog of the per-user count of clicks with a URL, in click order."""
    rows = read_table(spark, folder, "click_log").select("seq", "user", "url")
    return count_changelog(rows, "seq", "user", "url")


# DuckDB statements stating what the jobs above return.
RUNNING_TEMPERATURE_SUM_SQL = """
SELECT seq, sensor_id, CAST(sum(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS BIGINT) AS running_sum
FROM sensor_readings WHERE temperature IS NOT NULL
"""

RUNNING_TEMPERATURE_AVERAGE_SQL = """
SELECT seq, sum(CAST(temperature AS BIGINT)) OVER (ORDER BY seq) / count(*) OVER (ORDER BY seq) AS running_avg
FROM sensor_readings WHERE temperature IS NOT NULL
"""

RUNNING_CLICKS_PER_USER_SQL = """
WITH f AS (SELECT seq, CASE WHEN seq = min(seq) OVER (PARTITION BY user) THEN 1 ELSE 0 END AS first
           FROM click_log)
SELECT seq, count(*) OVER (ORDER BY seq) AS clicks, CAST(sum(first) OVER (ORDER BY seq) AS BIGINT) AS users,
       count(*) OVER (ORDER BY seq) / sum(first) OVER (ORDER BY seq) AS pv_per_user
FROM f
"""

WORD_COUNT_TRACE_SQL = """
WITH t AS (
  SELECT seq, CASE WHEN length(value) > 0 AND length(rtrim(value, ' ')) = 0 THEN []
                   ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines),
o AS (SELECT seq, CAST(p - 1 AS INTEGER) AS pos, toks[p] AS word
      FROM t, LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS p))
SELECT seq, pos, word, count(*) OVER (PARTITION BY word ORDER BY seq, pos) AS cnt FROM o
"""

USER_URL_COUNT_CHANGELOG_SQL = """
WITH r AS (
  SELECT seq, user, url,
         row_number() OVER (PARTITION BY user ORDER BY seq) AS rn,
         count(url) OVER (PARTITION BY user ORDER BY seq) AS cnt
  FROM click_log)
SELECT seq, '+I' AS op, user, cnt FROM r WHERE rn = 1
UNION ALL SELECT seq, '-U', user, cnt - 1 FROM r WHERE rn > 1 AND url IS NOT NULL
UNION ALL SELECT seq, '+U', user, cnt FROM r WHERE rn > 1 AND url IS NOT NULL
"""
