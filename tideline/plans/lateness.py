"""Event-time progress and late data, computed as exact batch audits.

The watermark a row meets is ``(largest ts among rows that arrived before
it) - bound - 1 ms``, null for the first row. It is an exclusive running
maximum over the arrival order, done with the blocked scan so the whole feed
never passes through one task. Late rows are not dropped: every job labels
them and writes them to a separate output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.timeseries import HOUR, MILLISECOND, MINUTE, SECOND, align_down, from_micros, micros
from tideline.operators.scan import running
from tideline.operators.topk import top_n_of_spans
from tideline.plans.ingest import keyed_rows
from tideline.session import run_dir
from tideline.sources.tables import read_table


def seen_max(df: DataFrame, order_col: str, ts: str, name: str, keys: list[str] | None = None,
             rows_per_block: int | None = None) -> DataFrame:
    """Add ``name``: largest ``ts`` (in microseconds) of earlier rows by ``order_col``."""
    return running(
        df, keys or [], [F.col(order_col)], F.col(order_col),
        {name: ("max", micros(ts))}, inclusive=False, rows_per_block=rows_per_block,
    )


def watermark_of(seen_us: Column, bound_us: int) -> Column:
    return from_micros(seen_us - F.lit(bound_us + MILLISECOND))


def event_time_audit(df: DataFrame, seq: str, ts: str, bound_us: int,
                     rows_per_block: int | None = None) -> DataFrame:
    """Each row with the watermark it met on arrival and whether it was late."""
    scanned = seen_max(df, seq, ts, "_seen", rows_per_block=rows_per_block)
    wm = watermark_of(F.col("_seen"), bound_us)
    return scanned.withColumns({
        "wm": wm,
        "late": F.coalesce(F.col(ts) < wm, F.lit(False)),
    }).drop("_seen")


def event_time_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Watermark each click met on arrival (5-second bound) and whether it was late."""
    rows = read_table(spark, folder, "click_log").select("seq", "ts")
    return event_time_audit(rows, "seq", "ts", 5 * SECOND).select("seq", "ts", "wm", "late")


def merged_audit(feeds: dict[str, DataFrame], arrival: str, seq: str, ts: str,
                 bound_us: int, rows_per_block: int | None = None) -> DataFrame:
    """Watermark after merging several feeds in ``(arrival, feed, seq)`` order.

    Each feed's mark is its own largest earlier ``ts`` minus the bound; the
    merged watermark is the smallest mark, null until every feed has had a
    row.
    """
    names = sorted(feeds)
    parts = [
        f.select(F.lit(n).alias("feed"), F.col(seq), F.col(ts), F.col(arrival)) for n, f in feeds.items()
    ]
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    aggs = {
        f"_m{i}": ("max", F.when(F.col("feed") == n, micros(ts))) for i, n in enumerate(names)
    }
    scanned = running(
        merged, [], [micros(arrival), F.col("feed"), F.col(seq)], micros(arrival),
        aggs, inclusive=False, rows_per_block=rows_per_block,
    )
    marks = [F.col(f"_m{i}") for i in range(len(names))]
    all_seen = F.lit(True)
    for m in marks:
        all_seen = all_seen & m.isNotNull()
    lowest = F.least(*marks) if len(marks) > 1 else marks[0]
    wm = F.when(all_seen, watermark_of(lowest, bound_us))
    return scanned.select("feed", seq, ts, wm.alias("wm"))


def merged_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Watermark of clicks and sensor readings merged by arrival; the slower feed governs."""
    feeds = {
        "click": read_table(spark, folder, "click_log").select("seq", "ts", "arrival_ts"),
        "sensor": read_table(spark, folder, "sensor_readings").select("seq", "ts", "arrival_ts"),
    }
    return merged_audit(feeds, "arrival_ts", "seq", "ts", 5 * SECOND)


def write_routes(df: DataFrame, path: str) -> DataFrame:
    """Write each route (``main``, ``late``, ...) to its own labelled folder."""
    df.write.mode("overwrite").partitionBy("route").parquet(path)
    return df.sparkSession.read.parquet(path)


def late_row_split(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor readings split into main and late outputs (zero disorder bound)."""
    rows = read_table(spark, folder, "sensor_readings").select("seq", "sensor_id", "ts")
    audited = event_time_audit(rows, "seq", "ts", 0)
    routed = audited.select(
        "seq", "sensor_id", "ts", F.when(F.col("late"), "late").otherwise("main").alias("route")
    )
    out = write_routes(routed, run_dir(spark, "late-split"))
    return out.select("seq", "sensor_id", "ts", "route")


def window_late_split(spark: SparkSession, folder: str, size_us: int = 5 * SECOND) -> DataFrame:
    """Counts per key and 5-second window; rows whose window had closed go aside.

    A row is late when an earlier row (any key) had already reached the end
    of its window. Late rows are written to a side output.
    """
    rows = keyed_rows(spark, folder)
    scanned = seen_max(rows, "seq", "ts", "_seen")
    start = align_down(micros("ts"), size_us)
    tagged = scanned.withColumns({
        "_w": start,
        "_late": F.coalesce(F.col("_seen") >= start + F.lit(size_us), F.lit(False)),
    })
    tagged = tagged.select("seq", "key", "ts", "_w", "_late")
    out = run_dir(spark, "window-late")
    tagged.write.mode("overwrite").parquet(out)
    stored = spark.read.parquet(out)
    stored.where("_late").select("seq", "key", "ts").write.mode("overwrite").parquet(f"{out}-late")
    counts = stored.where(~F.col("_late")).groupBy("key", "_w").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(
        "key",
        from_micros(F.col("_w")).alias("window_start"),
        from_micros(F.col("_w") + F.lit(size_us)).alias("window_end"),
        "cnt",
    )


def allowed_lateness_of(rows: DataFrame, size_us: int, bound_us: int, grace_us: int,
                        side_path: str | None = None, work: str | None = None) -> DataFrame:
    """Window counts with a grace period, as the firings a stream would emit.

    A window's rows that arrive before it fires are counted in its ``first``
    firing. Each later row within the grace period fires an ``update`` with
    the count so far (``first`` if the window had no output yet); later rows
    are expired and written to ``side_path``. With ``work``, the tagged rows
    are written there once and both outputs read from it.
    """
    scanned = seen_max(rows, "seq", "ts", "_seen")
    start = align_down(micros("ts"), size_us)
    end = start + F.lit(size_us)
    progress = F.col("_seen") - F.lit(bound_us)
    klass = (
        F.when(F.col("_seen").isNull() | (progress < end), F.lit("on_time"))
        .when(progress < end + F.lit(grace_us), F.lit("grace"))
        .otherwise(F.lit("expired"))
    )
    tagged = scanned.withColumns({"_w": start, "_class": klass}).select("seq", "key", "ts", "_w", "_class")
    if work:
        tagged.write.mode("overwrite").parquet(work)
        tagged = rows.sparkSession.read.parquet(work)
    if side_path:
        tagged.where(F.col("_class") == "expired").select("seq", "key", "ts") \
            .write.mode("overwrite").parquet(side_path)
    kept = tagged.where(F.col("_class") != "expired")
    per_window = Window.partitionBy("key", "_w")
    ordered = per_window.orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_grace = (F.col("_class") == "grace").cast("int")
    ranked = kept.withColumns({
        "_on": F.sum((F.col("_class") == "on_time").cast("int")).over(per_window),
        "_g": F.sum(is_grace).over(ordered),
    })
    firsts = ranked.groupBy("key", "_w").agg(F.max("_on").alias("_on")).where(F.col("_on") > 0).select(
        "key", "_w", F.lit("first").alias("firing"), F.col("_on").cast("bigint").alias("cnt"),
        F.lit(None).cast("bigint").alias("trigger_seq"),
    )
    updates = ranked.where(F.col("_class") == "grace").select(
        "key", "_w",
        F.when((F.col("_on") == 0) & (F.col("_g") == 1), "first").otherwise("update").alias("firing"),
        (F.col("_on") + F.col("_g")).cast("bigint").alias("cnt"),
        F.col("seq").alias("trigger_seq"),
    )
    out = firsts.unionByName(updates)
    return out.select(
        "key",
        from_micros(F.col("_w")).alias("window_start"),
        from_micros(F.col("_w") + F.lit(size_us)).alias("window_end"),
        "firing", "cnt", "trigger_seq",
    )


def allowed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """5-second window counts with a 5-second bound and a 5-second grace period."""
    rows = keyed_rows(spark, folder)
    out = run_dir(spark, "lateness")
    return allowed_lateness_of(rows, 5 * SECOND, 5 * SECOND, 5 * SECOND, f"{out}/expired", f"{out}/tagged")


def hot_items_late_aware(pv: DataFrame, work: str, side_path: str | None = None,
                         size_us: int = HOUR, slide_us: int = 5 * MINUTE, n: int = 3) -> DataFrame:
    """Top items per sliding window counting only rows that arrived while the
    window was open (zero delay bound); late (seq, window_end) pairs go aside.

    A row counts in a window when the largest earlier ``ts`` is below the
    window's end. Only windows with a start above ``seen - size`` qualify, so
    each row is expanded to its still-open windows only, after pane
    pre-aggregation. The tagged rows are written once to ``work``; both
    outputs are read from there, so the ordered scan runs once.
    """
    scanned = seen_max(pv, "seq", "ts", "_seen")
    pane = align_down(micros("ts"), slide_us)
    lowest = pane - F.lit(size_us - slide_us)
    first_open = align_down(F.col("_seen") - F.lit(size_us), slide_us) + F.lit(slide_us)
    lo = F.when(F.col("_seen").isNull(), lowest).otherwise(F.greatest(lowest, first_open))
    scanned.select("seq", "item_id", pane.alias("_pane"), lo.alias("_lo"), lowest.alias("_lowest")) \
        .write.mode("overwrite").parquet(work)
    staged = pv.sparkSession.read.parquet(work)
    if side_path:
        late = staged.where(F.col("_lo") > F.col("_lowest")).select(
            "seq",
            F.explode(F.sequence(
                F.col("_lowest"), F.least(F.col("_lo") - F.lit(slide_us), F.col("_pane")), F.lit(slide_us)
            )).alias("_s"),
        ).select("seq", from_micros(F.col("_s") + F.lit(size_us)).alias("window_end"))
        late.write.mode("overwrite").parquet(side_path)
    spans = staged.where(F.col("_lo") <= F.col("_pane")).groupBy("item_id", "_lo", F.col("_pane").alias("_hi")) \
        .agg(F.count(F.lit(1)).alias("_n"))
    return top_n_of_spans(spans, "item_id", size_us, slide_us, n)


def hot_items_with_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Top three items per sliding window counting only rows that arrived before the window closed."""
    pv = read_table(spark, folder, "user_behavior").where(F.col("behavior") == "pv") \
        .select("seq", "item_id", "ts")
    out = run_dir(spark, "hot-items-late")
    return hot_items_late_aware(pv, f"{out}/tagged", f"{out}/late")


_EPOCH = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"

# DuckDB statements stating what the jobs above return.
CLICK_WATERMARK_AUDIT_SQL = """
WITH m AS (SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
           FROM click_log)
SELECT seq, ts, seen - INTERVAL 5 SECOND - INTERVAL 1 MILLISECOND AS wm,
       coalesce(ts < seen - INTERVAL 5 SECOND - INTERVAL 1 MILLISECOND, false) AS late
FROM m
"""

MERGED_FEED_WATERMARK_SQL = """
WITH u AS (
  SELECT 'click' AS feed, seq, ts, arrival_ts FROM click_log
  UNION ALL SELECT 'sensor', seq, ts, arrival_ts FROM sensor_readings),
m AS (
  SELECT feed, seq, ts,
    max(CASE WHEN feed = 'click' THEN ts END) OVER w AS mc,
    max(CASE WHEN feed = 'sensor' THEN ts END) OVER w AS ms
  FROM u
  WINDOW w AS (ORDER BY arrival_ts, feed, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT feed, seq, ts,
  CASE WHEN mc IS NOT NULL AND ms IS NOT NULL THEN least(mc, ms) - INTERVAL 5 SECOND - INTERVAL 1 MILLISECOND END AS wm
FROM m
"""

SENSOR_LATE_ROUTES_SQL = """
WITH m AS (SELECT seq, sensor_id, ts,
                  max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
           FROM sensor_readings)
SELECT seq, sensor_id, ts,
       CASE WHEN ts < seen - INTERVAL 1 MILLISECOND THEN 'late' ELSE 'main' END AS route
FROM m
"""

_GOOD_KEYED = """
WITH f AS (SELECT seq, string_split(value, ' ') AS f FROM keyed_lines),
g AS (SELECT seq, f[1] AS key, TRY_CAST(f[2] AS BIGINT) * 1000000 AS us FROM f
      WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL),
s AS (SELECT seq, key, us, us - (us % 5000000 + 5000000) % 5000000 AS w,
             max(us) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM g)
"""

KEYED_WINDOW_COUNTS_WITHOUT_LATE_SQL = _GOOD_KEYED + f"""
SELECT key, {_EPOCH} + to_microseconds(w) AS window_start,
       {_EPOCH} + to_microseconds(w + 5000000) AS window_end, count(*) AS cnt
FROM s WHERE seen IS NULL OR seen < w + 5000000
GROUP BY key, w
"""

KEYED_WINDOW_FIRINGS_SQL = _GOOD_KEYED + f""",
c AS (SELECT *, CASE WHEN seen IS NULL OR seen - 5000000 < w + 5000000 THEN 'on_time'
                     WHEN seen - 5000000 < w + 10000000 THEN 'grace' ELSE 'expired' END AS class FROM s),
k AS (SELECT *, count(*) FILTER (WHERE class = 'on_time') OVER (PARTITION BY key, w) AS n_on,
             count(*) FILTER (WHERE class = 'grace') OVER (PARTITION BY key, w ORDER BY seq) AS n_g
      FROM c WHERE class <> 'expired')
SELECT key, {_EPOCH} + to_microseconds(w) AS window_start, {_EPOCH} + to_microseconds(w + 5000000) AS window_end,
       'first' AS firing, CAST(max(n_on) AS BIGINT) AS cnt, CAST(NULL AS BIGINT) AS trigger_seq
FROM k GROUP BY key, w HAVING max(n_on) > 0
UNION ALL
SELECT key, {_EPOCH} + to_microseconds(w), {_EPOCH} + to_microseconds(w + 5000000),
       CASE WHEN n_on = 0 AND n_g = 1 THEN 'first' ELSE 'update' END, CAST(n_on + n_g AS BIGINT), seq
FROM k WHERE class = 'grace'
"""

TOP3_ITEMS_ON_TIME_SQL = f"""
WITH p AS (SELECT seq, item_id, epoch_us(ts) AS us,
                  max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
           FROM user_behavior WHERE behavior = 'pv'),
x AS (SELECT item_id, us - us % 300000000 - i * 300000000 AS s, seen FROM p, range(0, 12) r(i)),
c AS (SELECT s, item_id, count(*) AS cnt FROM x WHERE seen IS NULL OR seen < s + 3600000000 GROUP BY s, item_id)
SELECT {_EPOCH} + to_microseconds(s) AS window_start, {_EPOCH} + to_microseconds(s + 3600000000) AS window_end,
       CAST(rank AS INTEGER) AS rank, item_id, cnt
FROM (SELECT *, row_number() OVER (PARTITION BY s ORDER BY cnt DESC, item_id) AS rank FROM c)
WHERE rank <= 3
"""
