"""Continuous forms of the feed jobs, on Structured Streaming.

Each job reads a feed as a stream, keeps its state in Spark's state store,
writes through a checkpointed sink and, run with ``catch_up=True``, returns
the sink's content once everything available has been processed. Windows
are emitted once, when the watermark passes their end; a window still open
at the end of the input stays in state until more data moves time on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.parsing import java_space_tokens
from tideline.operators.asof import rule_filter
from tideline.session import run_dir
from tideline.sources.lines import BEHAVIOR_COLUMNS, KEYED_COLUMNS, parse_behavior_lines, parse_keyed_lines, stream_text_lines
from tideline.sources.sinks import JdbcTarget, RedisHash, read_jdbc, upsert_jdbc, write_hash
from tideline.sources.tables import read_table, stream_table
from tideline.streaming.arrival_order import late_rows_of, merged_counts_of, window_late_counts_of
from tideline.streaming.in_order import failure_alerts_stream_of, pay_outcomes_stream_of, reconcile_stream_of
from tideline.streaming.late_windows import hot_items_stream_of, window_firings_stream_of
from tideline.streaming.reconciliation import reconcile_history_of
from tideline.streaming.runner import (
    batch_folder_writer,
    current_table,
    read_batches,
    run,
    start,
)


def hot_items_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The hot-items ranking as a continuous job with a zero delay bound."""
    pv = stream_table(spark, folder, "user_behavior").where(F.col("behavior") == "pv").select("item_id", "ts")
    return hot_items_stream_of(pv, run_dir(spark, "hot-items-stream"))


def unique_visitors_stream(spark: SparkSession, folder: str, delay: str = "0 seconds") -> DataFrame:
    """Hourly distinct viewers, each hour emitted once when it closes."""
    out = run_dir(spark, "uv-stream")
    pv = stream_table(spark, folder, "user_behavior").where(F.col("behavior") == "pv")
    firsts = (
        pv.select("user_id", "ts")
        .withWatermark("ts", delay)
        .withColumn("w", F.window("ts", "1 hour"))
        .dropDuplicates(["w", "user_id"])
    )
    counts = firsts.groupBy("w").agg(F.count(F.lit(1)).alias("uv")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "uv"
    )
    run(start(counts, f"{out}/_checkpoint", fmt="parquet", path=f"{out}/table"))
    schema = "window_start timestamp, window_end timestamp, uv bigint"
    return read_batches(spark, f"{out}/table", schema)


def keyed_window_count_stream(spark: SparkSession, folder: str, delay: str = "0 seconds") -> DataFrame:
    """Counts per key and 5-second window over socket-style lines, emitted on close."""
    out = run_dir(spark, "keyed-stream")
    lines = stream_table(spark, folder, "keyed_lines")
    rows = parse_keyed_lines(lines).where("ok").select(*KEYED_COLUMNS)
    counts = (
        rows.withWatermark("ts", delay)
        .groupBy(F.window("ts", "5 seconds").alias("w"), "key")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt")
    )
    run(start(counts, f"{out}/_checkpoint", fmt="parquet", path=f"{out}/table"))
    schema = "key string, window_start timestamp, window_end timestamp, cnt bigint"
    return read_batches(spark, f"{out}/table", schema)


def interval_join_stream(spark: SparkSession, folder: str, delay: str = "10 minutes") -> DataFrame:
    """Purchases paired with the same user's views from 10 minutes before to
    5 minutes after, as a stream-stream join; the watermarks on both sides
    bound the join state."""
    out = run_dir(spark, "interval-stream")
    buys = stream_table(spark, folder, "user_behavior").where(F.col("behavior") == "buy").select(
        F.col("user_id").alias("buy_user"), F.col("seq").alias("buy_seq"), F.col("ts").alias("buy_ts"),
        F.col("item_id").alias("buy_item_id"),
    ).withWatermark("buy_ts", delay)
    views = stream_table(spark, folder, "user_behavior").where(F.col("behavior") == "pv").select(
        F.col("user_id").alias("view_user"), F.col("seq").alias("view_seq"), F.col("ts").alias("view_ts"),
        F.col("item_id").alias("view_item_id"),
    ).withWatermark("view_ts", delay)
    cond = (
        (F.col("buy_user") == F.col("view_user"))
        & (F.col("view_ts") >= F.col("buy_ts") - F.expr("INTERVAL 10 MINUTES"))
        & (F.col("view_ts") <= F.col("buy_ts") + F.expr("INTERVAL 5 MINUTES"))
    )
    pairs = buys.join(views, cond, "inner").select(
        F.col("buy_user").alias("user_id"), "buy_seq", "buy_ts", "buy_item_id", "view_seq", "view_ts", "view_item_id"
    )
    run(start(pairs, f"{out}/_checkpoint", fmt="parquet", path=f"{out}/table"))
    schema = ("user_id string, buy_seq bigint, buy_ts timestamp, buy_item_id string, "
              "view_seq bigint, view_ts timestamp, view_item_id string")
    return read_batches(spark, f"{out}/table", schema)


def word_count_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Word counts kept as a result table updated batch by batch.

    ``out`` keeps the table and the progress; a later run with the same one goes on from there."""
    out = out or run_dir(spark, "word-stream")
    lines = stream_table(spark, folder, "text_lines")
    words = lines.select(F.explode(java_space_tokens(F.col("value"))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    run(start(counts, f"{out}/_checkpoint", output_mode="update",
              for_each_batch=batch_folder_writer(f"{out}/updates")))
    updates = read_batches(spark, f"{out}/updates", "word string, cnt bigint, batch int")
    return current_table(updates, ["word"]).select("word", "cnt")


def archive_stream(spark: SparkSession, source: DataFrame, out: str, catch_up: bool = True,
                   every: str = "10 seconds") -> DataFrame:
    """Copy a stream into a folder exactly once per row.

    The file sink commits each batch in its own log, so files of a batch that
    failed half-way are never read, and a restarted job resumes from the
    checkpoint.
    """
    q = start(source, f"{out}/_checkpoint", fmt="parquet", path=f"{out}/table", catch_up=catch_up, every=every)
    if catch_up:
        run(q)
    return spark.read.schema(source.schema).parquet(f"{out}/table")


def click_archive_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The click feed copied by a restartable stream into a folder, each row once.

    ``out`` keeps the copy and the progress; a later run with the same one adds what is new."""
    return archive_stream(spark, stream_table(spark, folder, "click_log"), out or run_dir(spark, "click-archive"))


def landing_ingest(spark: SparkSession, lines: DataFrame, out: str, catch_up: bool = True) -> DataFrame:
    """Parse behaviour CSV lines (``seq, value``) landing as files; append good rows to
    ``out/table`` and bad lines to ``out/quarantine``.

    Each output is a stream of its own with a checkpoint beside it, whose file sink commits
    whole batches, so a restart never loses or doubles a line.
    """
    parsed = parse_behavior_lines(lines)
    outputs = {"table": parsed.where("ok").select(*BEHAVIOR_COLUMNS),
               "quarantine": parsed.where(~F.coalesce("ok", F.lit(False))).select("seq", "value")}
    queries = [start(rows, f"{out}/_checkpoint_{name}", fmt="parquet", path=f"{out}/{name}", catch_up=catch_up)
               for name, rows in outputs.items()]
    if catch_up:
        for query in queries:
            run(query)
    return read_batches(spark, f"{out}/table", outputs["table"].schema)


def behavior_landing_stream(spark: SparkSession, folder: str, out: str | None = None,
                            lines: str | None = None) -> DataFrame:
    """Typed behaviour rows ingested continuously from landing CSV line files.

    With ``lines``, the lines come from the text files landing in that folder and have no ``seq``.
    ``out`` keeps the table and the progress; a later run with the same one goes on from there."""
    source = stream_table(spark, folder, "behavior_lines") if lines is None else \
        stream_text_lines(spark, lines).select(F.lit(None).cast("bigint").alias("seq"), "value")
    return landing_ingest(spark, source, out or run_dir(spark, "behavior-landing"))


def dynamic_rule_filter_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks filtered by the rule in force; the rule feed is re-read every batch."""
    out = run_dir(spark, "rule-stream")
    clicks = stream_table(spark, folder, "click_log").select("seq", "user", "url", "ts")

    def write(batch: DataFrame, batch_id: int) -> None:
        rules = read_table(spark, folder, "url_rules")
        passed = rule_filter(batch.where("url IS NOT NULL"), "url", "ts", rules)
        passed.write.mode("overwrite").parquet(f"{out}/table/batch={batch_id}")

    run(start(clicks, f"{out}/_checkpoint", for_each_batch=write))
    schema = "seq bigint, user string, url string, ts timestamp, rule_seq bigint"
    return read_batches(spark, f"{out}/table", schema).select("seq", "user", "url", "ts", "rule_seq")


def latest_temperature_upsert(spark: SparkSession, readings: DataFrame, target: JdbcTarget,
                              checkpoint: str) -> DataFrame:
    """Upsert each sensor's newest non-null temperature (by seq), batch by batch."""
    rows = readings.where(F.col("temperature").isNotNull()).select("sensor_id", "temperature", "seq")

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_jdbc(batch, target, ["sensor_id"], ["seq"])

    run(start(rows, checkpoint, for_each_batch=write))
    return read_jdbc(spark, target).select("sensor_id", F.col("temperature").cast("int"))


def latest_temperature_hash(readings: DataFrame, store: RedisHash | JdbcTarget, checkpoint: str,
                            hash_name: str = "tuple") -> None:
    """Keep each sensor's newest temperature as a field of one key-value hash."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_hash(batch, "sensor_id", "temperature", "seq", store, hash_name)

    run(start(readings.where(F.col("temperature").isNotNull()).select("sensor_id", "temperature", "seq"), checkpoint,
              for_each_batch=write))


def user_url_count_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per-user count of clicks with a URL, kept as a result table updated by
    a changelog: each change retracts the user's old row (``-U``) and adds the
    new one (``+U``). Returns the table after the last batch, the fold of the
    changelog. ``out`` keeps the changelog and the progress for later runs."""
    from tideline.streaming.stateful import url_count_changelog_stream

    out = out or run_dir(spark, "user-url-stream")
    changes = url_count_changelog_stream(stream_table(spark, folder, "click_log"))
    run(start(changes, f"{out}/_checkpoint", fmt="parquet", path=f"{out}/changelog"))
    log = read_batches(spark, f"{out}/changelog", "user string, op string, cnt bigint")
    return fold_changelog(log, ["user"], "cnt")


def fold_changelog(log: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Apply a changelog of ``+I`` / ``-U`` / ``+U`` rows: each key keeps its
    latest inserted or updated value. Counts only grow, so the latest value
    is the largest."""
    added = log.where(F.col("op").isin("+I", "+U"))
    return added.groupBy(*keys).agg(F.max(value).alias(value))


def _catch_up_to_folder(df: DataFrame, out: str, schema: str) -> DataFrame:
    run(start(df, f"{out}/_checkpoint", fmt="parquet", path=f"{out}/table"))
    return read_batches(df.sparkSession, f"{out}/table", schema)


def login_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Login failure alerts on a stream, rows taken in order as event time passes them."""
    return failure_alerts_stream_of(stream_table(spark, folder, "login_events"), run_dir(spark, "login-stream"))


def order_timeout_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Paid and timed-out orders on a stream; timeouts are emitted as event time passes."""
    return pay_outcomes_stream_of(stream_table(spark, folder, "order_events"), run_dir(spark, "order-timeout-stream"))


def reconcile_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Order/payment reconciliation over both feeds read as streams."""
    orders = stream_table(spark, folder, "order_events").where(F.col("event_type") == "create")
    return reconcile_stream_of(orders, stream_table(spark, folder, "payment_events"), run_dir(spark, "reconcile-stream"))


def late_row_split_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor readings on a stream, each tagged late if it lies behind an earlier one, else main."""
    readings = stream_table(spark, folder, "sensor_readings").select("seq", "sensor_id", "ts")
    return late_rows_of(readings, run_dir(spark, "late-stream"))


def window_late_split_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Rows on time and late rows per key and 5-second window on a stream; late rows are also written aside."""
    rows = parse_keyed_lines(stream_table(spark, folder, "keyed_lines")).where("ok").select(*KEYED_COLUMNS)
    return window_late_counts_of(rows, run_dir(spark, "window-late-stream"))


def merged_feed_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and sensor readings per 5-second window on a stream; the slower feed closes a window."""
    feeds = {"click": stream_table(spark, folder, "click_log"), "sensor": stream_table(spark, folder, "sensor_readings")}
    return merged_counts_of(feeds, run_dir(spark, "merged-stream")).select(
        "window_start", "window_end", F.col("click").alias("clicks"), F.col("sensor").alias("readings"),
        F.col("late_click").alias("late_clicks"), F.col("late_sensor").alias("late_readings"))


def reconcile_history_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Order/payment reconciliation on streams over all history; rows delivered again are ignored."""
    return reconcile_history_of(stream_table(spark, folder, "order_events"), stream_table(spark, folder, "payment_events"),
                                run_dir(spark, "reconcile-history"))


def allowed_lateness_stream(spark: SparkSession, folder: str) -> DataFrame:
    """First firings, grace updates and expired rows of 5-second windows on a stream."""
    rows = parse_keyed_lines(stream_table(spark, folder, "keyed_lines")).where("ok").select(*KEYED_COLUMNS)
    return window_firings_stream_of(rows.select("key", "seq", "ts"), run_dir(spark, "lateness-stream"))


def throttled_average_stream(spark: SparkSession, folder: str, settle_seconds: float = 11.0) -> DataFrame:
    """Throttled per-sensor averages with wall-clock timers, run live briefly."""
    from tideline.streaming.runner import run_live
    from tideline.streaming.stateful import throttled_average_live

    out = run_dir(spark, "throttle-stream")
    fired = throttled_average_live(stream_table(spark, folder, "sensor_readings"))
    q = start(fired, f"{out}/_checkpoint", fmt="parquet", path=f"{out}/table", catch_up=False, every="1 second")
    run_live(q, settle_seconds)
    return read_batches(spark, f"{out}/table", "sensor_id string, fire_ts timestamp, avg_temperature double")


def rising_alert_stream(spark: SparkSession, folder: str, settle_seconds: float = 2.5) -> DataFrame:
    """Rise alerts with wall-clock timers, run live briefly."""
    from tideline.streaming.runner import run_live
    from tideline.streaming.stateful import rising_alert_live

    out = run_dir(spark, "rise-stream")
    alerts = rising_alert_live(stream_table(spark, folder, "sensor_readings"))
    q = start(alerts, f"{out}/_checkpoint", fmt="parquet", path=f"{out}/table", catch_up=False, every="1 second")
    run_live(q, settle_seconds)
    return read_batches(spark, f"{out}/table", "sensor_id string, alert_ts timestamp")


def user_hourly_url_counts_stream(spark: SparkSession, folder: str, delay: str = "0 seconds") -> DataFrame:
    """Clicks with a URL per user and hour, as Spark SQL over a streaming view
    with event time; each hour is emitted once, when the watermark passes it,
    so the result only ever grows."""
    from tideline.plans.clicks import HOURLY_URL_COUNT_SQL

    out = run_dir(spark, "hourly-url-stream")
    clicks = stream_table(spark, folder, "click_log").select("user", "url", "ts").withWatermark("ts", delay)
    clicks.createOrReplaceTempView("clicks_stream")
    counts = spark.sql(HOURLY_URL_COUNT_SQL.format(view="clicks_stream"))
    return _catch_up_to_folder(counts, out, "user string, window_end timestamp, cnt bigint")


def sensor_window_mean_stream(spark: SparkSession, folder: str, delay: str = "0 seconds") -> DataFrame:
    """Readings and mean temperature per sensor and 10-second window on a
    stream, from mergeable partial sums; each window is emitted once."""
    out = run_dir(spark, "sensor-mean-stream")
    rows = stream_table(spark, folder, "sensor_readings").withWatermark("ts", delay)
    t = F.col("temperature").cast("bigint")
    agg = rows.groupBy("sensor_id", F.window("ts", "10 seconds").alias("w")).agg(
        F.count(t).alias("readings"), F.sum(t).alias("_sum")
    )
    means = agg.select(
        "sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "readings",
        F.when(F.col("readings") > 0, F.col("_sum") / F.col("readings")).cast("double").alias("mean_temperature"),
    )
    schema = ("sensor_id string, window_start timestamp, window_end timestamp, readings bigint, "
              "mean_temperature double")
    return _catch_up_to_folder(means, out, schema)


def event_time_followups_stream(spark: SparkSession, folder: str, delay_seconds: int = 0,
                                after_seconds: int = 5) -> DataFrame:
    """Follow-ups per sensor some seconds after each reading, fired when event time
    passes them. Equal times merge, and each follow-up is emitted once. The
    watermark runs on follow-up times, which lie ahead of the readings, so it
    is held back by as much."""
    out = run_dir(spark, "followup-stream")
    rows = stream_table(spark, folder, "sensor_readings").select(
        "sensor_id", (F.col("ts") + F.expr(f"INTERVAL {after_seconds} SECONDS")).alias("fire_ts")
    ).withWatermark("fire_ts", f"{delay_seconds + after_seconds} seconds")
    fired = rows.groupBy("sensor_id", "fire_ts").agg(F.count(F.lit(1)).alias("requests")) \
        .select("sensor_id", "fire_ts")
    return _catch_up_to_folder(fired, out, "sensor_id string, fire_ts timestamp")


def arrival_followups_stream(spark: SparkSession, folder: str, settle_seconds: float = 11.0) -> DataFrame:
    """Clicks acknowledged on arrival and per-user follow-ups 10 seconds of
    wall-clock time later, run live briefly."""
    from tideline.streaming.runner import run_live
    from tideline.streaming.stateful import arrival_followups_live

    out = run_dir(spark, "ack-stream")
    events = arrival_followups_live(stream_table(spark, folder, "click_log"))
    q = start(events, f"{out}/_checkpoint", fmt="parquet", path=f"{out}/table", catch_up=False, every="1 second")
    run_live(q, settle_seconds)
    return read_batches(spark, f"{out}/table", "user string, kind string, seq bigint, at_ts timestamp")

# DuckDB statements stating the final content of the result tables above.
CLICK_ARCHIVE_SQL = "SELECT seq, user, url, theme, ts, arrival_ts FROM click_log"

LATEST_TEMPERATURE_SQL = """
SELECT sensor_id, arg_max(temperature, seq) AS temperature
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY sensor_id
"""

LATEST_TEMPERATURE_TEXT_SQL = """
SELECT sensor_id, CAST(arg_max(temperature, seq) AS VARCHAR) AS value
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY sensor_id
"""

USER_URL_COUNTS_SQL = "SELECT user, count(url) AS cnt FROM click_log GROUP BY user"
