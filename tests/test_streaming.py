"""Streaming jobs: final result tables, parity with the batch jobs, restarts."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, spark_rows
from tideline.plans import behavior, clicks, ingest, text
from tideline.sources.tables import SCHEMAS, read_table, stream_folder
from tideline.streaming import jobs

TABLE_CASES = [
    (jobs.click_archive_stream, jobs.CLICK_ARCHIVE_SQL),
    (jobs.behavior_landing_stream, ingest.GOOD_BEHAVIOR_LINES_SQL),
    (jobs.word_count_stream, text.WORD_COUNTS_SQL),
    (jobs.user_url_count_stream, jobs.USER_URL_COUNTS_SQL),
    (jobs.dynamic_rule_filter_stream, clicks.RULE_FILTERED_CLICKS_SQL),
    (jobs.interval_join_stream, behavior.BUY_VIEW_PAIRS_SQL),
]


@pytest.mark.parametrize("job,sql", TABLE_CASES, ids=[c[0].__name__ for c in TABLE_CASES])
def test_final_table(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


def _same_rows(a, b):
    ga = spark_rows(a).sort_values(list(a.columns)).reset_index(drop=True)
    gb = spark_rows(b).sort_values(list(b.columns)).reset_index(drop=True)
    assert len(ga) == len(gb) > 0
    assert ga.equals(gb)


def _closed(df, spark, folder, table="user_behavior"):
    top = read_table(spark, folder, table).agg(F.max("ts")).first()[0]
    return df.where(F.col("window_end") <= F.lit(top))


def test_hot_items_stream_emits_closed_windows_once(spark, sf001):
    streamed = jobs.hot_items_stream(spark, sf001)
    assert streamed.groupBy("window_end", "rank").count().where("count > 1").count() == 0
    _same_rows(streamed, _closed(behavior.hot_items_top3(spark, sf001), spark, sf001))


def test_unique_visitors_stream_matches_batch(spark, sf001):
    streamed = jobs.unique_visitors_stream(spark, sf001)
    _same_rows(streamed, _closed(behavior.unique_visitors_hourly(spark, sf001), spark, sf001))


def test_keyed_window_stream_matches_batch(spark, sf001):
    streamed = jobs.keyed_window_count_stream(spark, sf001)
    top = ingest.keyed_rows(spark, sf001).agg(F.max(F.unix_micros("ts"))).first()[0]
    batch = ingest.keyed_tumbling_counts(spark, sf001).where(F.unix_micros("window_end") <= F.lit(top))
    _same_rows(streamed, batch)


def _land(spark, source, folder, parts):
    """Split a feed into ``parts`` files by seq range, as if they had landed one by one."""
    bounds = source.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        part = source.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        path = f"{folder}/staged/part-{i}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_landing_ingest_resumes_without_loss_or_duplicates(spark, sf001):
    work = tempfile.mkdtemp(prefix="landing-test-")
    source = read_table(spark, sf001, "behavior_lines")
    staged = _land(spark, source, work, 4)
    landing = f"{work}/landing"
    import glob
    import os
    import shutil

    os.makedirs(landing)

    def arrive(i):
        for f in glob.glob(f"{staged[i]}/*.parquet"):
            target = f"{landing}/part-{i}.parquet"
            shutil.copy(f, target)
            os.utime(target, (1_000_000 + i * 60, 1_000_000 + i * 60))

    arrive(0)
    arrive(1)
    lines = stream_folder(spark, landing, SCHEMAS["behavior_lines"], max_files_per_trigger=1)
    first = jobs.landing_ingest(spark, lines, f"{work}/out").count()
    arrive(2)
    arrive(3)
    lines = stream_folder(spark, landing, SCHEMAS["behavior_lines"], max_files_per_trigger=1)
    final = jobs.landing_ingest(spark, lines, f"{work}/out")
    assert 0 < first < final.count()
    assert_same(final, sf001, ingest.GOOD_BEHAVIOR_LINES_SQL)
    quarantined = spark.read.parquet(f"{work}/out/quarantine")
    assert quarantined.count() + final.count() == source.count()


def test_archive_resumes_exactly_once(spark, sf001):
    work = tempfile.mkdtemp(prefix="archive-test-")
    source = read_table(spark, sf001, "click_log")
    staged = _land(spark, source, work, 3)
    import glob
    import os
    import shutil

    landing = f"{work}/landing"
    os.makedirs(landing)
    for i in range(2):
        for f in glob.glob(f"{staged[i]}/*.parquet"):
            shutil.copy(f, f"{landing}/part-{i}.parquet")
    rows = stream_folder(spark, landing, SCHEMAS["click_log"], max_files_per_trigger=1)
    jobs.archive_stream(spark, rows, f"{work}/out")
    for f in glob.glob(f"{staged[2]}/*.parquet"):
        shutil.copy(f, f"{landing}/part-2.parquet")
    rows = stream_folder(spark, landing, SCHEMAS["click_log"], max_files_per_trigger=1)
    out = jobs.archive_stream(spark, rows, f"{work}/out")
    assert_same(out.select("seq", "user", "url", "theme", "ts", "arrival_ts"), sf001, jobs.CLICK_ARCHIVE_SQL)


def test_hot_items_stream_over_several_batches(spark, sf001):
    import glob
    import os
    import shutil

    work = tempfile.mkdtemp(prefix="hot-stream-test-")
    source = read_table(spark, sf001, "user_behavior")
    staged = _land(spark, source, work, 4)
    landing = f"{work}/landing"
    os.makedirs(landing)
    for i, part in enumerate(staged):
        for f in glob.glob(f"{part}/*.parquet"):
            target = f"{landing}/part-{i}.parquet"
            shutil.copy(f, target)
            os.utime(target, (1_000_000 + i * 60, 1_000_000 + i * 60))  # files land in seq order
    rows = stream_folder(spark, landing, SCHEMAS["user_behavior"], max_files_per_trigger=1)
    pv = rows.where(F.col("behavior") == "pv").select("item_id", "ts")
    streamed = jobs.hot_items_stream_of(pv, f"{work}/out", delay_us=3 * 86_400_000_000)
    assert streamed.groupBy("window_end", "rank").count().where("count > 1").count() == 0
    top = source.agg(F.max(F.unix_micros("ts"))).first()[0]
    closed_end = (top - 3 * 86_400_000_000) // 300_000_000 * 300_000_000
    batch = behavior.hot_items_top3(spark, sf001).where(F.unix_micros("window_end") <= F.lit(closed_end))
    _same_rows(streamed, batch)


def test_hourly_url_stream_matches_batch_for_closed_hours(spark, sf001):
    streamed = jobs.user_hourly_url_counts_stream(spark, sf001)
    _same_rows(streamed, _closed(clicks.user_hourly_url_counts(spark, sf001), spark, sf001, "click_log"))


def test_sensor_mean_stream_matches_batch_for_closed_windows(spark, sf001):
    from tideline.plans import sensors

    streamed = jobs.sensor_window_mean_stream(spark, sf001)
    batch = _closed(sensors.sensor_window_mean(spark, sf001), spark, sf001, "sensor_readings")
    cols = ["sensor_id", "window_start", "window_end", "readings"]
    _same_rows(streamed.select(*cols), batch.select(*cols))
    diff = streamed.join(batch, cols).where(
        F.abs(F.coalesce(streamed.mean_temperature - batch.mean_temperature, F.lit(0.0))) > 1e-9)
    assert diff.count() == 0


def test_followup_stream_fires_due_followups(spark, sf001):
    from tideline.plans import sensors

    streamed = jobs.event_time_followups_stream(spark, sf001)
    top = read_table(spark, sf001, "sensor_readings").agg(F.max(F.unix_micros("ts"))).first()[0]
    batch = sensors.event_time_followups(spark, sf001).where(F.unix_micros("fire_ts") <= F.lit(top))
    _same_rows(streamed, batch)


def test_live_acks_and_followups(spark, sf001):
    out = jobs.arrival_followups_stream(spark, sf001, settle_seconds=11.0)
    acks = out.where("kind = 'ack'")
    assert acks.count() == read_table(spark, sf001, "click_log").count()
    assert acks.select("seq").distinct().count() == acks.count()
    followups = out.where("kind = 'followup'")
    assert followups.count() > 0
    assert followups.groupBy("user", "at_ts").count().where("count > 1").count() == 0
