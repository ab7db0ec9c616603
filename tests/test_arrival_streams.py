"""Streams judged row by row: any cut into batches gives the result of the whole input at once."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, spark_rows
from tideline.plans import ingest, lateness
from tideline.sources.tables import SCHEMAS, read_table, stream_folder
from tideline.streaming import jobs
from tideline.streaming.arrival_order import MERGED_COUNTS_SQL, late_rows_of, merged_counts_of, window_late_counts_of


def cut(spark, data, name, folder, parts, seed, n=1500, shuffled=False):
    """The first ``n`` rows of a feed as a stream of ``parts`` batches of uneven size."""
    import os

    pick, table = random.Random(seed), pq.read_table(f"{data}/{name}.parquet").slice(0, n)
    if shuffled:
        table = table.take(pick.sample(range(len(table)), len(table)))
    borders = [0, *sorted(pick.sample(range(1, len(table)), parts - 1)), len(table)]
    os.makedirs(folder)
    for i, (a, b) in enumerate(zip(borders, borders[1:])):
        pq.write_table(table.slice(a, b - a), f"{folder}/part-{i}.parquet")
        os.utime(f"{folder}/part-{i}.parquet", (1_000_000 + 60 * i, 1_000_000 + 60 * i))
    return stream_folder(spark, str(folder), SCHEMAS[name], max_files_per_trigger=1), spark.read.schema(
        SCHEMAS[name]).parquet(str(folder))


def same(a, b):
    a, b = (spark_rows(x).sort_values(list(x.columns)).reset_index(drop=True) for x in (a, b))
    assert len(a) == len(b) > 0 and a.equals(b[list(a.columns)])


def test_late_rows_do_not_depend_on_the_batches(spark, sf001, tmp_path):
    stream, rows = cut(spark, sf001, "sensor_readings", tmp_path / "in", 4, 1)
    audited = lateness.event_time_audit(rows, "seq", "ts", 0)
    want = audited.select("seq", "sensor_id", "ts", F.when(F.col("late"), "late").otherwise("main").alias("route"))
    assert 0 < want.where("route = 'late'").count() < want.count()
    same(late_rows_of(stream, str(tmp_path / "out")), want)


def test_late_row_stream_equals_the_batch_job(spark, sf001):
    same(jobs.late_row_split_stream(spark, sf001), lateness.late_row_split(spark, sf001))


def test_late_window_counts_do_not_depend_on_the_batches(spark, sf001, tmp_path):
    stream, _ = cut(spark, sf001, "keyed_lines", tmp_path / "in", 5, 2, n=10**6)
    parsed = ingest.parse_keyed_lines(stream).where("ok").select("key", "seq", "ts")
    got = window_late_counts_of(parsed, str(tmp_path / "out"))
    same(got, jobs.window_late_split_stream(spark, sf001))
    same(got.where("cnt > 0").drop("late_rows"), lateness.window_late_split(spark, sf001))
    assert got.agg(F.sum(F.col("cnt") + F.col("late_rows"))).first()[0] == ingest.keyed_rows(spark, sf001).count()
    assert spark.read.parquet(f"{tmp_path}/out/late").count() == got.agg(F.sum("late_rows")).first()[0] > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merged_feeds_equal_their_statement(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert assert_same(jobs.merged_feed_counts_stream(spark, folder), folder, MERGED_COUNTS_SQL) > 0


def test_merged_feeds_read_at_different_pace(spark, sf001, tmp_path):
    clicks, _ = cut(spark, sf001, "click_log", tmp_path / "clicks", 2, 3, n=10**6)
    readings, _ = cut(spark, sf001, "sensor_readings", tmp_path / "readings", 5, 4, n=10**6)
    got = merged_counts_of({"click": clicks, "sensor": readings}, str(tmp_path / "out"))
    names = {"clicks": "click", "readings": "sensor", "late_clicks": "late_click", "late_readings": "late_sensor"}
    same(got, jobs.merged_feed_counts_stream(spark, sf001).withColumnsRenamed(names))
    assert spark.read.parquet(f"{tmp_path}/out/late").count() == got.agg(F.sum(F.col("late_click") + F.col("late_sensor"))).first()[0]


def test_one_feed_alone_closes_no_window(spark, sf001, tmp_path):
    clicks, rows = cut(spark, sf001, "click_log", tmp_path / "clicks", 2, 5)
    silent = stream_folder(spark, str(tmp_path / "clicks"), SCHEMAS["click_log"]).where("false")
    got = merged_counts_of({"click": clicks, "none": silent}, str(tmp_path / "out"))
    assert got.agg(F.sum("click"), F.sum("late_click")).first() == (rows.count(), 0)


def test_reconciled_history_of_the_whole_feeds(spark, sf001):
    got = jobs.reconcile_history_stream(spark, sf001)
    created = read_table(spark, sf001, "order_events").where("event_type = 'create'").select("order_id", "ts").distinct()
    assert got.where("order_seq IS NOT NULL").count() == created.count()
