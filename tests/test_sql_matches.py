"""Each job equals its DuckDB statement on the sample feeds and the odd feeds."""

import pytest

from tests.compare import assert_same
from tideline.plans import behavior, clicks, ingest, orders, sensors, text

CASES = [
    (behavior.buy_view_interval_join, behavior.BUY_VIEW_PAIRS_SQL),
    (clicks.filter_mary_clicks, clicks.MARY_CLICKS_SQL),
    (clicks.theme_repeat, clicks.THEME_COPIES_SQL),
    (clicks.click_stream_view, clicks.CLICK_VIEW_SQL),
    (clicks.user_hourly_url_counts, clicks.HOURLY_USER_URL_COUNTS_SQL),
    (clicks.click_arrival_window_counts, clicks.ARRIVAL_WINDOW_COUNTS_SQL),
    (clicks.arrival_followups, clicks.ARRIVAL_FOLLOWUPS_SQL),
    (clicks.dynamic_rule_filter, clicks.RULE_FILTERED_CLICKS_SQL),
    (sensors.temperature_pairs, sensors.TEMPERATURE_PAIRS_SQL),
    (sensors.sensor_window_mean, sensors.TEN_SECOND_MEAN_SQL),
    (sensors.sensor_window_extremes, sensors.MINUTE_MAX_READINGS_SQL),
    (sensors.event_time_followups, sensors.SENSOR_FOLLOWUPS_SQL),
    (orders.order_payment_union, orders.ORDER_PAYMENT_UNION_SQL),
    (orders.order_payment_connect, orders.ORDER_PAYMENT_CONNECT_SQL),
    (orders.order_payment_history_join, orders.ORDER_PAYMENT_PAIRS_SQL),
    (orders.order_payment_window_join, orders.SAME_WINDOW_ORDER_PAYMENT_PAIRS_SQL),
    (ingest.ingest_behavior_csv, ingest.GOOD_BEHAVIOR_LINES_SQL),
    (ingest.ingest_keyed_lines, ingest.GOOD_KEYED_LINES_SQL),
    (ingest.keyed_tumbling_counts, ingest.KEYED_FIVE_SECOND_COUNTS_SQL),
    (ingest.hot_items_csv_job, ingest.TOP3_ITEMS_FROM_CSV_LINES_SQL),
    (text.word_count, text.WORD_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_statement(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert assert_same(job(spark, folder), folder, sql) > 0


def test_temperature_squares_report_tasks(spark, sf001):
    from pyspark.sql import functions as F

    from tideline.plans.sensors import temperature_squares

    out = temperature_squares(spark, sf001)
    assert out.where(F.col("task") < 0).count() == 0
    assert_same(out.select("seq", "squared"), sf001,
                "SELECT seq, CAST(temperature AS BIGINT) * temperature AS squared FROM sensor_readings")


def test_shards_are_even_and_keep_every_row(spark, data_root):
    from pyspark.sql import functions as F

    from tideline.plans.clicks import CLICK_COLUMNS, shard_click_output

    for scale in ("sf0.01", "odd"):
        folder = f"{data_root}/{scale}"
        out = shard_click_output(spark, folder, n=4)
        assert_same(out.select(*CLICK_COLUMNS), folder,
                    "SELECT seq, user, url, theme, ts, arrival_ts FROM click_log")
        sizes = [r["count"] for r in out.groupBy("shard").count().collect()]
        mean = sum(sizes) / 4
        assert len(sizes) == 4 and all(abs(s - mean) <= 0.05 * mean for s in sizes)
        assert out.where((F.col("shard") < 0) | (F.col("shard") >= 4)).count() == 0
