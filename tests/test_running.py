"""Ordered scans equal their DuckDB statements, also when cut into many blocks."""

import pytest

from tests.compare import assert_same
from tideline.plans import running as r
from tideline.sources.tables import read_table

CASES = [
    (r.running_temperature_sum, r.RUNNING_TEMPERATURE_SUM_SQL),
    (r.running_temperature_average, r.RUNNING_TEMPERATURE_AVERAGE_SQL),
    (r.running_pv_per_user, r.RUNNING_CLICKS_PER_USER_SQL),
    (r.word_count_trace, r.WORD_COUNT_TRACE_SQL),
    (r.user_url_count_changelog, r.USER_URL_COUNT_CHANGELOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_statement(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert assert_same(job(spark, folder), folder, sql) > 0


def test_small_blocks_give_the_same_scan(spark, sf001):
    """Many tiny blocks exercise the carry between blocks."""
    rows = read_table(spark, sf001, "sensor_readings").where("temperature IS NOT NULL")
    s = r.running_sum_per_key(rows.select("seq", "sensor_id", "temperature"), "sensor_id", "seq",
                              "temperature", "running_sum", rows_per_block=50)
    assert_same(s.select("seq", "sensor_id", "running_sum"), sf001, r.RUNNING_TEMPERATURE_SUM_SQL)
    a = r.running_average(rows.select("seq", "temperature"), "seq", "temperature", "running_avg",
                          rows_per_block=300)
    assert_same(a.select("seq", "running_avg"), sf001, r.RUNNING_TEMPERATURE_AVERAGE_SQL)
    clicks = read_table(spark, sf001, "click_log")
    c = r.count_changelog(clicks.select("seq", "user", "url"), "seq", "user", "url", rows_per_block=40)
    assert_same(c, sf001, r.USER_URL_COUNT_CHANGELOG_SQL)
    u = r.running_clicks_per_user(clicks.select("seq", "user"), "seq", "user", rows_per_block=200)
    assert_same(u, sf001, r.RUNNING_CLICKS_PER_USER_SQL)
