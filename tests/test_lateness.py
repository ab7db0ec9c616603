"""Watermark audits and late-data splits equal their DuckDB statements."""

import pytest

from tests.compare import assert_same
from tideline.plans import lateness as lt

CASES = [
    (lt.event_time_progress, lt.CLICK_WATERMARK_AUDIT_SQL),
    (lt.merged_progress, lt.MERGED_FEED_WATERMARK_SQL),
    (lt.late_row_split, lt.SENSOR_LATE_ROUTES_SQL),
    (lt.window_late_split, lt.KEYED_WINDOW_COUNTS_WITHOUT_LATE_SQL),
    (lt.allowed_lateness, lt.KEYED_WINDOW_FIRINGS_SQL),
    (lt.hot_items_with_late_rows, lt.TOP3_ITEMS_ON_TIME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_statement(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert assert_same(job(spark, folder), folder, sql) > 0
