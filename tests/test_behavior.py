import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tideline.plans import behavior as b

CASES = [
    (b.sliding_item_counts, b.SLIDING_ITEM_VIEW_COUNTS_SQL),
    (b.sliding_user_counts, b.SLIDING_USER_ACTION_COUNTS_SQL),
    (b.hot_items_top3, b.TOP3_ITEMS_PER_SLIDING_WINDOW_SQL),
    (b.category_hot_top3, b.TOP3_CATEGORIES_PER_SLIDING_WINDOW_SQL),
    (b.hot_items_report, b.HOT_ITEMS_LEADERBOARD_SQL),
    (b.hot_items_sql_top3, b.TOP3_ITEMS_ROW_NUM_SQL),
    (b.unique_visitors_hourly, b.HOURLY_UNIQUE_VIEWERS_SQL),
    (b.hourly_shop_metrics, b.HOURLY_SHOP_METRICS_SQL),
    (b.user_hot_top3, b.TOP3_USERS_PER_SLIDING_WINDOW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_statement(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert assert_same(job(spark, folder), folder, sql) > 0


def test_sliding_counts_sum_to_twelve_per_row(spark, sf001):
    counts = b.sliding_item_counts(spark, sf001)
    pv = b.page_views(spark, sf001).count()
    assert counts.agg(F.sum("cnt")).first()[0] == 12 * pv


def test_approx_unique_visitors_within_three_percent(spark, sf001):
    exact = b.unique_visitors_hourly(spark, sf001)
    est = b.unique_visitors_hourly_approx(spark, sf001)
    joined = exact.join(est, ["window_start", "window_end"], "full_outer")
    bad = joined.where(
        F.col("uv").isNull() | F.col("uv_estimate").isNull()
        | (F.abs(F.col("uv_estimate") - F.col("uv")) > 0.03 * F.col("uv"))
        | (F.col("uv_estimate") < 0)
    )
    assert bad.count() == 0


def test_rank_one_has_most_views(spark, sf001):
    top = b.hot_items_top3(spark, sf001)
    best = b.sliding_item_counts(spark, sf001).groupBy("window_start").agg(F.max("cnt").alias("m"))
    r1 = top.where("rank = 1").join(best, "window_start")
    assert r1.where("cnt != m").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pruned_top3_equals_duckdb_statement(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same(b.hot_items_top3(spark, folder, prune=True), folder, b.TOP3_ITEMS_PER_SLIDING_WINDOW_SQL)
    assert_same(b.category_hot_top3(spark, folder, prune=True), folder, b.TOP3_CATEGORIES_PER_SLIDING_WINDOW_SQL)


def test_report_and_windows_do_not_depend_on_session_zone(spark, sf001):
    want = sorted(map(tuple, b.hot_items_report(spark, sf001).select(F.unix_micros("window_end"), "report").collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = sorted(map(tuple, b.hot_items_report(spark, sf001).select(F.unix_micros("window_end"), "report").collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == want


def test_sketches_of_partial_inputs_merge_into_the_whole(spark, sf001):
    from tideline.functions.timeseries import HOUR
    from tideline.operators.distinct import merge_sketches, window_sketches

    pv = b.page_views(spark, sf001).select("seq", "user_id", "ts")
    whole = window_sketches(pv, "ts", HOUR, "user_id")
    halves = window_sketches(pv.where(F.pmod("seq", F.lit(2)) == 0), "ts", HOUR, "user_id").unionByName(
        window_sketches(pv.where(F.pmod("seq", F.lit(2)) == 1), "ts", HOUR, "user_id"))
    merged = merge_sketches(halves, ["_w"])
    def estimates(df):
        return {r["_w"]: r["e"] for r in df.select("_w", F.hll_sketch_estimate("sketch").alias("e")).collect()}

    assert estimates(merged) == estimates(whole) and len(estimates(whole)) > 0


def test_steady_items_win_windows_without_leading_a_pane(spark):
    from tideline.operators.topk import top_n_per_sliding_window

    # Every pane of 10 has three leaders of its own with 3 views; "a" to "d" have 1 or 2 in each.
    rows = [(f"{pane}-{i}", pane * 10 + i) for pane in range(8) for i in range(3) for _ in range(3)]
    rows += [(item, pane * 10) for pane in range(8) for item, n in zip("abcd", (2, 2, 1, 1)) for _ in range(n)]
    rows += [("alone", 500), (None, 500), ("alone", 510)]
    views = spark.createDataFrame(rows, "item string, at long").select("item", F.timestamp_micros("at").alias("ts"))
    pruned, whole = (
        sorted(map(repr, top_n_per_sliding_window(views, "ts", "item", 40, 10, 3, prune).collect()))
        for prune in (True, False))
    assert pruned == whole and any("'a', cnt=8" in row for row in pruned) and any("item=None" in row for row in pruned)
