"""Ingest jobs for raw line feeds: parse, validate, quarantine, write.

Good rows go to a typed Parquet table and bad lines, with their ``seq`` and
text, to a quarantine folder. The two outputs are written by two scans of
the input instead of caching the parsed lines: the parse is cheap column
code, and re-reading one string column costs less than materialising the
whole parsed feed a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.timeseries import SECOND
from tideline.operators.topk import top_n_per_sliding_window
from tideline.operators.windows import tumbling_counts
from tideline.plans.behavior import SLIDE, TOP, WINDOW
from tideline.session import run_dir
from tideline.sources.lines import (
    BEHAVIOR_COLUMNS,
    KEYED_COLUMNS,
    parse_behavior_lines,
    parse_keyed_lines,
    read_text_lines,
)
from tideline.sources.tables import read_table, table_path


def write_parsed(parsed: DataFrame, columns: list[str], table: str, quarantine: str) -> None:
    """Write good rows (typed) and bad lines (seq, value) to their folders, which must be new."""
    parsed.where(~F.coalesce("ok", F.lit(False))).select("seq", "value").write.parquet(quarantine)
    parsed.where("ok").select(*columns).write.parquet(table)


def behavior_lines(spark: SparkSession, folder: str, text_files: str | None) -> DataFrame:
    """The behaviour line feed, or the lines of CSV text files where a path of some is given."""
    return read_table(spark, folder, "behavior_lines") if text_files is None else read_text_lines(spark, text_files)


def ingest_behavior_csv(spark: SparkSession, folder: str, out: str | None = None,
                        lines: str | None = None) -> DataFrame:
    """Typed behaviour rows from the raw CSV line feed; bad lines are quarantined.

    ``lines`` names text files to read instead of the feed. The rows are written to
    ``out/table`` and the bad lines to ``out/quarantine``, both new."""
    out = out or run_dir(spark, "behavior-ingest")
    parsed = parse_behavior_lines(behavior_lines(spark, folder, lines))
    write_parsed(parsed, BEHAVIOR_COLUMNS, f"{out}/table", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/table")


def ingest_keyed_files(
    spark: SparkSession, lines_path: str, table: str, quarantine: str
) -> DataFrame:
    parsed = parse_keyed_lines(spark.read.parquet(lines_path))
    write_parsed(parsed, KEYED_COLUMNS, table, quarantine)
    return spark.read.parquet(table)


def ingest_keyed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed, timestamped rows from ``<key> <epoch seconds>`` lines; bad lines quarantined."""
    out = run_dir(spark, "keyed-ingest")
    return ingest_keyed_files(
        spark, table_path(folder, "keyed_lines"), f"{out}/table", f"{out}/quarantine"
    )


def keyed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Good rows of the keyed line feed (seq, key, ts), parsed on the fly."""
    parsed = parse_keyed_lines(read_table(spark, folder, "keyed_lines"))
    return parsed.where("ok").select(*KEYED_COLUMNS)


def keyed_tumbling_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per key in 5-second event-time windows; every good row counts."""
    counts = tumbling_counts(keyed_rows(spark, folder), "ts", 5 * SECOND, ["key"])
    return counts.select("key", "window_start", "window_end", "cnt")


def hot_items_csv_job(spark: SparkSession, folder: str, out: str | None = None,
                      lines: str | None = None) -> DataFrame:
    """Top three items per sliding window from raw CSV lines, with bad lines quarantined.

    Every line is validated; items are ranked per 1-hour window sliding by 5 minutes over good
    ``pv`` lines. ``lines`` names text files to read instead of the feed. The ranking is written to
    ``out/ranking`` and the bad lines to ``out/quarantine``, both new."""
    out = out or run_dir(spark, "hot-items-csv")
    parsed = parse_behavior_lines(behavior_lines(spark, folder, lines))
    parsed.where(~F.coalesce("ok", F.lit(False))).select("seq", "value").write.parquet(f"{out}/quarantine")
    pv = parsed.where(F.col("ok") & (F.col("behavior") == "pv")).select("item_id", "ts")
    ranked = top_n_per_sliding_window(pv, "ts", "item_id", WINDOW, SLIDE, TOP)
    ranked.write.parquet(f"{out}/ranking")
    return spark.read.parquet(f"{out}/ranking")


_EPOCH = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"

# DuckDB statements stating what the jobs above return.
GOOD_BEHAVIOR_LINES_SQL = f"""
WITH f AS (SELECT seq, string_split(value, ',') AS f FROM behavior_lines)
SELECT seq, f[1] AS user_id, f[2] AS item_id, f[3] AS category_id, f[4] AS behavior,
       {_EPOCH} + to_microseconds(TRY_CAST(f[5] AS BIGINT) * 1000000) AS ts
FROM f
WHERE len(f) >= 5 AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
"""

GOOD_KEYED_LINES_SQL = f"""
WITH f AS (SELECT seq, string_split(value, ' ') AS f FROM keyed_lines)
SELECT seq, f[1] AS key, {_EPOCH} + to_microseconds(TRY_CAST(f[2] AS BIGINT) * 1000000) AS ts
FROM f
WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
"""

KEYED_FIVE_SECOND_COUNTS_SQL = f"""
WITH g AS ({GOOD_KEYED_LINES_SQL})
SELECT key, {_EPOCH} + to_microseconds(w) AS window_start,
       {_EPOCH} + to_microseconds(w + 5000000) AS window_end, count(*) AS cnt
FROM (SELECT key, epoch_us(ts) - (epoch_us(ts) % 5000000 + 5000000) % 5000000 AS w FROM g)
GROUP BY key, w
"""

TOP3_ITEMS_FROM_CSV_LINES_SQL = f"""
WITH g AS ({GOOD_BEHAVIOR_LINES_SQL}),
pane AS (SELECT item_id, epoch_us(ts) - (epoch_us(ts) % 300000000 + 300000000) % 300000000 AS pane_us
         FROM g WHERE behavior = 'pv'),
counts AS (
  SELECT pane_us - i * 300000000 AS s, item_id, count(*) AS cnt
  FROM pane, range(0, 12) r(i) GROUP BY ALL)
SELECT {_EPOCH} + to_microseconds(s) AS window_start,
       {_EPOCH} + to_microseconds(s + 3600000000) AS window_end,
       CAST(rank AS INTEGER) AS rank, item_id, cnt
FROM (SELECT *, row_number() OVER (PARTITION BY s ORDER BY cnt DESC, item_id) AS rank FROM counts)
WHERE rank <= 3
"""
