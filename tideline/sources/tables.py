"""Reading the landed feeds as batch tables or as streams.

Every feed is a Parquet table named after the feed inside a folder
(``<folder>/<name>.parquet``). Batch reads rely on Catalyst to prune columns and
push filters into the scan; stream reads use Spark's file source with the
table's fixed schema, so nothing is inferred at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampType()

# Schemas of the landed feeds, fixed so that streams never infer them.
SCHEMAS: dict[str, T.StructType] = {
    "user_behavior": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", TS),
    ]),
    "behavior_lines": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.StringType()),
    ]),
    "click_log": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("theme", T.StringType()),
        T.StructField("ts", TS),
        T.StructField("arrival_ts", TS),
    ]),
    "order_events": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("ts", TS),
    ]),
    "payment_events": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("amount_cents", T.LongType()),
        T.StructField("ts", TS),
    ]),
    "login_events": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("ts", TS),
    ]),
    "sensor_readings": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("temperature", T.IntegerType()),
        T.StructField("ts", TS),
        T.StructField("arrival_ts", TS),
    ]),
    "url_rules": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("rule", T.StringType()),
        T.StructField("ts", TS),
    ]),
    "login_transitions": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("machine", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("next_state", T.StringType()),
        T.StructField("alert", T.BooleanType()),
    ]),
    "slot_auctions": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("price_cents", T.LongType()),
        T.StructField("ts", TS),
    ]),
    "text_lines": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.StringType()),
    ]),
    "keyed_lines": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.StringType()),
    ]),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one feed. Column pruning and filters reach the scan."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def stream_path(path: str) -> str:
    """A path Spark's file stream source accepts for a table.

    The file source watches folders or glob patterns; a table stored as one
    file is named through a pattern that matches exactly that file (or the
    folder of the same name).
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one feed with its fixed schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(table_path(folder, name)))


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Streaming read of every file that lands in ``path``."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
