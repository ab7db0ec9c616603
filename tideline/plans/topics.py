"""Hot items over a message topic: publish raw behaviour lines, consume them
in a consumer group, parse and rank the most viewed items per sliding window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.sources.lines import parse_behavior_lines
from tideline.sources.tables import read_table
from tideline.sources.topics import consume_lines, publish_lines
from tideline.streaming.late_windows import hot_items_stream_of

TOPIC = "user_behavior"


def publish_behavior_lines(spark: SparkSession, folder: str, servers: str, topic: str = TOPIC) -> None:
    """Publish every raw line, exactly as stored, as a keyless message."""
    publish_lines(read_table(spark, folder, "behavior_lines"), servers, topic)


def hot_items_of_lines(lines: DataFrame, out: str) -> DataFrame:
    """Rank items per window over a stream of behaviour lines (``value``); only good ``pv`` lines count."""
    parsed = parse_behavior_lines(lines)
    return hot_items_stream_of(parsed.where(F.col("ok") & (F.col("behavior") == "pv")).select("item_id", "ts"), out)


def hot_items_from_topic(spark: SparkSession, servers: str, out: str, topic: str = TOPIC,
                         group: str = "hot-items", starting: str = "latest") -> DataFrame:
    """Consume behaviour lines from Kafka and rank items per window; ``out`` keeps results and progress."""
    return hot_items_of_lines(consume_lines(spark, servers, topic, group, starting), out)
