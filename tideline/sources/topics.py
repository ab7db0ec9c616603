"""Kafka topics: publishing lines and consuming them in a consumer group.

Spark's Kafka connector must be on the classpath (``spark-sql-kafka-0-10``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def messages(lines: DataFrame, value: str = "value") -> DataFrame:
    """One message without a key for each row, whose value is the text exactly as stored."""
    return lines.select(F.lit(None).cast("binary").alias("key"), F.col(value).cast("string").alias("value"))


def publish_lines(lines: DataFrame, servers: str, topic: str, options: Mapping[str, str] | None = None) -> None:
    """Publish every row's ``value`` to ``topic``; ``options`` are further settings of the producer."""
    messages(lines).write.format("kafka").options(**(options or {})) \
        .option("kafka.bootstrap.servers", servers).option("topic", topic).save()


def consume_lines(spark: SparkSession, servers: str, topic: str, group: str | None = None,
                  starting: str = "latest", options: Mapping[str, str] | None = None) -> DataFrame:
    """A stream of the topic's message values as ``value`` strings.

    ``starting`` says where a job without a checkpoint begins: ``latest`` (new messages only)
    or ``earliest``. Later runs go on from their checkpoint.
    """
    reader = spark.readStream.format("kafka").options(**(options or {})) \
        .option("kafka.bootstrap.servers", servers).option("subscribe", topic).option("startingOffsets", starting)
    if group:
        reader = reader.option("kafka.group.id", group)
    return reader.load().select(F.col("value").cast("string").alias("value"))
