"""Writing a table in random order to equally large shards, without a global sort.

A two-pass external shuffle. The first pass scatters the records by a seeded
hash into buckets small enough for a task's memory and stores them. The second pass
permutes each bucket: its places are numbers, which Spark's ``shuffle`` (a
Fisher-Yates shuffle) puts in random order, and each record moves to the place drawn
for it. Read one bucket after the other, the records form one random order, which is
dealt out to the shards in turn.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.common import written

BUCKET_BYTES = 32 << 20


def shuffle_into_shards(records: DataFrame, shards: int, record_bytes: Column, seed: int = 0,
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``records`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (its place
    there, gapless from 0); columns of these names are replaced.

    Shard sizes differ by one record at most. ``record_bytes`` estimates a
    record's size (null: 0) and sets the number of buckets; one record may be larger
    than a bucket, but must fit in a task's memory. The scatter hashes all columns, so
    a hot value in one column is spread. Rows equal in every column would share a
    bucket; if they would fill a good part of one, they are spread by where they are read.
    Columns may hold anything but maps. Without records nothing is returned. Unless such
    equal rows abound, the same rows and seed give the same shards whatever the input's partitions are.
    """
    records = records.drop("shard", "slot")
    columns = [records[c] for c in records.columns]
    total, rows = records.agg(F.sum(record_bytes), F.count(F.lit(1))).first()
    buckets = max(1, math.ceil((total or 0) / bucket_bytes))
    hashed = records.select(F.xxhash64(F.lit(seed), *columns).alias("hash"), F.struct(*columns).alias("record"))
    # At most four hashes for each bucket are this frequent.
    abundant = hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") > max(1, rows // (4 * buckets))).select("hash", F.lit(True).alias("spread"))
    if buckets > 1:
        hashed = hashed.join(F.broadcast(abundant), "hash", "left")
        place = F.when(F.col("spread"), F.monotonically_increasing_id())
    else:
        place = F.lit(None).cast("bigint")
    scattered = written(hashed.select(
        F.pmod(F.xxhash64("hash", place), F.lit(buckets)).alias("bucket"), "hash", "record"), "scattered-records")

    sizes = scattered.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    places = written(sizes.withColumn("start", F.coalesce(before, F.lit(0))).repartition("bucket").select(
        "bucket", "start", F.shuffle(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1), seed).alias("places")),
        "shuffled-places")
    in_bucket = F.row_number().over(Window.partitionBy("bucket").orderBy("hash", F.xxhash64("record")))
    position = F.col("start") + F.get("places", F.col("at") - 1)
    return scattered.withColumn("at", in_bucket).join(places, "bucket").select(
        "record.*", (position % shards).cast("int").alias("shard"), F.floor(position / shards).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder ``shard=N`` under ``path``, in slot order.

    Each shard is cut into as many files as its size asks for; file names sort in slot order."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot") \
        .write.partitionBy("shard").parquet(path)
