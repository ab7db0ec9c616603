"""Running Structured Streaming jobs: triggers, checkpoints and result tables.

Every job writes through a checkpointed sink, so a stopped job resumes where
it left off. ``catch_up=True`` processes what is available and stops
(``availableNow``); otherwise the job runs on a processing-time trigger.

Result tables that are updated in place (counts per key) are kept as a log
of per-batch updates, each batch written to a folder named after its batch
id. The table's current content is the newest row per key across batches, so
a batch that is replayed and written twice changes nothing.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideline.session import task_partitions
from tideline.sources.sinks import latest_per_key


def start(
    writer_df: DataFrame,
    checkpoint: str,
    *,
    output_mode: str = "append",
    fmt: str | None = None,
    path: str | None = None,
    for_each_batch: Callable[[DataFrame, int], None] | None = None,
    catch_up: bool = True,
    every: str = "10 seconds",
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a checkpointed streaming query.

    Stateful streams keep one state-store partition per shuffle partition
    for the life of the checkpoint, and adaptive execution cannot merge
    them. ``state_partitions`` sets that number for this query only; on a
    local master it defaults to the number of cores, elsewhere the
    session's ``spark.sql.shuffle.partitions`` is kept.
    """
    spark = writer_df.sparkSession
    if state_partitions is None and spark.sparkContext.master.startswith("local"):
        state_partitions = task_partitions(spark)
    w = writer_df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if catch_up else w.trigger(processingTime=every)
    if for_each_batch is not None:
        w = w.foreachBatch(for_each_batch)
    elif fmt:
        w = w.format(fmt)
        if path:
            w = w.option("path", path)
    if not state_partitions:
        return w.start()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return w.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a catch-up query to finish, surfacing its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def batch_folder_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function adding each batch to ``path/batch=<id>``, for :func:`current_table`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{path}/batch={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows written by :func:`batch_folder_writer` (empty if none yet)."""
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def current_table(updates: DataFrame, keys: Sequence[str], batch_col: str = "batch") -> DataFrame:
    """The newest row per key of an update log written batch by batch."""
    cols = [c for c in updates.columns if c != batch_col]
    newest = latest_per_key(updates.select(*cols, F.col(batch_col)), keys, [batch_col])
    return newest.select(*cols)


def run_live(query: StreamingQuery, settle_seconds: float) -> StreamingQuery:
    """Let a processing-time query take in the available input, keep it
    running ``settle_seconds`` longer so wall-clock timers can fire, then stop.

    However long the input takes, all of it is read before the query stops:
    it is taken to be consumed once a trigger after some input reads no new
    rows (or two triggers read none at all).
    """
    while query.isActive:
        rows = [p["numInputRows"] for p in query.recentProgress]
        if (any(rows) and rows[-1] == 0) or (len(rows) >= 2 and not any(rows)):
            break
        time.sleep(0.5)
    time.sleep(settle_seconds)
    query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query
