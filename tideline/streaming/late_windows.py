"""Streaming windows that judge late rows themselves.

A stream's own watermark drops a row before anyone sees it, even if longer
windows around it are still open. Here the progress of event time is stored
with each micro-batch instead: a row is late for exactly those windows that
earlier batches had finished, and what is late is written out, not lost.

Every write is keyed by the batch id and follows from what the batch before
stored, so a batch that is repeated after a failure writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.timeseries import HOUR, MINUTE, SECOND, align_down, from_micros, micros
from tideline.operators.scan import join_null_safe
from tideline.operators.topk import top_n_of_spans
from tideline.streaming.runner import read_batches, run, start

RANKED_SCHEMA = "window_start timestamp, window_end timestamp, rank int, item_id string, cnt bigint"
FIRING_SCHEMA = ("key string, window_start timestamp, window_end timestamp, firing string, cnt bigint, "
                 "trigger_seq bigint")


class BatchLog:
    """Partial counts of a stream, one folder for each batch.

    Each batch also stores which batches still have rows for open windows, with
    the latest event time of each. Later batches read only those, however long the
    job has run. The latest time of all is always among them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def before(self, batch_id: int) -> dict[int, int]:
        """Batches before this one that open windows need, and the latest event time (µs) of each."""
        if batch_id == 0:
            return {}
        return dict(self.spark.read.parquet(f"{self.path}/needed/batch={batch_id - 1}").collect())

    def add(self, batch_id: int, counts: DataFrame) -> dict[int, int]:
        """Store a batch's counts (with their latest event time, ``last_us``); returns its entry, if it has rows."""
        counts.write.mode("overwrite").parquet(f"{self.path}/counts/batch={batch_id}")
        last = self.read([batch_id]).agg(F.max("last_us")).first()[0]
        return {} if last is None else {batch_id: last}

    def read(self, batches) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path}/counts/batch={b}" for b in batches])

    def keep(self, batch_id: int, needed: dict[int, int]) -> None:
        """Finish a batch, naming the batches that later ones need."""
        self.spark.createDataFrame(list(needed.items()), "batch bigint, last_us bigint").coalesce(1) \
            .write.mode("overwrite").parquet(f"{self.path}/needed/batch={batch_id}")


def hot_items_stream_of(pv: DataFrame, out: str, delay_us: int = 0, n: int = 3,
                        size_us: int = HOUR, slide_us: int = 5 * MINUTE) -> DataFrame:
    """Streaming top-``n`` items per 1-hour window sliding by 5 minutes.

    A window is ranked once, by the batch that takes event time ``delay_us`` past
    its end. A view that comes late still counts in all of its windows that no
    earlier batch has ranked; ``out/late`` tells how many windows missed how many
    views. Views are counted per item and 5-minute pane before they are spread over
    windows. Rows without a time are left out.
    """
    spark = pv.sparkSession
    log = BatchLog(spark, f"{out}/panes")
    reach = size_us - slide_us

    def first_open(latest: dict[int, int]) -> int | None:
        """Start of the first window that has not ended."""
        return ((max(latest.values()) - delay_us - size_us) // slide_us + 1) * slide_us if latest else None

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = log.before(batch_id)
        opened = first_open(latest)
        lowest = F.col("pane") - F.lit(reach)
        panes = batch.where(F.col("ts").isNotNull()).groupBy(
            "item_id", align_down(micros("ts"), slide_us).alias("pane")).agg(
            F.count(F.lit(1)).alias("n"), F.max(micros("ts")).alias("last_us"))
        latest |= log.add(batch_id, panes.withColumn(
            "first_start", lowest if opened is None else F.greatest(lowest, F.lit(opened))))
        if not latest:
            return log.keep(batch_id, latest)
        if opened is not None:
            missed = (F.least(F.col("first_start"), F.col("pane") + F.lit(slide_us)) - lowest) / F.lit(slide_us)
            log.read([batch_id]).where(F.col("first_start") > lowest).select(
                "item_id", from_micros(F.col("pane")).alias("pane_start"), "n",
                missed.cast("int").alias("windows_missed"),
            ).write.mode("overwrite").parquet(f"{out}/late/batch={batch_id}")
        still_open = first_open(latest)
        if still_open != opened:
            low = F.col("first_start") if opened is None else F.greatest("first_start", F.lit(opened))
            high = F.least(F.col("pane"), F.lit(still_open - slide_us))
            ending = log.read(latest).select("item_id", low.alias("_lo"), high.alias("_hi"), F.col("n").alias("_n")) \
                .where("_lo <= _hi")
            top_n_of_spans(ending, "item_id", size_us, slide_us, n).write.mode("overwrite").parquet(
                f"{out}/ranked/batch={batch_id}")
        log.keep(batch_id, {b: last for b, last in latest.items() if last >= still_open})

    run(start(pv, f"{out}/_checkpoint", for_each_batch=write))
    rows = read_batches(spark, f"{out}/ranked", RANKED_SCHEMA + ", batch int")
    return rows.select("window_start", "window_end", "rank", "item_id", "cnt")


def window_firings_stream_of(rows: DataFrame, out: str, size_us: int = 5 * SECOND, bound_us: int = 5 * SECOND,
                             grace_us: int = 5 * SECOND) -> DataFrame:
    """Counts per key and window that are corrected for late rows on a stream.

    Takes ``key, seq, ts``. A window fires (``first``) in the batch that takes event
    time ``bound_us`` past its end. Each row that comes after that, in a later batch
    and within the grace period, fires it again (``update``; ``first`` if the window
    was empty until then). Rows beyond the grace period go to ``out/expired``: every
    row is either counted or found there.
    """
    spark = rows.sparkSession
    log = BatchLog(spark, f"{out}/counts")
    window = ["key", "w"]

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = log.before(batch_id)
        before = max(latest.values()) - bound_us if latest else None
        end = F.col("w") + F.lit(size_us)
        route = F.lit("on_time") if before is None else F.when(end > F.lit(before), "on_time").when(
            end + F.lit(grace_us) > F.lit(before), "grace").otherwise("expired")
        staged = batch.where(F.col("ts").isNotNull()).withColumn("w", align_down(micros("ts"), size_us)) \
            .withColumn("route", route).persist()
        staged.where("route = 'expired'").select("key", "seq", "ts").write.mode("overwrite") \
            .parquet(f"{out}/expired/batch={batch_id}")
        counted = staged.where("route <> 'expired'").groupBy(*window).agg(
            F.count(F.lit(1)).alias("n"), F.max(micros("ts")).alias("last_us"))
        earlier = dict(latest)
        # Rows that only expired never move time on, so leaving them out of the log changes no progress.
        latest |= log.add(batch_id, counted)
        if latest:
            progress = max(latest.values()) - bound_us
            ended = end <= F.lit(progress)
            if before is not None:
                ended &= end > F.lit(before)
            firings = log.read(latest).where(ended).groupBy(*window).agg(F.sum("n").alias("cnt")).select(
                *window, F.lit("first").alias("firing"), "cnt", F.lit(None).cast("bigint").alias("trigger_seq"))
            if earlier:
                stored = log.read(earlier).where(end <= F.lit(before)).groupBy(*window).agg(F.sum("n").alias("stored"))
                nth = F.expr("row_number() OVER (PARTITION BY key, w ORDER BY seq)")
                late = join_null_safe(staged.where("route = 'grace'").select(*window, "seq", nth.alias("nth")),
                                      stored, window)
                cnt = F.coalesce("stored", F.lit(0)) + F.col("nth")
                firings = firings.unionByName(late.select(
                    *window, F.when(cnt == 1, "first").otherwise("update").alias("firing"), cnt.alias("cnt"),
                    F.col("seq").alias("trigger_seq")))
            firings.select("key", from_micros(F.col("w")).alias("window_start"), from_micros(end).alias("window_end"),
                           "firing", "cnt", "trigger_seq").write.mode("overwrite").parquet(
                f"{out}/table/batch={batch_id}")
            latest = {b: last for b, last in latest.items() if last >= progress - grace_us - size_us}
        log.keep(batch_id, latest)
        staged.unpersist()

    run(start(rows, f"{out}/_checkpoint", for_each_batch=write))
    return read_batches(spark, f"{out}/table", FIRING_SCHEMA + ", batch int").drop("batch")
