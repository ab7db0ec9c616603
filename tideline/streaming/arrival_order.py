"""Streams that judge every row by the rows before it, however the input is cut into batches.

A stream's own watermark moves only between batches, and rows behind it disappear. Here a
batch is scanned in order of arrival, starting from the largest event time of the batches
before it, which is stored with each batch. Every write is keyed by the batch's number and
follows from what the batch before stored, so a repeated batch writes the same again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.timeseries import MILLISECOND, SECOND, align_down, from_micros, micros
from tideline.operators.scan import running
from tideline.streaming.runner import read_batches, run, start

COUNT_SCHEMA = "key string, w bigint, cnt bigint, late_rows bigint, batch int"
ROUTE_SCHEMA = "seq bigint, sensor_id string, ts timestamp, batch int, route string"


class Marks:
    """The largest event time (µs) of each feed after each batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def before(self, batch_id: int) -> dict[str, int]:
        if batch_id == 0:
            return {}
        return dict(self.spark.read.parquet(f"{self.path}/batch={batch_id - 1}").collect())

    def keep(self, batch_id: int, marks: dict[str, int], rows: DataFrame) -> None:
        """Store the marks raised by ``rows`` (``feed``, ``us``)."""
        for feed, latest in rows.groupBy("feed").agg(F.max("us")).where("max(us) IS NOT NULL").collect():
            marks[feed] = max(latest, marks.get(feed, latest))
        self.spark.createDataFrame(list(marks.items()), "feed string, us bigint").coalesce(1) \
            .write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")


def with_marks(rows: DataFrame, order: list[Column], block_source: Column, feeds: list[str], marks: dict[str, int]) -> DataFrame:
    """``rows`` (``feed``, ``us``) with ``mark_0``, ``mark_1``, ...: each feed's largest ``us`` before the row in
    ``order``, earlier batches included."""
    seen = {f"mark_{i}": ("max", F.when(F.col("feed") == feed, F.col("us"))) for i, feed in enumerate(feeds)}
    scanned = running(rows, [], order, block_source, seen, inclusive=False)
    return scanned.withColumns({f"mark_{i}": F.greatest(f"mark_{i}", F.lit(marks[feed]))
                                for i, feed in enumerate(feeds) if feed in marks})


def late_rows_of(readings: DataFrame, out: str) -> DataFrame:
    """Sensor readings (``seq, sensor_id, ts``) on a stream, each written under its route: ``late`` if its time
    lies behind that of a reading before it, else ``main``."""
    marks = Marks(readings.sparkSession, f"{out}/marks")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("seq", "sensor_id", "ts", micros("ts").alias("us"), F.lit("all").alias("feed")).persist()
        before = marks.before(batch_id)
        judged = with_marks(rows, [F.col("seq")], F.col("seq"), ["all"], before)
        late = F.col("us") < F.col("mark_0") - F.lit(MILLISECOND)
        judged.select("seq", "sensor_id", "ts", F.when(late, "late").otherwise("main").alias("route")) \
            .write.mode("overwrite").partitionBy("route").parquet(f"{out}/table/batch={batch_id}")
        marks.keep(batch_id, before, rows)
        rows.unpersist()

    run(start(readings, f"{out}/_checkpoint", for_each_batch=write))
    return read_batches(readings.sparkSession, f"{out}/table", ROUTE_SCHEMA).select("seq", "sensor_id", "ts", "route")


def window_late_counts_of(keyed: DataFrame, out: str, size_us: int = 5 * SECOND) -> DataFrame:
    """Rows on time and late rows per key and window of a stream of ``key, seq, ts``.

    A row is late if a row before it, of any key, had reached the end of its window. Late rows also go
    to ``out/late``. Returns the counts of all batches so far."""
    marks = Marks(keyed.sparkSession, f"{out}/marks")

    def write(batch: DataFrame, batch_id: int) -> None:
        before = marks.before(batch_id)
        rows = batch.select("key", "seq", "ts", micros("ts").alias("us"), F.lit("all").alias("feed"))
        w = align_down(F.col("us"), size_us)
        judged = with_marks(rows, [F.col("seq")], F.col("seq"), ["all"], before).select(
            "key", "seq", "ts", "us", "feed", w.alias("w"),
            F.coalesce(F.col("mark_0") >= w + F.lit(size_us), F.lit(False)).alias("late")).persist()
        judged.where("late").select("seq", "key", "ts").write.mode("overwrite").parquet(f"{out}/late/batch={batch_id}")
        judged.groupBy("key", "w").agg(F.count_if(~F.col("late")).alias("cnt"), F.count_if("late").alias("late_rows")) \
            .write.mode("overwrite").parquet(f"{out}/counts/batch={batch_id}")
        marks.keep(batch_id, before, judged)
        judged.unpersist()

    run(start(keyed, f"{out}/_checkpoint", for_each_batch=write))
    counts = read_batches(keyed.sparkSession, f"{out}/counts", COUNT_SCHEMA).groupBy("key", "w").agg(
        F.sum("cnt").alias("cnt"), F.sum("late_rows").alias("late_rows"))
    return counts.select("key", from_micros(F.col("w")).alias("window_start"),
                         from_micros(F.col("w") + F.lit(size_us)).alias("window_end"), "cnt", "late_rows")


def merged_counts_of(feeds: dict[str, DataFrame], out: str, size_us: int = 5 * SECOND) -> DataFrame:
    """Rows on time and late rows per window of several streams (``seq, ts, arrival_ts``) taken together.

    Rows are merged by arrival, then feed name, then ``seq``. The slowest feed governs: a window closes
    when every feed has reached its end, so one feed alone never closes any. As the streams are
    read at their own pace, a row waits (in ``out/waiting``) until every feed has arrived that far; each feed must
    arrive in order of time. Returns ``window_start``, ``window_end`` and for each feed its counts ``<feed>``
    and ``late_<feed>`` after all input, waiting rows included. Late rows are in ``out/late``.
    """
    names = sorted(feeds)
    spark = feeds[names[0]].sparkSession
    marks, arrivals = Marks(spark, f"{out}/marks"), Marks(spark, f"{out}/arrivals")
    row_schema = "feed string, seq bigint, us bigint, arrival bigint"

    def judged(rows: DataFrame, before: dict[str, int]) -> DataFrame:
        scanned = with_marks(rows, [F.col("arrival"), F.col("feed"), F.col("seq")], F.col("arrival"), names, before)
        seen = [F.col(f"mark_{i}") for i in range(len(names))]
        slowest = F.when(~F.exists(F.array(*seen), lambda m: m.isNull()), F.array_min(F.array(*seen)))
        w = align_down(F.col("us"), size_us)
        return scanned.select("feed", "seq", "us", w.alias("w"), F.coalesce(slowest >= w + F.lit(size_us), F.lit(False)).alias("late"))

    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy("w").agg(*[
            F.count_if((F.col("feed") == name) & (F.col("late") == late)).alias(("late_" if late else "") + name)
            for late in (False, True) for name in names])

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id:
            batch = batch.unionByName(spark.read.schema(row_schema).parquet(f"{out}/waiting/batch={batch_id - 1}"))
        rows = batch.persist()
        arrived, before = arrivals.before(batch_id), marks.before(batch_id)
        arrivals.keep(batch_id, arrived, rows.select("feed", F.col("arrival").alias("us")))
        border = min(arrived.values()) if len(arrived) == len(names) else None
        ready = F.lit(False) if border is None else F.col("arrival") < border
        rows.where(~ready).write.mode("overwrite").parquet(f"{out}/waiting/batch={batch_id}")
        done = judged(rows.where(ready), before).persist()
        done.where("late").select("feed", "seq").write.mode("overwrite").parquet(f"{out}/late/batch={batch_id}")
        counted(done).write.mode("overwrite").parquet(f"{out}/counts/batch={batch_id}")
        marks.keep(batch_id, before, done)
        done.unpersist()
        rows.unpersist()

    merged = None
    for name in names:
        part = feeds[name].select(F.lit(name).alias("feed"), "seq", micros("ts").alias("us"), micros("arrival_ts").alias("arrival"))
        merged = part if merged is None else merged.unionByName(part)
    run(start(merged, f"{out}/_checkpoint", for_each_batch=write))

    columns = [*names, *(f"late_{n}" for n in names)]
    counts = read_batches(spark, f"{out}/counts", ", ".join(f"{c} bigint" for c in ["w", *columns])).select("w", *columns)
    waiting = read_batches(spark, f"{out}/waiting", row_schema + ", batch int")
    last = waiting.agg(F.max("batch")).first()[0]
    if last is not None:
        rest = judged(waiting.where(F.col("batch") == last).drop("batch"), marks.before(last + 1)).persist()
        rest.where("late").select("feed", "seq").write.mode("overwrite").parquet(f"{out}/late/batch={last + 1}")
        counts = counts.unionByName(counted(rest))
    return counts.groupBy("w").agg(*[F.sum(c).alias(c) for c in columns]).select(
        from_micros(F.col("w")).alias("window_start"), from_micros(F.col("w") + F.lit(size_us)).alias("window_end"), *columns)


# DuckDB statements stating what the jobs return after all input.
MERGED_COUNTS_SQL = """
WITH m AS (SELECT 'click' AS feed, seq, ts, arrival_ts FROM click_log
           UNION ALL SELECT 'sensor', seq, ts, arrival_ts FROM sensor_readings),
s AS (SELECT *, max(ts) FILTER (feed = 'click') OVER w AS a, max(ts) FILTER (feed = 'sensor') OVER w AS b,
             epoch_us(ts) - epoch_us(ts) % 5000000 AS us
      FROM m WINDOW w AS (ORDER BY arrival_ts, feed, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
j AS (SELECT *, coalesce(CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN epoch_us(least(a, b)) >= us + 5000000 END,
                         false) AS late FROM s)
SELECT make_timestamptz(us) AS window_start, make_timestamptz(us + 5000000) AS window_end,
       count(*) FILTER (feed = 'click' AND NOT late) AS clicks, count(*) FILTER (feed = 'sensor' AND NOT late) AS readings,
       count(*) FILTER (feed = 'click' AND late) AS late_clicks, count(*) FILTER (feed = 'sensor' AND late) AS late_readings
FROM j GROUP BY us
"""
