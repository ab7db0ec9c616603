"""Column expressions for event time: epoch alignment, windows and formatting.

All window arithmetic is done on microseconds since the epoch, so windows
are aligned to the epoch (hence to the UTC hour) whatever the session time
zone is, and nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1
MILLISECOND = 1_000
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(col_of(ts))


def align_down(us: Column, step_us: int) -> Column:
    """Largest multiple of ``step_us`` not above ``us`` (also for negative times)."""
    return us - F.pmod(us, F.lit(step_us))


def from_micros(us: Column) -> Column:
    return F.timestamp_micros(us)


def shift(ts: str | Column, delta_us: int) -> Column:
    """``ts`` moved by a fixed number of microseconds."""
    return F.timestamp_micros(micros(ts) + F.lit(delta_us))


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Epoch seconds (64-bit) to a timestamp; null when out of Spark's range."""
    limit = 9_223_372_036_854  # largest whole second a microsecond timestamp holds
    return F.when(
        seconds.between(-limit, limit), F.timestamp_micros(seconds * F.lit(SECOND))
    )


def utc_text(ts: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` of a timestamp in UTC, whatever the session
    zone: the date comes from whole days since the epoch (zone-free) and the
    time of day from the remaining microseconds."""
    us = micros(ts)
    day_us = align_down(us, DAY)
    date = F.date_format(F.date_from_unix_date((day_us / F.lit(DAY)).cast("int")), "yyyy-MM-dd")
    rest = us - day_us
    return F.format_string(
        "%s %02d:%02d:%02d.%03d",
        date,
        (rest / F.lit(HOUR)).cast("int"),
        (F.pmod(rest, F.lit(HOUR)) / F.lit(MINUTE)).cast("int"),
        (F.pmod(rest, F.lit(MINUTE)) / F.lit(SECOND)).cast("int"),
        (F.pmod(rest, F.lit(SECOND)) / F.lit(MILLISECOND)).cast("int"),
    )
