"""UTC window, hour and day expressions. They use epoch arithmetic and are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

MINUTE_MS = 60_000
WINDOW_MS = 5 * MINUTE_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def floor_ms(epoch_ms: Column, size_ms: int) -> Column:
    """Round epoch milliseconds down to a multiple of ``size_ms``, including for times before 1970."""
    return epoch_ms - F.pmod(epoch_ms, F.lit(size_ms))


def window_end_ms(timestamp: str | Column, size_ms: int = WINDOW_MS) -> Column:
    """Return the first window boundary strictly after the timestamp, in epoch milliseconds."""
    return floor_ms(F.unix_millis(timestamp), size_ms) + size_ms


def utc_hour(timestamp: str | Column) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return F.timestamp_millis(floor_ms(F.unix_millis(timestamp), HOUR_MS))


def utc_day(timestamp: str | Column) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / (DAY_MS // 1000)).cast("int")
    )


def event_time() -> Column:
    """Return a status's event time, falling back to its arrival time if the source timestamp is null."""
    return F.coalesce("ts", "received_at")


def previous_day_count(count_col: str, of: str, day_col: str = "post_day") -> Column:
    """Return the previous calendar day's ``count_col`` for the same key in column ``of``, or 0 if there is no row.

    The input must have one row per key and day, so each window partition is bounded by the number of days.
    """
    window_spec = Window.partitionBy(of).orderBy(day_col)
    is_consecutive_day = F.datediff(day_col, F.lag(day_col).over(window_spec)) == 1
    return F.when(is_consecutive_day, F.lag(count_col).over(window_spec)).otherwise(0)
