"""Tumbling event-time windows aligned to UTC hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.functions.time import hour_start


def hourly_counts(events: DataFrame, key: str, time_col: str, out: str = "count") -> DataFrame:
    """Count per key and hour ``[start, start + 1 hour)``, named ``window_start``;
    rows without a time are skipped and empty windows are absent.

    A grouped count is combined map-side before the shuffle, so hot keys cost
    one partial row per task.
    """
    return (
        events.where(F.col(time_col).isNotNull())
        .groupBy(F.col(key), hour_start(F.col(time_col)).alias("window_start"))
        .agg(F.count(F.lit(1)).alias(out))
    )


DAY_SECONDS = 86400
# Columns of a kept window table.
WINDOW_COLUMNS = "site string, window_start timestamp, count bigint, window_day bigint"


def window_day(ts: Column) -> Column:
    """Days since the epoch (UTC) of a timestamp: the partition column of kept
    window tables, so that range lookups read only the days they need."""
    return F.floor(F.unix_seconds(ts) / F.lit(DAY_SECONDS))


def with_window_day(table: DataFrame) -> DataFrame:
    """Add the ``window_day`` partition column to a window table."""
    return table.withColumn("window_day", window_day(F.col("window_start")))


def fetch_range(table: DataFrame, key: str, value: str, start, end) -> DataFrame:
    """Rows of a kept window table for one key whose ``window_start`` lies in
    ``[start, end]``, both bounds included. A ``window_day`` partition column,
    when present, prunes the scan to the days of the range."""
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    cond = (F.col(key) == F.lit(value)) & (F.col("window_start") >= lo) & (F.col("window_start") <= hi)
    if "window_day" in table.columns:
        cond = cond & (F.col("window_day") >= window_day(lo)) & (F.col("window_day") <= window_day(hi))
    return table.where(cond)
