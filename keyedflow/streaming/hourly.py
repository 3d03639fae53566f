"""Hourly counts that follow their topic: new files only cost the days they touch.

The events counted so far are kept as a narrow table by day. A copy of a record has the event time of
the record, so all copies meet in one day, and a day can be counted anew without the others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.operators.windows import hourly_counts, window_day, with_window_day
from keyedflow.streaming.sinks import BATCH, write_batch

DAY = "window_day"


def hourly_updater(table_path: str, events_path: str, key: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function for events with ``key``, ``event_time`` and the columns that tell records apart.

    It adds them to ``events_path`` and rewrites the days they fall on in ``table_path``, which has ``key``,
    ``window_start``, ``count`` and ``window_day``. A replayed batch replaces its events and counts its days
    again, so nothing counts twice and no event is too late."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            dated = batch.withColumn(DAY, window_day(F.col("event_time")))
            days = [r[DAY] for r in dated.select(DAY).distinct().collect()]
            if not days:
                return
            write_batch(dated, events_path, batch_id, DAY)
            columns = f"{', '.join(f'`{c.name}` {c.dataType.simpleString()}' for c in dated.schema)}, {BATCH} bigint"
            touched = spark.read.schema(columns).parquet(events_path).where(F.col(DAY).isin(days)).drop(BATCH, DAY).distinct()
            counts = with_window_day(hourly_counts(touched, key, "event_time"))
            counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(table_path)
        finally:
            batch.unpersist()

    return write
