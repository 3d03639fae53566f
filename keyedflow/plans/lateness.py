"""How late records arrive, to choose how long a stream should wait for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.time import FIRST_MILLI, LAST_MILLI, time_bucket
from keyedflow.operators.running import GREATEST, running
from keyedflow.plans import TIME_BUCKET_SECONDS, accounts, clicks
from keyedflow.sources.topics import RECORD_ID, TOPIC_NAMES, read_topic

HOUR_MILLIS = 3_600_000


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """``topic``, record id and time, and event time in milliseconds of all records that have one in the
    years 1 to 9999 (copies still present)."""
    millis = {
        clicks.TOPIC: clicks.events(spark, data_dir, ["event_time"]).withColumn("event_ms", F.unix_millis("event_time")),
        accounts.VIEWS: accounts.view_fields(read_topic(spark, data_dir, accounts.VIEWS)).withColumnRenamed("time_ms", "event_ms"),
        accounts.CHANGES: accounts.change_fields(read_topic(spark, data_dir, accounts.CHANGES)).withColumnRenamed("time_ms", "event_ms"),
    }
    rows = None
    for table, records in millis.items():
        own = records.select(F.lit(TOPIC_NAMES[table]).alias("topic"), "timestamp", *RECORD_ID, "event_ms")
        rows = own if rows is None else rows.union(own)
    return rows.where(F.col("event_ms").between(FIRST_MILLI, LAST_MILLI))


def stream_lateness(spark: SparkSession, data_dir: str, bucket_seconds: int = TIME_BUCKET_SECONDS) -> DataFrame:
    """Records per topic and whole hours that they arrive behind the latest event time seen
    before them. A lateness limit of H hours loses no record of fewer than H hours."""
    rows = running(
        event_times(spark, data_dir),
        keys=["topic"],
        order=["timestamp", *RECORD_ID],
        bucket=time_bucket(F.col("timestamp"), bucket_seconds),
        results={"latest_ms": (GREATEST, F.col("event_ms"))},
        copy_cols=["timestamp", *RECORD_ID],
    )
    behind = F.floor((F.col("latest_ms") - F.col("event_ms")) / HOUR_MILLIS)
    return rows.groupBy("topic", behind.alias("hours_behind")).agg(F.count(F.lit(1)).alias("records"))
