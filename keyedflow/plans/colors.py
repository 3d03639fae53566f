"""Jobs over the colors topic: running and final counts per key and per value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.time import time_bucket
from keyedflow.operators.running import running_total
from keyedflow.plans import POSITION_BUCKET, TIME_BUCKET_SECONDS
from keyedflow.sources.sinks import keep_table
from keyedflow.sources.topics import as_text, drop_copies, read_topic

TOPIC = "color_picks"


def color_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_text(read_topic(spark, data_dir, TOPIC))


def count_by_key(spark: SparkSession, data_dir: str, bucket: int = POSITION_BUCKET) -> DataFrame:
    """Running count per record key in offset order (a key's records share a
    partition); null keys skipped."""
    rows = color_records(spark, data_dir).where(F.col("key").isNotNull()).select("partition", "offset", "key")
    counted = running_total(
        rows,
        keys=["key"],
        order=["partition", "offset"],
        bucket=F.floor(F.col("offset") / F.lit(bucket)),
        copy_cols=["partition", "offset"],
    )
    return counted.select("partition", "offset", "key", "count")


def count_by_key_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of records per record key."""
    rows = drop_copies(color_records(spark, data_dir).where(F.col("key").isNotNull()).select("partition", "offset", "key"))
    return rows.groupBy("key").agg(F.count(F.lit(1)).alias("count"))


def count_by_value(spark: SparkSession, data_dir: str, bucket_seconds: int = TIME_BUCKET_SECONDS) -> DataFrame:
    """Running count per value in arrival order (timestamp, partition, offset);
    null values skipped, '' is a value."""
    rows = (
        color_records(spark, data_dir)
        .where(F.col("value").isNotNull())
        .select("partition", "offset", "timestamp", "value")
    )
    counted = running_total(
        rows,
        keys=["value"],
        order=["timestamp", "partition", "offset"],
        bucket=time_bucket(F.col("timestamp"), bucket_seconds),
        copy_cols=["partition", "offset"],
    )
    return counted.select("partition", "offset", "value", "count")


def count_by_value_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of records per value."""
    rows = drop_copies(color_records(spark, data_dir).where(F.col("value").isNotNull()).select("partition", "offset", "value"))
    return rows.groupBy("value").agg(F.count(F.lit(1)).alias("count"))


def count_by_value_keeping_table(spark: SparkSession, data_dir: str, table: str = "color-counts") -> DataFrame:
    """The per-value changelog, after keeping the final counts as the queryable
    table ``table``."""
    keep_table(count_by_value_final(spark, data_dir), table)
    return count_by_value(spark, data_dir)


def count_by_value_job(spark: SparkSession, data_dir: str, out_path: str, table: str = "color-counts") -> DataFrame:
    """Write the per-value changelog to ``out_path`` and keep the final counts as
    the queryable table ``table``; returns the kept table."""
    count_by_value(spark, data_dir).write.parquet(out_path)
    return keep_table(count_by_value_final(spark, data_dir), table)


# Reference SQL (DuckDB, topic tables as views) stating what the jobs above return.
_COLORS = """(SELECT DISTINCT "partition", "offset", "timestamp" AS ts, decode("key") AS "key", decode("value") AS "value"
              FROM color_picks)"""

COUNT_BY_KEY_SQL = f"""
SELECT "partition", "offset", "key",
       count(*) OVER (PARTITION BY "key" ORDER BY "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS "count"
FROM {_COLORS} WHERE "key" IS NOT NULL
"""

COUNT_BY_KEY_FINAL_SQL = f"""
SELECT "key", count(*) AS "count" FROM {_COLORS} WHERE "key" IS NOT NULL GROUP BY "key"
"""

COUNT_BY_VALUE_SQL = f"""
SELECT "partition", "offset", "value",
       count(*) OVER (PARTITION BY "value" ORDER BY ts, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS "count"
FROM {_COLORS} WHERE "value" IS NOT NULL
"""

COUNT_BY_VALUE_FINAL_SQL = f"""
SELECT "value", count(*) AS "count" FROM {_COLORS} WHERE "value" IS NOT NULL GROUP BY "value"
"""
