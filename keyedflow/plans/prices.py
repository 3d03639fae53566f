"""Jobs over the binary price topic: decode, running and final sums per site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.binary import int32_be
from keyedflow.operators.running import GREATEST, running, running_total
from keyedflow.plans import POSITION_BUCKET
from keyedflow.sources.topics import drop_copies, read_topic

TOPIC = "price_records"


def decoded(records: DataFrame) -> DataFrame:
    """Key as UTF-8, price from a 4-byte big-endian value, and a status:
    'ok', 'tombstone' (null value) or 'bad_width'."""
    status = (
        F.when(F.col("value").isNull(), "tombstone").when(F.octet_length("value") == 4, "ok").otherwise("bad_width")
    )
    return records.select(
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        int32_be(F.col("value")).alias("price"),
        status.alias("status"),
        F.col("timestamp").alias("record_time"),
    )


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price record decoded, with its status."""
    return drop_copies(decoded(read_topic(spark, data_dir, TOPIC)))


def price_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose value is present but not 4 bytes wide."""
    return decode_records(spark, data_dir).where(F.col("status") == "bad_width")


def _priced(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = decoded(read_topic(spark, data_dir, TOPIC))
    return rows.where(F.col("key").isNotNull() & (F.col("status") == "ok")).select("partition", "offset", "key", "price")


def total_price_per_site(spark: SparkSession, data_dir: str, bucket: int = POSITION_BUCKET) -> DataFrame:
    """Running 64-bit sum of prices per site key in offset order."""
    summed = running_total(
        _priced(spark, data_dir),
        keys=["key"],
        order=["partition", "offset"],
        bucket=F.floor(F.col("offset") / F.lit(bucket)),
        amount=F.col("price"),
        out="total",
        copy_cols=["partition", "offset"],
    )
    return summed.select("partition", "offset", "key", "total")


def total_price_per_site_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total of prices per site key, as 64-bit integers."""
    rows = drop_copies(_priced(spark, data_dir))
    return rows.groupBy("key").agg(F.sum(F.col("price").cast("bigint")).alias("total"))


def price_highs(spark: SparkSession, data_dir: str, bucket: int = POSITION_BUCKET) -> DataFrame:
    """Every price above all earlier ones of its site key, in offset order, with the highest of these."""
    rows = running(
        _priced(spark, data_dir),
        keys=["key"],
        order=["partition", "offset"],
        bucket=F.floor(F.col("offset") / F.lit(bucket)),
        results={"previous_high": (GREATEST, F.col("price"))},
        copy_cols=["partition", "offset"],
        before=True,
    )
    highs = rows.where(F.col("previous_high").isNull() | (F.col("price") > F.col("previous_high")))
    return highs.select("partition", "offset", "key", "price", "previous_high")


# Reference SQL (DuckDB, topic tables as views) stating what the jobs above return.
_DECODED = """(SELECT DISTINCT "partition", "offset", decode("key") AS "key",
       CASE WHEN octet_length("value") = 4 THEN CAST(('0x' || hex("value"))::BIGINT
            - CASE WHEN ('0x' || hex("value"))::BIGINT >= 2147483648 THEN 4294967296 ELSE 0 END AS INTEGER) END AS price,
       CASE WHEN "value" IS NULL THEN 'tombstone' WHEN octet_length("value") = 4 THEN 'ok' ELSE 'bad_width' END AS status,
       CAST("timestamp" AT TIME ZONE 'UTC' AS TIMESTAMP) AS record_time
FROM price_records)"""

DECODE_RECORDS_SQL = f"""SELECT * FROM {_DECODED}"""

TOTAL_PRICE_PER_SITE_SQL = f"""
SELECT "partition", "offset", "key",
       sum(CAST(price AS BIGINT)) OVER (PARTITION BY "key" ORDER BY "partition", "offset"
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS total
FROM {_DECODED} WHERE "key" IS NOT NULL AND status = 'ok'
"""

TOTAL_PRICE_PER_SITE_FINAL_SQL = f"""
SELECT "key", sum(CAST(price AS BIGINT))::BIGINT AS total FROM {_DECODED}
WHERE "key" IS NOT NULL AND status = 'ok' GROUP BY "key"
"""

PRICE_HIGHS_SQL = f"""
SELECT * FROM (
  SELECT "partition", "offset", "key", price,
         max(price) OVER (PARTITION BY "key" ORDER BY "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_high
  FROM {_DECODED} WHERE "key" IS NOT NULL AND status = 'ok')
WHERE previous_high IS NULL OR price > previous_high
"""
