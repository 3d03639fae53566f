"""Topic tables in Kafka's record layout.

A topic row has ``key`` and ``value`` (BINARY), ``topic``, ``partition``,
``offset`` and ``timestamp``. The same layout comes from Spark's Kafka source, a
landed parquet copy of a topic, or a file stream over such copies.

Records can be landed twice: rows equal in (partition, offset) are copies of
one record and count once. Copies are removed after the rows have been narrowed
to the columns a job needs, so the de-duplicating shuffle moves little data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from keyedflow.config import prepare_session, table_path

# Column layout of a topic, as Spark's Kafka source delivers it.
TOPIC_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

# Columns naming one record.
RECORD_ID = ["partition", "offset"]

# Kafka topic of each topic table.
TOPIC_NAMES = {
    "click_events": "click-events",
    "page_views": "user-events",
    "account_changes": "account-state-changelog",
    "text_lines": "text",
    "price_records": "prices",
    "color_picks": "colors",
    "name_records": "names",
}

KAFKA_PREFIX = "kafka://"


def kafka_servers(data_dir: str) -> str | None:
    """Broker list when ``data_dir`` names a Kafka cluster (``kafka://host:port,...``)."""
    return data_dir[len(KAFKA_PREFIX):] if data_dir.startswith(KAFKA_PREFIX) else None


def read_topic(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a topic table: the landed copy ``<data_dir>/<table>.parquet``, or,
    when ``data_dir`` is ``kafka://servers``, the topic itself from Kafka."""
    prepare_session(spark)
    servers = kafka_servers(data_dir)
    if servers:
        return read_kafka(spark, servers, TOPIC_NAMES.get(table, table))
    return spark.read.schema(TOPIC_SCHEMA).parquet(table_path(data_dir, table))


def read_kafka(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """Read a topic from Kafka in batch; needs the Spark Kafka connector."""
    prepare_session(spark)
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*[f.name for f in TOPIC_SCHEMA.fields])


def as_text(records: DataFrame) -> DataFrame:
    """Key and value read as UTF-8 text; other columns kept."""
    return records.withColumn("key", F.col("key").cast("string")).withColumn("value", F.col("value").cast("string"))


def drop_copies(records: DataFrame) -> DataFrame:
    """One row per (partition, offset): copies of a record count once.

    Copies are identical rows, and so are the columns derived from them, so
    removing identical rows keeps exactly one row per record. Grouping by all
    columns runs as a hash aggregate that combines copies map-side; keeping the
    first row per (partition, offset) would need a sort-based aggregate.
    The rows must include ``partition`` and ``offset``.
    """
    missing = [c for c in RECORD_ID if c not in records.columns]
    if missing:
        raise ValueError(f"drop_copies needs the record id columns, missing {missing}")
    return records.distinct()
