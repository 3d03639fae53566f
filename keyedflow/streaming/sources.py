"""Streaming sources in topic layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from keyedflow.config import prepare_streams
from keyedflow.sources.topics import RECORD_ID, TOPIC_NAMES, TOPIC_SCHEMA, kafka_servers

FEED_SCHEMA = StructType([StructField("line_id", LongType()), StructField("line", StringType())])


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def landed_bytes(spark: SparkSession, data_dir: str, *tables: str) -> int:
    """Size of the files of ``tables`` that have landed so far; 0 for Kafka topics."""
    if kafka_servers(data_dir):
        return 0
    paths = [spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{table}.parquet") for table in tables]
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return sum(path.getFileSystem(conf).getContentSummary(path).getLength() for path in paths if path.getFileSystem(conf).exists(path))


def table_stream(spark: SparkSession, data_dir: str, table: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Stream the parquet files of ``table`` as they appear: the files inside the
    folder ``<data_dir>/<table>.parquet``, or the single file of that name."""
    prepare_streams(spark)
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    folder = f"{data_dir.rstrip('/')}/{table}.parquet"
    if _is_folder(spark, folder):
        return reader.load(folder)
    return reader.option("pathGlobFilter", f"{table}.parquet").load(data_dir)


def topic_stream(spark: SparkSession, data_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """A topic read as a stream: its landed copy, or the topic itself when
    ``data_dir`` is ``kafka://servers``."""
    servers = kafka_servers(data_dir)
    if servers:
        return kafka_stream(spark, servers, TOPIC_NAMES.get(table, table))
    return table_stream(spark, data_dir, table, TOPIC_SCHEMA, max_files)


def kafka_stream(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """A Kafka topic read as a stream; needs the Spark Kafka connector."""
    prepare_streams(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*[f.name for f in TOPIC_SCHEMA.fields])


def feed_stream(spark: SparkSession, data_dir: str, table: str = "article_lines") -> DataFrame:
    """The landed article feed read as a stream."""
    return table_stream(spark, data_dir, table, FEED_SCHEMA)


def drop_stream_copies(records: DataFrame) -> DataFrame:
    """Drop copies (equal partition and offset) in a stream, however far apart they
    arrive; no record is late. The ids of all records are kept in state."""
    return records.dropDuplicates(RECORD_ID)
