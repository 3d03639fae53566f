"""Stream sinks: exactly-once outputs and kept tables updated per batch.

Both are ordinary Parquet tables partitioned by micro-batch. A batch overwrites its own
partition alone, so that one replayed after a failure replaces what it wrote before and
nothing counts twice. A kept table has, per key, the row of the latest batch, or the row with the
highest ordering value for merges whose winner is decided by the data. Every
WHOLE_EVERY batches the partition holds the whole table, so reads need no older ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"
WHOLE_EVERY = 100
STATE_PARTITIONS = "keyedflow.streaming.statePartitions"


INTERVAL = "keyedflow.streaming.interval"


def start(writer, checkpoint: str, state_partitions: int | None = None) -> StreamingQuery:
    """Start a stream writer. It processes everything available and stops, or, if the
    session's setting ``keyedflow.streaming.interval`` names a time such as
    ``1 minute``, runs on and takes new records that often. Restarting with the same
    checkpoint resumes after the last committed batch.

    A new checkpoint gets ``state_partitions`` shuffle and state partitions, by
    default the session's setting ``keyedflow.streaming.statePartitions``, else one
    per core. Spark keeps the number in the checkpoint for good, so set it to what
    the stream will need when it has grown. The session's number of shuffle
    partitions is restored once the query has started.
    """
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions or spark.conf.get(STATE_PARTITIONS, None) or spark.sparkContext.defaultParallelism))
    try:
        interval = spark.conf.get(INTERVAL, None)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    finally:
        spark.conf.set(key, previous)


def run(writer, checkpoint: str, state_partitions: int | None = None) -> StreamingQuery:
    """``start`` a stream writer and wait until it stops."""
    query = start(writer, checkpoint, state_partitions)
    query.awaitTermination()
    return query


def write_batch(rows: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    """Write the rows of a micro-batch as its partition of the table in ``path``, or of each partition by
    other columns."""
    numbered = rows.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
    numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, BATCH).parquet(path)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all batches in ``path``, each with its ``batch_id``. None before the first batch."""
    return read_partitioned(spark, path, StructType([*schema.fields, StructField(BATCH, LongType())]))


def read_partitioned(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    """A table that streams write; empty before they first do."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(path)


def _latest(rows: DataFrame, keys: list[str], order: list[str] | None) -> DataFrame:
    rest = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*(order or [BATCH]))).alias("_row")).select(*keys, "_row.*")


def current_table(
    spark: SparkSession, path: str, schema: StructType, keys: list[str], order: list[str] | None = None, before: int | None = None
) -> DataFrame:
    """The kept table in ``path``: per key, the row of the latest batch (earlier than ``before``), or
    the row with the greatest ``order`` when given."""
    rows = read_batches(spark, path, schema)
    if before is not None:
        rows = rows.where(F.col(BATCH) < before)
    whole = rows.agg(F.max(BATCH) - F.max(BATCH) % WHOLE_EVERY).scalar()
    return _latest(rows.where(F.col(BATCH) >= whole), keys, order).select(schema.names)


def table_writer(path: str, keys: list[str], order: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that updates a kept table with the rows of each batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % WHOLE_EVERY == 0:
            older = current_table(batch.sparkSession, path, batch.schema, keys, order, before=batch_id)
            both = older.withColumn(BATCH, F.lit(0)).union(batch.withColumn(BATCH, F.lit(1)))
            batch = _latest(both, keys, order).select(batch.columns)
        write_batch(batch, path, batch_id)

    return write


def kafka_writer(df: DataFrame, servers: str, topic: str | None = None):
    """A stream writer publishing ``key``/``value`` to Kafka (to ``topic``, or to
    each row's ``topic`` column); needs the Spark Kafka connector."""
    writer = df.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic is not None:
        writer = writer.option("topic", topic)
    return writer


def console_writer(df: DataFrame, rows: int = 20):
    """A stream writer printing each micro-batch to the console."""
    return df.writeStream.format("console").option("numRows", str(rows)).option("truncate", "false")


def fan_out_writer(outputs: dict[str, tuple]):
    """foreachBatch function writing one micro-batch to several folders.

    ``outputs`` maps a folder to ``(filter Column or None, columns)``. The batch is
    cached while it is written, so every output shares one read of the source;
    ``read_batches`` reads an output.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for path, (cond, cols) in outputs.items():
                rows = batch if cond is None else batch.where(cond)
                write_batch(rows.select(*cols), path, batch_id)
        finally:
            batch.unpersist()

    return write
