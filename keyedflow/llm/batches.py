"""Shared settings and helpers of the operators that run Python on Arrow batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyedflow.config import job_folder, prepare_session
from keyedflow.operators.running import note_staged, stage

BATCH_ROWS = 5_000
BATCH_BYTES = 16 * 1024 * 1024


def small_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> SparkSession:
    """Limit Arrow batches by rows and by bytes, so that a batch of very long
    texts fits a Python worker as well as one of short texts does."""
    prepare_session(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark


def kept(data: DataFrame) -> DataFrame:
    """The rows written once to the cluster's checkpoint folder.

    Later steps read them there: the work before is not repeated, and the loss
    of an executor does not undo it. Inside ``staged_rows_removed`` they go once the
    result is written."""
    return stage(data)


def written(data: DataFrame, **options: str) -> DataFrame:
    """Like ``kept``, as a Parquet table, written with ``options``. Use it for rows that
    hold texts or token ids: these are compressed, and a later step reads only the
    columns it needs."""
    path = job_folder(data.sparkSession, "tables", fresh=True)
    note_staged(path)
    data.write.options(**options).parquet(path)
    return data.sparkSession.read.schema(data.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
