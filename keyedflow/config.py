"""Session settings the operators rely on."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings every job needs; they can be changed on a live session.
RUNTIME_CONF = {
    # JSON objects with a repeated field name are valid; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Re-plan joins and aggregations from runtime statistics, split skewed joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators rely on and return the session."""
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)
    return spark


DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prepare_streams(spark: SparkSession) -> SparkSession:
    """Settings for stateful stream jobs: state lives in RocksDB (on local disk,
    checkpointed as changelogs) rather than in executor memory, since copy
    removal, per-key totals and lookups keep state per record id or per key.
    A provider configured by the session is left alone."""
    prepare_session(spark)
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, DEFAULT_STATE_STORE) == DEFAULT_STATE_STORE:
        spark.conf.set(key, ROCKSDB_STATE_STORE)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        # Counting the rows in state would look every key up once more as it is written. Without it a
        # stream's progress reports numRowsTotal as 0; what a batch changes is still counted.
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    Stream checkpoints, stream outputs and lineage checkpoints live below it.
    When the session names none, ``_checkpoints`` below the session's warehouse
    folder (shared storage, like the tables kept there) is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure the SparkContext has a checkpoint folder (the shared one named
    by ``spark.checkpoint.dir``; a local one only when the session names none)."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def job_folder(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder below the checkpoint root; ``fresh`` adds a unique run id."""
    path = "/".join([checkpoint_root(spark), *parts])
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    return path


def table_path(data_dir: str, table: str) -> str:
    """Path of one input table (``<data_dir>/<table>.parquet``)."""
    return os.path.join(data_dir, f"{table}.parquet")
