"""Writing results: topic folders, per-branch outputs and kept tables.

Writers never replace existing data: an output folder that already exists is an
error, and kept tables get a new folder per build.

Batch outputs are parquet folders in topic layout (``key``/``value`` plus the
source record's partition and offset) or Kafka topics when the connector is
present. A kept table is a result saved under a name so that later jobs can look
rows up by key and time range; it is partitioned so that such lookups prune files.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.config import table_path
from keyedflow.sources.topics import kafka_servers


def write_folder(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write a result as a parquet folder."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_branches(df: DataFrame, path: str, branch_col: str = "branch") -> None:
    """Write every branch into its own folder ``<path>/<branch_col>=<name>``.

    One pass over the input writes all branches; rows without a branch are dropped.
    """
    write_folder(df.where(F.col(branch_col).isNotNull()), path, partition_by=[branch_col])


def write_kafka(df: DataFrame, servers: str, topic: str | None = None) -> None:
    """Publish ``key``/``value`` (and ``topic`` when no fixed topic is given) to
    Kafka; needs the Spark Kafka connector."""
    writer = df.write.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic is not None:
        writer = writer.option("topic", topic)
    writer.save()


def kept_root(spark: SparkSession) -> str:
    """Folder holding kept tables: the session's warehouse folder."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def view_name(name: str) -> str:
    """Catalog name of a kept table: '-' becomes '_'."""
    return name.replace("-", "_")


def _children(spark: SparkSession, path: str, pattern: str = "*") -> list:
    """Status of the files and folders in ``path`` whose names match, by name."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{pattern}")
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    return sorted(found or [], key=lambda status: status.getPath().getName())


def table_state(spark: SparkSession, data_dir: str, table: str) -> str | None:
    """A short name for the present content of an input table: it changes when files
    are added, removed or written anew. The table is a file or a flat folder of files.
    None for a topic read from Kafka or a table without files."""
    if kafka_servers(data_dir):
        return None
    path = table_path(data_dir, table)
    files = _children(spark, data_dir, f"{table}.parquet") + _children(spark, path)
    if not files:
        return None
    listing = "\n".join(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}" for f in files)
    return hashlib.sha256(listing.encode()).hexdigest()[:16]


def keep_table(
    df: DataFrame,
    name: str,
    partition_by: list[str] | None = None,
    root: str | None = None,
    source: str | None = None,
    cluster_by: str | None = None,
) -> DataFrame:
    """Save ``df`` as a new version of the kept table ``name`` and return it.

    Each build writes a fresh folder ``<root>/<name>/build-<time>-<source>``
    (``root`` is the warehouse folder by default), so earlier builds are never
    overwritten while someone reads them. ``source`` names the state of the input
    (see ``table_state``). The view ``name`` (with '_' for '-') shows the build to
    SQL in this session; other sessions call ``read_kept``.

    ``cluster_by`` names the column that lookups ask for. Each partition is then written sorted by
    it, with a Bloom filter, so that a lookup skips the row groups and pages of other values.
    """
    spark = df.sparkSession
    path = f"{root or kept_root(spark)}/{name}/build-{time.time_ns()}-{source or uuid.uuid4().hex[:16]}"
    rows = df
    if cluster_by:
        rows = df.hint("rebalance", *(partition_by or [cluster_by])).sortWithinPartitions(*(partition_by or []), cluster_by)
    writer = rows.write
    if cluster_by:
        writer = writer.option(f"parquet.bloom.filter.enabled#{cluster_by}", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    table.createOrReplaceTempView(view_name(name))
    return table


def read_kept(
    spark: SparkSession, name: str, root: str | None = None, source: str | None = None, schema: str | None = None
) -> DataFrame | None:
    """The newest complete build of the kept table ``name``, whichever session wrote
    it; with ``source``, the newest one built from that state of the input. None if
    there is none. An empty partitioned table has no files to take its ``schema`` from."""
    builds = _children(spark, f"{root or kept_root(spark)}/{name}", f"build-*-{source or '*'}/_SUCCESS")
    if not builds:
        return None
    newest = max(status.getPath().getParent().toString() for status in builds)
    return (spark.read.schema(schema) if schema else spark.read).parquet(newest)
