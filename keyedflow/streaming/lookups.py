"""Stream-table lookups: what a table held for a key when an event arrived, with both
the table's changes and the events read as one stream.

Each micro-batch runs the batch lookup over its own records and, for the keys it has, the table's latest
records from earlier batches. These are kept as a table of one row per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyedflow.functions.time import time_bucket
from keyedflow.operators.asof import latest_before
from keyedflow.operators.running import stage, staged_rows_removed
from keyedflow.plans import TIME_BUCKET_SECONDS
from keyedflow.streaming.sinks import current_table, table_writer, write_batch

# Merged arrival order: record time, rank of the topic, partition, offset.
ARRIVAL = ["timestamp", "side", "partition", "offset"]
KEPT = StructType().add("user", "string").add("lookup", StructType().add("found", "string"))


def lookup_writer(path: str, kept_path: str, columns: list, bucket_seconds: int = TIME_BUCKET_SECONDS) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that writes ``columns`` of the events that find a value, the column
    ``found``, to the table in ``path``.

    Batches have ``user``, the ARRIVAL columns, ``is_table``, ``lookup`` (a struct with ``found``, set for records of
    the table) and the events' own columns. The latest lookup of every user is kept in ``kept_path``.
    A batch reads what was kept before it, so replaying one gives the same result."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            kept = current_table(spark, kept_path, KEPT, ["user"], before=batch_id)
            known = kept.join(batch.select("user").distinct().hint("merge"), "user", "left_semi")
            known = known.select("*", F.lit(True).alias("is_table"), F.lit(False).alias("is_new"))
            # Kept records come first, in a bucket of their own.
            bucket = F.when(F.col("is_new"), time_bucket(F.col("timestamp"), bucket_seconds)).otherwise(-(1 << 62))
            with staged_rows_removed(spark):
                # Staged, so that no plan has the batch twice: Spark takes only the first from the cache
                # and computes the second anew, from copy removal on.
                merged = batch.withColumn("is_new", F.lit(True)).unionByName(stage(known), allowMissingColumns=True)
                looked = latest_before(merged, ["user"], ["is_new", *ARRIVAL], bucket, "lookup", "is_table")
                found = looked.withColumn("found", F.col("current.found")).where(F.col("found").isNotNull())
                write_batch(found.select(*columns), path, batch_id)
            newest = batch.where("is_table").groupBy("user").agg(F.max_by("lookup", F.struct(*ARRIVAL)).alias("lookup"))
            table_writer(kept_path, ["user"])(newest, batch_id)
        finally:
            batch.unpersist()

    return write
