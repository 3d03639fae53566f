"""As-of lookup: each event takes the latest table record of its key that came
before it in a merged arrival order (a stream-table join).

Both inputs are merged into one frame ordered per key. As for running totals,
the order is cut into buckets so a hot key is spread over many tasks: inside a
(key, bucket) window each event takes the last table record seen so far; the
last table record of every bucket is carried into later buckets of the key
through a small per-bucket table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.operators.running import BUCKET, repeats_previous, join_per_bucket, stage, with_bucket


def latest_before(
    merged: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    table_col: str,
    is_table: str,
    out: str = "current",
    copy_cols: list[str] | None = None,
) -> DataFrame:
    """For the event rows of ``merged`` (``is_table`` false), add ``out``: the
    ``table_col`` value of the latest table row (``is_table`` true) of the same
    key at or before the event in ``order``, or null when there is none.

    ``table_col`` should be a struct that is non-null on table rows, so that a
    table record with null fields (a delete) still replaces the previous one.
    ``bucket`` must not decrease along ``order``. Event copies (equal in
    ``copy_cols``) are dropped; ``order`` must be total up to such copies.
    Returns the event rows only, without ``table_col`` and ``is_table``.
    """
    data = with_bucket(merged, keys, bucket)
    within = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    data = data.withColumn("_within", F.last(F.col(table_col), ignorenulls=True).over(so_far))
    if copy_cols:
        data = data.withColumn("_copy", F.col(is_table) == F.lit(False)).withColumn(
            "_copy", F.col("_copy") & repeats_previous(within, copy_cols)
        )
    else:
        data = data.withColumn("_copy", F.lit(False))
    data = stage(data)

    # Last table record of each (key, bucket); buckets holding only events give null.
    order_struct = F.struct(*[F.col(c) for c in order])
    last_in_bucket = data.groupBy(*keys, BUCKET).agg(F.max_by(F.col("_within"), order_struct).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_bucket.select(*keys, BUCKET, F.last(F.col("_last"), ignorenulls=True).over(earlier).alias("_carry"))

    events = data.where(~F.col(is_table) & ~F.col("_copy"))
    # With many keys this table grows like the rows, so it is shuffled with them, never broadcast.
    joined = join_per_bucket(events, carry.hint("merge"), keys)
    return joined.withColumn(out, F.coalesce(F.col("_within"), F.col("_carry"))).drop(
        BUCKET, "_within", "_carry", "_copy", table_col, is_table
    )
