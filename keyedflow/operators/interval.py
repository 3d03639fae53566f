"""Interval join: pairs of records of the same key whose times lie at most a
tolerance apart, both bounds included, many-to-many.

Matching on the key alone and filtering by time is quadratic per key and puts a
hot key into one task. The join key is therefore (key, time bucket) with buckets
as wide as the tolerance; each left record is copied into its own bucket and both
neighbours, so every pair meets in exactly one bucket (the right record's).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    tolerance: int,
) -> DataFrame:
    """Inner join of ``left`` and ``right`` on ``key`` and
    ``|right_time - left_time| <= tolerance`` (numeric times, same unit).

    Column names of the two sides must differ except ``key``; the result has one
    ``key`` column. Each side goes from its shuffle straight into the join, so that
    Spark can split a group that is too large for one task, such as the records of a
    heavy user that all lack a time.
    """
    width = max(int(tolerance), 1)
    lb = F.floor(F.col(left_time) / F.lit(width))
    l_side = left.withColumn("_bucket", F.explode(F.sequence(lb - 1, lb + 1)))
    r_side = right.withColumn("_bucket", F.floor(F.col(right_time) / F.lit(width)))
    cond = [key, "_bucket"]
    joined = l_side.join(r_side, on=cond, how="inner")
    return joined.where(F.abs(F.col(right_time) - F.col(left_time)) <= F.lit(tolerance)).drop("_bucket")
