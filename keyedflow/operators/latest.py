"""A changelog read as a table: the latest record per key wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(records: DataFrame, key: str, order: list[str], deleted: str) -> DataFrame:
    """Latest record per ``key`` by ``order``; keys whose latest record has
    ``deleted`` true are absent. ``max_by`` is combined map-side, so a hot key
    does not gather in one task."""
    cols = [c for c in records.columns if c != key]
    latest = records.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_latest"))
    return latest.select(key, "_latest.*").where(~F.col(deleted)).drop(deleted)
