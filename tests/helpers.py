"""Collecting Spark results in a form comparable with the plain-Python models."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType


def rows_of(df: DataFrame, cols: list[str] | None = None) -> Counter:
    """Multiset of result tuples; timestamps become epoch milliseconds."""
    cols = cols or df.columns
    exprs = []
    for c in cols:
        if isinstance(df.schema[c].dataType, TimestampType):
            exprs.append(F.unix_millis(F.col(c)).alias(c))
        else:
            exprs.append(F.col(c))
    out = Counter()
    for r in df.select(*exprs).collect():
        out[tuple(_plain(v) for v in r)] += 1
    return out


def _plain(v):
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    return v


def assert_same(actual: Counter, expected: Counter, limit: int = 5) -> None:
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"missing {sum(missing.values())}: {list(missing)[:limit]}; extra {sum(extra.values())}: {list(extra)[:limit]}"
    )
