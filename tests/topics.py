"""Writing small hand-built topic tables for tests."""

from __future__ import annotations

import datetime as dt
import os

from keyedflow.sources.topics import TOPIC_SCHEMA

BASE = dt.datetime(2026, 4, 6, tzinfo=dt.timezone.utc)


def enc(s):
    return None if s is None else bytearray(s.encode("utf-8"))


def write_topic(spark, folder: str, table: str, records: list[tuple]) -> None:
    """records: (key, value, partition, offset, seconds after BASE); text keys and
    values are UTF-8 encoded, bytes are kept."""
    rows = []
    for key, value, partition, offset, sec in records:
        k = key if isinstance(key, (bytes, bytearray)) or key is None else enc(key)
        v = value if isinstance(value, (bytes, bytearray)) or value is None else enc(value)
        rows.append((k, v, table, partition, offset, BASE + dt.timedelta(seconds=sec)))
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{table}.parquet"))
