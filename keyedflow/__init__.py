"""Keyed-event processing on Spark.

Operators are plain functions over DataFrames that follow Kafka's record layout
(key, value, topic, partition, offset, timestamp). They clean, filter, reshape and
route text and JSON events; keep counts, sums and lists per key as final tables or
as per-record changelogs; count events in event-time windows kept as queryable
tables; and correlate streams through as-of lookups and interval joins.

Planning, shuffles and state storage are left to Spark: batch jobs are declarative
DataFrame plans and stream jobs are Structured Streaming queries.
"""

from keyedflow.config import prepare_session

__all__ = ["prepare_session"]
