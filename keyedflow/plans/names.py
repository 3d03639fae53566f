"""Jobs over the names topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.sources.topics import as_text, drop_copies, read_topic


def greetings(records: DataFrame) -> DataFrame:
    """'Hello, NAME!' per record; a null name gives a null greeting."""
    greeting = F.concat(F.lit("Hello, "), F.col("value"), F.lit("!"))
    return records.select("partition", "offset", "key", greeting.alias("greeting"))


def greet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn each name record into a greeting, key kept."""
    records = drop_copies(as_text(read_topic(spark, data_dir, "name_records")).select("partition", "offset", "key", "value"))
    return greetings(records)


# Reference SQL (DuckDB, topic tables as views): one greeting per record.
GREET_SQL = """
SELECT DISTINCT "partition", "offset", decode("key") AS "key", 'Hello, ' || decode("value") || '!' AS greeting
FROM name_records
"""
