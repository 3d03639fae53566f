"""Jobs over the text topic: copy, measure, filter and tokenise lines, count words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.text import split_on_space, utf16_length
from keyedflow.functions.time import time_bucket
from keyedflow.operators.running import running_total
from keyedflow.plans import TIME_BUCKET_SECONDS
from keyedflow.sources.topics import as_text, drop_copies, read_topic

TOPIC = "text_lines"


def text_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text records with key and value as UTF-8 text."""
    return as_text(read_topic(spark, data_dir, TOPIC))


def pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record once, unchanged (null keys and values kept)."""
    return drop_copies(text_records(spark, data_dir).select("partition", "offset", "key", "value"))


def line_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each line in UTF-16 code units, keyed as the input."""
    rows = drop_copies(text_records(spark, data_dir).select("partition", "offset", "key", "value"))
    return rows.select("partition", "offset", "key", utf16_length(F.col("value")).alias("length"))


def words_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of space-separated tokens in each line; null for a null line."""
    rows = drop_copies(text_records(spark, data_dir).select("partition", "offset", "key", "value"))
    words = F.when(F.col("value").isNotNull(), F.size(split_on_space(F.col("value"))))
    return rows.select("partition", "offset", "key", words.cast("int").alias("words"))


def lines_containing(spark: SparkSession, data_dir: str, needle: str = "conference") -> DataFrame:
    """Lines holding ``needle`` as a case-sensitive substring."""
    rows = text_records(spark, data_dir).where(F.col("value").contains(needle))
    return drop_copies(rows.select("partition", "offset", "key", "value"))


def tokens(lines: DataFrame, lower: bool = False) -> DataFrame:
    """One row per token of each non-null line: adds ``pos`` and ``word``."""
    text = F.lower(F.col("value")) if lower else F.col("value")
    exploded = lines.where(F.col("value").isNotNull()).select(
        "*", F.posexplode(split_on_space(text)).alias("pos", "word")
    )
    return exploded.withColumn("pos", F.col("pos").cast("int"))


def all_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token, in order, case kept."""
    lines = drop_copies(text_records(spark, data_dir).select("partition", "offset", "key", "value"))
    return tokens(lines).select("partition", "offset", "pos", "key", "word")


def word_count(spark: SparkSession, data_dir: str, bucket_seconds: int = TIME_BUCKET_SECONDS) -> DataFrame:
    """Running count per lower-cased word, one row per occurrence.

    Occurrences are ordered by record timestamp, partition, offset and position.
    Copies of a line are recognised inside the counting window, so no separate
    de-duplicating shuffle is needed.
    """
    lines = text_records(spark, data_dir).select("partition", "offset", "timestamp", "value")
    # Without the line, which every one of its words would otherwise carry along.
    occurrences = tokens(lines, lower=True).drop("value")
    counted = running_total(
        occurrences,
        keys=["word"],
        order=["timestamp", "partition", "offset", "pos"],
        bucket=time_bucket(F.col("timestamp"), bucket_seconds),
        copy_cols=["partition", "offset", "pos"],
        many_keys=True,
    )
    return counted.select("partition", "offset", "pos", "word", "count")


def word_count_lines(lines: DataFrame) -> DataFrame:
    """Occurrences per lower-cased word over de-duplicated lines."""
    return tokens(lines, lower=True).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total occurrences of each lower-cased word."""
    lines = drop_copies(text_records(spark, data_dir).select("partition", "offset", "value"))
    return word_count_lines(lines)


# Reference SQL (DuckDB, topic tables as views) stating what the jobs above return.

# Tokens of a line split at single spaces, trailing empty tokens dropped.
_TOKENS = """CASE WHEN v = '' THEN [''] WHEN rtrim(v, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(v, ' '), ' ') END"""

PASS_THROUGH_SQL = """
SELECT DISTINCT "partition", "offset", decode("key") AS "key", decode("value") AS "value"
FROM text_lines
"""

LINE_LENGTHS_SQL = """
SELECT "partition", "offset", "key",
       CAST(length(v) + length(regexp_replace(v, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS INTEGER) AS "length"
FROM (SELECT DISTINCT "partition", "offset", decode("key") AS "key", decode("value") AS v FROM text_lines)
"""

WORDS_PER_LINE_SQL = f"""
SELECT "partition", "offset", "key", CAST(len({_TOKENS}) AS INTEGER) AS words
FROM (SELECT DISTINCT "partition", "offset", decode("key") AS "key", decode("value") AS v FROM text_lines)
"""

LINES_CONTAINING_SQL = """
SELECT "partition", "offset", "key", v AS "value"
FROM (SELECT DISTINCT "partition", "offset", decode("key") AS "key", decode("value") AS v FROM text_lines)
WHERE contains(v, 'conference')
"""

ALL_WORDS_SQL = f"""
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, "key", word
FROM (
  SELECT "partition", "offset", "key", unnest(range(len(t))) AS pos, unnest(t) AS word
  FROM (SELECT "partition", "offset", "key", {_TOKENS} AS t
        FROM (SELECT DISTINCT "partition", "offset", decode("key") AS "key", decode("value") AS v FROM text_lines)
        WHERE v IS NOT NULL)
)
"""

_LOWER_TOKENS = f"""
SELECT "partition", "offset", ts, unnest(range(len(t))) AS pos, unnest(t) AS word
FROM (SELECT "partition", "offset", ts, {_TOKENS.replace('v', 'lv')} AS t
      FROM (SELECT DISTINCT "partition", "offset", "timestamp" AS ts, lower(decode("value")) AS lv FROM text_lines)
      WHERE lv IS NOT NULL)
"""

WORD_COUNT_SQL = f"""
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY ts, "partition", "offset", pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS "count"
FROM ({_LOWER_TOKENS})
"""

WORD_COUNT_FINAL_SQL = f"""
SELECT word, count(*) AS "count" FROM ({_LOWER_TOKENS}) GROUP BY word
"""
