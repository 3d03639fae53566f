"""Drawing documents so that their words resemble those of a target collection.

Every run of up to ``max_words`` neighbouring words is a feature and falls into one
of a fixed number of hash buckets. A bucket's gain says how much more common it is in
the target than in the documents. A document's weight is the mean gain of its
features, and random noise turns the weights into a draw without replacement in
which documents like the target are likelier.

Words are found in the UTF-8 bytes: a table of 256 entries lower-cases A-Z and blanks
all other ASCII characters but digits and a-z. The checksum of a run of words
continues that of the run without its last word.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.config import table_path
from keyedflow.llm.batches import kept, small_batches

MAX_WORDS = 1
BUCKETS = 10_000
#: Thousandths: the unit of gains, weights and scores.
UNIT = 1000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
TABLE = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Bytes of text whose words are held at once.
PIECE_BYTES = 1 << 20


def word_pieces(text: str) -> Iterator[list[bytes]]:
    """The words of a text, a piece of it at a time."""
    data = text.encode().translate(TABLE)
    begin = 0
    while begin < len(data):
        end = data.find(b" ", begin + PIECE_BYTES)
        end = len(data) if end < 0 else end
        yield data[begin:end].split()
        begin = end


def features(text: str, max_words: int = MAX_WORDS, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of each of its features."""
    n_words, found, before = 0, [], []
    for words in word_pieces(text):
        n_words += len(words)
        run = before + words
        sums = np.fromiter(map(crc32, run), np.uint32, len(run))
        found.append(sums[len(before) :] % buckets)
        following = [b" " + w for w in run] if max_words > 1 else []
        for n in range(1, max_words):
            sums = np.fromiter(map(crc32, islice(following, n, None), sums.tolist()), np.uint32)
            # Runs that end in an earlier piece were counted there.
            found.append(sums[max(0, len(before) - n) :] % buckets)
        before = run[len(run) - min(len(run), max_words - 1) :]
    return n_words, np.concatenate(found) if found else np.zeros(0, np.uint32)


def bucket_counts(texts: DataFrame, max_words: int = MAX_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``text`` fall into each bucket. Each task sends one row for a bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(features(text.as_py() or "", max_words, buckets)[1].tolist())
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int64()), pa.array(total.values(), pa.int64())], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of every bucket, from its features in the documents and in the target."""
    of_all, of_target = float(documents.sum() + len(documents)), float(target.sum() + len(target))
    ratio = lambda s, t: ((t + 1.0) * of_all) / ((s + 1.0) * of_target)
    return np.array([math.floor(UNIT * math.log(ratio(s, t))) for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    max_words: int = MAX_WORDS,
    buckets: int = BUCKETS,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    Of the documents with at least ``min_words`` words, ``percent`` percent are drawn:
    those with the highest scores, smaller ids first. They are ranked from 1; ``rank`` is
    null for the others. ``target`` has a column ``text``. Null texts have no
    words and documents without words weigh 0. The noise of a document comes from ``seed``
    and its ``doc_id``, so it stays the same from run to run; rows without an id share
    theirs. If either table is empty, the gains follow from the other one alone.
    """
    small_batches(docs.sparkSession)
    gain = gains(bucket_counts(docs, max_words, buckets), bucket_counts(target, max_words, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                n_words, found = features(text.as_py() or "", max_words, buckets)
                rows.append((n_words, len(found), int(gain[found].sum()) // max(1, len(found))))
            n_words, n_features, weights = zip(*rows) if rows else ((), (), ())
            columns = [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in (n_words, n_features, weights)]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    weighed = rows.mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = kept(weighed.withColumn("score", F.col("weight") + F.floor(-UNIT * F.ln(-F.ln(chance)))))
    return _ranked(scored, F.col("n_words") >= min_words, percent).select("doc_id", "n_features", "weight", "score", "rank")


def _ranked(scored: DataFrame, eligible, percent: int) -> DataFrame:
    """``scored`` with the ``rank`` of the drawn rows.

    Scores are whole numbers of a limited range, and the noise puts at most one row in
    2,700 on the same one. So counts by score tell how many rows come before
    each, and only rows of equal score are sorted together."""
    by_score = sorted(scored.where(eligible).groupBy("score").count().collect(), reverse=True)
    drawn = percent * sum(r["count"] for r in by_score) // 100
    before, starts = 0, []
    for row in by_score:
        if before < drawn:
            starts.append((row["score"], before))
        before += row["count"]
    places = scored.sparkSession.createDataFrame(starts, "at bigint, before bigint")
    placed = scored.join(F.broadcast(places), eligible & (F.col("score") == F.col("at")), "left")
    within = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    first = placed.where("before is not null").withColumn("rank", within)
    first = first.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return first.unionByName(placed.where("before is null").withColumn("rank", F.lit(None).cast("bigint")))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its likeness to the benchmark's texts, and the tenth drawn by it."""
    docs, benchmark = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark"))
    return resample(docs, benchmark)
