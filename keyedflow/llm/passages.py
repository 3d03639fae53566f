"""Removal of passages that occur more than once in a collection.

Seed and extend. Every document is cut into words and marked at winnowed anchors:
short word sequences with the smallest hash of their neighbourhood, chosen so that
any two equal passages of the threshold length share one. Anchors that occur
again anywhere are seeds. From each seed the match is extended both ways: the
windows of the threshold length around it are compared, shift by shift, with all
others that begin at seeds, and adjoining matches run together into maximal
repeats. All their words go, in every copy.

Documents are dealt to buckets of bounded text size. What a bucket sends out is
its sorted distinct 64-bit hashes, cut by value into ranges of which each goes to
one task; the answer is one bit for each hash. There are as few ranges as the memory of a
task allows, since a bucket writes to each of them. A passage found in a third of all
documents therefore reaches a task once for each bucket, not once for each copy.
"""

from __future__ import annotations

import re
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from keyedflow.config import table_path
from keyedflow.llm.batches import small_batches
from keyedflow.llm.words import words

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
BUCKET_BYTES = 16 * 1024 * 1024
#: Buckets whose anchors, and whose windows around seeds, fit into one range of hashes.
ANCHOR_BUCKETS, WINDOW_BUCKETS = 32, 4
#: Ranges that a small collection is cut into, for the sake of parallel work.
LEAST_RANGES = 64
MULTIPLIER = 0x9E3779B97F4A7C15
WORD_AND_SPACE = re.compile(rb"\S+\s*")


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, by doubling."""
    total, covered = np.zeros(len(hashes), np.uint64), 0
    power, size = hashes, 1
    while size <= length:
        if length & size:
            part = power[covered:]
            total = total[: len(part)] * np.uint64(pow(MULTIPLIER, size, 1 << 64)) + part
            covered += size
        if size * 2 <= length:
            power = power[: len(power) - size] * np.uint64(pow(MULTIPLIER, size, 1 << 64)) + power[size:]
        size *= 2
    return total ^ (total >> np.uint64(29))


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values, by doubling."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[: len(values) - size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def _anchors(hashes: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of a document with a full window."""
    grams = _sequence_hashes(hashes, anchor)
    width = window - anchor + 1
    least = _sliding_least(grams, width)
    # A gram is an anchor if it is the least of some neighbourhood that holds it.
    edge = np.zeros(width - 1, np.uint64)
    highest = ~_sliding_least(~np.concatenate([edge, least, edge]), width)
    at = np.flatnonzero(highest == grams)
    return at, grams[at]


def _near(at: np.ndarray, n_windows: int, reach: int) -> np.ndarray:
    """Which windows hold an anchor at one of the positions ``at``."""
    change = np.zeros(n_windows + reach + 1, np.int64)
    np.add.at(change, np.maximum(at - reach + 1, 0), 1)
    np.add.at(change, at + 1, -1)
    return np.cumsum(change)[:n_windows] > 0


def _ranges(n_buckets: int, buckets_each: int) -> int:
    return max(min(n_buckets, LEAST_RANGES), -(-n_buckets // buckets_each))


def _outgoing(bucket: int, hashes: list[np.ndarray], ranges: int) -> pa.Table:
    """A bucket's distinct hashes, cut into ranges by value."""
    values, counts = np.unique(np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), return_counts=True)
    parts = np.floor(values.astype(np.float64) * (ranges / 2.0**64)).astype(np.int64).clip(0, ranges - 1)
    begins = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1]])) if len(parts) else np.zeros(0, np.int64)
    ends = [*begins[1:].tolist(), len(parts)]
    cut = list(zip(begins.tolist(), ends)) if len(parts) else []
    return pa.table(
        {
            "part": pa.array(parts[begins], pa.int64()),
            "bucket": pa.array([bucket] * len(cut), pa.int64()),
            "hashes": pa.array([values[a:b].tobytes() for a, b in cut], pa.binary()),
            "again": pa.array([np.packbits(counts[a:b] > 1).tobytes() for a, b in cut], pa.binary()),
        }
    )


SENT = "part bigint, bucket bigint, hashes binary, again binary"
ANSWERED = "stage int, part bigint, bucket bigint, n bigint, repeated binary"


def _answers(stage: int):
    """Answers each bucket which of its hashes occur more than once anywhere."""

    def run(rows: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(h, np.uint64) for h in rows["hashes"].to_pylist()]
        again = [np.unpackbits(np.frombuffer(a, np.uint8), count=len(h)) for a, h in zip(rows["again"].to_pylist(), hashes)]
        _, inverse, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        within = np.zeros(len(counts), bool)
        within[inverse[np.concatenate(again) > 0]] = True
        repeated = np.split(((counts > 1) | within)[inverse], np.cumsum([len(h) for h in hashes])[:-1])
        return pa.table(
            {
                "stage": pa.array([stage] * len(hashes), pa.int32()),
                "part": rows["part"],
                "bucket": rows["bucket"],
                "n": pa.array([len(h) for h in hashes], pa.int64()),
                "repeated": pa.array([np.packbits(r).tobytes() for r in repeated], pa.binary()),
            }
        )

    return run


def _repeated(values: list[np.ndarray], answers: pa.Table, stage: int) -> np.ndarray:
    """The bucket's hashes, sorted, that the answers of a stage call repeated."""
    rows = [r for r in answers.to_pylist() if r["stage"] == stage]
    rows.sort(key=lambda r: r["part"])
    if not rows:
        return np.zeros(0, np.uint64)
    bits = np.concatenate([np.unpackbits(np.frombuffer(r["repeated"], np.uint8), count=r["n"]) for r in rows])
    return np.unique(np.concatenate(values))[bits > 0]


def _among(values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    if not len(chosen):
        return np.zeros(len(values), bool)
    return chosen[np.searchsorted(chosen, values).clip(0, len(chosen) - 1)] == values


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and the numbers of words
    before (``n_words``) and cut out (``n_removed``).

    Words are cut at ASCII white space. A word goes, with the white space after it,
    if a run of ``window`` words that covers it begins anywhere else too, in the
    same document included. Null texts become empty. Repeated rows are repeats of
    each other. ``doc_id`` only spreads the rows and may be null or repeated.
    Other columns stay; ones named like the added two are replaced.
    """
    spark = small_batches(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(1, -(-size // bucket_bytes))
    reach = window - anchor + 1
    docs = docs.drop("n_words", "n_removed").withColumn("text", F.coalesce("text", F.lit("")))
    bucket = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(n_buckets))
    bucketed = docs.withColumn("_bucket", bucket).groupBy("_bucket")
    columns = docs.columns
    result = StructType([*docs.schema.fields, StructField("n_words", LongType()), StructField("n_removed", LongType())])

    def prepared(rows: pa.Table) -> tuple[list[np.ndarray], list[tuple[np.ndarray, np.ndarray]]]:
        hashes = [_word_hashes(t.as_py().encode().split()) for t in rows["text"]]
        hashes = [h for h in hashes if len(h) >= window]
        return hashes, [_anchors(h, window, anchor) for h in hashes]

    def extended(hashes: list[np.ndarray], anchors: list[tuple[np.ndarray, np.ndarray]], seeds: np.ndarray):
        """Window hashes of each document and which of them hold a seed."""
        for own, (at, grams) in zip(hashes, anchors):
            found = at[_among(grams, seeds)]
            if len(found):
                windows = _sequence_hashes(own, window)
                yield windows, _near(found, len(windows), reach)
            else:
                yield None, None

    def send_anchors(group: tuple, rows: pa.Table) -> pa.Table:
        _, anchors = prepared(rows)
        return _outgoing(group[0].as_py(), [grams for _, grams in anchors], _ranges(n_buckets, ANCHOR_BUCKETS))

    def send_windows(group: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        hashes, anchors = prepared(rows)
        seeds = _repeated([grams for _, grams in anchors], answers, 1)
        around = [w[near] for w, near in extended(hashes, anchors, seeds) if w is not None]
        return _outgoing(group[0].as_py(), around, _ranges(n_buckets, WINDOW_BUCKETS))

    def remove(rows: pa.Table, answers: pa.Table) -> pa.Table:
        hashes, anchors = prepared(rows)
        seeds = _repeated([grams for _, grams in anchors], answers, 1)
        around = list(extended(hashes, anchors, seeds))
        repeats = _repeated([w[near] for w, near in around if w is not None], answers, 2)
        around.reverse()
        counts, removed, texts = [], [], []
        for text in rows["text"]:
            counts.append(len(text.as_py().encode().split()))
            windows, near = around.pop() if counts[-1] >= window else (None, None)
            removed.append(0)
            covered = None
            if windows is not None:
                starts = np.flatnonzero(near)
                starts = starts[_among(windows[starts], repeats)]
                covered = _near(starts + window - 1, counts[-1], window)
            if covered is not None and covered.any():
                removed[-1] = int(covered.sum())
                spaced = WORD_AND_SPACE.findall(text.as_py().encode())
                texts.append(b"".join(compress(spaced, (~covered).tolist())).decode())
            else:
                texts.append(text.as_py())
        own = rows.select(columns).set_column(columns.index("text"), "text", pa.array(texts, pa.string()))
        own = own.append_column("n_words", pa.array(counts, pa.int64()))
        return own.append_column("n_removed", pa.array(removed, pa.int64()))

    seeds = bucketed.applyInArrow(send_anchors, SENT).groupBy("part").applyInArrow(_answers(1), ANSWERED)
    matches = bucketed.cogroup(seeds.groupBy("bucket")).applyInArrow(send_windows, SENT)
    answers = seeds.union(matches.groupBy("part").applyInArrow(_answers(2), ANSWERED))
    return bucketed.cogroup(answers.groupBy("bucket")).applyInArrow(remove, result)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once repeated passages are gone: word counts
    and a digest of the kept text."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    left = remove_repeated_passages(docs)
    kept_words = F.array_join(words(F.col("text")), " ")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(kept_words, 256).alias("kept_sha256"))
