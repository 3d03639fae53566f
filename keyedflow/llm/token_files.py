"""Compact binary files of token ids for training data loaders.

Ids are replaced by their frequency rank over the whole collection, so that the
most frequent ones fit one byte. Every rank takes one to four bytes; the lengths
stand apart, two bits each, in control bytes that cover four ranks. A reader
looks up a control byte's four lengths in a table and decodes whole blocks with
array operations.

A collection is a folder. ``documents`` holds Parquet files with one row for each
document, in ascending ``doc_id`` order within and across shards; ``ranks`` lists
the ids by rank; ``unsorted`` is what the first step left, before ranks were known.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.config import job_folder, table_path
from keyedflow.llm.batches import shuffle_partitions, small_batches
from keyedflow.llm.vocabularies import vocabulary

END_ID = 1
LOWEST = -(1 << 63)

#: Byte lengths of the four values that each control byte stands for.
LENGTHS = np.array([[(control >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for control in range(256)], np.uint8)


def encode_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    fours = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    fours[: len(values)] = extra
    control = fours.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    as_bytes = values.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.sum(axis=1, dtype=np.uint8).tobytes(), as_bytes[np.arange(4) <= extra[:, None]].tobytes()


def decode_values(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The first ``count`` values of ``encode_values``."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    padded = np.frombuffer(data + b"\0\0\0", np.uint8)
    values = padded[starts].astype(np.uint32)
    for more in range(1, 4):
        longer = np.flatnonzero(lengths > more)
        if len(longer):
            values[longer] |= padded[starts[longer] + more].astype(np.uint32) << np.uint32(8 * more)
    return values


def _shard_borders(docs: DataFrame, shards: int) -> np.ndarray:
    """Document ids that cut the collection into about equal shards."""
    shares = [i / shards for i in range(1, shards)]
    found = docs.agg(F.percentile_approx("doc_id", F.array(*map(F.lit, shares)), 10_000).alias("cuts")) if shares else None
    return np.array(found.first()["cuts"] or [] if found else [], np.int64)


def _tokenized(docs: DataFrame, vocabulary_file: str, end_id: int) -> DataFrame:
    """Ids of every document, the end id last, as little-endian unsigned integers
    of two bytes where the vocabulary allows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(vocabulary_file)
        kind = np.uint16 if max(words.size - 1, end_id) <= 0xFFFF else np.uint32
        end = np.array([end_id], kind).tobytes()
        for batch in batches:
            ids, offsets = words.encode(batch.column("text"))
            ids, borders = ids.astype(kind), offsets.tolist()
            values = [ids[a:b].tobytes() + end for a, b in zip(borders, borders[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.binary())], ["doc_id", "ids"])

    return docs.mapInArrow(run, "doc_id bigint, ids binary")


def _ranked_ids(tokens: DataFrame, width: int, size: int) -> np.ndarray:
    """All ids of the vocabulary, most frequent first. What reaches the driver is
    one number for each id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for value in batch.column("ids"):
                total += np.bincount(np.frombuffer(value.as_buffer(), f"<u{width}"), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    counts = np.zeros(size, np.int64)
    for row in tokens.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    return np.argsort(-counts, kind="stable").astype(np.uint32)


def write_token_files(docs: DataFrame, vocabulary_file: str, path: str, end_id: int = END_ID) -> None:
    """Encode whole documents and write their ids below ``path``, a new folder.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out. A null text
    is an empty one and holds the end id alone; documents without an id come
    first. Repeated rows are all written. The number of shards is the session's
    number of shuffle partitions.
    """
    spark = small_batches(docs.sparkSession)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LOWEST)).alias("doc_id"), "text")
    borders = _shard_borders(docs, shuffle_partitions(spark))
    _tokenized(docs, vocabulary_file, end_id).write.option("compression", "zstd").parquet(f"{path}/unsorted")
    tokens = spark.read.parquet(f"{path}/unsorted")
    size = max(vocabulary(vocabulary_file).size, end_id + 1)
    width = 2 if size <= 0x10000 else 4
    ids_by_rank = _ranked_ids(tokens, width, size)
    spark.createDataFrame([(ids_by_rank.astype("<u4").tobytes(),)], "ids binary").coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.empty(size, np.uint32)
    rank_of[ids_by_rank] = np.arange(size, dtype=np.uint32)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [encode_values(rank_of[np.frombuffer(v.as_buffer(), f"<u{width}")]) for v in batch.column("ids")]
            counts = pa.array([len(v.as_buffer()) // width for v in batch.column("ids")], pa.int64())
            shard = pa.array(np.searchsorted(borders, batch.column("doc_id").to_numpy()), pa.int64())
            control, data = (pa.array(c, pa.binary()) for c in (zip(*rows) if rows else ([], [])))
            yield pa.RecordBatch.from_arrays(
                [shard, batch.column("doc_id"), counts, control, data], ["shard", "doc_id", "n_tokens", "control", "data"]
            )

    def running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = None, 0
        for batch in batches:
            starts = []
            for own, count in zip(batch.column("shard").to_pylist(), batch.column("n_tokens").to_pylist()):
                shard, before = own, before if own == shard else 0
                starts.append(before)
                before += count
            yield batch.append_column("start_in_shard", pa.array(starts, pa.int64()))

    fields = "shard bigint, doc_id bigint, n_tokens bigint, control binary, data binary"
    ordered = tokens.mapInArrow(compress, fields).repartition("shard").sortWithinPartitions("shard", "doc_id")
    files = ordered.mapInArrow(running, f"{fields}, start_in_shard bigint")
    files.write.option("compression", "none").parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a collection, decoded from its files: ``doc_id``, ``start``
    (number of ids of all documents before), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers)."""
    small_batches(spark)
    ids_by_rank = np.frombuffer(spark.read.parquet(f"{path}/ranks").first()["ids"], "<u4")
    files = spark.read.parquet(f"{path}/documents")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shards = sizes.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("shard_start"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = zip(batch.column("control"), batch.column("data"), batch.column("n_tokens").to_pylist())
            ids = [ids_by_rank[decode_values(c.as_py(), d.as_py(), n)].tobytes() for c, d, n in parts]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(ids, pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"],
            )

    # One row for each shard: as few as the shuffle partitions that wrote them.
    placed = files.join(F.broadcast(shards), "shard").withColumn("start", F.col("shard_start") + F.col("start_in_shard"))
    columns = placed.select("doc_id", "start", "n_tokens", "control", "data")
    return columns.mapInArrow(expand, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents as token files and read them back: where each document
    starts, its number of ids and their checksum. The files stay below the
    cluster's checkpoint folder, in a folder of their own for each run."""
    vocabulary_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = job_folder(spark, "token-files", fresh=True)
    write_token_files(spark.read.parquet(table_path(data_dir, "documents")), vocabulary_file, path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
