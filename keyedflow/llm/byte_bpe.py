"""Byte-level BPE encoding and decoding of whole texts as a tree of halves.

A long text is encoded in halves, each in halves again, down to leaves that are
encoded directly. Two neighbours join by encoding anew a window around their
border: it grows until it begins and ends where white space follows another
character. There a new piece of the vocabulary's split pattern always begins,
whatever stands around it, so no token outside the window can change. Decoding
concatenates the bytes of halves in the same way.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.config import table_path
from keyedflow.llm.batches import small_batches
from keyedflow.llm.vocabularies import CUT, rank_encoding

LEAF_CHARS = 32_768
WINDOW_CHARS = 64
#: Documents encoded at a time; each takes several times its text in memory.
BATCH_ROWS = 500


def _last_cut(text: str) -> int:
    """Where the shortest window at the end of ``text`` begins that starts at a cut."""
    width = WINDOW_CHARS
    while width < len(text):
        cuts = [m.start() + 1 for m in CUT.finditer(text, len(text) - width)]
        if cuts:
            return cuts[-1]
        width *= 2
    return 0


def _first_cut(text: str) -> int:
    """Where the shortest window at the beginning of ``text`` ends that ends at a cut."""
    width = WINDOW_CHARS
    while width < len(text):
        cut = CUT.search(text, 0, width)
        if cut:
            return cut.start() + 1
        width *= 2
    return len(text)


def encode(text: str, encoding: tiktoken.Encoding, leaf: int = LEAF_CHARS) -> np.ndarray:
    """Ids of ``text``, equal to encoding it in one piece."""
    if len(text) <= leaf:
        return np.array(encoding.encode_ordinary(text), np.uint32)
    left, right = text[: len(text) // 2], text[len(text) // 2 :]
    begin, end = _last_cut(left), _first_cut(right)
    return np.concatenate(
        [
            _without_bytes(encode(left, encoding, leaf), len(left[begin:].encode()), encoding, from_end=True),
            np.array(encoding.encode_ordinary(left[begin:] + right[:end]), np.uint32),
            _without_bytes(encode(right, encoding, leaf), len(right[:end].encode()), encoding, from_end=False),
        ]
    )


def _without_bytes(ids: np.ndarray, n_bytes: int, encoding: tiktoken.Encoding, from_end: bool) -> np.ndarray:
    """Drop the tokens that spell the first or last ``n_bytes`` bytes."""
    dropped = 0
    while n_bytes:
        n_bytes -= len(encoding.decode_single_token_bytes(int(ids[-1 - dropped if from_end else dropped])))
        dropped += 1
    return ids[: len(ids) - dropped] if from_end else ids[dropped:]


def decode(ids: np.ndarray, encoding: tiktoken.Encoding, leaf: int = LEAF_CHARS) -> bytes:
    """Bytes that ``ids`` spell."""
    if len(ids) <= leaf:
        return encoding.decode_bytes(ids.tolist())
    half = len(ids) // 2
    return decode(ids[:half], encoding, leaf) + decode(ids[half:], encoding, leaf)


def encode_texts(data: DataFrame, rank_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``: the text's ids as little-endian unsigned 32-bit integers.

    Rows and other columns stay as they are; a column already called ``ids`` is
    replaced. A null or empty text has no ids (an empty value)."""
    small_batches(data.sparkSession, BATCH_ROWS)

    @F.pandas_udf("binary")
    def encoded(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = rank_encoding(rank_file)
        for batch in texts:
            yield pd.Series([encode(t or "", encoding).tobytes() for t in batch], dtype=object)

    return data.withColumn(ids, encoded(F.coalesce(F.col(text), F.lit(""))))


def decode_ids(data: DataFrame, rank_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``: the bytes that the ids of ``encode_texts`` spell; null ids
    give an empty value."""
    small_batches(data.sparkSession, BATCH_ROWS)

    @F.pandas_udf("binary")
    def spelled(values: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = rank_encoding(rank_file)
        for batch in values:
            yield pd.Series([decode(np.frombuffer(v or b"", np.uint32), encoding) for v in batch], dtype=object)

    return data.withColumn(decoded, spelled(F.coalesce(F.col(ids), F.lit(b""))))


def round_trip_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document: its token count and digests of the ids
    and of the decoded bytes, to compare a collection's encoding across systems."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    coded = decode_ids(encode_texts(docs, rank_file), rank_file)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
