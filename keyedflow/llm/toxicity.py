"""A toxicity score for documents, learned from labelled ones.

A document is the set of its words, pairs of neighbouring words and pairs with one word
between them (skip-grams), each known by a 32-bit hash. Logistic regression over them is
trained by FTRL-proximal: every feature has a learning rate of its own, which falls with
the gradients it has seen, and an L1 penalty keeps all weights at zero but those of
features that matter. So the model is small enough to be sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.config import table_path
from keyedflow.llm.batches import kept, small_batches
from keyedflow.llm.resampling import word_pieces

#: Labelled documents that a model is trained on, about so many at most, and the longest texts among them.
TRAINING_ROWS = 10_000
TRAINING_CHARS = 50_000
#: Documents of the training rows that must share a feature.
MIN_DOCUMENTS = 3
EPOCHS = 4
#: Learning rate at the first gradient, and the gradients a feature must gather to weigh anything.
RATE = 1.0
L1 = 8.0
THRESHOLD = 0.3


def features(text: str) -> np.ndarray:
    """The distinct feature hashes of a text."""
    found, before = [], []
    for words in word_pieces(text.lower()):
        run = before + words
        sums = list(map(crc32, run))
        pairs = map(crc32, [b" " + w for w in islice(run, 1, None)], sums)
        skips = map(crc32, [b" _ " + w for w in islice(run, 2, None)], sums)
        found.append(np.unique(np.fromiter([*sums, *pairs, *skips], np.uint32)))
        before = run[-2:]
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint32)


def _places(some: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Where the values of ``some`` that occur in ``ordered`` stand there."""
    at = np.searchsorted(ordered, some)
    at = at[at < len(ordered)]
    return at[ordered[at] == some[: len(at)]]


def fit(documents: list[np.ndarray], toxic: np.ndarray, epochs: int = EPOCHS) -> tuple[np.ndarray, np.ndarray, float]:
    """FTRL-proximal over the features of documents: hashes in order, their weights, and the intercept."""
    values, counts = np.unique(np.concatenate([*documents, np.zeros(0, np.uint32)]), return_counts=True)
    shared = values[counts >= MIN_DOCUMENTS]
    # The last place is that of the intercept, which every document has.
    rows = [np.append(_places(d, shared), len(shared)) for d in documents]
    z, n = np.zeros(len(shared) + 1), np.zeros(len(shared) + 1)
    penalty = np.append(np.full(len(shared), L1), 0.0)

    def weights(at) -> np.ndarray:
        free = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -free * RATE / (1 + np.sqrt(n[at]))

    random = np.random.default_rng(0)
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            at = rows[i]
            w = weights(at)
            gradient = sigmoid(w.sum()) - toxic[i]
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / RATE * w
            n[at] += gradient**2
    w = weights(slice(None))
    used = np.flatnonzero(w[:-1])
    return shared[used], w[used], float(w[-1])


def sigmoid(x: float) -> float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


Model = tuple[np.ndarray, np.ndarray, float]


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, chars: int = TRAINING_CHARS) -> Model:
    """A model from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``, 0 or 1).

    If there are more than ``rows`` labels, about as many are drawn by a hash of the id, and texts
    of over ``chars`` characters are left out. These two limits bound what the one task that
    fits the weights holds, and the number of weights, however many documents there are. A
    document with several labels is toxic if one of them says so. Without
    labels every document scores one half."""
    small_batches(docs.sparkSession)
    labelled = kept(labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("bigint").alias("toxic")))
    share = min(1.0, rows / max(1, labelled.count()))
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    short = docs.select("doc_id", "text").where(F.char_length("text") <= chars)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.binary())], ["toxic", "features"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [pair for b in batches for pair in zip(b.column("features").to_pylist(), b.column("toxic").to_pylist())]
        examples.sort()
        documents = [np.frombuffer(f, np.uint32) for f, _ in examples]
        hashes, weights, intercept = fit(documents, np.array([toxic for _, toxic in examples], np.float64))
        columns = [pa.array([*hashes.tolist(), None], pa.int64()), pa.array([*weights.tolist(), intercept], pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, ["hash", "weight"])

    examples = short.join(F.broadcast(drawn), "doc_id").select("toxic", "text").mapInArrow(hashed, "toxic bigint, features binary")
    found = examples.repartition(1).mapInArrow(fitted, "hash bigint, weight double").collect()
    weights = sorted((r["hash"], r["weight"]) for r in found if r["hash"] is not None)
    intercept = sum(r["weight"] for r in found if r["hash"] is None)
    return np.array([h for h, _ in weights], np.uint32), np.array([w for _, w in weights]), intercept


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (from 0 to 1, higher for toxic texts) of every row. Null texts count as empty."""
    small_batches(docs.sparkSession)
    hashes, weights, intercept = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [weights[_places(features(text or ""), hashes)].sum() for text in batch.column("text").to_pylist()]
            scores = sigmoid(intercept + np.array(sums, np.float64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, score double")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document. A quarter of the documents, chosen by id, is
    held out: the model never sees their labels."""
    docs, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    scored = score(docs, train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
