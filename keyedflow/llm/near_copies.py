"""Groups of near-identical documents by SimHash.

Each text has a 64-bit fingerprint. Two fingerprints that differ in at most four
bits agree in at least four of their eight bytes. An inverted index by position
finds them: among any four of eight positions are three that form one of the
twenty INDEXED triples, so it is enough to compare fingerprints that share the
bytes at one of these. Pairs with too few shared positional bytes are dropped by
that count, the others are verified by their bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.config import table_path
from keyedflow.llm.batches import kept, small_batches
from keyedflow.llm.components import smallest_reachable

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
GROUP_ROWS = 50_000

THIRDS = ((0, 1, 2), (3, 4, 5), (6, 7))
#: Triples within one third, or with two positions in one third and one in the next.
INDEXED = [
    t
    for t in combinations(range(8), 3)
    if any(
        len(set(t) & set(THIRDS[i])) == 3 or len(set(t) & set(THIRDS[i])) == 2 and set(t) & set(THIRDS[(i + 1) % 3])
        for i in range(3)
    )
]


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is 1 if it is set in over half of the hashes of the text's shingles,
    repeats included. Words are cut at ASCII white space and A-Z are lower-cased;
    a text of fewer words is one shingle, one without words has fingerprint 0."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first, last)], np.uint64)
    # Byte lanes: each of eight shifts adds up one bit of every byte, 255 rows at most.
    lanes = np.uint64(0x0101010101010101)
    padded = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    padded[: len(hashes)] = hashes
    result = 0
    for bit in range(8):
        sums = ((padded >> np.uint64(bit)) & lanes).reshape(-1, 255).sum(axis=1, dtype=np.uint64)
        votes = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte in np.flatnonzero(2 * votes > len(hashes)).tolist():
            result |= 1 << (8 * byte + bit)
    return result


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed integer) of each row."""
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t or "", shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs share enough positional bytes and differ in few enough bits."""
    different = a ^ b
    shared = (different.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    near = shared >= 8 - max_bits
    near[near] = np.bitwise_count(different[near]) <= max_bits
    return near


def _tree(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join whatever is reachable by near pairs, without listing all
    pairs: each member is compared only with those not reached yet."""
    left = np.arange(len(prints))
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            member = frontier.pop()
            near = _near(np.broadcast_to(prints[member], len(left)).copy(), prints[left], max_bits)
            reached, left = left[near], left[~near]
            frontier += reached.tolist()
            yield from ((member, other) for other in reached.tolist())


SMALL_RUN = 16


def _links(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links within each run of rows with equal ``key``."""
    rows = rows.sort_values(["key", "node"])
    keys, nodes = rows["key"].to_numpy(), rows["node"].to_numpy()
    prints = rows["fingerprint"].to_numpy().view(np.uint64)
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.concatenate([begins, [len(keys)]]))
    small = np.repeat(sizes <= SMALL_RUN, sizes)
    found: list[np.ndarray] = []
    for step in range(1, min(SMALL_RUN, len(keys))):
        at = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        if not len(at):
            break
        at = at[_near(prints[at], prints[at + step], max_bits)]
        found.append(np.stack([nodes[at], nodes[at + step]]))
    for begin, size in zip(begins[sizes > SMALL_RUN], sizes[sizes > SMALL_RUN]):
        pairs = np.array([*_tree(prints[begin : begin + size], max_bits)], np.int64).reshape(-1, 2).T + begin
        found.append(nodes[pairs])
    both = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return pd.DataFrame({"a": both[0], "b": both[1]}).drop_duplicates()


def near_links(classes: DataFrame, max_bits: int = MAX_BITS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (``node``, ``fingerprint``)
    that connect all within ``max_bits`` (at most 4) differing bits.

    The links span the same groups as all near pairs, but a dense group gives
    about one link for each member. An index key with over ``group_rows``
    fingerprints is cut into parts, and each pair of parts goes to a task of its
    own. ``classes`` is read twice.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the index covers up to 4 differing bits")
    small_batches(classes.sparkSession)
    keys = [
        F.lit(i * (1 << 24)) + sum(F.shiftright("fingerprint", 8 * p).bitwiseAND(F.lit(255)) * (1 << 8 * j) for j, p in enumerate(t))
        for i, t in enumerate(INDEXED)
    ]
    index = classes.select("node", "fingerprint", F.explode(F.array(*keys)).alias("key"))
    crowded = {r["key"]: r["count"] for r in index.groupBy("key").count().where(F.col("count") > group_rows).collect()}
    groups = max(1, -(-classes.count() * len(INDEXED) // group_rows))
    task = F.pmod(F.xxhash64("key"), F.lit(groups))
    if crowded:  # at most one key in group_rows rows of the index
        parts = F.coalesce(F.create_map(*[F.lit(x) for k, n in crowded.items() for x in (k, -(-2 * n // group_rows))])[F.col("key")], F.lit(1))
        part = F.pmod(F.xxhash64("fingerprint"), parts)
        others = F.transform(F.sequence(F.lit(0).cast("bigint"), parts - 1), lambda p: F.least(p, part) * parts + F.greatest(p, part))
        index = index.withColumn("pair", F.explode(others))
        task = F.when(parts > 1, F.xxhash64("key", "pair")).otherwise(task)
    return (
        index.select("node", "fingerprint", "key", task.alias("task"))
        .groupBy("task")
        .applyInPandas(lambda rows: _links(rows, max_bits), "a bigint, b bigint")
    )


def near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Documents belong together when a chain of fingerprints, each within
    ``max_bits`` of the next, joins them; ``component_id`` is the smallest
    ``doc_id`` among them. Documents without words have fingerprint 0 and are
    linked like others. Rows without an id get the smallest id of their group,
    null if there is none.
    """
    prints = kept(fingerprints(docs, shingle_words))
    classes = kept(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where(F.col("node").isNotNull()))
    groups = smallest_reachable(near_links(classes, max_bits))
    linked = classes.join(groups, "node", "left").select("fingerprint", F.coalesce("component_id", "node").alias("component_id"))
    return prints.join(linked, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy group of every document; fingerprints as 16 hexadecimal digits."""
    groups = near_copy_groups(spark.read.parquet(table_path(data_dir, "documents")))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
