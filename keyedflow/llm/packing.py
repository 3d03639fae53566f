"""Packing documents into as few fixed-length sequences as possible.

A grouping genetic algorithm works on whole sequences: crossover copies the
best-filled sequences of one packing into another, drops the sequences there that
held the same pieces, and puts the pieces this displaces where they fit best.
Pieces are dealt at random to blocks small enough for one task. Several islands
evolve packings of each block apart, then pass their best packing to a neighbour
and evolve on.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.config import table_path
from keyedflow.llm.batches import small_batches, written
from keyedflow.llm.vocabularies import vocabulary

BLOCK_PIECES = 8_192
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 12
POPULATION = 4
INJECTED_SHARE = 0.3
END_ID = 0
#: Documents encoded at a time, fewer than elsewhere to leave memory for other stages.
BATCH_ROWS = 2_000

Bins = list[list[int]]


class _Room:
    """Finds the fullest sequence that still has room: sequences by free space,
    with one bit of an integer for each size of space that some sequence has."""

    def __init__(self, capacity: int) -> None:
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.sizes = 0

    def put(self, bin_: int, space: int) -> None:
        self.by_space[space].append(bin_)
        self.sizes |= 1 << space

    def take(self, length: int) -> tuple[int, int] | None:
        fitting = self.sizes >> length
        if not fitting:
            return None
        space = length + (fitting & -fitting).bit_length() - 1
        found = self.by_space[space].pop()
        if not self.by_space[space]:
            self.sizes ^= 1 << space
        return found, space


def best_fit(bins: Bins, loose: list[int], lengths: list[int], capacity: int) -> Bins:
    """Put every loose piece, longest first, where it leaves the least space."""
    room = _Room(capacity)
    for i, members in enumerate(bins):
        room.put(i, capacity - sum(lengths[m] for m in members))
    for piece in sorted(loose, key=lambda m: (-lengths[m], m)):
        found = room.take(lengths[piece])
        if found is None:
            bins.append([piece])
            found = len(bins) - 1, capacity
        else:
            bins[found[0]].append(piece)
        room.put(found[0], found[1] - lengths[piece])
    return bins


def _fitness(bins: Bins, lengths: list[int], capacity: int) -> tuple[int, float]:
    """Fewer sequences first, then fuller ones."""
    return -len(bins), sum((sum(lengths[m] for m in b) / capacity) ** 2 for b in bins)


def crossover(host: Bins, donor: Bins, lengths: list[int], capacity: int, rng: np.random.Generator) -> Bins:
    """A packing with many of the donor's well-filled sequences and the rest from the host."""
    fullest = sorted(donor, key=lambda b: -sum(lengths[m] for m in b))
    half = max(1, len(fullest) // 2)
    chosen = rng.choice(half, max(1, int(half * INJECTED_SHARE)), replace=False)
    injected = [list(fullest[i]) for i in chosen]
    present = {m for b in injected for m in b}
    kept_bins, loose = [], []
    for members in host:
        if present.isdisjoint(members):
            kept_bins.append(list(members))
        else:
            loose += [m for m in members if m not in present]
    return best_fit(injected + kept_bins, loose, lengths, capacity)


def evolve(start: list[Bins], lengths: list[int], capacity: int, rng: np.random.Generator) -> Bins:
    """The best packing after some generations; stops at once when no packing can
    need fewer sequences."""
    least = -(-sum(lengths) // capacity)
    people = start or [best_fit([], list(range(len(lengths))), lengths, capacity)]
    ranked = sorted(people, key=lambda b: _fitness(b, lengths, capacity), reverse=True)
    while len(ranked[0]) > least and len(ranked) < POPULATION:
        # New members keep a random half of the best one's sequences.
        kept_bins = [list(b) for b in ranked[0] if rng.random() < 0.5]
        held = {m for b in kept_bins for m in b}
        loose = [m for m in range(len(lengths)) if m not in held]
        first = [[m] for m in loose[: len(loose) // 8]]
        ranked.append(best_fit(kept_bins + first, loose[len(first) :], lengths, capacity))
    for _ in range(GENERATIONS):
        ranked.sort(key=lambda b: _fitness(b, lengths, capacity), reverse=True)
        if len(ranked[0]) <= least:
            break
        host, donor = rng.choice(len(ranked), 2, replace=False)
        child = crossover(ranked[host], ranked[donor], lengths, capacity, rng)
        if _fitness(child, lengths, capacity) > _fitness(ranked[-1], lengths, capacity):
            ranked[-1] = child
    return max(ranked, key=lambda b: _fitness(b, lengths, capacity))


def _packings(rows: pd.DataFrame, keys: list[str]) -> tuple[pd.DataFrame, list[Bins]]:
    """The pieces of a group, in a fixed order, and the packings that came with them."""
    pieces = rows.drop_duplicates(keys).sort_values(keys, ignore_index=True)
    number = {key: i for i, key in enumerate(pieces[keys].itertuples(index=False, name=None))}
    found = []
    for _, own in rows[rows["_bin"] >= 0].groupby("_from"):
        bins: Bins = [[] for _ in range(int(own["_bin"].max()) + 1)]
        for *key, bin_ in own[[*keys, "_bin"]].itertuples(index=False, name=None):
            bins[bin_].append(number[tuple(key)])
        found.append(bins)
    return pieces, found


def pack(pieces: DataFrame, keys: list[str], length: str, capacity: int, seed: int = 7) -> DataFrame:
    """Give each piece a place: adds ``sequence_id`` and ``offset``.

    ``keys`` (numbers, not null) name a piece and ``length`` is at most
    ``capacity``. Sequences have no gaps: offsets begin at 0. Rows with equal keys
    are one piece and share its place. A piece of length 0 is placed too. An empty
    table stays empty. Columns named like the added ones are replaced. ``pieces``
    is read three times, so pass a written table rather than unfinished work.
    """
    spark = small_batches(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    items = pieces.select(*[F.col(k).cast("bigint").alias(k) for k in keys], F.col(length).cast("bigint").alias("_length"))
    blocks = max(1, -(-items.count() // BLOCK_PIECES))
    dealt = items.select(
        "*",
        F.pmod(F.xxhash64(*keys, F.lit(seed)), F.lit(blocks)).alias("_block"),
        F.explode(F.array(*(F.lit(i).cast("bigint") for i in range(ISLANDS)))).alias("_island"),
        F.lit(0).cast("bigint").alias("_from"),
        F.lit(-1).cast("bigint").alias("_bin"),
    )
    fields = [*keys, "_length", "_block", "_island", "_from", "_bin"]
    schema = ", ".join(f"`{name}` bigint" for name in fields)

    def epoch(number: int):
        def run(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            block, island = map(int, group)
            own, start = _packings(rows, keys)
            rng = np.random.default_rng([seed, number, block, island])
            best = evolve(start, own["_length"].tolist(), capacity, rng)
            own["_from"] = island
            own.loc[[m for b in best for m in b], "_bin"] = np.repeat(range(len(best)), [len(b) for b in best])
            return own[fields]

        return run

    for number in range(EPOCHS):
        if number:  # each island keeps its best packing and sends it to the next island
            islands = F.array("_from", F.pmod(F.col("_from") + 1, F.lit(ISLANDS)))
            dealt = dealt.withColumn("_island", F.explode(F.array_distinct(islands)))
        dealt = dealt.groupBy("_block", "_island").applyInPandas(epoch(number), schema)

    def settle(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own, packings = _packings(rows, keys)
        lengths = own["_length"].tolist()
        best = max(packings, key=lambda b: _fitness(b, lengths, capacity))
        order = [m for b in best for m in b]
        own = own.loc[order]
        number = np.repeat(range(len(best)), [len(b) for b in best])
        before = own["_length"].cumsum() - own["_length"]
        own["sequence_id"] = (int(group[0]) << 32) + number
        own["offset"] = before - before.groupby(number).transform("first")
        return own[[*keys, "sequence_id", "offset"]]

    places = dealt.groupBy("_block").applyInPandas(settle, ", ".join(f"`{k}` bigint" for k in [*keys, "sequence_id", "offset"]))
    # Looked up by hash, so that the other columns, which may be long, are not sorted.
    return pieces.join(places.hint("shuffle_hash"), keys)


def token_pieces(docs: DataFrame, vocabulary_file: str, capacity: int, end_id: int = END_ID) -> DataFrame:
    """Encode every document, end it with ``end_id`` and cut it into pieces.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``, the piece's token
    ids as little-endian 32-bit numbers. Only documents longer than ``capacity`` are
    cut: the last pieces are full and the first takes the rest. A null text is empty
    and has the end id alone.
    """
    small_batches(docs.sparkSession, BATCH_ROWS)
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(vocabulary_file)
        end = np.array([end_id], np.uint32).tobytes()
        for batch in batches:
            ids, offsets = words.encode(batch.column("text"))
            rows = []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                whole = ids[a:b].tobytes() + end
                size = len(whole) // 4
                borders = [0, *range(size % capacity or capacity, size + 1, capacity)] if size > capacity else [0, size]
                rows += [(doc_id, i, x, y - x, whole[4 * x : 4 * y]) for i, (x, y) in enumerate(zip(borders, borders[1:]))]
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids"]
            )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, vocabulary_file: str, capacity: int = 2048) -> DataFrame:
    """Cut documents into pieces and pack these into sequences of ``capacity`` tokens.

    Returns the columns of ``token_pieces`` with ``sequence_id`` and ``offset``: the
    ``ids`` of a sequence's pieces, joined by ``offset``, are the training sequence.
    Every row is a document of its own, also where ``doc_id`` is null or repeated."""
    pieces = token_pieces(docs, vocabulary_file, capacity)
    numbered = written(pieces.withColumn("_row", F.monotonically_increasing_id()), compression="zstd")
    return pack(numbered, ["_row"], "length", capacity).drop("_row")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document stands in the training sequences, with a
    checksum of its token ids."""
    vocabulary_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_documents(spark.read.parquet(table_path(data_dir, "documents")), vocabulary_file)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
