"""A trie of conversations: one node for every distinct sequence of first turns.

Turns are known by their digest, and a conversation is the path of the digests of its
first 0, 1, 2, ... turns, so equal beginnings have equal entries there. Copies of a
conversation are counted first and then stand as one path.

The trie is a burst trie. All paths begin in one container, under the root. A
container with too many paths bursts: its head becomes an inner node, and the
paths move to containers of their own for each next turn. What remains are
containers of bounded size. They are dealt to shards, where each is sorted and swept
into its nodes. The inner nodes add up the containers below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyedflow.llm.batches import kept, small_batches

#: Distinct conversations that a container may hold, and a shard on average.
CONTAINER_PATHS = 1_000
SHARD_PATHS = 4_000
DIGEST_BYTES = 16
PATHS = "conv_id bigint, path array<binary>, sizes array<bigint>"
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
#: Columns of a swept node; the last two, the path above it, are those of a container's head.
SWEPT = (
    "node binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
    "n_leaves bigint, saved_tokens bigint, above array<binary>, above_sizes array<bigint>"
)


def turn_key(role: Column, text: Column) -> Column:
    """What the trie needs of a turn: ``id``, a digest of role and text, and ``size``,
    the text's length in code points. Nulls count as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    named = F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text)
    return F.struct(F.unhex(F.md5(named)).alias("id"), F.char_length(text).cast("bigint").alias("size"))


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``path`` (digests of the first 0, 1, 2, ... turns) and ``sizes`` of
    conversations with a column ``turns``, an array of ``turn_key``."""
    small_batches(conversations.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, sizes = [], []
            for turns in batch.column("turns").to_pylist():
                path = [b""]
                for turn in turns or []:
                    path.append(blake2b(path[-1] + turn["id"], digest_size=DIGEST_BYTES).digest())
                paths.append(path)
                sizes.append([0, *(turn["size"] for turn in turns or [])])
            columns = [batch.column("conv_id"), pa.array(paths, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "path", "sizes"])

    rows = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"), "turns")
    return rows.mapInArrow(run, PATHS)


def _burst(paths: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """The paths in containers, with the ``depth`` of their container's head, and those that
    end at an inner node. One round looks at one turn of what is still in too large containers."""
    settled, ended, depth = [], [paths.limit(0)], 0
    while True:
        head = F.col("path")[depth]
        large = kept(paths.groupBy(head.alias("head")).count().where(F.col("count") > limit).select("head"))
        if large.isEmpty():
            settled.append(paths.withColumn("depth", F.lit(depth)))
            break
        marked = paths.join(large, head == F.col("head"), "left")
        settled.append(marked.where("head is null").drop("head").withColumn("depth", F.lit(depth)))
        rest = marked.where("head is not null").drop("head")
        depth += 1
        ended.append(rest.where(F.size("path") == depth))
        paths = kept(rest.where(F.size("path") > depth))
    return reduce(DataFrame.union, settled), reduce(DataFrame.union, ended)


def _sweep(paths: list[dict]) -> list[dict]:
    """The nodes of the containers in a shard.

    Sorted, all paths through a node are neighbours, so ``line``, the nodes that the present
    path goes through, is all that a next path can share. Nodes come after those above
    them, so a walk backwards adds each one's totals to its parent."""
    nodes, line = [], []
    for p in sorted(paths, key=lambda p: p["path"]):
        path, sizes, top = p["path"], p["sizes"], p["depth"]
        same = 0
        while same < len(line) and top + same < len(path) and line[same]["node"] == path[top + same]:
            same += 1
        del line[same:]
        for depth in range(top + same, len(path)):
            own = {"node": path[depth], "depth": depth, "conv_id": p["conv_id"], "size": sizes[depth], "parent": line[-1] if line else None}
            head = {"above": path[:top], "above_sizes": sizes[:top]} if depth == top else {}
            line.append(own | head | dict.fromkeys(COUNTS, 0))
            nodes.append(line[-1])
        line[-1]["n_convs"] += p["n"]
    for node in reversed(nodes):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        parent = node["parent"]
        if parent:
            parent["conv_id"] = min(parent["conv_id"], node["conv_id"])
            parent["n_children"] += 1
            for total in ("n_convs", "n_leaves", "saved_tokens"):
                parent[total] += node[total]
    for node in nodes:
        node["parent_conv_id"] = node["parent"] and node["parent"]["conv_id"]
    return nodes


def prefix_trie(paths: DataFrame, container_paths: int = CONTAINER_PATHS, shard_paths: int = SHARD_PATHS) -> DataFrame:
    """The nodes of the trie of ``paths`` (see ``conversation_paths``).

    ``node`` is the digest of the turns up to the node; a conversation ends at the node of
    its path's last entry. ``conv_id`` is the smallest conversation that goes through
    it, which names it together with ``depth``; ``parent_conv_id`` is that of the node
    above, null for the root. ``n_convs`` and ``n_children`` count conversations and
    children, ``n_leaves`` the nodes without children in the subtree. ``saved_tokens`` is
    what storing each turn of the subtree once saves: the size of a node's last turn
    for every conversation but one. Conversations without turns end at the root.
    Without conversations there is no node.
    """
    small_batches(paths.sparkSession)
    copies = paths.groupBy(F.element_at("path", -1).alias("end")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.any_value("path").alias("path"), F.any_value("sizes").alias("sizes")
    )
    distinct = kept(copies.drop("end"))
    settled, ended = _burst(distinct, container_paths)
    shards = max(1, -(-distinct.count() // shard_paths))
    dealt = settled.withColumn("shard", F.pmod(F.xxhash64(F.col("path")[F.col("depth")]), F.lit(shards)))

    columns = to_arrow_schema(StructType.fromDDL(SWEPT))

    def sweep(rows: pa.Table) -> pa.Table:
        nodes = _sweep(rows.to_pylist())
        return pa.table([pa.array([n.get(c.name) for n in nodes], c.type) for c in columns], schema=columns)

    swept = kept(dealt.groupBy("shard").applyInArrow(sweep, SWEPT))
    low = swept.where("above is null or size(above) = 0").drop("above", "above_sizes")
    heads = swept.where("size(above) > 0")

    # Inner nodes: every head of a container, and every path that ends at one, counts for all nodes above.
    none = [F.lit(0).alias(c) for c in ("n_leaves", "saved_tokens", "heads")]
    ends = ended.select(F.col("path").alias("above"), F.col("sizes").alias("above_sizes"), "conv_id", F.col("n").alias("n_convs"), *none)
    parts = heads.select("above", "above_sizes", "conv_id", "n_convs", "n_leaves", "saved_tokens", F.lit(1).alias("heads")).union(ends)
    levels = parts.select("*", F.posexplode("above").alias("depth", "node"))
    lowest = F.col("depth") == F.size("above") - 1
    inner = kept(
        levels.groupBy("node", "depth").agg(
            F.min("conv_id").alias("conv_id"),
            F.sum("n_convs").alias("n_convs"),
            F.sum("n_leaves").alias("n_leaves"),
            F.sum("saved_tokens").alias("saved_below"),
            F.sum(F.when(lowest, F.col("heads")).otherwise(0)).alias("heads"),
            F.any_value(F.slice("above", F.lit(1), F.col("depth") + 1)).alias("line"),
            F.any_value(F.col("above_sizes")[F.col("depth")]).alias("size"),
        )
    )
    parent = F.element_at("line", -2)
    own = (F.col("n_convs") - 1) * F.col("size")
    saved = inner.select(F.explode("line").alias("node"), own.alias("own")).groupBy("node").agg(F.sum("own").alias("own"))
    below = inner.where("depth > 0")
    children = below.groupBy(parent.alias("node")).agg(F.count("*").alias("inner_children"))
    named = inner.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    lines = inner.withColumn("parent", F.when(F.col("depth") > 0, F.get("line", F.col("depth") - 1)))
    above = lines.join(saved, "node").join(children, "node", "left").join(named, "parent", "left")
    above = above.withColumn("saved_tokens", F.col("saved_below") + F.col("own"))
    above = above.withColumn("n_children", F.col("heads") + F.coalesce("inner_children", F.lit(0)))
    tops = heads.drop("parent_conv_id").join(named, F.element_at("above", -1) == F.col("parent"))
    result = ["node", "depth", "conv_id", "parent_conv_id", *COUNTS]
    return low.select(result).union(tops.select(result)).union(above.select(result))
