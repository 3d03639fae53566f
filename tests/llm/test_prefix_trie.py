"""The trie of conversations against a plain one. The chat turns are made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from keyedflow.llm.prefix_trie import conversation_paths, prefix_trie, turn_key

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, node string"


def chats() -> dict[int, list[tuple]]:
    rng = random.Random(3)
    words = ["", None, "hi", "Grüße 漢字", "a longer question", "x"]
    talk = lambda n: [(rng.choice(["user", "assistant", None]), rng.choice(words)) for _ in range(n)]
    common = talk(7)
    found = {3 * i: common[: rng.randint(0, 7)] + talk(rng.randint(0, 4)) for i in range(200)}
    return found | {-5: [], 1: common, 2: common, 4: common, 5: common[:3], 7: [("user", "hi")] * 300}


def expected(found: dict[int, list[tuple]]) -> set[tuple]:
    plain = {c: tuple((r or "", t or "") for r, t in turns) for c, turns in found.items()}
    members = defaultdict(list)
    for c, turns in plain.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = defaultdict(list)
    for line in members:
        if line:
            children[line[:-1]].append(line)
    rows, totals = set(), {}
    for line in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[line]]
        leaves = sum(b[0] for b in below) or 1
        saved = sum(b[1] for b in below) + (len(members[line]) - 1) * (len(line[-1][1]) if line else 0)
        totals[line] = leaves, saved
        parent = min(members[line[:-1]]) if line else None
        rows.add((len(line), min(members[line]), parent, len(members[line]), len(children[line]), leaves, saved))
    return rows


@pytest.fixture(scope="module")
def conversations(spark):
    table = spark.createDataFrame([(c, t, "x") for c, t in chats().items()] + [(None, [("user", "lost")], "x")], SCHEMA)
    return table.withColumn("turns", F.transform("turns", lambda t: turn_key(t["role"], t["text"]))).repartition(3)


@pytest.mark.parametrize("container_paths", [2, 9, 1_000])
def test_nodes(conversations, container_paths):
    """Small containers burst several times, large ones not at all."""
    nodes = prefix_trie(conversation_paths(conversations), container_paths, shard_paths=20).collect()
    assert {tuple(n)[1:] for n in nodes} == expected(chats()) and len({n["node"] for n in nodes}) == len(nodes)


def test_nothing(conversations):
    assert prefix_trie(conversation_paths(conversations.limit(0))).count() == 0
