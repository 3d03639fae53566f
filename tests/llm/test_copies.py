"""Near copies, repeated passages and fingerprints against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import xxhash

from keyedflow.llm import fingerprints, near_copies, passages
from keyedflow.llm.components import smallest_reachable


def components(nodes, linked) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in combinations(sorted(nodes), 2):
        if linked(a, b):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {n: find(n) for n in nodes}


def test_any_four_positions_hold_an_indexed_triple():
    assert len(near_copies.INDEXED) == 20
    assert all(any(set(t) <= set(four) for t in near_copies.INDEXED) for four in combinations(range(8), 4))


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copy_groups(docs, rows, nothing):
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    expected = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    found = near_copies.near_copy_groups(docs.union(docs.limit(3))).distinct().collect()
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in found} == prints
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    assert near_copies.near_copy_groups(nothing).count() == 0


def test_crowded_index_keys(spark):
    """A dense cloud of fingerprints, with groups so small that its keys are split."""
    rng = random.Random(1)
    prints = {0}
    while len(prints) < 300:
        prints.add(rng.choice(sorted(prints)) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    while len(prints) < 400:
        prints.add(rng.getrandbits(64))
    signed = lambda p: p - 2**64 if p >> 63 else p
    numbered = dict(enumerate(sorted(prints)))
    classes = spark.createDataFrame([(n, signed(p)) for n, p in numbered.items()], "node long, fingerprint long")
    expected = components(numbered, lambda a, b: (numbered[a] ^ numbered[b]).bit_count() <= 4)
    for group_rows in (20, 50_000):
        found = smallest_reachable(near_copies.near_links(classes, group_rows=group_rows)).collect()
        assert {n: n for n in numbered} | {r["node"]: r["component_id"] for r in found} == expected


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(300, 200), (5, 5)], "a long, b long")
    found = {r["node"]: r["component_id"] for r in smallest_reachable(links).collect()}
    assert found == {i: 0 for i in range(1, 101)} | {300: 200}


def test_repeated_passages(docs, rows, nothing):
    split = {r[0]: (r[1] or "").encode().split() for r in rows}
    windows = Counter(tuple(w[i : i + 35]) for w in split.values() for i in range(len(w) - 34))
    found = {r["doc_id"]: r for r in passages.remove_repeated_passages(docs, bucket_bytes=20_000).collect()}
    assert len(found) == len(rows)
    removed = 0
    for doc_id, words in split.items():
        gone = set()
        for i in range(len(words) - 34):
            if windows[tuple(words[i : i + 35])] > 1:
                gone.update(range(i, i + 35))
        left = [w for i, w in enumerate(words) if i not in gone]
        assert (found[doc_id]["n_words"], found[doc_id]["n_removed"]) == (len(words), len(gone))
        assert found[doc_id]["text"].encode().split() == left
        removed += len(gone)
    assert removed > 500
    texts = {r[0]: r[1] or "" for r in rows}
    assert all(r["text"] == texts[d] for d, r in found.items() if not r["n_removed"])
    assert passages.remove_repeated_passages(nothing).count() == 0


def test_fingerprints_follow_likeness(spark, docs, rows, nothing):
    found = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprint(docs, ["doc_id"]).collect()}
    assert len(found) == len(rows) and found[0] == found[7] == found[14] == 0
    same, near, other = found[4 * 7], found[6 * 7], found[16 * 7]
    distance = lambda a, b: ((a ^ b) % 2**64).bit_count()
    assert found[5 * 7] == same and distance(same, near) < 8 < distance(same, other)
    assert fingerprints.fingerprint(nothing, ["doc_id"]).count() == 0


def test_search_within_radius(spark):
    rng = random.Random(2)
    prints = [rng.getrandbits(63) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(63), k)) for p in prints[:30] for k in (1, 3, 4)]
    table = spark.createDataFrame([(p,) for p in [*prints, prints[0], None]], "fingerprint long")
    asked = table.limit(20)
    queries = {r[0] for r in asked.collect()}
    expected = {(q, p, (q ^ p).bit_count()) for q in queries for p in prints if (q ^ p).bit_count() <= 3}
    assert {tuple(r) for r in fingerprints.near_fingerprints(asked, table).collect()} == expected


def test_similar_documents_include_copies(spark, rows, tmp_path):
    """Equal texts and texts that differ in case or spacing are found, a document itself is not."""
    texts = {n: r[1] for n, r in enumerate(rows[15:])}
    copied = texts[10]
    texts |= {50: copied, 51: copied, 100: copied.upper().replace(" ", "  "), 150: "nothing like the other texts", 200: texts[1]}
    spark.createDataFrame([*texts.items()], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = fingerprints.similar_documents(spark, str(tmp_path)).collect()
    classes = {r["doc_id"]: r["class_id"] for r in found if r["distance"] is None}
    assert classes.keys() == texts.keys() and len(found) == len(texts) + sum(r["distance"] is not None for r in found)
    assert {d for d, c in classes.items() if c == 10} == {10, 50, 51, 100}
    prints = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprint(spark.read.parquet(f"{tmp_path}/documents.parquet"), ["doc_id"]).collect()}
    apart = lambda a, b: ((prints[a] ^ prints[b]) % 2**64).bit_count()
    expected = {(a, classes[b], apart(a, b)) for a in texts if a % 50 == 0 for b in texts if a != b and apart(a, b) <= 3}
    assert {(50, 10, 0), (100, 10, 0), (200, 1, 0)} <= expected
    assert sorted(tuple(r) for r in found if r["distance"] is not None) == sorted(expected)


def test_similar_documents_broadcast_nothing(spark, docs, tmp_path):
    """All tables that are joined grow with the documents."""
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = fingerprints.similar_documents(spark, str(tmp_path))
    assert found.collect() and "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_fewer_ranges_than_buckets(spark, docs, rows, monkeypatch):
    """Many small buckets send their hashes to few ranges, with the same result."""
    plain = {tuple(r) for r in passages.remove_repeated_passages(docs).select("doc_id", "text", "n_removed").collect()}
    monkeypatch.setattr(passages, "LEAST_RANGES", 2)
    cut = passages.remove_repeated_passages(docs, bucket_bytes=20_000)
    assert {tuple(r) for r in cut.select("doc_id", "text", "n_removed").collect()} == plain and any(r[2] for r in plain)
    assert passages._ranges(10_000, passages.ANCHOR_BUCKETS) == 313


def test_fingerprints_by_hand(spark, docs, rows):
    """Every pair of neighbouring words votes with the length of its first word."""

    def expected(text: str | None) -> int:
        words = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        votes = [0] * 64
        for i, word in enumerate(words):
            seed = xxhash.xxh64_intdigest(word.encode(), 42)
            seed = xxhash.xxh64_intdigest(words[i + 1].encode(), seed) if i + 1 < len(words) else seed
            for bit in range(64):
                votes[bit] += len(word) * (1 if seed >> bit & 1 else -1)
        value = sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)
        return value - (1 << 64) if value >> 63 else value

    found = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprint(docs, ["doc_id"]).collect()}
    assert found == {r[0]: expected(r[1]) for r in rows}
