"""Drawing documents like a target, against a plain version."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from keyedflow.llm import resampling


def grams(text: str | None, max_words: int) -> tuple[int, list[int]]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(r.encode()) % 10_000 for r in runs]


def expected(rows: list[tuple], target: list[str | None], percent: int, max_words: int) -> set[tuple]:
    found = {i: grams(t, max_words) for i, t in rows}
    source = Counter(b for _, g in found.values() for b in g)
    wanted = Counter(b for t in target for b in grams(t, max_words)[1])
    gain = lambda b: math.floor(
        1000 * math.log((wanted[b] + 1) * (source.total() + 10_000) / ((source[b] + 1) * (wanted.total() + 10_000)))
    )
    scored = []
    for i, (n, g) in found.items():
        weight = sum(map(gain, g)) // len(g) if g else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        scored.append((i, len(g), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    eligible = sorted((-s[3], s[0]) for s in scored if found[s[0]][0] >= 20)
    ranks = {i: n for n, (_, i) in enumerate(eligible[: percent * len(eligible) // 100], 1)}
    return {(*s, ranks.get(s[0])) for s in scored}


@pytest.mark.parametrize("max_words", [1, 3])
def test_draw(spark, docs, rows, monkeypatch, max_words):
    target = [rows[-1][1], rows[-2][1].upper(), None, "", "漢字 École-x 7 é\x00y"]
    table = spark.createDataFrame([(t,) for t in target], "text string")
    drawn = resampling.resample(docs, table, percent=30, max_words=max_words)
    assert {tuple(r) for r in drawn.collect()} == expected([r[:2] for r in rows], target, 30, max_words)


@pytest.mark.parametrize("max_words", [1, 2, 4])
def test_texts_in_pieces(monkeypatch, max_words):
    text = "One two,three FOUR 5 six " * 50 + "é" * 99
    whole = resampling.features(text, max_words)
    monkeypatch.setattr(resampling, "PIECE_BYTES", 7)
    pieces = resampling.features(text, max_words)
    assert whole[0] == pieces[0] and sorted(whole[1].tolist()) == sorted(pieces[1].tolist()) == sorted(grams(text, max_words)[1])


def test_ties_and_empty_tables(spark, nothing):
    same = spark.createDataFrame([(i % 40, "word " * 25, "x") for i in range(80)] + [(None, None, "x")], "doc_id long, text string, rank string")
    drawn = resampling.resample(same, nothing, percent=50).collect()
    assert sorted(r["rank"] for r in drawn if r["rank"]) == [*range(1, 41)] and len(drawn) == 81
    by_rank = sorted((r["rank"], -r["score"], r["doc_id"]) for r in drawn if r["rank"])
    assert [r[1:] for r in by_rank] == sorted(r[1:] for r in by_rank)
    assert resampling.resample(nothing, same).count() == 0
