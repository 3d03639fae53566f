"""Toxicity scores on held-out documents. The texts and insults are made up for the test."""

from __future__ import annotations

import random
from zlib import crc32

import numpy as np

from keyedflow.llm import toxicity


def texts(n: int) -> list[tuple[int, str, int]]:
    rng = random.Random(1)
    words = ["".join(rng.choices("abdeiklmnorstu", k=rng.randint(2, 7))) for _ in range(3_000)]
    rows = []
    for i in range(n):
        toxic = i % 5 == 0
        own = rng.choices(words, k=rng.randint(5, 300))
        for _ in range(3 * toxic):
            own.insert(rng.randrange(len(own)), rng.choice(["Grobax", "vilkin", "snarfél"]))
        rows.append((i, " ".join(own), int(toxic)))
    return rows


def test_features():
    found = toxicity.features("A b,c A")
    plain = ["a", "b", "c", "a b", "b c", "c a", "a _ c", "b _ a"]
    assert found.tolist() == sorted(crc32(x.encode()) for x in plain)
    assert not len(toxicity.features(" . "))


def test_held_out_documents(spark):
    rows = texts(2_000)
    docs = spark.createDataFrame([(i, t, 1) for i, t, _ in rows], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows if i % 4] + [(None, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, rows=1_200)
    assert len(model[0]) < 50
    found = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    held = [(found[i] >= toxicity.THRESHOLD, toxic == 1) for i, _, toxic in rows if i % 4 == 0]
    assert np.mean([p for p, t in held if t]) > 0.95 and np.mean([p for p, t in held if not t]) < 0.01


def test_odd_rows(spark, docs, rows, nothing):
    model = toxicity.train(docs, spark.createDataFrame([(7, 1), (14, 0), (14, 1)], "doc_id long, toxic int"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    nobody = toxicity.train(nothing, nothing.selectExpr("doc_id", "0 toxic"))
    assert {r["score"] for r in toxicity.score(docs, nobody).collect()} == {0.5} and toxicity.score(nothing, nobody).count() == 0
