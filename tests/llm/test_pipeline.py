"""The stages from raw documents to packed sequences, on documents made up for the test."""

from __future__ import annotations

import os
import random

import corpus_pipeline

from keyedflow.config import checkpoint_root

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(n)]


def _stages(spark, texts: list[tuple]) -> dict:
    """What each stage but the last returns."""
    docs = spark.createDataFrame([(i, t, "en", "web", t and len(t)) for i, t in texts], COLUMNS)
    found = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        found[name] = sorted(map(tuple, docs.collect()), key=str)
        docs = spark.createDataFrame(found[name], COLUMNS)
    return found


def test_stages(spark):
    shared = _prose(0, 60)
    copy = _prose(1, 400)
    texts = [
        (1, " ".join(copy)),
        (2, " ".join([*copy, "x"])),
        (3, " ".join(_prose(3, 100) + shared)),
        (4, " ".join(_prose(4, 100) + shared + ["mail", "someone@example.com"])),
        (5, "too short"),
        (6, None),
        (7, " ".join(_prose(7, 50))),
        (7, " ".join(_prose(7, 50))),
        (None, " ".join(_prose(8, 50))),
        (None, " ".join(_prose(9, 50))),
    ]
    found = _stages(spark, texts)
    ids = {name: sorted(str(r[0]) for r in rows) for name, rows in found.items()}
    assert ids["quality rules"] == ["1", "2", "3", "4", "7", "7", "None", "None"]
    assert ids["near copies"] == ["1", "3", "4", "7", "None", "None"]
    assert ids["repeated passages"] == ids["personal data"] == ids["near copies"]
    cut = {r[0]: r[1] for r in found["repeated passages"]}
    assert cut[3].split() == _prose(3, 100) and cut[1].split() == copy
    last = {r[0]: r[1] for r in found["personal data"]}
    assert "someone@example.com" not in last[4] and "@mail.invalid" in last[4] and last[3] == cut[3]


def test_run(spark, tmp_path, tokenizers_dir):
    """All stages, from a folder of documents to packed sequences. Only the stages' tables stay."""
    files = lambda: {os.path.join(at, f) for at, _, names in os.walk(checkpoint_root(spark)) for f in names}
    texts = [(i, " ".join(_prose(i, 60 + 40 * i))) for i in range(30)] + [(50, None), (51, "short")]
    docs = spark.createDataFrame([(i, t, "en", "web", t and len(t)) for i, t in texts], COLUMNS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    before = files()
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    left = {f[len(checkpoint_root(spark)) :].split("/")[1] for f in files() - before}
    assert left == {"corpus"}
    assert {r["doc_id"] for r in packed} == set(range(30))
    filled = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= corpus_pipeline.SEQUENCE_TOKENS and len(filled) <= sum(filled.values()) / 1_800 + 1
