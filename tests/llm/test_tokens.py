"""Encoding, packing and token files against the tokenizers' own results."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from keyedflow.llm import byte_bpe, packing, token_files
from keyedflow.llm.vocabularies import rank_encoding, vocabulary


def library_ids(path: str, texts: list[str | None]) -> list[list[int]]:
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    return [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_distinct_word_encoding(rows, tokenizers_dir, name):
    texts = [r[1] for r in rows] + ["tail ", "  lead", "a \n b\n", "it's 're x're", "<|endoftext|> ΣΑΣ"]
    path = os.path.join(tokenizers_dir, name)
    ids, at = vocabulary(path).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == library_ids(path, texts)


def test_tree_of_halves(rows, tokenizers_dir):
    encoding = rank_encoding(os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken"))
    for text in [r[1] or "" for r in rows if len(r[1] or "") < 10_000] + ["ab  \n  's " * 40, " " * 300 + "x", "漢" * 200]:
        ids = byte_bpe.encode(text, encoding, leaf=5)
        assert ids.tolist() == encoding.encode_ordinary(text)
        assert byte_bpe.decode(ids, encoding, leaf=3) == text.encode()


def test_encode_and_decode_tables(docs, rows, nothing, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken")
    coded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs.withColumnRenamed("lang", "ids"), path), path)
    assert {r["doc_id"]: bytes(r["decoded"]) for r in coded.collect()} == {r[0]: (r[1] or "").encode() for r in rows}
    assert byte_bpe.encode_texts(nothing, path).count() == 0


def check_places(found, capacity: int) -> int:
    places: dict[int, list] = {}
    for r in found:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for members in places.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= capacity
    return len(places)


def test_packing_documents(docs, rows, nothing, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    found = packing.pack_documents(docs, path, capacity=64).collect()
    ids = {r[0]: np.array([*x, 0], np.uint32) for r, x in zip(rows, library_ids(path, [r[1] for r in rows]))}
    for r in found:
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert part.tobytes() == bytes(r["ids"]) and (r["piece"] == 0 or r["length"] == 64)
    total = sum(map(len, ids.values()))
    assert sum(r["length"] for r in found) == total
    assert check_places(found, 64) <= -(-total // 64) + 1
    assert packing.pack_documents(nothing, path).count() == 0


def test_packed_checksums(spark, docs, tokenizers_dir, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = packing.packed_sequences(spark, str(tmp_path), tokenizers_dir)
    assert found.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    pieces = packing.token_pieces(docs, os.path.join(tokenizers_dir, "byte_bpe_50k.json"), 2048).collect()
    expected = {(r["doc_id"], r["piece"]): zlib.crc32(r["ids"]) for r in pieces}
    assert {(r["doc_id"], r["piece"]): r["ids_crc32"] for r in found.collect()} == expected


def test_packing_rows_without_ids_of_their_own(spark, tokenizers_dir):
    docs = spark.createDataFrame([(None, "a b c"), (None, "d"), (5, "a b c"), (5, "a b c"), (5, "other text " * 90)], "doc_id long, text string")
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    found = packing.pack_documents(docs, path, capacity=64).collect()
    lengths = [len(x) + 1 for x in library_ids(path, [r["text"] for r in docs.collect()])]
    assert sum(r["length"] for r in found) == sum(lengths)
    check_places(found, 64)


def test_islands_improve_on_best_fit(spark):
    """Triples that fill a sequence exactly, which best fit alone does not find."""
    rng = np.random.default_rng(3)
    lengths = []
    for _ in range(60):
        a, b = rng.integers(250, 330, 2)
        lengths += [int(a), int(b), int(1000 - a - b)]
    alone = packing.best_fit([], list(range(len(lengths))), lengths, 1000)
    best = packing.evolve([], lengths, 1000, np.random.default_rng(0))
    assert sorted(m for b in best for m in b) == list(range(len(lengths))) and len(best) <= len(alone)
    pieces = spark.createDataFrame(list(enumerate(lengths)), "id long, length long")
    assert check_places(packing.pack(pieces, ["id"], "length", 1000).collect(), 1000) <= len(alone)


def test_byte_aligned_values():
    values = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1, 7, 1], np.uint32)
    for n in range(len(values) + 1):
        assert token_files.decode_values(*token_files.encode_values(values[:n]), n).tolist() == values[:n].tolist()


def test_token_files(spark, docs, rows, nothing, tokenizers_dir, tmp_path):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    token_files.write_token_files(docs, path, f"{tmp_path}/files")
    start, expected = 0, []
    for r, ids in zip(rows, library_ids(path, [r[1] for r in rows])):
        expected.append((r[0], start, len(ids) + 1, np.array([*ids, 1], np.uint32).tobytes()))
        start += len(ids) + 1
    found = token_files.read_token_files(spark, f"{tmp_path}/files").orderBy("doc_id").collect()
    assert [(r["doc_id"], r["start"], r["n_tokens"], bytes(r["ids"])) for r in found] == expected
    token_files.write_token_files(nothing, path, f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0
