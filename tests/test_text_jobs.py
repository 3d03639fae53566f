"""Text-topic jobs against the plain-Python model."""

from __future__ import annotations

from collections import Counter

from brute import multiset, raw_text, records, running, split_on_space, utf16_len
from helpers import assert_same, rows_of

from keyedflow.plans import names, text


def _lines(data_dir):
    return [(r, raw_text(r["key"]), raw_text(r["value"])) for r in records(data_dir, "text_lines")]


def test_pass_through(spark, data_dir):
    exp = multiset((r["partition"], r["offset"], k, v) for r, k, v in _lines(data_dir))
    assert_same(rows_of(text.pass_through(spark, data_dir)), exp)


def test_line_lengths(spark, data_dir):
    exp = multiset((r["partition"], r["offset"], k, utf16_len(v)) for r, k, v in _lines(data_dir))
    assert_same(rows_of(text.line_lengths(spark, data_dir)), exp)


def test_words_per_line(spark, data_dir):
    exp = multiset(
        (r["partition"], r["offset"], k, None if v is None else len(split_on_space(v))) for r, k, v in _lines(data_dir)
    )
    assert_same(rows_of(text.words_per_line(spark, data_dir)), exp)


def test_lines_containing(spark, data_dir):
    exp = multiset((r["partition"], r["offset"], k, v) for r, k, v in _lines(data_dir) if v is not None and "conference" in v)
    assert_same(rows_of(text.lines_containing(spark, data_dir)), exp)


def test_all_words(spark, data_dir):
    exp = multiset(
        (r["partition"], r["offset"], i, k, w)
        for r, k, v in _lines(data_dir)
        if v is not None
        for i, w in enumerate(split_on_space(v))
    )
    assert_same(rows_of(text.all_words(spark, data_dir)), exp)


def _occurrences(data_dir):
    occ = []
    for r, _, v in _lines(data_dir):
        if v is None:
            continue
        for i, w in enumerate(split_on_space(v.lower())):
            occ.append({"p": r["partition"], "o": r["offset"], "ts": r["ts"], "pos": i, "word": w})
    return occ


def test_word_count(spark, data_dir):
    ran = running(_occurrences(data_dir), key=lambda x: x["word"], order=lambda x: (x["ts"], x["p"], x["o"], x["pos"]))
    exp = multiset((x["p"], x["o"], x["pos"], x["word"], n) for x, n in ran)
    assert_same(rows_of(text.word_count(spark, data_dir)), exp)


def test_word_count_small_buckets_agree(spark, data_dir):
    """The result does not depend on how finely the order is cut into buckets."""
    a = rows_of(text.word_count(spark, data_dir, bucket_seconds=1))
    b = rows_of(text.word_count(spark, data_dir, bucket_seconds=10**9))
    assert_same(a, b)


def test_word_count_final(spark, data_dir):
    exp = Counter(x["word"] for x in _occurrences(data_dir))
    assert_same(rows_of(text.word_count_final(spark, data_dir)), multiset(exp.items()))


def test_greet(spark, data_dir):
    exp = multiset(
        (r["partition"], r["offset"], raw_text(r["key"]), None if r["value"] is None else f"Hello, {raw_text(r['value'])}!")
        for r in records(data_dir, "name_records")
    )
    assert_same(rows_of(names.greet(spark, data_dir)), exp)
