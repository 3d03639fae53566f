"""Color and price jobs against the plain-Python model."""

from __future__ import annotations

from collections import Counter, defaultdict

from brute import multiset, raw_text, records, running
from helpers import assert_same, rows_of

from keyedflow.plans import colors, prices


def test_count_by_key(spark, data_dir):
    rows = [r for r in records(data_dir, "color_picks") if r["key"] is not None]
    ran = running(rows, key=lambda r: raw_text(r["key"]), order=lambda r: (r["partition"], r["offset"]))
    exp = multiset((r["partition"], r["offset"], raw_text(r["key"]), n) for r, n in ran)
    assert_same(rows_of(colors.count_by_key(spark, data_dir)), exp)
    assert_same(rows_of(colors.count_by_key(spark, data_dir, bucket=2)), exp)


def test_count_by_key_final(spark, data_dir):
    exp = Counter(raw_text(r["key"]) for r in records(data_dir, "color_picks") if r["key"] is not None)
    assert_same(rows_of(colors.count_by_key_final(spark, data_dir)), multiset(exp.items()))


def test_count_by_value(spark, data_dir):
    rows = [r for r in records(data_dir, "color_picks") if r["value"] is not None]
    ran = running(rows, key=lambda r: raw_text(r["value"]), order=lambda r: (r["ts"], r["partition"], r["offset"]))
    exp = multiset((r["partition"], r["offset"], raw_text(r["value"]), n) for r, n in ran)
    assert_same(rows_of(colors.count_by_value(spark, data_dir)), exp)


def test_count_by_value_final(spark, data_dir):
    exp = Counter(raw_text(r["value"]) for r in records(data_dir, "color_picks") if r["value"] is not None)
    assert_same(rows_of(colors.count_by_value_final(spark, data_dir)), multiset(exp.items()))


def _price(v):
    if v is None or len(v) != 4:
        return None
    return int.from_bytes(bytes(v), "big", signed=True)


def test_decode_records(spark, data_dir):
    def status(v):
        return "tombstone" if v is None else ("ok" if len(v) == 4 else "bad_width")

    exp = multiset(
        (r["partition"], r["offset"], raw_text(r["key"]), _price(r["value"]), status(r["value"]), r["ts"] // 1000)
        for r in records(data_dir, "price_records")
    )
    assert_same(rows_of(prices.decode_records(spark, data_dir)), exp)


def _priced(data_dir):
    return [r for r in records(data_dir, "price_records") if r["key"] is not None and _price(r["value"]) is not None]


def test_total_price_per_site(spark, data_dir):
    ran = running(
        _priced(data_dir), key=lambda r: raw_text(r["key"]), order=lambda r: (r["partition"], r["offset"]), amount=lambda r: _price(r["value"])
    )
    exp = multiset((r["partition"], r["offset"], raw_text(r["key"]), n) for r, n in ran)
    assert_same(rows_of(prices.total_price_per_site(spark, data_dir)), exp)
    assert_same(rows_of(prices.total_price_per_site(spark, data_dir, bucket=2)), exp)


def test_total_price_per_site_final(spark, data_dir):
    tot = defaultdict(int)
    for r in _priced(data_dir):
        tot[raw_text(r["key"])] += _price(r["value"])
    assert_same(rows_of(prices.total_price_per_site_final(spark, data_dir)), multiset(tot.items()))


def test_count_by_value_keeps_table(spark, data_dir):
    from keyedflow.sources.sinks import read_kept

    changelog = colors.count_by_value_keeping_table(spark, data_dir)
    assert_same(rows_of(changelog), rows_of(colors.count_by_value(spark, data_dir)))
    assert_same(rows_of(read_kept(spark, "color-counts")), rows_of(colors.count_by_value_final(spark, data_dir)))
