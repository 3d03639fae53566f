"""Column functions on hand-built rows, including edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyedflow.functions.binary import int32_be, int32_be_bytes
from keyedflow.functions import json
from keyedflow.functions.json import json_string, json_text, lenient_int, parse_json, strict_int
from keyedflow.functions.text import split_on_space, utf16_length
from keyedflow.functions.time import hour_start, iso_instant


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).collect()[0]["r"]


@pytest.mark.parametrize(
    "text,tokens",
    [
        ("", [""]),
        (" ", []),
        ("   ", []),
        ("a  b", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("a b  ", ["a", "b"]),
        ("a\tb", ["a\tb"]),
        ("a b c", ["a b", "c"]),
        ("Hi, there!", ["Hi,", "there!"]),
        (None, None),
    ],
)
def test_split_on_space(spark, text, tokens):
    assert one(spark, split_on_space, text) == tokens


@pytest.mark.parametrize("text,n", [("abc", 3), ("a\U0001F600", 3), ("é", 2), ("", 0), (" x ", 3), (None, None)])
def test_utf16_length(spark, text, n):
    assert one(spark, utf16_length, text) == n


@pytest.mark.parametrize(
    "text,valid",
    [
        ('{"a":1}', True),
        (' {"a": [1, 2]} ', True),
        ("[1,2]", True),
        ('"x"', True),
        ("null", True),
        ("12", True),
        ('{"a":1,"a":2}', True),
        ('{"a":1', False),
        ('{"a":1} x', False),
        ('{"a":1}}', False),
        ('{"a":1}]', False),
        ('{"a":1} {"b":2}', False),
        ("1 2", False),
        ("", False),
        ("   ", False),
        ("NaN", False),
        ("{'a':1}", False),
        (None, False),
    ],
)
def test_parse_json_whole_text(spark, text, valid):
    assert (one(spark, lambda c: parse_json(c).isNotNull(), text)) is valid


def test_repeated_name_keeps_last(spark, ):
    assert one(spark, lambda c: json_string(parse_json(c), "$.a"), '{"a":"x","a":"y"}') == "y"


@pytest.mark.parametrize(
    "text,out",
    [
        ('{"s":"x"}', "x"),
        ('{"s":12}', "12"),
        ('{"s":true}', "true"),
        ('{"s":null}', ""),
        ("{}", ""),
    ],
)
def test_json_text(spark, text, out):
    assert one(spark, lambda c: json_text(parse_json(c), "$.s"), text) == out


@pytest.mark.parametrize(
    "price,lenient,strict",
    [
        ("12", 12, 12),
        ('"12"', 12, 12),
        ('"+12"', 12, 12),
        ('"-7"', -7, -7),
        ('"12.7"', 12, None),
        ("12.7", 12, None),
        ("-0.5", 0, None),
        ('"-3.9"', -3, None),
        ("12.0", 12, None),
        ("1.5e3", 1500, None),
        ('" 12 "', 12, None),
        ('"abc"', 0, None),
        ("null", 0, None),
        ("true", 0, None),
        ("2147483647", 2147483647, 2147483647),
        ("2147483648", 0, None),
        ("-2147483648", -2147483648, -2147483648),
        ('"99999999999"', 0, None),
    ],
)
def test_prices(spark, price, lenient, strict):
    text = '{"o":{"p":' + price + "}}"
    assert one(spark, lambda c: lenient_int(parse_json(c), "$.o.p"), text) == lenient
    assert one(spark, lambda c: strict_int(parse_json(c), "$.o.p"), text) == strict


def test_missing_price(spark):
    assert one(spark, lambda c: lenient_int(parse_json(c), "$.o.p"), '{"o":{}}') == 0
    assert one(spark, lambda c: strict_int(parse_json(c), "$.o.p"), '{"o":{}}') is None


@pytest.mark.parametrize(
    "text,millis",
    [
        ("2026-04-06T03:17:01+00:00", 1775445421000),
        ("2026-04-06T03:17:01Z", 1775445421000),
        ("2026-04-06T03:17:01.241Z", 1775445421241),
        ("2026-04-06T05:17:01+02:00", 1775445421000),
        ("2026-04-05T22:17:01-05:00", 1775445421000),
        ("2026-04-06T03:17:01.241999Z", 1775445421241),
        ("2026-04-06T03:17:01", None),
        ("06.04.2026 03:17", None),
        ("", None),
        (None, None),
    ],
)
def test_iso_instant(spark, text, millis):
    assert one(spark, lambda c: F.unix_millis(iso_instant(c)), text) == millis


def test_hour_start_is_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = one(spark, lambda c: F.unix_millis(hour_start(iso_instant(c))), "2026-04-06T03:59:59.999Z")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == 1775444400000


@pytest.mark.parametrize("n", [-(2**31), -1, 0, 1, 41, 2**31 - 1])
def test_int32_round_trip(spark, n):
    assert one(spark, lambda c: int32_be(int32_be_bytes(c)), n, "int") == n
    assert bytes(one(spark, int32_be_bytes, n, "int")) == n.to_bytes(4, "big", signed=True)


@pytest.mark.parametrize("raw", [b"\x00\x01\x02", b"\x00" * 8, b""])
def test_int32_other_widths(spark, raw):
    assert one(spark, int32_be, bytearray(raw), "binary") is None


def test_required_field_fails_when_missing(spark):
    from keyedflow.functions.json import required

    ok = one(spark, lambda c: required(parse_json(c), "$.a", json_string(parse_json(c), "$.a")), '{"a":"x"}')
    assert ok == "x"
    with pytest.raises(Exception):
        one(spark, lambda c: required(parse_json(c), "$.a", json_string(parse_json(c), "$.a")), '{"b":1}')


def test_kafka_addresses():
    from keyedflow.sources.topics import TOPIC_NAMES, kafka_servers

    assert kafka_servers("kafka://b1:9092,b2:9092") == "b1:9092,b2:9092"
    assert kafka_servers("/data/topics") is None
    assert TOPIC_NAMES["page_views"] == "user-events"


def test_drop_copies_needs_record_ids(spark):
    from keyedflow.sources.topics import drop_copies

    rows = spark.createDataFrame([(0, 1, "a"), (0, 1, "a"), (0, 2, "a")], "partition int, offset long, v string")
    assert drop_copies(rows).count() == 2
    with pytest.raises(ValueError):
        drop_copies(rows.select("v"))


def test_numbers_keep_their_spelling(spark):
    """Also beside strings that look like numbers, names given twice, and very long strings."""
    spelled = ["12.50", "1.0", "1e2", "-0.10", "1E400", "7", '"12.50"', "null", "true", "[1, 2]"]
    texts = [f'{{"a": {{"n": 1.25, "s": "n\\": 3.10, {{"}}, "a": {{"s": "{"x" * (10 ** 5)}\\\\", "n" : {n} }}, "z":[0.50]}}' for n in spelled]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, '{"a": {}}'])], "i int, text string")
    found = rows.withColumn("v", json.parse_json(F.col("text"))).select("i", json.json_raw_text(F.col("v"), "$.a.n", F.col("text")).alias("n"))
    assert [r["n"] for r in found.orderBy("i").collect()] == [*spelled[:-1], "[1,2]", None]
