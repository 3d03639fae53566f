"""Operators on hand-built rows against direct computations."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from keyedflow.operators.asof import latest_before
from keyedflow.operators.interval import interval_join
from keyedflow.operators.routing import route
from keyedflow.operators.running import FIRST, GREATEST, LIST, reducing, running, running_total


def test_running_total_hot_key_many_buckets(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.6 else f"k{rnd.randrange(20)}"
        rows.append((key, i // 3, i, rnd.randrange(-5, 100)))
    rows += [rows[10], rows[500], rows[2999]]  # copies of three records
    df = spark.createDataFrame(rows, "key string, t long, seq long, amount long")
    got = running_total(
        df, ["key"], ["t", "seq"], bucket=F.floor(F.col("t") / 7), amount=F.col("amount"), out="total", copy_cols=["seq"]
    )
    expected, totals = {}, defaultdict(int)
    for key, t, seq, amount in sorted(set(rows), key=lambda r: (r[1], r[2])):
        totals[key] += amount
        expected[seq] = totals[key]
    actual = {r["seq"]: r["total"] for r in got.collect()}
    assert got.count() == 3000
    assert actual == expected


@pytest.mark.parametrize("keys", [["key"], []])
def test_any_reducer(spark, keys):
    """Greatest, first, list and a product, per key and along one order of all rows."""
    rnd = random.Random(8)
    rows = [(f"k{rnd.randrange(3)}", i // 2, i, rnd.choice([None, *range(-4, 5)])) for i in range(400)]
    df = spark.createDataFrame(rows + rows[5:8], "key string, t long, seq long, v long").repartition(5)
    product = reducing(lambda a, b: (a * b) % 1009)
    results = {"top": GREATEST, "first": FIRST, "all": LIST, "product": product}
    got = running(df, keys, ["t", "seq"], F.floor(F.col("t") / 9), {n: (r, F.col("v")) for n, r in results.items()}, copy_cols=["seq"])
    seen, expected = defaultdict(list), {}
    for key, _, seq, v in rows:
        own = seen[key if keys else None]
        own += [] if v is None else [v]
        result = own[0] if own else None
        for x in own[1:]:
            result = int(math.fmod(result * x, 1009))
        expected[seq] = (max(own, default=None), own[0] if own else None, [*own], result)
    assert {r["seq"]: (r["top"], r["first"], r["all"], r["product"]) for r in got.collect()} == expected and got.count() == len(rows)


def test_latest_before_interleaved_with_deletes(spark):
    # (key, time, side, seq, is_table, value); side 0 is the table side
    rows = [
        ("u", 1, 1, 1, False, None),
        ("u", 2, 0, 2, True, "free"),
        ("u", 3, 1, 3, False, None),
        ("u", 3, 0, 4, True, "paying"),
        ("u", 4, 0, 5, True, None),
        ("u", 5, 1, 6, False, None),
        ("u", 6, 0, 7, True, "closed"),
        ("u", 70, 1, 8, False, None),
        ("v", 70, 1, 9, False, None),
    ]
    df = spark.createDataFrame(rows, "key string, t long, side int, seq long, is_table boolean, state string").select(
        "key", "t", "side", "seq", "is_table",
        F.when(F.col("is_table"), F.struct(F.col("state"), F.col("state").isNull().alias("deleted"))).alias("lookup"),
    )
    got = latest_before(df, ["key"], ["t", "side", "seq"], F.floor(F.col("t") / 2), "lookup", "is_table")
    res = {r["seq"]: (None if r["current"] is None else (r["current"]["state"], r["current"]["deleted"])) for r in got.collect()}
    assert res == {1: None, 3: ("paying", False), 6: (None, True), 8: ("closed", False), 9: None}


def test_interval_join_bounds_and_brute_force(spark):
    rnd = random.Random(3)
    left = [(f"u{rnd.randrange(3)}", i, rnd.randrange(0, 20000)) for i in range(300)]
    right = [(f"u{rnd.randrange(3)}", i, rnd.randrange(0, 20000)) for i in range(300)]
    left += [("edge", 1000, 5000)]
    right += [("edge", 1, 4000), ("edge", 2, 6000), ("edge", 3, 3999), ("edge", 4, 6001)]
    ldf = spark.createDataFrame(left, "key string, lid long, lt long")
    rdf = spark.createDataFrame(right, "key string, rid long, rt long")
    got = {(r["lid"], r["rid"]) for r in interval_join(ldf, rdf, "key", "lt", "rt", 1000).collect()}
    exp = {(lid, rid) for lk, lid, lt in left for rk, rid, rt in right if lk == rk and abs(rt - lt) <= 1000}
    assert got == exp
    assert (1000, 1) in got and (1000, 2) in got and (1000, 3) not in got and (1000, 4) not in got


def test_route_first_match_wins(spark):
    df = spark.createDataFrame([("ab",), ("a",), ("b",), ("c",), (None,)], "s string")
    cases = [(F.col("s").contains("a"), "A"), (F.col("s").contains("b"), "B")]
    got = {r["s"]: r["branch"] for r in route(df, cases, default="other").collect()}
    assert got == {"ab": "A", "a": "A", "b": "B", "c": "other", None: "other"}
    assert {r["s"] for r in route(df, cases).collect()} == {"ab", "a", "b"}


def test_hot_site_is_split_into_many_groups(spark):
    import os

    from keyedflow.functions.time import time_bucket
    from keyedflow.operators.running import BUCKET, with_bucket
    from keyedflow.plans import clicks

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = clicks.events(spark, data_dir, ["site"]).where(F.col("site").isNotNull())
    per_site = rows.groupBy("site").count().orderBy(F.desc("count")).first()
    hot, hot_rows = per_site["site"], per_site["count"]
    groups = with_bucket(rows.where(F.col("site") == hot), ["site"], time_bucket(F.col("timestamp"), 60)).groupBy("site", BUCKET).count()
    largest = groups.agg(F.max("count")).first()[0]
    assert groups.count() > 100
    assert largest * 20 < hot_rows
