"""Quarantine outputs: the records a job sets aside, each exactly once."""

from __future__ import annotations

from brute import clicks, multiset, records, view_rows
from helpers import assert_same, rows_of

from keyedflow.plans import accounts, clicks as click_jobs, prices


def test_price_quarantine(spark, data_dir):
    exp = multiset(
        (r["partition"], r["offset"]) for r in records(data_dir, "price_records") if r["value"] is not None and len(r["value"]) != 4
    )
    assert_same(rows_of(prices.price_quarantine(spark, data_dir), ["partition", "offset"]), exp)


def test_click_rejects_and_url_quarantine(spark, data_dir):
    rows = clicks(data_dir)
    exp = multiset((r["partition"], r["offset"]) for r in rows if r["ev"] is None)
    assert_same(rows_of(click_jobs.click_rejects(spark, data_dir), ["partition", "offset"]), exp)
    exp = multiset((r["partition"], r["offset"]) for r in rows if r["ev"] is None or r["url"] is None)
    assert_same(rows_of(click_jobs.url_quarantine(spark, data_dir), ["partition", "offset"]), exp)


def test_ad_price_quarantine(spark, data_dir):
    exp = multiset(
        (r["partition"], r["offset"]) for r in clicks(data_dir) if r["ev"] is not None and r["otype"] == "ClassifiedAd" and r["strict"] is None
    )
    assert_same(rows_of(click_jobs.ad_price_quarantine(spark, data_dir), ["partition", "offset"]), exp)


def test_page_view_rejects(spark, data_dir):
    exp = multiset((r["partition"], r["offset"], r["user"]) for r in view_rows(data_dir) if not r["is_object"])
    assert_same(rows_of(accounts.page_view_rejects(spark, data_dir), ["partition", "offset", "user"]), exp)
