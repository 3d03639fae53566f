"""Click-event jobs against the plain-Python model."""

from __future__ import annotations

from collections import Counter, defaultdict

from brute import HOUR_MS, clicks, json_text_of, multiset, path, raw_text, running
from helpers import assert_same, rows_of

from keyedflow.plans import clicks as jobs


def _events(d):
    return [r for r in clicks(d) if r["ev"] is not None]


def test_urls_visited(spark, data_dir):
    exp = multiset((r["partition"], r["offset"], r["key_s"], r["url"]) for r in _events(data_dir) if r["url"] is not None)
    assert_same(rows_of(jobs.urls_visited(spark, data_dir)), exp)


def test_article_events_and_urls(spark, data_dir):
    arts = [r for r in _events(data_dir) if r["otype"] == "Article"]
    assert_same(rows_of(jobs.article_events(spark, data_dir)), multiset((r["partition"], r["offset"], r["key_s"], r["text"]) for r in arts))
    assert_same(rows_of(jobs.article_urls(spark, data_dir)), multiset((r["partition"], r["offset"], r["key_s"], r["url"]) for r in arts))


def test_ad_prices(spark, data_dir):
    exp = multiset(
        (r["partition"], r["offset"], r["key_s"], r["strict"])
        for r in _events(data_dir)
        if r["otype"] == "ClassifiedAd" and r["strict"] is not None
    )
    assert_same(rows_of(jobs.ad_prices(spark, data_dir)), exp)


def test_simplified_ads(spark, data_dir):
    exp = multiset(
        (r["partition"], r["offset"], r["key_s"], json_text_of(path(r["ev"], "object", "name")), r["price"])
        for r in _events(data_dir)
        if r["otype"] == "ClassifiedAd"
    )
    assert_same(rows_of(jobs.simplified_ads(spark, data_dir)), exp)


def test_split_and_route(spark, data_dir):
    names = {"Article": "articles", "ClassifiedAd": "classified-ads"}
    split = multiset(
        (r["partition"], r["offset"], r["key_s"], r["text"], names[r["otype"]]) for r in _events(data_dir) if r["otype"] in names
    )
    assert_same(rows_of(jobs.split_articles_ads(spark, data_dir)), split)
    routed = multiset(
        (r["partition"], r["offset"], r["key_s"], raw_text(r["value"]), names.get(r.get("otype") if r["ev"] is not None else None, "other-events"))
        for r in clicks(data_dir)
    )
    assert_same(rows_of(jobs.route_by_content(spark, data_dir)), routed)


def test_drop_invalid_json(spark, data_dir):
    exp = multiset((r["partition"], r["offset"], r["key_s"], r["text"]) for r in clicks(data_dir) if r["is_json"])
    assert_same(rows_of(jobs.drop_invalid_json(spark, data_dir)), exp)


def test_rekey_by_site(spark, data_dir):
    exp = multiset((r["partition"], r["offset"], r["site"], r["text"]) for r in _events(data_dir) if r["site"] is not None)
    assert_same(rows_of(jobs.rekey_by_site(spark, data_dir)), exp)


def test_event_time_iso(spark, data_dir):
    exp = multiset((r["partition"], r["offset"], r["published"], r["event_ms"]) for r in _events(data_dir))
    assert_same(rows_of(jobs.event_time_iso(spark, data_dir)), exp)


def test_click_event_ingest(spark, data_dir):
    def s(ev, *p):
        v = path(ev, *p)
        return v if isinstance(v, str) else None

    got = rows_of(jobs.click_event_ingest(spark, data_dir), ["partition", "offset", "key", "event_id", "site", "user", "object_type", "name", "url", "published", "event_time", "record_time"])
    exp = multiset(
        (
            r["partition"], r["offset"], r["key_s"], s(r["ev"], "@id"), r["site"], s(r["ev"], "actor", "@id"), r["otype"],
            s(r["ev"], "object", "name"), r["url"], r["published"], r["event_ms"], r["ts"] // 1000,
        )
        for r in _events(data_dir)
    )
    assert_same(got, exp)


def _sited(d):
    return [r for r in _events(d) if r["site"] is not None]


def test_clicks_per_site(spark, data_dir):
    ran = running(_sited(data_dir), key=lambda r: r["site"], order=lambda r: (r["ts"], r["partition"], r["offset"]))
    exp = multiset((r["partition"], r["offset"], r["site"], n) for r, n in ran)
    assert_same(rows_of(jobs.clicks_per_site(spark, data_dir)), exp)
    assert_same(rows_of(jobs.clicks_per_site(spark, data_dir, bucket_seconds=1)), exp)
    final = Counter(r["site"] for r in _sited(data_dir))
    assert_same(rows_of(jobs.clicks_per_site_final(spark, data_dir)), multiset(final.items()))


def test_total_ad_price_per_site(spark, data_dir):
    ads = [r for r in _sited(data_dir) if r["otype"] == "ClassifiedAd"]
    ran = running(ads, key=lambda r: r["site"], order=lambda r: (r["ts"], r["partition"], r["offset"]), amount=lambda r: r["price"])
    exp = multiset((r["partition"], r["offset"], r["site"], n) for r, n in ran)
    assert_same(rows_of(jobs.total_ad_price_per_site(spark, data_dir)), exp)
    assert_same(rows_of(jobs.total_ad_price_per_site(spark, data_dir, bucket_seconds=1)), exp)
    tot = defaultdict(int)
    for r in ads:
        tot[r["site"]] += r["price"]
    assert_same(rows_of(jobs.total_ad_price_per_site_final(spark, data_dir)), multiset(tot.items()))


def _hourly(d):
    acc = defaultdict(lambda: [0, 0, 0])
    for r in _sited(d):
        if r["event_ms"] is None:
            continue
        a = acc[(r["site"], r["event_ms"] // HOUR_MS * HOUR_MS)]
        a[0] += 1
        if r["otype"] == "ClassifiedAd":
            a[1] += 1
            a[2] += r["price"]
    return acc


def test_clicks_per_hour_and_lookup(spark, data_dir):
    acc = _hourly(data_dir)
    assert_same(rows_of(jobs.clicks_per_hour(spark, data_dir)), multiset((s, w, a[0]) for (s, w), a in acc.items()))
    lo, hi = 1775606400000, 1775779200000  # 2026-04-08T00:00Z and 2026-04-10T00:00Z
    site = "urn:tracker:client:brimwire"
    exp = multiset((w, a[0]) for (s, w), a in acc.items() if s == site and lo <= w <= hi)
    assert_same(rows_of(jobs.clicks_per_hour_lookup(spark, data_dir)), exp)


def test_site_hourly_activity(spark, data_dir):
    acc = _hourly(data_dir)
    exp = multiset((s, w, a[0], a[1], a[2]) for (s, w), a in acc.items())
    assert_same(rows_of(jobs.site_hourly_activity(spark, data_dir)), exp)


def test_clicks_per_hour_by_record_time(spark, data_dir):
    acc = Counter((r["site"], r["ts"] // 1000 // HOUR_MS * HOUR_MS) for r in _sited(data_dir))
    got = rows_of(jobs.clicks_per_hour_table(spark, data_dir, time_source="record"))
    assert_same(got, multiset((s, w, n) for (s, w), n in acc.items()))
