"""Audience jobs over clicks against a plain-Python model, and their results on hand-made moves."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import brute
from helpers import assert_same, rows_of
from topics import write_topic

from keyedflow.plans import accounts, audience, prices

DAY = 86_400_000


def _clicks(data_dir):
    user = lambda r: brute.string(brute.path(r["ev"], "actor", "@id"))
    return [{**r, "who": user(r)} for r in brute.clicks(data_dir) if r["ev"] is not None and r["site"] is not None and user(r) is not None]


def test_active_users_per_site(spark, data_dir):
    users = defaultdict(set)
    for r in _clicks(data_dir):
        if r["event_ms"] is not None:
            users[r["site"], r["event_ms"] // DAY].add(r["who"])
    expected = Counter()
    for site, day in users:
        counts = [len(set().union(*[users.get((site, day - back), ()) for back in range(length)])) for length in (1, 7, 30)]
        expected[site, dt.date(1970, 1, 1) + dt.timedelta(days=day), *counts] += 1
    assert expected
    assert_same(rows_of(audience.active_users_per_site(spark, data_dir)), expected)


def test_site_state_audience(spark, data_dir):
    history = defaultdict(list)
    for r in brute.change_rows(data_dir):
        if r["user"] is not None and (r["tombstone"] or r["state"] is not None):
            history["urn:tracker:user:" + r["user"]].append((r["ts"], r["partition"], r["offset"], r["state"]))
    sites = defaultdict(list)
    for r in _clicks(data_dir):
        earlier = [change for change in history[r["who"]] if change[0] <= r["ts"]]
        sites[r["site"]].append((r["who"], bool(earlier) and max(earlier, key=lambda c: c[:3])[3] == "paying"))
    expected = Counter()
    for site, clicks in sites.items():
        paying = [who for who, matches in clicks if matches]
        expected[site, len(clicks), len({who for who, _ in clicks}), len(paying), len(set(paying))] += 1
    assert any(row[3] for row in expected)
    assert_same(rows_of(audience.site_state_audience(spark, data_dir)), expected)
    assert_same(rows_of(audience.site_state_audience(spark, data_dir, bucket_seconds=60)), expected)


def test_moves_add_up_to_the_views_of_visits(spark, data_dir):
    moves = audience.page_transitions(spark, data_dir).groupBy().sum("moves").first()[0]
    visits = accounts.user_sessions(spark, data_dir).groupBy().sum("views").first()[0]
    assert moves == visits - accounts.user_sessions(spark, data_dir).count()


def test_results_do_not_depend_on_slices(spark, data_dir):
    for job in (audience.page_transitions, accounts.account_state_balance):
        assert_same(rows_of(job(spark, data_dir, bucket_seconds=7)), rows_of(job(spark, data_dir)))
    assert_same(rows_of(prices.price_highs(spark, data_dir, bucket=3)), rows_of(prices.price_highs(spark, data_dir)))


def test_borders_of_the_week_before_an_upgrade(spark, tmp_path):
    """Changes and views made up for the test: a week and a millisecond before, a week before, at it, after it."""
    week, upgrade = 7 * DAY, 20 * DAY + 5
    change = lambda state, time: json.dumps({"state": state, "timestamp": time})
    view = lambda page, time: json.dumps({"page": page, "timestamp": time})
    write_topic(spark, str(tmp_path), "account_changes", [
        ("1", change("paying", upgrade + 9), 0, 0, 0), ("1", change("paying", upgrade), 0, 1, 1), ("2", change("Paying", upgrade), 0, 2, 2),
        ("3", change("paying", 3), 0, 3, 3), ("4", change("paying", 2**63 - 1), 0, 4, 4), ("5", change("paying", -(2**63)), 0, 5, 5),
    ])
    times = [("early", upgrade - week - 1), ("first", upgrade - week), ("last", upgrade), ("late", upgrade + 1)]
    views = [(user, view(page, time)) for user in "12" for page, time in times]
    views += [("3", view("negative", 3 - week)), ("3", view("too early", 2 - week)), ("4", view("end", 2**63 - 1)), ("5", view("start", -(2**63)))]
    write_topic(spark, str(tmp_path), "page_views", [(user, value, 0, i, i) for i, (user, value) in enumerate(views)])
    found = {r["page"]: (r["viewers"], r["upgraded"]) for r in audience.pages_before_upgrade(spark, str(tmp_path)).collect()}
    assert found == {
        "early": (2, 0), "first": (2, 1), "last": (2, 1), "late": (2, 0),
        "negative": (1, 1), "too early": (1, 0), "end": (1, 1), "start": (1, 1),
    }
