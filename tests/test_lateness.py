"""Lateness of the topics against a plain-Python model."""

from __future__ import annotations

from collections import Counter

import brute
from helpers import rows_of

from keyedflow.plans import lateness


def test_stream_lateness(spark, data_dir):
    tables = {
        "click-events": ("click_events", lambda e: brute.iso_millis(brute.path(e, "published"))),
        "user-events": ("page_views", lambda e: brute.integer(brute.path(e, "timestamp"))),
        "account-state-changelog": ("account_changes", lambda e: brute.integer(brute.path(e, "timestamp"))),
    }
    expected = Counter()
    for topic, (table, time_of) in tables.items():
        latest = None
        for r in sorted(brute.records(data_dir, table), key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
            event = brute.event(brute.utf8(r["value"]))
            ms = time_of(event) if event is not None else None
            if ms is None or not -62_135_596_800_000 <= ms <= 253_402_300_799_999:
                continue
            latest = ms if latest is None else max(latest, ms)
            expected[topic, (latest - ms) // 3_600_000] += 1
    found = rows_of(lateness.stream_lateness(spark, data_dir), ["topic", "hours_behind", "records"])
    assert expected and found == Counter({(*k, n): 1 for k, n in expected.items()})
