"""Plain-Python models of the jobs, used to check the Spark plans on small tables.

Each model reads the parquet tables with pyarrow and computes the expected rows
record by record, straight from the rules the jobs implement.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from collections import Counter, defaultdict
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def micros(ts) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - EPOCH
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def records(data_dir: str, table: str) -> list[dict]:
    """Topic rows, copies (equal partition and offset) kept once, in table order."""
    rows = pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()
    seen, out = set(), []
    for r in rows:
        rid = (r["partition"], r["offset"])
        if rid in seen:
            continue
        seen.add(rid)
        r["ts"] = micros(r["timestamp"])
        out.append(r)
    return out


def utf8(b):
    if b is None:
        return None
    try:
        return bytes(b).decode("utf-8")
    except UnicodeDecodeError:
        return None


def raw_text(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


class _Bad(Exception):
    pass


def _no_constants(name):
    raise _Bad(name)


def parse(text):
    """(ok, value): one complete strict JSON text; repeated names keep the last."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, parse_constant=_no_constants)
    except (ValueError, _Bad, RecursionError):
        return False, None


def event(text):
    ok, v = parse(text)
    return v if ok and isinstance(v, dict) else None


MISSING = object()


def path(obj, *names):
    cur = obj
    for n in names:
        if not isinstance(cur, dict) or n not in cur:
            return MISSING
        cur = cur[n]
    return cur


def string(v):
    return v if isinstance(v, str) else None


def integer(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


DECIMAL_TEXT = re.compile(r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$")
INTEGER_TEXT = re.compile(r"^[+-]?[0-9]+$")


def _trunc_in_range(x):
    if x is None:
        return None
    if isinstance(x, float) and not math.isfinite(x):
        return None
    n = int(x)  # truncates toward zero
    return n if INT_MIN <= n <= INT_MAX else None


def lenient_int(v):
    if isinstance(v, bool):
        return 0
    if isinstance(v, (int, float)):
        r = _trunc_in_range(Decimal(v) if isinstance(v, int) else v)
        return 0 if r is None else r
    if isinstance(v, str) and DECIMAL_TEXT.match(v):
        try:
            r = _trunc_in_range(Decimal(v.strip()))
        except InvalidOperation:
            r = None
        return 0 if r is None else r
    return 0


def strict_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if INT_MIN <= v <= INT_MAX else None
    if isinstance(v, str) and INTEGER_TEXT.match(v):
        n = int(v)
        return n if INT_MIN <= n <= INT_MAX else None
    return None


ISO = re.compile(
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
)


def iso_millis(s):
    """Epoch milliseconds of an ISO-8601 instant with 'Z' or an offset, else None."""
    if not isinstance(s, str) or not ISO.match(s):
        return None
    text = s
    m = re.match(r"^(.*?)(\.[0-9]+)?(Z|[+-].*)$", text)
    head, frac, zone = m.group(1), m.group(2) or "", m.group(3)
    if zone == "Z":
        zone = "+00:00"
    elif ":" not in zone and len(zone) == 5:
        zone = zone[:3] + ":" + zone[3:]
    elif len(zone) == 3:
        zone = zone + ":00"
    if len(head) == 16:
        head += ":00"
    try:
        base = dt.datetime.fromisoformat(head + zone)
    except ValueError:
        return None
    ms = (frac[1:] + "000")[:3] if frac else "000"
    return micros(base) // 1000 + int(ms)


def json_text_of(v):
    """Text form: string as is, '' for missing or null, else compact JSON."""
    if v is MISSING or v is None:
        return ""
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def split_on_space(s):
    if s is None:
        return None
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def utf16_len(s):
    return None if s is None else len(s.encode("utf-16-be")) // 2


def multiset(rows):
    return Counter(tuple(r) for r in rows)


# ---- click events ----------------------------------------------------------------


def clicks(data_dir):
    out = []
    for r in records(data_dir, "click_events"):
        text = utf8(r["value"])
        ok, _ = parse(text)
        ev = event(text)
        r.update(text=text, is_json=ok, ev=ev, key_s=utf8(r["key"]) if r["key"] is not None else None)
        if ev is not None:
            r["site"] = string(path(ev, "provider", "@id"))
            r["otype"] = string(path(ev, "object", "@type"))
            r["url"] = string(path(ev, "object", "url"))
            price = path(ev, "object", "price")
            r["price"] = lenient_int(None if price is MISSING else price)
            r["strict"] = None if price is MISSING else strict_int(price)
            r["published"] = string(path(ev, "published"))
            r["event_ms"] = iso_millis(r["published"])
        out.append(r)
    return out


def running(rows, key, order, amount=None):
    """(row, running value) in the given order."""
    totals = defaultdict(int)
    out = []
    for r in sorted(rows, key=order):
        totals[key(r)] += 1 if amount is None else amount(r)
        out.append((r, totals[key(r)]))
    return out


# ---- account changes and page views --------------------------------------------------


def view_rows(data_dir):
    out = []
    for r in records(data_dir, "page_views"):
        text = utf8(r["value"])
        ev = event(text)
        r["user"] = raw_text(r["key"])
        r["is_object"] = ev is not None
        r["page"] = string(path(ev, "page")) if ev is not None else None
        r["referrer"] = string(path(ev, "referrer")) if ev is not None else None
        r["time_ms"] = integer(path(ev, "timestamp")) if ev is not None else None
        out.append(r)
    return out


def change_rows(data_dir):
    out = []
    for r in records(data_dir, "account_changes"):
        text = utf8(r["value"])
        ev = event(text)
        r["user"] = raw_text(r["key"])
        r["tombstone"] = r["value"] is None
        r["is_object"] = ev is not None
        r["state"] = string(path(ev, "state")) if ev is not None else None
        r["time_ms"] = integer(path(ev, "timestamp")) if ev is not None else None
        out.append(r)
    return out


# ---- article feed ---------------------------------------------------------------------


def feed(data_dir):
    rows = pq.read_table(os.path.join(data_dir, "article_lines.parquet")).to_pylist()
    out = []
    for r in sorted(rows, key=lambda x: x["line_id"]):
        line = r["line"]
        if line is None or "::" not in line:
            r["malformed"] = True
            out.append(r)
            continue
        key, value = line.split("::", 1)
        ev = event(value)
        r.update(malformed=False, key=key, value=value, ev=ev)
        if ev is not None:
            site = path(ev, "site")
            r["site"] = string(site)
            r["site_text"] = json_text_of(site)
            r["published"] = string(path(ev, "published"))
            r["event_ms"] = iso_millis(r["published"])
            r["title"] = string(path(ev, "title"))
            r["title_text"] = json_text_of(path(ev, "title"))
            r["url"] = string(path(ev, "url"))
        out.append(r)
    return out


HOUR_MS = 3_600_000
