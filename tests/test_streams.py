"""Stream jobs: equal to their batch jobs once everything is read, and resuming
from a checkpoint without losing or double counting records."""

from __future__ import annotations

import json
import os
import re
import subprocess
import sys
import threading
import time

import pytest
from helpers import assert_same, rows_of
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from topics import write_topic

from keyedflow.plans import accounts, clicks, text
from keyedflow.sources.topics import read_topic
from keyedflow.streaming import jobs, sinks, sources
from keyedflow.streaming.lookups import lookup_writer


def test_copy_removal_looks_each_record_up_once(spark, small_dir, tmp_path):
    rows = sources.drop_stream_copies(sources.topic_stream(spark, small_dir, "page_views"))
    query = sinks.run(rows.writeStream.format("noop"), f"{tmp_path}/checkpoint")
    found = [progress["stateOperators"][0]["customMetrics"]["rocksdbGetCount"] for progress in query.recentProgress]
    assert sum(found) == read_topic(spark, small_dir, "page_views").count()


def test_lookups_compute_a_batch_once(spark, small_dir, tmp_path):
    """Copy removal counts a record each time that it is computed."""
    changes, views = jobs._changes_stream(spark, small_dir), jobs._views_stream(spark, small_dir)
    merged = jobs._merged(changes, F.struct(F.col("state").alias("found")), views, "page")
    writer = merged.writeStream.foreachBatch(lookup_writer(f"{tmp_path}/found", f"{tmp_path}/latest", ["partition", "offset", "found"]))
    query = sinks.run(writer, f"{tmp_path}/checkpoint")
    counted = sum(operator["numRowsUpdated"] for progress in query.recentProgress for operator in progress["stateOperators"])
    records = [read_topic(spark, small_dir, table).select("partition", "offset") for table in ("page_views", "account_changes")]
    assert counted == sum(ids.distinct().count() for ids in records)


def test_lookups_find_what_earlier_batches_kept(spark, tmp_path):
    """The second batch has a copy, records without a user or a value, and views of users last seen in the first. All are made up."""
    src, more, run = (str(tmp_path / name) for name in ("topics", "more", "run"))
    record = lambda kind, user, value, offset: (user, value and json.dumps({kind: value}), 0, offset, offset)
    states = [record("state", "1", "free", 0), record("state", "2", "paying", 1), record("state", None, "free", 2)]
    write_topic(spark, src, "account_changes", states)
    write_topic(spark, src, "page_views", [record("page", "1", "a", 3)])
    assert [r["value"] for r in jobs.enrich_with_state_stream(spark, src, run_dir=run).collect()] == ["a-free"]
    write_topic(spark, more, "account_changes", [record("state", "2", None, 5), states[0]])
    views = [("1", "b"), ("2", "c"), ("2", "d"), (None, "e"), ("1", None), ("3", "f")]
    write_topic(spark, more, "page_views", [record("page", "1", "a", 3), *[record("page", *view, 4 + 2 * i) for i, view in enumerate(views)]])
    for table in ("account_changes", "page_views"):
        spark.read.parquet(f"{more}/{table}.parquet").write.mode("append").parquet(f"{src}/{table}.parquet")
    found = jobs.enrich_with_state_stream(spark, src, run_dir=run).orderBy("offset").collect()
    assert [r["value"] for r in found] == ["a-free", "b-free"]


def test_clicks_per_hour_stream_of_one_batch(spark, small_dir):
    """Nothing is late within the first batch."""
    batch = clicks.clicks_per_hour_table(spark, small_dir)
    assert_same(rows_of(jobs.clicks_per_hour_stream(spark, small_dir).select(*batch.columns)), rows_of(batch))


def test_stream_pairs_of_one_batch(spark, small_dir):
    """Nothing is late within the first batch."""
    batch = accounts.views_near_state_change(spark, small_dir)
    assert batch.count()
    assert_same(rows_of(jobs.views_near_state_change_stream(spark, small_dir).select(*batch.columns)), rows_of(batch))


def test_stream_pairs_meet_by_user_and_time(spark, small_dir, tmp_path, capsys):
    """A heavy user's records are compared within slices of time, and old ones leave the join's state."""
    pairs = jobs._pairs_stream(spark, small_dir, 1000, "24 hours")
    query = sinks.run(pairs.writeStream.format("noop"), str(tmp_path / "checkpoint"))
    query.explain()
    join = re.search(r"StreamingSymmetricHashJoin (\[.*?\]), (\[.*?\]), .*", capsys.readouterr().out)
    assert all("user" in keys and "_bucket" in keys for keys in join.groups())
    assert "left value predicate" in join[0] and "right value predicate" in join[0]


@pytest.mark.parametrize("job", [jobs.views_near_state_change_stream, jobs.view_lists_near_state_change_stream])
def test_stream_joins_take_more_tasks_for_more_records(spark, small_dir, tmp_path, monkeypatch, job):
    usual = rows_of(job(spark, small_dir))
    size = sum(os.path.getsize(f"{small_dir}/{table}.parquet") for table in ("page_views", "account_changes"))
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(jobs, "JOIN_BYTES", size / cores / 1.5, raising=False)
    assert_same(rows_of(job(spark, small_dir, run_dir=str(tmp_path))), usual)
    assert {len(list(operator.glob("[0-9]*"))) for operator in (tmp_path / "_checkpoint/state").iterdir()} == {2 * cores}


def test_restart_resumes_without_double_counting(spark, tmp_path):
    src, run = str(tmp_path / "topics"), str(tmp_path / "run")
    first = [(c, c, 0, i, i) for i, c in enumerate(["red", "blue", "red"])]
    write_topic(spark, src, "color_picks", first)
    got = {r["value"]: r["count"] for r in jobs.count_by_value_stream(spark, src, run_dir=run).collect()}
    assert got == {"red": 2, "blue": 1}
    # more records land as new files; one of them is a copy of an earlier record
    more = [("red", "red", 0, 3, 3), ("green", "green", 0, 4, 4), first[0]]
    extra = str(tmp_path / "more")
    write_topic(spark, extra, "color_picks", more)
    target = os.path.join(src, "color_picks.parquet")
    for name in os.listdir(os.path.join(extra, "color_picks.parquet")):
        if name.endswith(".parquet"):
            os.link(os.path.join(extra, "color_picks.parquet", name), os.path.join(target, "more-" + name))
    got = {r["value"]: r["count"] for r in jobs.count_by_value_stream(spark, src, run_dir=run).collect()}
    assert got == {"red": 3, "blue": 1, "green": 1}


def test_users_per_state_stream(spark, data_dir):
    users = accounts.latest_per_key(spark, data_dir).where("state IS NOT NULL").groupBy("state").count()
    assert_same(rows_of(jobs.users_per_state_stream(spark, data_dir)), rows_of(users))


def test_users_move_between_states_once(spark, tmp_path):
    """Later files hold a move, a deletion, a copy and a record older than the one that counts. All are made up."""
    src, run = str(tmp_path / "topics"), str(tmp_path / "run")
    record = lambda user, state, offset: (user, None if state is None else json.dumps({"state": state}), 0, offset, offset)
    write_topic(spark, src, "account_changes", [record("1", "free", 0), record("2", "free", 1), record("3", "paying", 5), record("4", "free", 6)])
    counts = lambda: {r["state"]: r["users"] for r in jobs.users_per_state_stream(spark, src, run_dir=run).collect()}
    assert counts() == {"free": 3, "paying": 1}
    extra = str(tmp_path / "more")
    more = [record("1", "paying", 7), record("2", None, 8), record("3", "free", 2), record("4", "free", 6), record("5", "Free", 9)]
    write_topic(spark, extra, "account_changes", more)
    for name in os.listdir(os.path.join(extra, "account_changes.parquet")):
        if name.endswith(".parquet"):
            os.link(os.path.join(extra, "account_changes.parquet", name), os.path.join(src, "account_changes.parquet", "more-" + name))
    assert counts() == {"paying": 2, "free": 1, "Free": 1}
    assert {r["state"]: r["users"] for r in spark.table("users_per_state").collect()} == counts()


def test_encode_records_round_trip(spark, small_dir):
    encoded = clicks.encode_records(spark, small_dir).collect()
    decoded = {
        (r["partition"], r["offset"]): (
            None if r["key_bytes"] is None else bytes(r["key_bytes"]).decode(),
            json.loads(bytes(r["value_bytes"]).decode()),
        )
        for r in encoded
    }
    ads = {
        (r["partition"], r["offset"]): (r["key"], {"title": r["title"], "price": r["price"]})
        for r in clicks.simplified_ads(spark, small_dir).collect()
    }
    assert decoded == ads


def test_stream_ingest_equals_batch(spark, small_dir, tmp_path):
    run = str(tmp_path / "run")
    table = jobs.ingest_click_events_stream(spark, small_dir, str(tmp_path / "clicks"), str(tmp_path / "q"), run_dir=run)
    batch = clicks.click_event_ingest(spark, small_dir)
    assert_same(rows_of(table.select(*batch.columns)), rows_of(batch))
    rejects = spark.read.parquet(str(tmp_path / "q"))
    assert rejects.count() == clicks.click_rejects(spark, small_dir).count()
    # running again from the same checkpoint adds nothing
    again = jobs.ingest_click_events_stream(spark, small_dir, str(tmp_path / "clicks"), str(tmp_path / "q"), run_dir=run)
    assert again.count() == batch.count()
    views = jobs.ingest_page_views_stream(spark, small_dir, str(tmp_path / "views"), str(tmp_path / "vq"))
    vbatch = accounts.page_view_ingest(spark, small_dir)
    assert_same(rows_of(views.select(*vbatch.columns)), rows_of(vbatch))


def test_view_quarantine_keeps_ids_of_rejected_views_only(spark, tmp_path, monkeypatch):
    """Views with and without a user, values that are missing, corrupted or no object, and copies of some. All are made up."""
    values = ['{"page": "a", "timestamp": 1}', '{"page": 2}', None, '{"page": ', "[1]", b"\xff", "{}"]
    records = [("u" if i % 2 else None, value, 0, i, i) for i, value in enumerate(values)]
    write_topic(spark, str(tmp_path), "page_views", [*records, records[0], records[2], records[3]])
    queries = []

    def started(*args):
        queries.append(sinks.start(*args))
        return queries[-1]

    monkeypatch.setattr(jobs, "start", started)
    views = jobs.page_view_ingest_stream(spark, str(tmp_path), run_dir=f"{tmp_path}/run")
    assert sorted((r["offset"], r["user"], r["page"]) for r in views.collect()) == [(0, None, "a"), (1, "u", None), (6, None, None)]
    rejects = spark.read.parquet(f"{tmp_path}/run/rejects").collect()
    assert sorted((r["offset"], r["user"]) for r in rejects) == [(2, None), (3, "u"), (4, None), (5, "u")]
    kept = [sum(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress) for query in queries]
    assert kept == [len(records), len(rejects)]


def _land_in_two_parts(spark, data_dir, folder, later_folder, tables, cut):
    """Write each topic table's records before ``cut`` to ``folder`` and the rest
    to ``later_folder``."""
    for table in tables:
        rows = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))
        rows.where(F.col("timestamp") < F.lit(cut)).coalesce(1).write.parquet(os.path.join(folder, f"{table}.parquet"))
        rows.where(F.col("timestamp") >= F.lit(cut)).coalesce(1).write.parquet(os.path.join(later_folder, f"{table}.parquet"))


def _move_in(later_folder, folder, tables):
    for table in tables:
        src = os.path.join(later_folder, f"{table}.parquet")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(folder, f"{table}.parquet", "later-" + name))


def test_lookup_stream_restart(spark, small_dir, tmp_path):
    tables = ["page_views", "account_changes"]
    src, later, run = str(tmp_path / "src"), str(tmp_path / "later"), str(tmp_path / "run")
    _land_in_two_parts(spark, small_dir, src, later, tables, "2026-04-12 00:00:00")
    first = jobs.enrich_with_state_stream(spark, src, run_dir=run).count()
    _move_in(later, src, tables)
    stream = jobs.enrich_with_state_stream(spark, src, run_dir=run)
    batch = accounts.enrich_with_state(spark, small_dir)
    assert 0 < first < batch.count()
    assert_same(rows_of(stream.select(*batch.columns)), rows_of(batch))


def test_stream_page_lists_are_subsequences(spark, small_dir):
    final = {r["list_key"]: [(p["id"], p["timestamp"]) for p in r["pages"]]
             for r in accounts.view_lists_near_state_change_final(spark, small_dir).collect()}
    stream = jobs.view_lists_near_state_change_stream(spark, small_dir).collect()
    assert stream
    for r in stream:
        pages = [(p["id"], p["timestamp"]) for p in r["pages"]]
        full = iter(final[r["list_key"]])
        assert all(p in full for p in pages)


def test_kept_table_of_an_empty_topic(spark, tmp_path):
    src = str(tmp_path / "src")
    write_topic(spark, src, "color_picks", [])
    assert jobs.count_by_value_stream(spark, src, run_dir=str(tmp_path / "run")).count() == 0


def test_whole_table_in_one_batch(spark, tmp_path, monkeypatch):
    """Every second batch holds the whole table, so that reads skip what is older."""
    monkeypatch.setattr(sinks, "WHOLE_EVERY", 2)
    path, schema = str(tmp_path / "table"), StructType.fromDDL("k string, n long")
    write = sinks.table_writer(path, ["k"])
    table = lambda: {r["k"]: r["n"] for r in sinks.current_table(spark, path, schema, ["k"]).collect()}
    assert table() == {}
    for batch_id, (k, n) in enumerate([("a", 1), ("b", 2), ("a", 3), ("c", 4)]):
        write(spark.createDataFrame([(k, n)], schema), batch_id)
    assert table() == {"a": 3, "b": 2, "c": 4}
    for batch_id in (2, 3):  # replayed after a failure
        write(spark.createDataFrame([("a", 3 + batch_id)], schema), batch_id)
    assert table() == {"a": 6, "b": 2}
    assert {r["n"] for r in sinks.read_batches(spark, path, schema).where("batch_id = 2").collect()} == {2, 5}


def test_hourly_table_follows_new_files(spark, small_dir, tmp_path):
    """A file with two days of events, copies among them, rewrites these days only."""
    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    records = spark.read.parquet(f"{small_dir}/click_events.parquet")
    text = F.col("value").cast("string")
    late = text.contains('"2026-04-09T') | text.contains('"2026-04-10T')
    records.where(~late | (F.col("offset") % 2 == 0)).coalesce(1).write.parquet(f"{src}/click_events.parquet")
    days = lambda: {d: sorted(os.listdir(f"{run}/clicks-per-hour/{d}")) for d in os.listdir(f"{run}/clicks-per-hour") if "=" in d}
    first = jobs.clicks_per_hour_incremental(spark, src, run_dir=run).count()
    before = days()
    records.where(late).coalesce(1).write.mode("append").parquet(f"{src}/click_events.parquet")
    table = jobs.clicks_per_hour_incremental(spark, src, run_dir=run)
    changed = {d for d, files in days().items() if files != before.get(d)}
    assert 2 <= len(changed) <= 4 < len(before)  # days in UTC
    batch = clicks.clicks_per_hour_table(spark, small_dir)
    assert 0 < first < batch.count()
    assert_same(rows_of(table.select(*batch.columns)), rows_of(batch))
    assert spark.table("clicks_per_hour").count() == batch.count()


def test_totals_follow_a_running_stream(spark, tmp_path):
    """With an interval the job goes on, and its table changes with every batch."""
    src, price = str(tmp_path / "src"), lambda n: n.to_bytes(4, "big", signed=True)
    write_topic(spark, src, "price_records", [("a", price(5), 0, 0, 0), ("a", b"bad", 0, 1, 1)])
    spark.conf.set(sinks.INTERVAL, "1 second")
    job = threading.Thread(target=jobs.total_price_per_site_stream, args=(spark, src, str(tmp_path / "run")), daemon=True)

    def reached(total: int) -> bool:
        for _ in range(120):
            time.sleep(0.5)
            if spark.catalog.tableExists("total_price_per_site"):
                if [r["total"] for r in spark.table("total_price_per_site").where("key = 'a'").collect()] == [total]:
                    return True
        return False

    try:
        job.start()
        assert reached(5)
        more = str(tmp_path / "more")
        write_topic(spark, more, "price_records", [("a", price(7), 0, 2, 2)])
        for name in os.listdir(f"{more}/price_records.parquet"):
            if name.endswith(".parquet"):
                os.link(f"{more}/price_records.parquet/{name}", f"{src}/price_records.parquet/more-{name}")
        assert reached(12)
    finally:
        spark.conf.unset(sinks.INTERVAL)
        for query in spark.streams.active:
            query.stop()
        job.join(60)
    assert spark.read.parquet(f"{tmp_path}/run/quarantine/quarantine").count() == 1


CONSOLE = """
import sys
from pyspark.sql import SparkSession
from keyedflow.streaming import sinks, sources
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
lines = sources.topic_stream(spark, sys.argv[1], "text_lines").selectExpr("offset").where("offset is not null")
sinks.run(sinks.console_writer(lines, rows=3), sys.argv[2])
"""


def test_console_output(small_dir, tmp_path):
    """In a process of its own, whose output can be read."""
    command = [sys.executable, "-c", CONSOLE, small_dir, str(tmp_path / "run")]
    printed = subprocess.run(command, cwd=os.path.dirname(os.path.dirname(__file__)), capture_output=True, text=True, timeout=300).stdout
    assert "Batch: 0" in printed and "|offset|" in printed and "only showing top 3 rows" in printed
