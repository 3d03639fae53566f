"""Stream jobs. Each reads its topics as streams, runs until everything
available is processed, and returns the result it keeps.

Every call starts a fresh run folder (checkpoint and outputs) below the
session's checkpoint root; ``run_dir`` reuses a folder instead, and a second call
with the same folder resumes from its checkpoint.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyedflow.config import job_folder
from keyedflow.functions.binary import int32_be
from keyedflow.functions.text import split_on_space
from keyedflow.functions.time import epoch_millis, utc_date
from keyedflow.operators.interval import interval_join
from keyedflow.operators.windows import WINDOW_COLUMNS
from keyedflow.plans.accounts import change_fields, view_fields, view_lists_final
from keyedflow.plans.articles import site_branch
from keyedflow.plans.clicks import click_fields
from keyedflow.sources.feed import articles
from keyedflow.sources.sinks import view_name
from keyedflow.sources.topics import RECORD_ID
from keyedflow.streaming.hourly import hourly_updater
from keyedflow.streaming.lookups import lookup_writer
from keyedflow.streaming.sinks import STATE_PARTITIONS, current_table, read_batches, read_partitioned, run, start, table_writer, write_batch
from keyedflow.streaming.sources import drop_stream_copies, feed_stream, landed_bytes, topic_stream

# Lateness limit of windowed counts and stream joins.
LATENESS = "24 hours"
# Landed bytes of both topics that one task of a stream join takes at its first start.
JOIN_BYTES = 8 * 1024 * 1024


def _run_dir(spark: SparkSession, name: str, run_dir: str | None) -> str:
    return run_dir or job_folder(spark, "streams", name, fresh=True)


def _start_kept(spark, rows: DataFrame, name: str, folder: str, keys: list[str], order: list[str] | None = None, final=None, mode="update"):
    """Start ``rows`` into a kept table. Its view is there at once and follows every batch; ``final`` is
    what it shows of the table. Returns the query and a function that reads the table."""
    path, schema = f"{folder}/{name}", rows.schema
    write = table_writer(path, keys, order)

    def table() -> DataFrame:
        found = current_table(spark, path, schema, keys, order)
        return final(found) if final else found

    def update(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        table().createOrReplaceTempView(view_name(name))

    table().createOrReplaceTempView(view_name(name))
    return start(rows.writeStream.outputMode(mode).foreachBatch(update), f"{folder}/_checkpoint"), table


def _kept(spark, rows: DataFrame, name: str, run_dir: str | None, keys: list[str]) -> DataFrame:
    """Run ``rows`` (a streaming aggregate) into a kept table and return it."""
    query, table = _start_kept(spark, rows, name, _run_dir(spark, name, run_dir), keys)
    query.awaitTermination()
    return table()


def _append_writer(rows: DataFrame, path: str, partition_by: list[str] | None = None):
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", path)
    return writer.partitionBy(*partition_by) if partition_by else writer


def _appended(
    spark, rows: DataFrame, name: str, run_dir: str | None, partition_by: list[str] | None = None, state_partitions: int | None = None
) -> DataFrame:
    """Run ``rows`` into an exactly-once parquet folder and return its content."""
    folder = _run_dir(spark, name, run_dir)
    run(_append_writer(rows, f"{folder}/{name}", partition_by), f"{folder}/_checkpoint", state_partitions)
    return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")


# ---- text, colors, prices -------------------------------------------------------------------


def pass_through_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Copy the text topic to an output folder unchanged, each record once."""
    rows = drop_stream_copies(topic_stream(spark, data_dir, "text_lines")).select(
        "partition", "offset", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )
    return _appended(spark, rows, "pass-through", run_dir)


def word_count_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Keep per-word totals of the text topic in the kept table word-counts."""
    lines = drop_stream_copies(topic_stream(spark, data_dir, "text_lines"))
    words = lines.where(F.col("value").isNotNull()).select(
        F.explode(split_on_space(F.lower(F.col("value").cast("string")))).alias("word")
    )
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return _kept(spark, counts, "word-counts", run_dir, ["word"])


def count_by_value_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Keep per-value counts of the colors topic in the kept table color-counts."""
    rows = drop_stream_copies(topic_stream(spark, data_dir, "color_picks")).where(F.col("value").isNotNull())
    counts = rows.groupBy(F.col("value").cast("string").alias("value")).agg(F.count(F.lit(1)).alias("count"))
    return _kept(spark, counts, "color-counts", run_dir, ["value"])


def total_price_per_site_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Keep per-site price totals of the binary price topic; values that are not
    4 bytes go to a quarantine folder."""
    folder = _run_dir(spark, "total-price-per-site", run_dir)
    records = drop_stream_copies(topic_stream(spark, data_dir, "price_records")).where(
        F.col("key").isNotNull() & F.col("value").isNotNull()
    )
    bad = records.where(F.octet_length("value") != 4).select(
        "partition", "offset", F.col("key").cast("string").alias("key"), "value", F.lit("value is not 4 bytes").alias("reason")
    )
    quarantine = start(_append_writer(bad, f"{folder}/quarantine/quarantine"), f"{folder}/quarantine/_checkpoint")
    totals = (
        records.where(F.octet_length("value") == 4)
        .groupBy(F.col("key").cast("string").alias("key"))
        .agg(F.sum(int32_be(F.col("value")).cast("bigint")).alias("total"))
    )
    query, table = _start_kept(spark, totals, "total-price-per-site", folder, ["key"])
    query.awaitTermination()
    quarantine.awaitTermination()
    return table()


# ---- click events --------------------------------------------------------------------------


def _click_stream(spark, data_dir, wanted):
    return click_fields(topic_stream(spark, data_dir, "click_events"), wanted)


def clicks_per_site_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Keep per-site click totals current in the kept table clicks-per-site."""
    ev = drop_stream_copies(_click_stream(spark, data_dir, ["site"])).where(F.col("is_event") & F.col("site").isNotNull())
    counts = ev.groupBy("site").agg(F.count(F.lit(1)).alias("count"))
    return _kept(spark, counts, "clicks-per-site", run_dir, ["site"])


def clicks_per_hour_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None, lateness: str = LATENESS) -> DataFrame:
    """Keep hourly clicks per site in the kept table clicks-per-hour; records
    later than ``lateness`` behind the latest event time may be dropped and
    window state older than that is evicted."""
    ev = _click_stream(spark, data_dir, ["site", "event_time"]).where(
        F.col("is_event") & F.col("site").isNotNull() & F.col("event_time").isNotNull()
    )
    ev = ev.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(RECORD_ID)
    counts = ev.groupBy("site", F.window("event_time", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("count"))
    counts = counts.select("site", F.col("w.start").alias("window_start"), "count")
    return _kept(spark, counts, "clicks-per-hour", run_dir, ["site", "window_start"])


# ---- article feed ------------------------------------------------------------------------


def articles_per_site_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Keep per-site article counts in the kept table article-counts."""
    rows = articles(feed_stream(spark, data_dir))
    counts = rows.groupBy(F.col("site_text").alias("site")).agg(F.count(F.lit(1)).alias("count"))
    return _kept(spark, counts, "article-counts", run_dir, ["site"])


def articles_per_hour_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None, lateness: str = LATENESS) -> DataFrame:
    """Keep hourly articles per site in the kept table articles-per-hour."""
    rows = articles(feed_stream(spark, data_dir)).where(F.col("event_time").isNotNull()).withWatermark("event_time", lateness)
    counts = rows.groupBy(F.col("site_text").alias("site"), F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("count")
    )
    counts = counts.select("site", F.col("w.start").alias("window_start"), "count")
    return _kept(spark, counts, "articles-per-hour", run_dir, ["site", "window_start"])


def branch_by_site_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Route the feed into one folder per branch; returns the union of branches."""
    rows = articles(feed_stream(spark, data_dir)).select("line_id", "key", "value", site_branch().alias("branch"))
    return _appended(spark, rows, "articles-by-site", run_dir, partition_by=["branch"]).select(
        "line_id", "key", "value", "branch"
    )


# ---- hourly tables that follow new files ---------------------------------------------------------


def _followed(spark, events: DataFrame, name: str, run_dir: str | None) -> DataFrame:
    """Bring the hourly table of ``site`` up to date with the events that are new since the last run."""
    folder = _run_dir(spark, name, run_dir)
    run(events.writeStream.foreachBatch(hourly_updater(f"{folder}/{name}", f"{folder}/_events", "site")), f"{folder}/_checkpoint")
    table = read_partitioned(spark, f"{folder}/{name}", StructType.fromDDL(WINDOW_COLUMNS))
    table.createOrReplaceTempView(view_name(name))
    return table.drop("window_day")


def clicks_per_hour_incremental(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Hourly clicks per site, exact however late records arrive. A run with the ``run_dir`` of an earlier
    one reads only new files and counts only the days that these touch."""
    wanted = F.col("is_event") & F.col("site").isNotNull() & F.col("event_time").isNotNull()
    rows = _click_stream(spark, data_dir, ["site", "event_time"]).where(wanted)
    return _followed(spark, rows.select("partition", "offset", "site", "event_time"), "clicks-per-hour", run_dir)


def articles_per_hour_incremental(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Hourly articles per site, kept up to date like ``clicks_per_hour_incremental``."""
    rows = articles(feed_stream(spark, data_dir)).where(F.col("event_time").isNotNull())
    return _followed(spark, rows.select("line_id", F.col("site_text").alias("site"), "event_time"), "articles-per-hour", run_dir)


# ---- page views and account changes -------------------------------------------------------------------


def _views_stream(spark, data_dir):
    rows = drop_stream_copies(topic_stream(spark, data_dir, "page_views"))
    return view_fields(rows).where(F.col("page").isNotNull() & F.col("user").isNotNull())


def _changes_stream(spark, data_dir):
    rows = drop_stream_copies(topic_stream(spark, data_dir, "account_changes"))
    return change_fields(rows).where(F.col("user").isNotNull() & (F.col("tombstone") | F.col("state").isNotNull()))


def _merged(table: DataFrame, lookup, events: DataFrame, *columns: str) -> DataFrame:
    """Records of both topics by user, in the layout of ``lookup_writer``; those of the table come first at ties."""
    place = ["user", "timestamp", "partition", "offset"]
    of_table = table.select(*place, F.lit(0).alias("side"), F.lit(True).alias("is_table"), lookup.alias("lookup"))
    of_events = events.select(*place, F.lit(1).alias("side"), F.lit(False).alias("is_table"), *columns)
    return of_table.unionByName(of_events, allowMissingColumns=True)


def _looked_up(spark, merged: DataFrame, name: str, run_dir: str | None, columns: list, schema: str) -> DataFrame:
    """Run a lookup of events in a table that is kept across batches; returns the events that found something."""
    folder = _run_dir(spark, name, run_dir)
    path = f"{folder}/{name}"
    run(merged.writeStream.foreachBatch(lookup_writer(path, f"{folder}/_latest", columns)), f"{folder}/_checkpoint")
    return read_batches(spark, path, StructType.fromDDL(schema)).drop("batch_id")


def enrich_with_state_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Tag page views with the account state current at arrival, both topics
    streaming; the latest state per user is kept across batches."""
    # A tombstone deletes the state: users without one find a null.
    state = F.struct(F.when(~F.col("tombstone"), F.col("state")).alias("found"))
    merged = _merged(_changes_stream(spark, data_dir), state, _views_stream(spark, data_dir), "page")
    found = F.col("found")
    columns = ["partition", "offset", "user", "page", found.alias("state"), F.concat_ws("-", "page", found).alias("value")]
    schema = "partition int, offset long, user string, page string, state string, value string"
    return _looked_up(spark, merged, "user-events-with-accountstate", run_dir, columns, schema)


def last_page_before_close_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Emit the last viewed page at each account closure, both topics streaming;
    the last page per user is kept across batches."""
    closures = _changes_stream(spark, data_dir).where(F.col("state") == "closed")
    merged = _merged(_views_stream(spark, data_dir), F.struct(F.col("page").alias("found")), closures)
    columns = ["partition", "offset", "user", F.col("found").alias("page")]
    schema = "partition int, offset long, user string, page string"
    return _looked_up(spark, merged, "account-cancellation-last-visited-page", run_dir, columns, schema)


def _pairs_stream(spark, data_dir, tolerance_ms: int, lateness: str):
    """Stream-stream interval join; each side is watermarked on its JSON time
    and its copies are dropped within that watermark. Records meet by user and slice of
    time, so that one is not compared with all others of a heavy user."""
    views = view_fields(topic_stream(spark, data_dir, "page_views")).where(
        F.col("page").isNotNull() & F.col("user").isNotNull()
    )
    views = views.select(
        F.col("partition").alias("view_partition"),
        F.col("offset").alias("view_offset"),
        "user",
        "page",
        F.coalesce("time_ms", F.lit(0)).alias("page_timestamp"),
    ).withColumn("view_time", epoch_millis(F.col("page_timestamp")))
    views = views.withWatermark("view_time", lateness).dropDuplicatesWithinWatermark(["view_partition", "view_offset"])
    changes = change_fields(topic_stream(spark, data_dir, "account_changes")).where(
        F.col("user").isNotNull() & F.col("state").isNotNull()
    )
    changes = changes.select(
        F.col("partition").alias("change_partition"),
        F.col("offset").alias("change_offset"),
        "user",
        "state",
        F.coalesce("time_ms", F.lit(0)).alias("state_timestamp"),
    ).withColumn("change_time", epoch_millis(F.col("state_timestamp")))
    changes = changes.withWatermark("change_time", lateness).dropDuplicatesWithinWatermark(
        ["change_partition", "change_offset"]
    )
    tol = F.expr(f"INTERVAL {int(tolerance_ms)} MILLISECONDS")
    pairs = interval_join(changes, views, "user", "state_timestamp", "page_timestamp", tolerance_ms)
    # Says the same in event time, from which Spark knows when join state can go.
    return pairs.where((F.col("view_time") >= F.col("change_time") - tol) & (F.col("view_time") <= F.col("change_time") + tol))


def _join_partitions(spark, data_dir: str) -> int | None:
    """State partitions of a new join of views and changes: as many for each core as keep
    its tasks short, however much has landed. None leaves it to the session's setting."""
    if spark.conf.get(STATE_PARTITIONS, None):
        return None
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(landed_bytes(spark, data_dir, "page_views", "account_changes") / (cores * JOIN_BYTES)))


PAIR_COLUMNS = [
    "change_partition",
    "change_offset",
    "view_partition",
    "view_offset",
    "user",
    "state",
    "state_timestamp",
    "page",
    "page_timestamp",
]


def views_near_state_change_stream(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, tolerance_ms: int = 1000, lateness: str = LATENESS
) -> DataFrame:
    """Stream-stream pairs of state changes and page views within
    ``tolerance_ms``; join state older than ``lateness`` is dropped."""
    pairs = _pairs_stream(spark, data_dir, tolerance_ms, lateness).select(*PAIR_COLUMNS)
    return _appended(spark, pairs, "account-state-coinciding-pageview", run_dir, state_partitions=_join_partitions(spark, data_dir))


def view_lists_near_state_change_stream(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, tolerance_ms: int = 1000, lateness: str = LATENESS
) -> DataFrame:
    """Keep per state-change page lists current in a table keyed by list key.

    What is kept are the pairs: a batch adds its own, however long the lists are, and
    the table puts the lists together when it is read."""
    name = "account-state-coinciding-pageslist"
    folder = _run_dir(spark, name, run_dir)
    pairs = _pairs_stream(spark, data_dir, tolerance_ms, lateness).select(*PAIR_COLUMNS)
    lists = lambda: view_lists_final(read_batches(spark, f"{folder}/{name}", pairs.schema))

    def add(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{folder}/{name}", batch_id)
        lists().createOrReplaceTempView(view_name(name))

    lists().createOrReplaceTempView(view_name(name))
    run(pairs.writeStream.foreachBatch(add), f"{folder}/_checkpoint", _join_partitions(spark, data_dir))
    return lists()


def _account_states(spark, data_dir: str, name: str, run_dir: str | None, final) -> DataFrame:
    """Keep each user's latest account record (highest offset) in the table ``name``; ``final`` is what its view
    shows of the users who have a state.

    Each batch adds its per-user winners; the table takes, per user, the record with
    the highest offset over all batches, so an older record never overwrites a newer one whatever
    order batches arrive in. A winning tombstone deletes the user.
    """
    changes = change_fields(topic_stream(spark, data_dir, "account_changes")).where(
        F.col("user").isNotNull() & (F.col("tombstone") | F.col("is_object"))
    ).select("user", "state", F.col("time_ms").alias("state_timestamp"), "partition", "offset", "tombstone")
    present = lambda table: final(table.where(~F.col("tombstone")).drop("tombstone"))
    folder = _run_dir(spark, name, run_dir)
    query, table = _start_kept(spark, changes, name, folder, ["user"], ["offset", "partition"], present, mode="append")
    query.awaitTermination()
    return table()


def account_state_upsert(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Merge account changes into a current-state table batch after batch."""
    return _account_states(spark, data_dir, "account-state", run_dir, lambda users: users)


def users_per_state_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Keep the number of users in each account state current. What is kept is every user's latest
    record, so that a late or repeated one moves nobody twice; the view users_per_state counts them."""
    count = lambda users: users.where(F.col("state").isNotNull()).groupBy("state").agg(F.count(F.lit(1)).alias("users"))
    return _account_states(spark, data_dir, "users-per-state", run_dir, count)


# ---- landing topics as typed tables ------------------------------------------------------------

CLICK_TABLE_FIELDS = ["event_id", "site", "user", "object_type", "name", "url", "price_text", "published", "event_time"]


def ingest_click_events_stream(
    spark: SparkSession, data_dir: str, table_path: str, quarantine_path: str, run_dir: str | None = None
) -> DataFrame:
    """Land the click topic continuously: typed events, one per record, in a
    table partitioned by event date, and rejected records with their reason.
    Both outputs are exactly-once file sinks; a restart with the same
    ``run_dir`` resumes without loss or duplicates. Returns the event table."""
    folder = _run_dir(spark, "click-ingest", run_dir)
    fields = click_fields(drop_stream_copies(topic_stream(spark, data_dir, "click_events")), CLICK_TABLE_FIELDS)
    table = fields.where(F.col("is_event")).select(
        "partition", "offset", "key", *CLICK_TABLE_FIELDS, F.col("timestamp").alias("record_time"),
        utc_date(F.col("event_time")).alias("event_date"),
    )
    reason = (
        F.when(F.col("raw_text").isNull(), "null value")
        .when(F.col("text").isNull(), "value is not valid UTF-8")
        .when(~F.col("is_json"), "value is not valid JSON")
        .otherwise("value is not a JSON object")
    )
    rejects = fields.where(~F.col("is_event")).select(
        "partition", "offset", "key", "raw_text", reason.alias("reason"), F.col("timestamp").alias("record_time")
    )
    queries = []
    for rows, path, name, parts in [(table, table_path, "table", ["event_date"]), (rejects, quarantine_path, "quarantine", None)]:
        writer = rows.writeStream.outputMode("append").format("parquet").option("path", path)
        if parts:
            writer = writer.partitionBy(*parts)
        queries.append(start(writer, f"{folder}/_checkpoint-{name}"))
    for query in queries:
        query.awaitTermination()
    return spark.read.parquet(table_path).drop("event_date")


def ingest_page_views_stream(
    spark: SparkSession, data_dir: str, table_path: str, quarantine_path: str, run_dir: str | None = None
) -> DataFrame:
    """Land the page-view topic continuously: JSON-object records as a typed
    table partitioned by event date, other records quarantined with a reason.
    Returns the view table."""
    folder = _run_dir(spark, "view-ingest", run_dir)
    topic = topic_stream(spark, data_dir, "page_views")
    table = view_fields(drop_stream_copies(topic)).where(F.col("is_object")).select(
        "partition", "offset", "user", "page", "referrer", epoch_millis(F.col("time_ms")).alias("event_time"),
        F.col("timestamp").alias("record_time"),
    ).withColumn("event_date", utc_date(F.col("event_time")))
    # Copies are equal, so the few rejected records are found first. Only their ids are kept in state.
    rejects = drop_stream_copies(view_fields(topic).where(~F.col("is_object"))).select(
        "partition", "offset", "user", F.lit("value is null or not a JSON object").alias("reason"),
        F.col("timestamp").alias("record_time"),
    )
    queries = []
    for out, path, name, parts in [(table, table_path, "table", ["event_date"]), (rejects, quarantine_path, "quarantine", None)]:
        writer = out.writeStream.outputMode("append").format("parquet").option("path", path)
        if parts:
            writer = writer.partitionBy(*parts)
        queries.append(start(writer, f"{folder}/_checkpoint-{name}"))
    for query in queries:
        query.awaitTermination()
    return spark.read.parquet(table_path).drop("event_date")


def click_event_ingest_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Land the click topic in the run folder: ``events`` and ``rejects``."""
    folder = _run_dir(spark, "click-ingest", run_dir)
    return ingest_click_events_stream(spark, data_dir, f"{folder}/events", f"{folder}/rejects", folder)


def page_view_ingest_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Land the page-view topic in the run folder: ``views`` and ``rejects``."""
    folder = _run_dir(spark, "view-ingest", run_dir)
    return ingest_page_views_stream(spark, data_dir, f"{folder}/views", f"{folder}/rejects", folder)
