"""Jobs over the click topic: tracker events as JSON text.

Each value is parsed once; the jobs read typed fields from the parsed value and
narrow the rows before copies are removed, so shuffles carry only what a job
uses. An event is a record whose value is valid UTF-8 JSON object text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.functions.binary import utf8_bytes
from keyedflow.functions.json import (
    is_object_text,
    json_raw_text,
    json_string,
    json_text,
    lenient_int,
    parse_json,
    strict_int,
    utf8_text,
)
from keyedflow.functions.fields import with_fields_once
from keyedflow.functions.time import hour_start, iso_instant, time_bucket, utc_date
from keyedflow.operators.routing import branch_label
from keyedflow.operators.running import running_total
from keyedflow.operators.windows import WINDOW_COLUMNS, fetch_range, hourly_counts, with_window_day
from keyedflow.plans import TIME_BUCKET_SECONDS
from keyedflow.sources.sinks import keep_table, read_kept, table_state
from keyedflow.sources.topics import drop_copies, read_topic

TOPIC = "click_events"
ARTICLE = "Article"
AD = "ClassifiedAd"
WINDOW_TABLE = "clicks-per-hour"


EVENT_FIELDS = [
    "event_id",
    "site",
    "user",
    "object_type",
    "name",
    "title",
    "url",
    "price",
    "strict_price",
    "price_text",
    "published",
    "event_time",
]


def click_fields(records: DataFrame, wanted: list[str] | None = None) -> DataFrame:
    """Records with their event fields.

    Adds ``text`` (value as UTF-8, null when invalid), ``is_json`` (one complete
    JSON text), ``is_event`` (a JSON object) and, for events, the ``wanted``
    fields among ``event_id``, ``site``, ``user``, ``object_type``, ``name``,
    ``title``, ``url``, ``price`` (lenient), ``strict_price``, ``price_text``,
    ``published`` and ``event_time`` (all of them by default).
    """
    text = utf8_text(F.col("value"))
    base = records.select(
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("raw_text"),
        text.alias("text"),
    )
    parsed = base.withColumn("json", parse_json(F.col("text")))
    j = F.col("json")
    is_event = j.isNotNull() & is_object_text(F.col("text"))
    catalogue = {
        "event_id": lambda: json_string(j, '$["@id"]'),
        "site": lambda: json_string(j, '$.provider["@id"]'),
        "user": lambda: json_string(j, '$.actor["@id"]'),
        "object_type": lambda: json_string(j, '$.object["@type"]'),
        "name": lambda: json_string(j, "$.object.name"),
        "title": lambda: json_text(j, "$.object.name"),
        "url": lambda: json_string(j, "$.object.url"),
        "price": lambda: lenient_int(j, "$.object.price"),
        "strict_price": lambda: strict_int(j, "$.object.price"),
        "price_text": lambda: json_raw_text(j, "$.object.price", F.col("text")),
        "published": lambda: json_string(j, "$.published"),
        "event_time": lambda: iso_instant(json_string(j, "$.published")),
    }
    fields = {"is_json": j.isNotNull(), "is_event": is_event}
    for name in EVENT_FIELDS if wanted is None else wanted:
        fields[name] = F.when(is_event, catalogue[name]())
    return with_fields_once(parsed, ["partition", "offset", "timestamp", "key", "raw_text", "text"], fields)


def clicks(spark: SparkSession, data_dir: str, wanted: list[str] | None = None) -> DataFrame:
    """Click records with the ``wanted`` event fields (copies still present)."""
    return click_fields(read_topic(spark, data_dir, TOPIC), wanted)


def events(spark: SparkSession, data_dir: str, wanted: list[str] | None = None) -> DataFrame:
    """Click events only, with the ``wanted`` fields (copies still present)."""
    return clicks(spark, data_dir, wanted).where(F.col("is_event"))


def urls_visited(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL of every event's object, for events whose object.url is a string."""
    rows = events(spark, data_dir, ["url"]).where(F.col("url").isNotNull())
    return drop_copies(rows.select("partition", "offset", "key", "url"))


def url_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records lacking a parseable object.url, with the reason."""
    reason = (
        F.when(F.col("raw_text").isNull(), "null value")
        .when(F.col("text").isNull(), "value is not valid UTF-8")
        .when(~F.col("is_json"), "value is not valid JSON")
        .when(~F.col("is_event"), "value is not a JSON object")
        .when(F.col("url").isNull(), "object.url missing or not a string")
    )
    rows = clicks(spark, data_dir, ["url"]).withColumn("reason", reason).where(F.col("reason").isNotNull())
    return drop_copies(rows.select("partition", "offset", "key", "raw_text", "reason"))


def article_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose object type is exactly 'Article', value unchanged."""
    rows = events(spark, data_dir, ["object_type"]).where(F.col("object_type") == ARTICLE)
    return drop_copies(rows.select("partition", "offset", "key", F.col("text").alias("value")))


def article_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs (or null) of the Article events."""
    rows = events(spark, data_dir, ["object_type", "url"]).where(F.col("object_type") == ARTICLE)
    return drop_copies(rows.select("partition", "offset", "key", "url"))


def ad_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict integer price of every classified-ad event that has one."""
    rows = events(spark, data_dir, ["object_type", "strict_price"]).where((F.col("object_type") == AD) & F.col("strict_price").isNotNull())
    return drop_copies(rows.select("partition", "offset", "key", F.col("strict_price").alias("price")))


def ad_price_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ads whose price is not a strict integer, with the price's JSON text."""
    rows = events(spark, data_dir, ["object_type", "strict_price", "price_text"]).where((F.col("object_type") == AD) & F.col("strict_price").isNull())
    return drop_copies(rows.select("partition", "offset", "key", "price_text", F.lit("price is not a strict integer").alias("reason")))


def simplified_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each classified-ad event as a title and a leniently read integer price."""
    rows = events(spark, data_dir, ["object_type", "title", "price"]).where(F.col("object_type") == AD)
    return drop_copies(rows.select("partition", "offset", "key", "title", "price"))


def split_articles_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events routed to 'articles' or 'classified-ads'; others dropped."""
    label = branch_label([(F.col("object_type") == ARTICLE, "articles"), (F.col("object_type") == AD, "classified-ads")])
    rows = events(spark, data_dir, ["object_type"]).withColumn("branch", label).where(F.col("branch").isNotNull())
    return drop_copies(rows.select("partition", "offset", "key", F.col("text").alias("value"), "branch"))


def drop_invalid_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose value is one complete JSON text of any kind."""
    rows = clicks(spark, data_dir, []).where(F.col("is_json"))
    return drop_copies(rows.select("partition", "offset", "key", F.col("text").alias("value")))


def route_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with one target: 'articles', 'classified-ads' or 'other-events'."""
    target = branch_label(
        [(F.col("object_type") == ARTICLE, "articles"), (F.col("object_type") == AD, "classified-ads")],
        default="other-events",
    )
    rows = clicks(spark, data_dir, ["object_type"]).select(
        "partition", "offset", "key", F.col("raw_text").alias("value"), target.alias("target")
    )
    return drop_copies(rows)


def rekey_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events re-keyed by their site (provider.@id)."""
    rows = events(spark, data_dir, ["site"]).where(F.col("site").isNotNull())
    return drop_copies(rows.select("partition", "offset", F.col("site").alias("key"), F.col("text").alias("value")))


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplified ads as publishable bytes: UTF-8 key and a JSON value
    ``{"title", "price"}``."""
    ads = simplified_ads(spark, data_dir)
    value = F.to_json(F.struct(F.col("title"), F.col("price")))
    return ads.select("partition", "offset", utf8_bytes(F.col("key")).alias("key_bytes"), utf8_bytes(value).alias("value_bytes"))


def write_rekeyed(df: DataFrame, path: str) -> None:
    """Write re-keyed events into a folder partitioned by the new key
    (``key=<site>``), so per-site work reads only its own files.

    Rows are brought together by key. Spark then splits large keys over as many
    tasks as their size asks for, so a hot site does not fall to a few writers.
    """
    df.hint("rebalance", "key").write.partitionBy("key").parquet(path)


def event_time_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time of each event from its ISO-8601 published field."""
    return drop_copies(events(spark, data_dir, ["published", "event_time"]).select("partition", "offset", "published", "event_time"))


def click_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click topic as a typed event table, one row per event."""
    wanted = ["event_id", "site", "user", "object_type", "name", "url", "price_text", "published", "event_time"]
    rows = events(spark, data_dir, wanted).select(
        "partition",
        "offset",
        "key",
        "event_id",
        "site",
        "user",
        "object_type",
        "name",
        "url",
        "price_text",
        "published",
        "event_time",
        F.col("timestamp").alias("record_time"),
    )
    return drop_copies(rows)


def click_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that are not events, with the reason."""
    reason = (
        F.when(F.col("raw_text").isNull(), "null value")
        .when(F.col("text").isNull(), "value is not valid UTF-8")
        .when(~F.col("is_json"), "value is not valid JSON")
        .when(~F.col("is_event"), "value is not a JSON object")
    )
    rows = clicks(spark, data_dir, []).withColumn("reason", reason).where(F.col("reason").isNotNull())
    return drop_copies(rows.select("partition", "offset", "key", "raw_text", "reason", F.col("timestamp").alias("record_time")))


def ingest_click_events(spark: SparkSession, data_dir: str, table_path: str, quarantine_path: str) -> None:
    """Land the click topic: typed events partitioned by event date, and the
    rejected records with their reason."""
    table = click_event_ingest(spark, data_dir).withColumn("event_date", utc_date(F.col("event_time")))
    table.write.partitionBy("event_date").parquet(table_path)
    click_rejects(spark, data_dir).write.parquet(quarantine_path)


def _sited(spark: SparkSession, data_dir: str, wanted: list[str]) -> DataFrame:
    return events(spark, data_dir, ["site", *wanted]).where(F.col("site").isNotNull())


def clicks_per_site(spark: SparkSession, data_dir: str, bucket_seconds: int = TIME_BUCKET_SECONDS) -> DataFrame:
    """Running count of events per site in arrival order."""
    rows = _sited(spark, data_dir, []).select("partition", "offset", "timestamp", "site")
    counted = running_total(
        rows,
        keys=["site"],
        order=["timestamp", "partition", "offset"],
        bucket=time_bucket(F.col("timestamp"), bucket_seconds),
        copy_cols=["partition", "offset"],
    )
    return counted.select("partition", "offset", "site", "count")


def clicks_per_site_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total events per site."""
    rows = drop_copies(_sited(spark, data_dir, []).select("partition", "offset", "site"))
    return rows.groupBy("site").agg(F.count(F.lit(1)).alias("count"))


def _ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sited(spark, data_dir, ["object_type", "price"]).where(F.col("object_type") == AD)


def total_ad_price_per_site(spark: SparkSession, data_dir: str, bucket_seconds: int = TIME_BUCKET_SECONDS) -> DataFrame:
    """Running 64-bit sum of ad prices per site in arrival order."""
    rows = _ads(spark, data_dir).select("partition", "offset", "timestamp", "site", "price")
    summed = running_total(
        rows,
        keys=["site"],
        order=["timestamp", "partition", "offset"],
        bucket=time_bucket(F.col("timestamp"), bucket_seconds),
        amount=F.col("price"),
        out="total",
        copy_cols=["partition", "offset"],
    )
    return summed.select("partition", "offset", "site", "total")


def total_ad_price_per_site_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total ad price per site."""
    rows = drop_copies(_ads(spark, data_dir).select("partition", "offset", "site", "price"))
    return rows.groupBy("site").agg(F.sum(F.col("price").cast("bigint")).alias("total"))


def clicks_per_hour_table(spark: SparkSession, data_dir: str, time_source: str = "published") -> DataFrame:
    """Events per site and UTC hour of event time; events without one skipped.

    ``time_source`` 'published' takes event time from the event's ISO-8601
    ``published`` field; 'record' takes the record's own timestamp instead.
    """
    if time_source not in ("published", "record"):
        raise ValueError("time_source must be 'published' or 'record'")
    wanted = ["event_time"] if time_source == "published" else []
    rows = _sited(spark, data_dir, wanted)
    if time_source == "record":
        rows = rows.withColumn("event_time", F.col("timestamp"))
    rows = drop_copies(rows.select("partition", "offset", "site", "event_time"))
    return hourly_counts(rows, "site", "event_time")


def clicks_per_hour(spark: SparkSession, data_dir: str, table: str = WINDOW_TABLE) -> DataFrame:
    """Hourly clicks per site, kept as the queryable window table ``table``."""
    source = table_state(spark, data_dir, TOPIC)  # before the read: later files make the lookup build again
    rows = with_window_day(clicks_per_hour_table(spark, data_dir))
    kept = keep_table(rows, table, partition_by=["window_day"], source=source, cluster_by="site")
    return kept.select("site", "window_start", "count")


def clicks_per_hour_lookup(
    spark: SparkSession,
    data_dir: str,
    site: str = "urn:tracker:client:brimwire",
    start: dt.datetime = dt.datetime(2026, 4, 8, tzinfo=dt.timezone.utc),
    end: dt.datetime = dt.datetime(2026, 4, 10, tzinfo=dt.timezone.utc),
    table: str = WINDOW_TABLE,
) -> DataFrame:
    """One site's hourly counts with window start in [start, end], read from the
    kept clicks-per-hour table (built first if
    it is missing or the topic has changed since)."""
    source = table_state(spark, data_dir, TOPIC)
    kept = read_kept(spark, table, source=source, schema=WINDOW_COLUMNS) if source else None
    if kept is None:
        clicks_per_hour(spark, data_dir, table)
        kept = read_kept(spark, table, source=source, schema=WINDOW_COLUMNS)
    return fetch_range(kept, "site", site, start, end).select("window_start", "count")


def site_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and UTC hour: events, classified ads and their total price."""
    rows = drop_copies(
        _sited(spark, data_dir, ["event_time", "object_type", "price"])
        .where(F.col("event_time").isNotNull())
        .select("partition", "offset", "site", "event_time", "object_type", "price")
    )
    is_ad = F.col("object_type") == AD
    return rows.groupBy("site", hour_start(F.col("event_time")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(is_ad, 1)).alias("ads"),
        F.coalesce(F.sum(F.when(is_ad, F.col("price").cast("bigint"))), F.lit(0)).cast("bigint").alias("ad_price_total"),
    )


def clicks_per_user_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total events per user, which shows crawlers and other heavy users."""
    rows = events(spark, data_dir, ["user"]).where(F.col("user").isNotNull()).select("partition", "offset", "user")
    return drop_copies(rows).groupBy("user").agg(F.count(F.lit(1)).alias("count"))


def top_articles_per_site(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most clicked articles of every site; ties in order of their URLs."""
    rows = events(spark, data_dir, ["site", "url", "object_type"]).where(
        (F.col("object_type") == "Article") & F.col("site").isNotNull() & F.col("url").isNotNull()
    )
    counts = drop_copies(rows.select("partition", "offset", "site", "url")).groupBy("site", "url").agg(F.count(F.lit(1)).alias("clicks"))
    rank = F.row_number().over(Window.partitionBy("site").orderBy(F.desc("clicks"), "url"))
    return counts.select("site", rank.alias("rank"), "url", "clicks").where(F.col("rank") <= k)
