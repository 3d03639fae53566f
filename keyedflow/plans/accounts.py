"""Jobs over page views and account state changes: lookups, interval joins,
state tables.

Both topics are keyed by the user id. A view is a record whose value is a JSON
object with a string ``page``; a change is a JSON object with a string
``state``, or a null value (a tombstone deleting the user's state).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.functions.json import is_object_text, json_integer, json_string, parse_json, utf8_text
from keyedflow.functions.fields import with_fields_once
from keyedflow.functions.time import epoch_millis, hour_start, time_bucket, utc_date
from keyedflow.operators.asof import latest_before
from keyedflow.operators.interval import interval_join
from keyedflow.operators.latest import latest_per_key as latest_by_order
from keyedflow.operators.running import with_previous
from keyedflow.plans import TIME_BUCKET_SECONDS
from keyedflow.sources.topics import drop_copies, read_topic

VIEWS = "page_views"
CHANGES = "account_changes"
# Views within this many milliseconds of a state change pair with it.
NEAR_MS = 1000


def _fields(records: DataFrame) -> DataFrame:
    text = utf8_text(F.col("value"))
    base = records.select(
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("user"),
        F.col("value").isNull().alias("tombstone"),
        text.alias("text"),
    ).withColumn("json", parse_json(F.col("text")))
    return with_fields_once(
        base,
        ["partition", "offset", "timestamp", "user", "tombstone", "text", "json"],
        {"is_object": F.col("json").isNotNull() & is_object_text(F.col("text"))},
    )


def view_fields(records: DataFrame) -> DataFrame:
    """Page-view records with ``user``, ``is_object``, ``page``, ``referrer`` and
    ``time_ms`` (the JSON ``timestamp`` when an integer)."""
    j, obj = F.col("json"), F.col("is_object")
    fields = {
        "page": F.when(obj, json_string(j, "$.page")),
        "referrer": F.when(obj, json_string(j, "$.referrer")),
        "time_ms": F.when(obj, json_integer(j, "$.timestamp")),
    }
    return with_fields_once(_fields(records), ["partition", "offset", "timestamp", "user", "is_object"], fields)


def change_fields(records: DataFrame) -> DataFrame:
    """Account-change records with ``user``, ``tombstone``, ``is_object``,
    ``state`` and ``time_ms``."""
    j, obj = F.col("json"), F.col("is_object")
    fields = {
        "state": F.when(obj, json_string(j, "$.state")),
        "time_ms": F.when(obj, json_integer(j, "$.timestamp")),
    }
    return with_fields_once(_fields(records), ["partition", "offset", "timestamp", "user", "tombstone", "is_object"], fields)


def views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views: JSON objects with a string page (copies still present)."""
    return view_fields(read_topic(spark, data_dir, VIEWS)).where(F.col("page").isNotNull())


def timed_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views of a user at a time in the years 1 to 9999, by their JSON timestamp (copies still present)."""
    rows = views(spark, data_dir).where(F.col("user").isNotNull()).withColumn("time", epoch_millis(F.col("time_ms")))
    return rows.where(F.col("time").isNotNull()).select("partition", "offset", "user", "page", "time")


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes with a string state, and tombstones (copies still present)."""
    rows = change_fields(read_topic(spark, data_dir, CHANGES))
    return rows.where(F.col("tombstone") | F.col("state").isNotNull())


# ---- as-of lookups in merged arrival order -------------------------------------------

ORDER = ["timestamp", "side", "partition", "offset"]


def enrich_views(view_rows: DataFrame, change_rows: DataFrame, bucket_seconds: int = TIME_BUCKET_SECONDS) -> DataFrame:
    """Each view with the user's latest change at or before it in arrival order
    (record timestamp, changes first at ties, partition, offset); views whose
    latest change is missing or a tombstone are dropped.

    Returns partition, offset, user, page, state, time_ms of the view.
    """
    ch = change_rows.where(F.col("user").isNotNull()).select(
        "user",
        "timestamp",
        F.lit(0).alias("side"),
        "partition",
        "offset",
        F.struct(F.col("state"), F.col("tombstone")).alias("lookup"),
        F.lit(True).alias("is_table"),
        F.lit(None).cast("string").alias("page"),
        F.lit(None).cast("bigint").alias("time_ms"),
    )
    vw = view_rows.where(F.col("user").isNotNull()).select(
        "user",
        "timestamp",
        F.lit(1).alias("side"),
        "partition",
        "offset",
        F.lit(None).cast("struct<state:string,tombstone:boolean>").alias("lookup"),
        F.lit(False).alias("is_table"),
        "page",
        "time_ms",
    )
    looked = latest_before(
        ch.unionByName(vw),
        keys=["user"],
        order=ORDER,
        bucket=time_bucket(F.col("timestamp"), bucket_seconds),
        table_col="lookup",
        is_table="is_table",
        out="current",
        copy_cols=ORDER,
    )
    found = looked.where(F.col("current").isNotNull() & ~F.col("current.tombstone"))
    return found.select("partition", "offset", "user", "page", F.col("current.state").alias("state"), "time_ms")


def enrich_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page view tagged with the account state current when it arrived."""
    rows = enrich_views(views(spark, data_dir), changes(spark, data_dir))
    return rows.select(
        "partition", "offset", "user", "page", "state", F.concat_ws("-", F.col("page"), F.col("state")).alias("value")
    )


def views_per_state_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and distinct users per account state and UTC hour of the view."""
    rows = enrich_views(views(spark, data_dir), changes(spark, data_dir)).where(F.col("time_ms").isNotNull())
    return rows.groupBy("state", hour_start(epoch_millis(F.col("time_ms"))).alias("window_start")).agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user").alias("users")
    )


def closures_with_last_page(view_rows: DataFrame, change_rows: DataFrame, bucket_seconds: int = TIME_BUCKET_SECONDS) -> DataFrame:
    """Each change with state exactly 'closed' and the user's latest view before
    it in arrival order (record timestamp, views first at ties, partition,
    offset); closures without an earlier view are dropped."""
    vw = view_rows.where(F.col("user").isNotNull()).select(
        "user",
        "timestamp",
        F.lit(0).alias("side"),
        "partition",
        "offset",
        F.struct(F.col("page")).alias("lookup"),
        F.lit(True).alias("is_table"),
    )
    closures = change_rows.where(F.col("user").isNotNull() & (F.col("state") == "closed")).select(
        "user",
        "timestamp",
        F.lit(1).alias("side"),
        "partition",
        "offset",
        F.lit(None).cast("struct<page:string>").alias("lookup"),
        F.lit(False).alias("is_table"),
    )
    looked = latest_before(
        vw.unionByName(closures),
        keys=["user"],
        order=ORDER,
        bucket=time_bucket(F.col("timestamp"), bucket_seconds),
        table_col="lookup",
        is_table="is_table",
        out="current",
        copy_cols=ORDER,
    )
    return looked.where(F.col("current").isNotNull()).select("partition", "offset", "user", F.col("current.page").alias("page"))


def last_page_before_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every account closure, the page the user viewed last before it."""
    return closures_with_last_page(views(spark, data_dir), changes(spark, data_dir))


def closures_by_last_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many closures (and distinct users) each page preceded as the last view."""
    rows = last_page_before_close(spark, data_dir)
    return rows.groupBy("page").agg(F.count(F.lit(1)).alias("closures"), F.count_distinct("user").alias("users"))


# ---- interval joins --------------------------------------------------------------------


def near_pairs(view_rows: DataFrame, change_rows: DataFrame, tolerance_ms: int = NEAR_MS) -> DataFrame:
    """Pairs of a change with a string state and a view of the same user whose
    times (JSON timestamp, else 0) are at most ``tolerance_ms`` apart. Copies are
    dropped before the join."""
    ch = change_rows.where(F.col("state").isNotNull() & F.col("user").isNotNull()).select(
        F.col("partition").alias("change_partition"),
        F.col("offset").alias("change_offset"),
        "user",
        "state",
        F.coalesce(F.col("time_ms"), F.lit(0)).alias("state_timestamp"),
    )
    vw = view_rows.where(F.col("user").isNotNull()).select(
        F.col("partition").alias("view_partition"),
        F.col("offset").alias("view_offset"),
        "user",
        "page",
        F.coalesce(F.col("time_ms"), F.lit(0)).alias("page_timestamp"),
    )
    pairs = interval_join(ch.distinct(), vw.distinct(), "user", "state_timestamp", "page_timestamp", tolerance_ms)
    return pairs.select(
        "change_partition",
        "change_offset",
        "view_partition",
        "view_offset",
        "user",
        "state",
        "state_timestamp",
        "page",
        "page_timestamp",
    )


def views_near_state_change(spark: SparkSession, data_dir: str, tolerance_ms: int = NEAR_MS) -> DataFrame:
    """Every (state change, page view) pair of a user within ``tolerance_ms``."""
    return near_pairs(views(spark, data_dir), changes(spark, data_dir), tolerance_ms)


PAIR_ORDER = ["page_timestamp", "view_partition", "view_offset", "change_partition", "change_offset"]


def with_list_key(pairs: DataFrame) -> DataFrame:
    """Adds ``list_key`` = 'USER-STATE-TIME' of the change."""
    return pairs.withColumn(
        "list_key", F.concat_ws("-", F.col("user"), F.col("state"), F.col("state_timestamp").cast("string"))
    )


def view_lists_changelog(pairs: DataFrame) -> DataFrame:
    """After every pair, the list of its group's pages so far (pair order)."""
    keyed = with_list_key(pairs)
    w = Window.partitionBy("list_key").orderBy(*PAIR_ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    page = F.struct(F.col("page").alias("id"), F.col("page_timestamp").alias("timestamp"))
    return keyed.select(
        "list_key",
        "change_partition",
        "change_offset",
        "view_partition",
        "view_offset",
        "state",
        "state_timestamp",
        F.collect_list(page).over(w).alias("pages"),
    )


def view_lists_final(pairs: DataFrame) -> DataFrame:
    """Per list key, all its pages in pair order."""
    keyed = with_list_key(pairs)
    item = F.struct(*[F.col(c) for c in PAIR_ORDER], F.col("page"))
    grouped = keyed.groupBy("list_key").agg(
        F.min("state").alias("state"),
        F.min("state_timestamp").alias("state_timestamp"),
        F.array_sort(F.collect_list(item)).alias("_items"),
    )
    pages = F.transform(
        F.col("_items"), lambda x: F.struct(x["page"].alias("id"), x["page_timestamp"].alias("timestamp"))
    )
    return grouped.select("list_key", "state", "state_timestamp", pages.alias("pages"))


def view_lists_near_state_change(spark: SparkSession, data_dir: str, tolerance_ms: int = NEAR_MS) -> DataFrame:
    """Per state change, the growing list of nearby pages, emitted after every pair."""
    return view_lists_changelog(views_near_state_change(spark, data_dir, tolerance_ms))


def view_lists_near_state_change_final(spark: SparkSession, data_dir: str, tolerance_ms: int = NEAR_MS) -> DataFrame:
    """Per state-change key, the full list of pages viewed nearby."""
    return view_lists_final(views_near_state_change(spark, data_dir, tolerance_ms))


# ---- state tables and typed landings ---------------------------------------------------------


def latest_states(change_rows: DataFrame) -> DataFrame:
    """The changelog read as a table: per user the record with the highest
    offset wins; a winning tombstone removes the user. Non-null values that are
    not JSON objects are ignored."""
    rows = change_rows.where(F.col("user").isNotNull() & (F.col("tombstone") | F.col("is_object"))).select(
        "user",
        "state",
        F.col("time_ms").alias("state_timestamp"),
        "partition",
        "offset",
        "tombstone",
    )
    return latest_by_order(rows, "user", ["offset", "partition"], "tombstone").select(
        "user", "state", "state_timestamp", "partition", "offset"
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current account state per user."""
    return latest_states(change_fields(read_topic(spark, data_dir, CHANGES)))


def event_time_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time of each page view from its epoch-millisecond timestamp field."""
    rows = view_fields(read_topic(spark, data_dir, VIEWS)).where(F.col("is_object"))
    return drop_copies(rows.select("partition", "offset", "user", epoch_millis(F.col("time_ms")).alias("event_time")))


def page_view_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page-view topic as a typed table, one row per JSON-object record."""
    rows = view_fields(read_topic(spark, data_dir, VIEWS)).where(F.col("is_object"))
    return drop_copies(
        rows.select(
            "partition",
            "offset",
            "user",
            "page",
            "referrer",
            epoch_millis(F.col("time_ms")).alias("event_time"),
            F.col("timestamp").alias("record_time"),
        )
    )


def page_view_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-view records that are not JSON objects, with the reason."""
    rows = _fields(read_topic(spark, data_dir, VIEWS))
    reason = (
        F.when(F.col("tombstone"), "null value")
        .when(F.col("text").isNull(), "value is not valid UTF-8")
        .when(F.col("json").isNull(), "value is not valid JSON")
        .otherwise("value is not a JSON object")
    )
    return drop_copies(rows.where(~F.col("is_object")).select("partition", "offset", "user", reason.alias("reason")))


def ingest_page_views(spark: SparkSession, data_dir: str, table_path: str, quarantine_path: str) -> None:
    """Land the page-view topic partitioned by event date, and its rejects."""
    table = page_view_ingest(spark, data_dir).withColumn("event_date", utc_date(F.col("event_time")))
    table.write.partitionBy("event_date").parquet(table_path)
    page_view_rejects(spark, data_dir).write.parquet(quarantine_path)


def map_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views swapped into page-keyed records whose value is the viewing user."""
    return drop_copies(views(spark, data_dir).select("partition", "offset", F.col("page").alias("key"), F.col("user").alias("value")))


# Reference SQL (DuckDB, topic tables as views) stating what the jobs above return.

# Records decoded once, copies removed; a JSON object value gives its fields.
_RECORDS = """(
  SELECT "partition", "offset", "timestamp" AS ts, try(decode("key")) AS "user", "value" IS NULL AS tombstone,
         CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS obj
  FROM (SELECT DISTINCT "partition", "offset", "timestamp", "key", "value", try(decode("value")) AS v FROM {table})
)"""
_FIELDS = """
  CASE WHEN json_type(obj, '$.{name}') = 'VARCHAR' THEN json_extract_string(obj, '$.{name}') END"""
_INT_FIELD = """
  CASE WHEN json_type(obj, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(obj, '$.timestamp') AS BIGINT) END"""

VIEWS_SQL = f"""(SELECT "partition", "offset", ts, "user", obj IS NOT NULL AS is_object,
  {_FIELDS.format(name="page")} AS page, {_FIELDS.format(name="referrer")} AS referrer, {_INT_FIELD} AS time_ms
  FROM {_RECORDS.format(table="page_views")})"""
CHANGES_SQL = f"""(SELECT "partition", "offset", ts, "user", tombstone, obj IS NOT NULL AS is_object,
  {_FIELDS.format(name="state")} AS state, {_INT_FIELD} AS time_ms
  FROM {_RECORDS.format(table="account_changes")})"""

LATEST_PER_KEY_SQL = f"""
SELECT "user", state, time_ms AS state_timestamp, "partition", "offset"
FROM (SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY "offset" DESC, "partition" DESC) AS rn
      FROM {CHANGES_SQL} WHERE "user" IS NOT NULL AND (tombstone OR is_object))
WHERE rn = 1 AND NOT tombstone
"""

EVENT_TIME_MILLIS_SQL = f"""
SELECT "partition", "offset", "user", CAST(make_timestamp(time_ms * 1000) AS TIMESTAMP) AS event_time
FROM {VIEWS_SQL} WHERE is_object
"""

MAP_KEY_VALUE_SQL = f"""SELECT "partition", "offset", page AS "key", "user" AS "value" FROM {VIEWS_SQL} WHERE page IS NOT NULL"""

ENRICH_WITH_STATE_SQL = f"""
SELECT "partition", "offset", "user", page, cur.state AS state, page || '-' || cur.state AS "value"
FROM (
  SELECT *, last_value(lookup IGNORE NULLS) OVER (
           PARTITION BY "user" ORDER BY ts, side, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur
  FROM (
    SELECT "user", ts, 0 AS side, "partition", "offset", NULL AS page, {{'state': state, 'tombstone': tombstone}} AS lookup
    FROM {CHANGES_SQL} WHERE "user" IS NOT NULL AND (tombstone OR state IS NOT NULL)
    UNION ALL
    SELECT "user", ts, 1, "partition", "offset", page, NULL FROM {VIEWS_SQL} WHERE "user" IS NOT NULL AND page IS NOT NULL
  )
)
WHERE side = 1 AND cur IS NOT NULL AND NOT cur.tombstone
"""

LAST_PAGE_BEFORE_CLOSE_SQL = f"""
SELECT "partition", "offset", "user", cur AS page
FROM (
  SELECT *, last_value(lookup IGNORE NULLS) OVER (
           PARTITION BY "user" ORDER BY ts, side, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur
  FROM (
    SELECT "user", ts, 0 AS side, "partition", "offset", page AS lookup
    FROM {VIEWS_SQL} WHERE "user" IS NOT NULL AND page IS NOT NULL
    UNION ALL
    SELECT "user", ts, 1, "partition", "offset", NULL FROM {CHANGES_SQL} WHERE "user" IS NOT NULL AND state = 'closed'
  )
)
WHERE side = 1 AND cur IS NOT NULL
"""

VIEWS_NEAR_STATE_CHANGE_SQL = f"""
SELECT c."partition" AS change_partition, c."offset" AS change_offset, v."partition" AS view_partition,
       v."offset" AS view_offset, c."user", c.state, coalesce(c.time_ms, 0) AS state_timestamp, v.page,
       coalesce(v.time_ms, 0) AS page_timestamp
FROM {CHANGES_SQL} c JOIN {VIEWS_SQL} v
  ON c."user" = v."user" AND abs(coalesce(v.time_ms, 0) - coalesce(c.time_ms, 0)) <= 1000
WHERE c.state IS NOT NULL AND v.page IS NOT NULL
"""

PAGE_VIEW_INGEST_SQL = f"""
SELECT "partition", "offset", "user", page, referrer, CAST(make_timestamp(time_ms * 1000) AS TIMESTAMP) AS event_time,
       CAST(ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS record_time
FROM {VIEWS_SQL} WHERE is_object
"""

CLOSURES_BY_LAST_PAGE_SQL = f"""
SELECT page, count(*) AS closures, count(DISTINCT "user") AS users FROM ({LAST_PAGE_BEFORE_CLOSE_SQL}) GROUP BY page
"""

VIEWS_PER_STATE_HOUR_SQL = f"""
SELECT state, CAST(make_timestamp(time_ms // 3600000 * 3600000 * 1000) AS TIMESTAMP) AS window_start,
       count(*) AS views, count(DISTINCT "user") AS users
FROM (
  SELECT v.*, cur.state AS state
  FROM (
    SELECT *, last_value(lookup IGNORE NULLS) OVER (
             PARTITION BY "user" ORDER BY ts, side, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur
    FROM (
      SELECT "user", ts, 0 AS side, "partition", "offset", NULL::BIGINT AS time_ms, {{'state': state, 'tombstone': tombstone}} AS lookup
      FROM {CHANGES_SQL} WHERE "user" IS NOT NULL AND (tombstone OR state IS NOT NULL)
      UNION ALL
      SELECT "user", ts, 1, "partition", "offset", time_ms, NULL FROM {VIEWS_SQL} WHERE "user" IS NOT NULL AND page IS NOT NULL
    )
  ) v
  WHERE side = 1 AND cur IS NOT NULL AND NOT cur.tombstone AND time_ms IS NOT NULL
)
GROUP BY ALL
"""

VIEW_LISTS_NEAR_STATE_CHANGE_FINAL_SQL = f"""
SELECT "user" || '-' || state || '-' || CAST(state_timestamp AS VARCHAR) AS list_key, min(state) AS state,
       min(state_timestamp) AS state_timestamp,
       list({{'id': page, 'timestamp': page_timestamp}}
            ORDER BY page_timestamp, view_partition, view_offset, change_partition, change_offset) AS pages
FROM ({VIEWS_NEAR_STATE_CHANGE_SQL})
GROUP BY 1
"""


# ---- periods of states, and visits ----------------------------------------------------

# Width of the slices of time that one user's changes are cut into.
HISTORY_BUCKET_SECONDS = 86_400


def account_state_history(spark: SparkSession, data_dir: str, bucket_seconds: int = HISTORY_BUCKET_SECONDS) -> DataFrame:
    """Every account state with the period it was in force: from the change's
    record time to that of the user's next change or tombstone.

    A user's changes are cut into slices of time, so that no user falls to one
    task; the last change of a slice ends with the first one of the next slice."""
    rows = changes(spark, data_dir).where(F.col("user").isNotNull())
    rows = drop_copies(rows.select("partition", "offset", "timestamp", "user", "state", "tombstone"))
    rows = rows.withColumn("slice", time_bucket(F.col("timestamp"), bucket_seconds))
    firsts = rows.groupBy("user", "slice").agg(F.min("timestamp").alias("first"))
    following = F.lead("first").over(Window.partitionBy("user").orderBy("slice"))
    nexts = firsts.select("user", "slice", following.alias("next_slice_first"))
    within = F.lead("timestamp").over(Window.partitionBy("user", "slice").orderBy("timestamp", "partition", "offset"))
    periods = rows.withColumn("next", within).join(nexts, ["user", "slice"])
    return periods.where(~F.col("tombstone")).select(
        "partition", "offset", "user", "state", F.col("timestamp").alias("valid_from"),
        F.coalesce("next", "next_slice_first").alias("valid_to"),
    )


def account_state_balance(spark: SparkSession, data_dir: str, bucket_seconds: int = HISTORY_BUCKET_SECONDS) -> DataFrame:
    """Users that entered and left each account state on each UTC day, and how many it held before and after.

    A change to the state a user is in already is no move; a tombstone leaves the user without one."""
    state = F.when(~F.col("tombstone"), F.col("state")).alias("state")
    rows = changes(spark, data_dir).where(F.col("user").isNotNull()).select("user", "timestamp", "partition", "offset", state)
    order = ["timestamp", "partition", "offset"]
    rows = with_previous(rows, ["user"], order, time_bucket(F.col("timestamp"), bucket_seconds), ["state"], copy_cols=order)
    old, new = F.col("previous.state"), F.col("state")
    ends = [
        F.struct(place.alias("of_state"), F.lit(entered).alias("entered"), F.lit(1 - entered).alias("departed"))
        for place, entered in [(new, 1), (old, 0)]
    ]
    moves = rows.where(~old.eqNullSafe(new)).select(utc_date(F.col("timestamp")).alias("day"), F.inline(F.array(*ends)))
    days = moves.where(F.col("of_state").isNotNull()).groupBy(F.col("of_state").alias("state"), "day").agg(
        F.sum("entered").alias("entered"), F.sum("departed").alias("departed")
    )
    closing = F.sum(F.col("entered") - F.col("departed")).over(Window.partitionBy("state").orderBy("day"))
    days = days.withColumn("closing", closing)
    opening = F.col("closing") - F.col("entered") + F.col("departed")
    return days.select("state", "day", opening.alias("opening"), "entered", "departed", "closing")


ACCOUNT_STATE_BALANCE_SQL = f"""
WITH moves AS (
  SELECT * FROM (
    SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS "day", held,
           lag(held) OVER (PARTITION BY "user" ORDER BY ts, "partition", "offset") AS before
    FROM (SELECT *, CASE WHEN NOT tombstone THEN state END AS held FROM {CHANGES_SQL}
          WHERE "user" IS NOT NULL AND (tombstone OR state IS NOT NULL)))
  WHERE held IS DISTINCT FROM before
), days AS (
  SELECT state, "day", sum(entered)::BIGINT AS entered, sum(departed)::BIGINT AS departed
  FROM (SELECT held AS state, "day", 1 AS entered, 0 AS departed FROM moves
        UNION ALL SELECT before, "day", 0, 1 FROM moves)
  WHERE state IS NOT NULL GROUP BY ALL
)
SELECT state, "day", closing - entered + departed AS opening, entered, departed, closing
FROM (SELECT *, sum(entered - departed) OVER (PARTITION BY state ORDER BY "day")::BIGINT AS closing FROM days)
"""


def user_sessions(
    spark: SparkSession, data_dir: str, gap_ms: int = 1_800_000, bucket_seconds: int = HISTORY_BUCKET_SECONDS
) -> DataFrame:
    """Visits: a user's page views, each at most ``gap_ms`` after the one before,
    with their number, times, entry page and exit page.

    Visits are found within slices of time first, so that the views of one user spread over
    many tasks. Those that touch across a border are then joined; a user has few of
    them in a slice, since the gap lies between any two."""
    rows = drop_copies(timed_views(spark, data_dir))
    view = F.struct("time", "partition", "offset", "page")
    window = F.session_window("time", f"{gap_ms} milliseconds").alias("w")
    parts = rows.groupBy("user", time_bucket(F.col("time"), bucket_seconds).alias("slice"), window).agg(
        F.min(view).alias("entry"), F.max(view).alias("exit"), F.count(F.lit(1)).alias("views")
    )
    in_order = Window.partitionBy("user").orderBy("entry")
    pause = F.unix_millis("entry.time") - F.unix_millis(F.lag("exit.time").over(in_order))
    numbered = parts.withColumn("begins", F.coalesce(pause > gap_ms, F.lit(True)).cast("int"))
    visits = numbered.withColumn("visit", F.sum("begins").over(in_order)).groupBy("user", "visit").agg(
        F.min("entry").alias("entry"), F.max("exit").alias("exit"), F.sum("views").alias("views")
    )
    return visits.select(
        "user",
        F.col("entry.time").alias("session_start"),
        F.col("exit.time").alias("session_end"),
        "views",
        F.col("entry.page").alias("entry_page"),
        F.col("exit.page").alias("exit_page"),
    )

USERS_PER_STATE_SQL = f"""SELECT state, count(*) AS users FROM ({LATEST_PER_KEY_SQL}) WHERE state IS NOT NULL GROUP BY state"""
