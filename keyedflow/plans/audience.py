"""Jobs about the audience: how many users sites and account states have, whether visitors
come back, and how they move between pages.

Distinct users are counted from one row per user and group, which Spark combines before
it shuffles, so that a crawler's many records weigh no more than any user's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.functions.time import FIRST_MILLI, LAST_MILLI, time_bucket, utc_date
from keyedflow.operators.asof import latest_before
from keyedflow.operators.running import with_previous
from keyedflow.plans.accounts import ORDER, VIEWS_SQL, CHANGES_SQL, changes, timed_views, views
from keyedflow.plans.clicks import events
from keyedflow.sources.topics import RECORD_ID

# How click events name the user of an account: this, then the account's key.
USER_PREFIX = "urn:tracker:user:"
# Width of the slices of time that one user's records are cut into.
SLICE_SECONDS = 3_600
DAY_MS = 86_400_000
# Days that each count of active users looks back over, its own day included.
PERIODS = {"users_1d": 1, "users_7d": 7, "users_30d": 30}


def active_users_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users of every site on each day with a click (UTC day of the event time), and in the 7 and 30
    days that end with it.

    A user is active in a period from a day with a click until the period has passed or the next such day
    begins. So each of a user's days adds one and later takes one away, and the
    counts are running sums of these steps over a site's days."""
    rows = events(spark, data_dir, ["site", "user", "event_time"])
    rows = rows.where(F.col("site").isNotNull() & F.col("user").isNotNull() & F.col("event_time").isNotNull())
    days = rows.select("site", "user", utc_date(F.col("event_time")).alias("day")).distinct()
    days = days.withColumn("next", F.lead("day").over(Window.partitionBy("site", "user").orderBy("day")))
    steps = [F.struct(F.col("day").alias("date"), *[F.lit(1).alias(name) for name in PERIODS])]
    for ending, length in PERIODS.items():
        end = F.least(F.date_add("day", length), F.col("next"))
        steps.append(F.struct(end.alias("date"), *[F.lit(-1 if name == ending else 0).alias(name) for name in PERIODS]))
    changed = days.select("site", F.inline(F.array(*steps))).groupBy("site", "date").agg(*[F.sum(n).alias(n) for n in PERIODS])
    so_far = Window.partitionBy("site").orderBy("date")
    active = changed.select("site", F.col("date").alias("day"), *[F.sum(n).over(so_far).alias(n) for n in PERIODS])
    return active.where(F.col("users_1d") > 0)


def site_state_audience(
    spark: SparkSession, data_dir: str, state: str = "paying", bucket_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Clicks and distinct users of every site, and those of them whose account was in ``state`` at the click."""
    place = ["timestamp", *RECORD_ID]
    accounts = changes(spark, data_dir).where(F.col("user").isNotNull()).select(
        F.concat(F.lit(USER_PREFIX), "user").alias("user"),
        *place,
        F.lit(0).alias("side"),
        F.lit(True).alias("is_table"),
        F.struct((~F.col("tombstone") & (F.col("state") == state)).alias("matches")).alias("lookup"),
    )
    clicks = events(spark, data_dir, ["site", "user"]).where(F.col("site").isNotNull() & F.col("user").isNotNull())
    clicks = clicks.select("user", *place, F.lit(1).alias("side"), F.lit(False).alias("is_table"), "site")
    looked = latest_before(
        accounts.unionByName(clicks, allowMissingColumns=True),
        keys=["user"],
        order=ORDER,
        bucket=time_bucket(F.col("timestamp"), bucket_seconds),
        table_col="lookup",
        is_table="is_table",
        copy_cols=ORDER,
    )
    per_user = looked.groupBy("site", "user").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_if(F.col("current.matches")).alias("state_clicks")
    )
    return per_user.groupBy("site").agg(
        F.sum("clicks").alias("clicks"),
        F.count(F.lit(1)).alias("users"),
        F.sum("state_clicks").alias("state_clicks"),
        F.count_if(F.col("state_clicks") > 0).alias("state_users"),
    )


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users whose first page view falls on a UTC day, how many have one on each later day."""
    days = timed_views(spark, data_dir).select("user", utc_date(F.col("time")).alias("day")).distinct()
    days = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user")))
    counts = days.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later")).agg(F.count(F.lit(1)).alias("users"))
    # Everyone is there on the first day, so that day has the greatest number.
    return counts.withColumn("cohort_users", F.max("users").over(Window.partitionBy("cohort_day")))


def page_transitions(
    spark: SparkSession, data_dir: str, gap_ms: int = 1_800_000, bucket_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """How often, and by how many users, one page was viewed right after another in the same visit, that is
    at most ``gap_ms`` later."""
    order = ["time", *RECORD_ID]
    rows = with_previous(
        timed_views(spark, data_dir), ["user"], order, time_bucket(F.col("time"), bucket_seconds), ["page"], copy_cols=order
    )
    pause = F.unix_millis("time") - F.unix_millis("previous.time")
    moves = rows.where(pause <= gap_ms).select(F.col("previous.page").alias("from_page"), F.col("page").alias("to_page"), "user")
    per_user = moves.groupBy("from_page", "to_page", "user").agg(F.count(F.lit(1)).alias("moves"))
    return per_user.groupBy("from_page", "to_page").agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("users"))


def pages_before_upgrade(
    spark: SparkSession, data_dir: str, state: str = "paying", window_ms: int = 7 * DAY_MS
) -> DataFrame:
    """Per page, its distinct viewers and those who viewed it in the ``window_ms`` before they first
    changed to ``state``.

    Views meet upgrades by user and slice of time as wide as the window. An upgrade stands in its own slice and
    the one before, so a view finds it at most once, and Spark can split a heavy user's slices."""
    width = int(window_ms)
    timed = F.col("user").isNotNull() & F.col("time_ms").isNotNull()
    upgrades = changes(spark, data_dir).where(timed & (F.col("state") == state)).groupBy("user").agg(F.min("time_ms").alias("upgrade"))
    slice_ = F.expr(f"upgrade div {width}")
    upgrades = upgrades.select("user", "upgrade", F.explode(F.array(slice_ - 1, slice_)).alias("slice"))
    viewed = views(spark, data_dir).where(timed).select("user", "page", "time_ms", F.expr(f"time_ms div {width}").alias("slice"))
    before = (F.col("upgrade") - F.col("time_ms")).between(0, width)
    per_user = viewed.join(upgrades, ["user", "slice"], "left").groupBy("page", "user").agg(F.max(before).alias("upgraded"))
    return per_user.groupBy("page").agg(F.count(F.lit(1)).alias("viewers"), F.count_if("upgraded").alias("upgraded"))


# Reference SQL (DuckDB, topic tables as views) stating what the jobs above return.
_TIMED_VIEWS = f"""(SELECT * FROM {VIEWS_SQL}
  WHERE "user" IS NOT NULL AND page IS NOT NULL AND time_ms BETWEEN {FIRST_MILLI} AND {LAST_MILLI})"""

VISITOR_RETENTION_SQL = f"""
WITH days AS (SELECT DISTINCT "user", CAST(make_timestamp(time_ms * 1000) AS DATE) AS "day" FROM {_TIMED_VIEWS}),
     cohorts AS (SELECT "user", min("day") AS cohort_day FROM days GROUP BY "user")
SELECT cohort_day, CAST("day" - cohort_day AS INTEGER) AS days_later, count(*) AS users,
       (SELECT count(*) FROM cohorts c WHERE c.cohort_day = cohorts.cohort_day) AS cohort_users
FROM days JOIN cohorts USING ("user") GROUP BY ALL
"""

PAGE_TRANSITIONS_SQL = f"""
SELECT from_page, page AS to_page, count(*) AS moves, count(DISTINCT "user") AS users
FROM (SELECT "user", page, lag(page) OVER visits AS from_page, time_ms - lag(time_ms) OVER visits AS pause FROM {_TIMED_VIEWS}
      WINDOW visits AS (PARTITION BY "user" ORDER BY time_ms, "partition", "offset"))
WHERE pause <= 1800000 GROUP BY ALL
"""

PAGES_BEFORE_UPGRADE_SQL = f"""
SELECT page, count(DISTINCT "user") AS viewers,
       count(DISTINCT CASE WHEN time_ms BETWEEN upgrade - 604800000 AND upgrade THEN "user" END) AS upgraded
FROM {VIEWS_SQL}
LEFT JOIN (SELECT "user", min(time_ms) AS upgrade FROM {CHANGES_SQL} WHERE state = 'paying' GROUP BY "user") USING ("user")
WHERE "user" IS NOT NULL AND page IS NOT NULL AND time_ms IS NOT NULL
GROUP BY page
"""
