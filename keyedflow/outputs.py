"""Where each job's result goes: a folder or a Kafka topic of a fixed name.

``publish`` runs a job and writes its rows there. Jobs that set records aside write
these to ``NAME-quarantine``. That reads the topic a second time, which costs less
than keeping every parsed record for it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.running import staged_rows_removed
from keyedflow.plans import accounts, articles, clicks, colors, names, prices, text
from keyedflow.sources.sinks import write_branches, write_folder, write_kafka
from keyedflow.sources.topics import RECORD_ID, kafka_servers

Job = Callable[..., DataFrame]


@dataclass(frozen=True)
class Output:
    """``name`` is the topic or folder. If ``split_by`` is set, each value of that
    column names an output of its own and ``name`` is the folder that holds them.
    ``write`` writes the folder."""

    job: Job
    name: str
    split_by: str | None = None
    quarantine: Job | None = None
    write: Callable[[DataFrame, str], None] = write_folder


OUTPUTS = {
    output.job.__name__: output
    for output in [
        Output(text.line_lengths, "line-lengths"),
        Output(text.words_per_line, "words-per-line"),
        Output(text.lines_containing, "lines-containing"),
        Output(text.all_words, "all-the-words"),
        Output(text.word_count, "word-counts"),
        Output(names.greet, "hello"),
        Output(colors.count_by_key, "color-counts"),
        Output(colors.count_by_value_keeping_table, "color-counts"),
        Output(prices.total_price_per_site, "total-price-per-site", quarantine=prices.price_quarantine),
        Output(clicks.urls_visited, "urls-visited", quarantine=clicks.url_quarantine),
        Output(clicks.article_events, "articles"),
        Output(clicks.article_urls, "article-urls"),
        Output(clicks.ad_prices, "classified-ad-prices", quarantine=clicks.ad_price_quarantine),
        Output(clicks.simplified_ads, "simplified-classified-ads"),
        Output(clicks.encode_records, "simplified-classified-ads"),
        Output(clicks.drop_invalid_json, "json-events", quarantine=clicks.click_rejects),
        Output(clicks.split_articles_ads, "events-by-type", split_by="branch"),
        Output(clicks.route_by_content, "events-by-target", split_by="target"),
        Output(clicks.rekey_by_site, "events-by-site", write=clicks.write_rekeyed),
        Output(clicks.clicks_per_site, "clicks-per-site"),
        Output(clicks.total_ad_price_per_site, "total-classifieds-price-per-site"),
        Output(accounts.enrich_with_state, "user-events-with-accountstate"),
        Output(accounts.last_page_before_close, "account-cancellation-last-visited-page"),
        Output(accounts.views_near_state_change, "account-state-coinciding-pageview"),
        Output(accounts.view_lists_near_state_change, "account-state-coinciding-pageslist"),
        Output(accounts.map_key_value, "views-by-page"),
        Output(articles.read_keyed_lines, "keyed-lines", quarantine=articles.feed_quarantine),
        Output(articles.branch_by_site, "articles-by-site", split_by="branch"),
        Output(articles.articles_per_site, "article-counts"),
    ]
}

#: Columns that are a record's key, the first one present.
KEYS = ["key_bytes", "key", "list_key", "user", "site"]
VALUES = ["value_bytes", "value"]


def as_records(rows: DataFrame, topic: str | None = None) -> DataFrame:
    """Rows as ``key`` and ``value`` to publish. The value is the column of that name
    or, without one, the JSON text of all columns but the key and the source
    position. ``topic`` names a column that holds each row's topic."""
    key = next((c for c in KEYS if c in rows.columns), None)
    value = next((c for c in VALUES if c in rows.columns), None)
    rest = [c for c in rows.columns if c not in (key, topic, *RECORD_ID)]
    return rows.select(
        (F.col(key) if key else F.lit(None)).cast("binary").alias("key"),
        (F.col(value) if value else F.to_json(F.struct(*rest))).cast("binary").alias("value"),
        *([F.col(topic).alias("topic")] if topic else []),
    )


def publish(spark: SparkSession, job: str, data_dir: str, target: str, **params) -> None:
    """Run ``job`` and write its result below the folder ``target``, or to Kafka if
    that is ``kafka://servers``. Rows that the job staged on the way are removed."""
    output = OUTPUTS[job]
    with staged_rows_removed(spark):
        _write(output.job(spark, data_dir, **params), target, output.name, output.split_by, output.write)
        if output.quarantine:
            _write(output.quarantine(spark, data_dir), target, f"{output.name}-quarantine")


def _write(rows: DataFrame, target: str, name: str, split_by: str | None = None, write: Callable = write_folder) -> None:
    servers = kafka_servers(target)
    if servers:
        write_kafka(as_records(rows, split_by), servers, None if split_by else name)
    elif split_by:
        write_branches(rows, f"{target}/{name}", split_by)
    else:
        write(rows, f"{target}/{name}")
