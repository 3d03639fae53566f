"""Allow/block verdicts for page addresses.

Stated rules name a host and the beginning of a path. Where none fits, pages with an
unwanted host word are blocked, and mined rules decide the others: pattern growth finds combinations of address words that labelled pages
share, and a combination becomes a blocking rule if nearly all pages that hold it
are labelled so. Rules are looked up by one of their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.config import prepare_session, table_path
from keyedflow.llm.batches import kept

#: Verdict by host and path beginning.
STATED = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Words of a host that label a page as unwanted, the sample that rules are mined from.
UNWANTED = ("ads", "adult", "bets", "casino", "pills", "porn", "spam")
#: Blocked pages that a mined rule needs, however many pages there are.
MIN_PAGES = 10
MIN_CONFIDENCE = 0.95
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of an address; both are empty if it
    is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.char_length(url)))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def stated_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits: its host is the page's or a parent of it, and
    the page's path begins with its path. Null if none fits."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def address_words(host: Column, path: Column) -> Column:
    """Distinct words of an address: host labels cut at hyphens and path parts
    without digits, each marked with its place."""
    of_host = F.transform(F.split(host, r"[.-]"), lambda w: F.concat(F.lit("host:"), w))
    of_path = F.transform(F.filter(F.split(path, "/"), lambda w: ~w.rlike(r"\d")), lambda w: F.concat(F.lit("path:"), w))
    return F.filter(F.array_distinct(F.concat(of_host, of_path)), lambda w: F.char_length(w) > 5)


def _regrouped(by_word: DataFrame) -> DataFrame:
    """The addresses that ``by_word`` has a row for each word of, with the words that are left; those
    that have become equal are one row."""
    left = by_word.groupBy("prefix", "rest").agg(F.sort_array(F.collect_list("word")).alias("left"), F.first("pages").alias("pages"), F.first("blocked").alias("blocked"))
    return left.groupBy("prefix", F.col("left").alias("rest")).agg(F.sum("pages").alias("pages"), F.sum("blocked").alias("blocked"))


def _combinations(addresses: DataFrame, min_pages: int, min_confidence: float) -> list[DataFrame]:
    """Rules of two words, of three and so on, as ``words`` and their ``last`` one. None contains another.

    Like FP-growth, this goes from a combination (``prefix``) to longer ones through the addresses that hold it,
    reduced to the words that may follow (``rest``). The share of blocked pages of a longer combination is a
    mean over such reduced addresses, so it can be a rule only within one that has
    the share itself. Words outside those are left out, and most branches end early, however
    many words the addresses have."""
    sure = F.col("blocked") >= min_confidence * F.col("pages")
    rules = []
    while not addresses.isEmpty():
        hopeful = addresses.where(sure).select("prefix", F.explode("rest").alias("word")).distinct()
        narrowed = _regrouped(addresses.select("*", F.explode("rest").alias("word")).join(hopeful, ["prefix", "word"], "left_semi"))
        at = narrowed.select("pages", "blocked", "prefix", "rest", F.posexplode("rest").alias("at", "word")).where(F.col("at") < F.size("rest") - 1)
        longer = at.select(F.array_append("prefix", F.col("word")).alias("prefix"), F.expr("slice(rest, at + 2, size(rest))").alias("rest"), "pages", "blocked")
        by_word = kept(longer.groupBy("prefix", "rest").agg(F.sum("pages").alias("pages"), F.sum("blocked").alias("blocked"))).select("*", F.explode("rest").alias("word"))
        counts = by_word.groupBy("prefix", "word").agg(F.sum("pages").alias("pages"), F.sum("blocked").alias("blocked")).where(F.col("blocked") >= min_pages)
        for shorter in rules:
            held = F.size(F.array_except("words", F.array_append("prefix", F.col("word")))) == 0
            counts = counts.join(shorter, (F.col("word") == F.col("last")) & held, "left_anti")
        counts = kept(counts)
        rules.append(kept(counts.where(sure).select(F.array_append("prefix", F.col("word")).alias("words"), F.col("word").alias("last"))))
        addresses = kept(_regrouped(by_word.join(counts.where(~sure).select("prefix", "word"), ["prefix", "word"], "left_semi")))
    return rules


def mine_rules(labelled: DataFrame, min_pages: int = MIN_PAGES, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Word combinations (``words``) that mean a blocked page, from ``words`` and
    ``blocked`` of labelled pages: all that ``min_pages`` blocked pages hold and at most a share of
    1 - ``min_confidence`` of others. A rule that contains another one is left out."""
    addresses = kept(labelled.groupBy("words").agg(F.count("*").alias("pages"), F.count_if("blocked").alias("blocked")))
    by_word = addresses.select(F.col("words").alias("rest"), "pages", "blocked", F.explode("words").alias("text"))
    known = kept(by_word.groupBy("text").agg(F.sum("pages").alias("in_all"), F.sum("blocked").alias("in_blocked")).where(F.col("in_blocked") >= min_pages))
    sure = F.col("in_blocked") >= min_confidence * F.col("in_all")
    # Rare words come first: what follows them is then much the same on many addresses.
    others = known.where(~sure).select("text", F.struct("in_all", "text").alias("word"))
    none = F.array().cast("array<struct<in_all:bigint,text:string>>")
    rules = known.where(sure).select(F.array("text").alias("words"))
    for found in _combinations(kept(_regrouped(by_word.join(others, "text").withColumn("prefix", none))), min_pages, min_confidence):
        rules = rules.union(found.select(F.col("words.text").alias("words")))
    return rules


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, labels: DataFrame | None = None, unwanted: tuple[str, ...] = UNWANTED) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row.

    ``rule`` is the stated rule that decided, else null. Without one, pages labelled as
    blocked are blocked, and mined rules decide the others. ``labels`` has ``page_id`` and ``blocked``
    of some pages, of which one label is enough to block a page; without it, all
    pages are labelled by whether their host has an ``unwanted`` word. Addresses that
    no rule blocks are allowed, those without a host included. Repeated rows are judged alike.
    """
    prepare_session(pages.sparkSession)
    rules = STATED if rules is None else rules
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = kept(
        parts.select("*", stated_rule(F.col("host"), F.col("path"), rules).alias("rule"), address_words(F.col("host"), F.col("path")).alias("words"))
    )
    if labels is None:
        rows = rows.withColumn("blocked", F.arrays_overlap("words", F.array(*[F.lit(f"host:{w}") for w in unwanted])))
    else:
        rows = rows.join(labels.groupBy("page_id").agg(F.bool_or("blocked").alias("blocked")), "page_id", "left")
    mined = kept(mine_rules(rows.where("blocked is not null").select("words", "blocked")))
    by_word = mined.select(F.col("words").alias("needed"), F.array_max("words").alias("word"))
    combinations = rows.where("rule is null").select("words").distinct()
    hits = combinations.select("words", F.explode("words").alias("word")).join(by_word, "word")
    found = hits.where(F.size(F.array_except("needed", "words")) == 0).select("words").distinct().withColumn("mined", F.lit("block"))
    stated = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        stated = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(stated)
    return rows.join(found, "words", "left").select(
        "page_id", "host", "path", "rule", F.coalesce(stated, F.when(F.col("blocked"), "block"), "mined", F.lit("allow")).alias("verdict")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for the address of every page."""
    return judge_urls(spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url"))
