"""Credentials in text, by fixed patterns and by character models.

The patterns find assigned passwords and tokens, access keys and long hexadecimal
strings. Two Markov models of character pairs find others: one describes random
strings, the other ordinary long words, paths and identifiers. A string that is far more
likely under the first is reported. Both are trained on labelled samples; the job
takes them from the collection itself, where the patterns label the random ones.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.config import prepare_session, table_path
from keyedflow.llm.batches import kept
from keyedflow.llm.words import count_up_to, matches, once

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Strings that the models judge: long runs of the characters of encoded keys.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
#: What strings made of words and numbers, such as dated paths, do not have. The others are
#: samples of ordinary strings.
UNUSUAL = r"[0-9][A-Za-z]|[A-Za-z][0-9]{5}|[0-9]{9}"
#: Identifiers that are random but no secrets.
UUID = r"(?i)(?<![0-9a-z])[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9a-z])"
ALPHABET = 65
#: Characters of a string that are cut into pairs at a time.
CUT = 1_000
MIN_ASSIGNED = 12
#: Natural logarithm of how much likelier a reported string is as a random one.
MIN_RATIO = 10.0


def pattern_spans(text: Column) -> Column:
    """What the patterns find: array of ``start``, ``kind``, ``end`` and ``value``,
    by start, then assign, access, hex. Code points, end exclusive."""

    def spans(rank: int, kind: str, found: Column) -> Column:
        return F.transform(
            found,
            lambda m: F.struct(
                m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["end"].alias("end"), m["value"].alias("value")
            ),
        )

    long_enough = lambda m: F.char_length(F.regexp_extract(m["value"], ASSIGN, 2)) >= MIN_ASSIGNED
    assigned = F.filter(matches(text, ASSIGN), long_enough)
    found = [spans(0, "assign", assigned), spans(1, "access", matches(text, ACCESS)), spans(2, "hex", matches(text, HEX))]
    return F.array_sort(F.concat(*found))


def character_pairs(strings: DataFrame, value: str, *keep: str) -> DataFrame:
    """One row for each two neighbouring characters of ``value``, which are all ASCII. Strings
    are cut first, so that a row never carries a long one."""
    data = F.col(value).cast("binary")
    starts = F.sequence(F.lit(1), F.greatest(F.octet_length(value) - 1, F.lit(1)), F.lit(CUT))
    parts = F.transform(starts, lambda at: F.substring(data, at, F.lit(CUT + 1)).cast("string"))
    cut = strings.where(F.octet_length(value) > 1).select(*keep, F.explode(parts).alias("_part"))
    return cut.select(*keep, F.explode(F.regexp_extract_all("_part", F.lit("(?=(..))"), F.lit(1))).alias("pair"))


def train(samples: DataFrame) -> DataFrame:
    """Fit both models to ``value``, ``is_random`` and return ``pair``, ``ratio``:
    the log-likelihood ratio of a second character after a first.

    Random strings come in many alphabets, so half of their model is an even chance
    for every character. Ordinary strings have a tenth of it, whatever the size of the
    samples, and three tenths for how common the second character is. What the driver sees is at most one count for
    each pair of characters and label."""
    pairs = character_pairs(samples.where("is_random is not null"), "value", "is_random")
    counts = {(r["is_random"], r["pair"]): r["count"] for r in pairs.groupBy("is_random", "pair").count().collect()}
    after, common = Counter(), Counter()
    for (label, pair), n in counts.items():
        after[label, pair[0]] += n
        common[pair[1]] += n * (not label)

    def random_share(pair: str) -> float:
        return 0.5 * counts.get((True, pair), 0) / max(1, after[True, pair[0]]) + 0.5 / ALPHABET

    def ordinary_share(pair: str) -> float:
        own = counts.get((False, pair), 0) / max(1, after[False, pair[0]])
        return 0.6 * own + 0.3 * common[pair[1]] / max(1, common.total()) + 0.1 / ALPHABET

    characters = sorted({c for _, pair in counts for c in pair} | set("+/_=-") | {chr(c) for c in range(48, 123) if chr(c).isalnum()})
    rows = [(a + b, math.log(random_share(a + b) / ordinary_share(a + b))) for a in characters for b in characters]
    return samples.sparkSession.createDataFrame(rows, "pair string, ratio double")


def _free(assigned: Column) -> Column:
    """The ``strings`` that no assignment overlaps."""
    ends = F.transform(assigned, lambda a: a["end"])

    def untouched(ends: Column) -> Column:
        first = lambda s: F.get(assigned, count_up_to(ends, s["start"]))
        return F.filter("strings", lambda s: F.coalesce(first(s)["start"] >= s["end"], F.lit(True)))

    return once(ends, untouched)


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``spans`` (what the patterns find) and ``model_spans`` (what only
    the models find: ``start``, ``end``) of every row.

    Null and empty texts have none. Every row is scanned by itself, also where ids are null or repeated.
    """
    prepare_session(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    row = F.monotonically_increasing_id().alias("row")
    found = kept(docs.select(row, "doc_id", pattern_spans(text).alias("spans"), matches(text, CANDIDATE).alias("strings")))
    # Access keys and hexadecimal strings lie within one candidate, assignments may reach over its ends.
    others = found.select("row", F.inline(once(F.filter("spans", lambda s: s["kind"] == "assign"), _free))).where(~F.col("value").rlike(f"{ACCESS}|{HEX}"))
    others = others.withColumn("value", F.regexp_replace("value", UUID, "-"))
    known = found.select(F.explode("spans.value").alias("value")).withColumn("is_random", F.lit(True))
    # The value of an assignment stands after its sign; the other kinds are values throughout.
    values = known.select(F.regexp_extract("value", r"([A-Za-z0-9+/_.-]+=*)$", 1).alias("value"), "is_random")
    # Nearly all random strings of this length have digits between their letters.
    ordinary = others.where(F.col("value").rlike("[A-Za-z0-9]") & ~F.col("value").rlike(UNUSUAL)).select("value", F.lit(False))
    ratios = train(values.union(ordinary))
    scored = character_pairs(others, "value", "row", "start", "end").join(F.broadcast(ratios), "pair")
    secret = scored.groupBy("row", "start", "end").agg(F.sum("ratio").alias("ratio")).where(F.col("ratio") >= MIN_RATIO)
    per_row = secret.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("model_spans"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    return found.join(per_row, "row", "left").select("doc_id", "spans", F.coalesce("model_spans", none).alias("model_spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern, a digest of the pattern
    spans, and all spans as text, ``kind:start:end``."""
    rows = scan(spark.read.parquet(table_path(data_dir, "documents")))
    written = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    model = F.transform(
        "model_spans", lambda s: F.struct(s["start"].alias("start"), F.lit(3).alias("rank"), F.lit("model").alias("kind"), s["end"].alias("end"))
    )
    plain = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["kind"].alias("kind"), s["end"].alias("end")))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return rows.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(F.array_join(F.transform("spans", written), ","), 256).alias("base_sha256"),
        F.array_join(F.transform(F.array_sort(F.concat(plain, model)), written), ",").alias("spans"),
    )
