"""Quality rules for documents, with thresholds that follow the data.

Two rules are fixed: a document has at least 20 words, and at most 30 % of its
words lie in eight-word sequences that the text repeats. The others compare a
document with its peers, the documents of the same language and source. Quantile
sketches of each measure give a peer group's median and the usual range below it, which
hold while less than half of the group is junk, and what lies far above is rejected. The sketches merge, so a source with few documents is judged by
the merged sketch of its language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.config import prepare_session, table_path
from keyedflow.llm.batches import kept, written
from keyedflow.llm.words import once, words

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Documents a source needs in a language for thresholds of its own.
MIN_PEERS = 100
#: How far above the median a measure may lie, in distances from the lower quartile to it.
FENCE = 7.0
#: Measures and the margin added to their limit, which is all that is left where
#: most documents have the same value.
MARGINS = {"symbols_per_word": 0.1, "stutter_share": 0.1, "dup_line_share": 0.35, "word_length": 4.0, "words_per_char": 0.1}
SYMBOLS = r"[#*$%&|<>]"


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more in ``hashes``,
    which has one entry for each window start."""
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(pairs: Column) -> Column:
        return F.filter(pairs, lambda x, n: (F.get(pairs, n - 1)["h"] == x["h"]) | (F.get(pairs, n + 1)["h"] == x["h"]))

    starts = F.array_sort(F.transform(once(placed, repeated), lambda x: x["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct(
            (a["n"] + i + WINDOW_WORDS - F.greatest(a["end"], i)).alias("n"), (i + WINDOW_WORDS).alias("end")
        ),
    )["n"]
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered).otherwise(0)


def measures(docs: DataFrame, *carried: str) -> DataFrame:
    """Counts that the rules use, one row for each row of ``docs``: ``doc_id``,
    ``lang``, ``source``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_lines``, ``n_dup_lines``, ``n_repeat_words`` and ``n_stutters`` (words equal to the one
    before), after the ``carried`` columns. Null texts have no words."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select(*carried, "doc_id", "lang", "source", text.alias("text"), F.explode(F.array(words(text))).alias("words"))
    starts = F.sequence(F.lit(1), F.size("words") - WINDOW_WORDS + 1)
    windows = F.when(
        F.size("words") >= WINDOW_WORDS, F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, WINDOW_WORDS)))
    ).otherwise(F.array().cast("array<bigint>"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    return split.select(
        *carried,
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        F.size(lines).cast("bigint").alias("n_lines"),
        once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        once(windows, _repeated_words).cast("bigint").alias("n_repeat_words"),
        F.size(F.filter("words", lambda w, i: w == F.get("words", i - 1))).cast("bigint").alias("n_stutters"),
    )


def _limits(rows: DataFrame) -> DataFrame:
    """Upper limit of each measure for every language and source."""
    sketches = rows.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MARGINS]
    )
    merged = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(f"lang_{m}") for m in MARGINS])
    joined = sketches.withColumnRenamed("lang", "l").join(merged, F.col("l").eqNullSafe(F.col("lang")))

    def limit(measure: str) -> Column:
        sketch = F.when(F.col("n") >= MIN_PEERS, F.col(measure)).otherwise(F.col(f"lang_{measure}"))
        low, middle = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5))
        return (middle + FENCE * (middle - low) + MARGINS[measure]).alias(f"{measure}_limit")

    return joined.select(F.col("l").alias("peer_lang"), F.col("source").alias("peer_source"), *[limit(m) for m in MARGINS])


def judge(docs: DataFrame) -> DataFrame:
    """The measures of every row of ``docs`` with ``base_failed`` and ``kept``.

    A document is kept if it passes both fixed rules and no measure lies above its
    peers' limit. Documents without a language or source are each other's peers.
    Limits come from documents that pass the fixed rules.
    """
    return _judged(docs)


def passing(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, each judged by itself, also where ids
    are null or repeated. Texts stay in their rows and are not shuffled."""
    whole = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "lang", "source", "text")
    return _judged(whole, "_row").where("kept").select("_row.*")


def _judged(docs: DataFrame, *carried: str) -> DataFrame:
    prepare_session(docs.sparkSession)
    n = F.col("n_words")
    failed = (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n)
    rows = (written if carried else kept)(
        measures(docs, *carried).withColumns(
            {
                "base_failed": failed,
                "symbols_per_word": F.try_divide("n_symbols", n),
                "stutter_share": F.try_divide("n_stutters", n),
                "dup_line_share": F.try_divide("n_dup_lines", "n_lines"),
                "word_length": F.try_divide("word_chars", n),
                "words_per_char": F.try_divide(n, F.col("word_chars")),
            }
        )
    )
    limits = _limits(rows.where(~F.col("base_failed")))
    peers = F.col("lang").eqNullSafe(F.col("peer_lang")) & F.col("source").eqNullSafe(F.col("peer_source"))
    beyond = F.exists(F.array(*[F.col(m) > F.col(f"{m}_limit") for m in MARGINS]), lambda x: x)
    judged = rows.join(limits, peers, "left").withColumn("kept", ~F.col("base_failed") & ~F.coalesce(beyond, F.lit(False)))
    return judged.drop("peer_lang", "peer_source", *[f"{m}_limit" for m in MARGINS])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = judge(spark.read.parquet(table_path(data_dir, "documents")))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "symbols_per_word", "stutter_share")
