"""SimHash fingerprints of texts and search within a Hamming radius.

Terms are pairs of neighbouring words. Each term's 64-bit hash votes on every bit
of the fingerprint, for it where the hash has a one and against it where it has a
zero, with the length of the term's first word as weight: long words say more
about a text than short ones.

Votes are added two bits at a time, one in each half of a 64-bit number.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.config import prepare_session, table_path
from keyedflow.llm.batches import kept
from keyedflow.llm.words import words

BITS = 64
HALF = (1 << 32) - 1
RADIUS = 3


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint(data: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` (64 bits as a signed integer) of each document.

    Rows with equal keys are one document, whose words count together. A null
    text is an empty one; without words the fingerprint is 0. Equal texts have
    equal fingerprints.
    """
    prepare_session(data.sparkSession)
    split = data.select(*keys, F.explode(F.array(F.transform(words(F.col(text)), lambda w: F.lower(w)))).alias("_words"))
    following = F.slice("_words", F.lit(2), F.greatest(F.size("_words"), F.lit(1)))
    terms = split.select(*keys, F.inline_outer(F.arrays_zip(F.col("_words").alias("word"), following.alias("next"))))
    weighted = terms.select(
        *keys,
        F.xxhash64("word", "next").alias("_hash"),
        F.coalesce(F.char_length("word"), F.lit(0)).cast("bigint").alias("_weight"),
    )
    pair = F.lit((1 << 32) | 1)
    votes = weighted.groupBy(*keys).agg(
        F.sum("_weight").alias("_all"),
        *[F.sum(F.shiftright("_hash", bit).bitwiseAND(pair) * F.col("_weight")).alias(f"_{bit}") for bit in range(32)],
    )

    def won(bit: int) -> Column:
        both = F.col(f"_{bit % 32}")
        ayes = (F.shiftrightunsigned(both, 32) if bit >= 32 else both).bitwiseAND(F.lit(HALF))
        return F.when(ayes * 2 > F.col("_all"), F.lit(_signed(1 << bit))).otherwise(F.lit(0).cast("bigint"))

    bits = won(0)
    for bit in range(1, BITS):
        bits = bits.bitwiseOR(won(bit))
    return votes.select(*keys, bits.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints, from 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def near_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs ``query``, ``found``, ``distance`` of distinct fingerprints within ``radius`` bits.

    Both inputs have a column ``fingerprint``; repeated and null ones count once
    and not at all. The bits are cut into ``radius + 2`` blocks. Fingerprints
    within the radius have at least two blocks in common, so each pair of blocks
    has a table in which these two come first and are looked up.

    The tables are much larger than Spark expects from the fingerprints, and grow with them,
    so they are shuffled, never broadcast.
    """
    borders = [BITS * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(low, (1 << (high - low)) - 1) for low, high in zip(borders, borders[1:])]

    def tables(data: DataFrame, name: str) -> DataFrame:
        value = F.col("fingerprint")
        key = [F.shiftrightunsigned(value, low).bitwiseAND(F.lit(mask)) for low, mask in blocks]
        pairs = [F.struct(F.lit(n).alias("table"), key[i].alias("first"), key[j].alias("second")) for n, (i, j) in enumerate(combinations(range(radius + 2), 2))]
        distinct = data.select("fingerprint").where(value.isNotNull()).distinct()
        return distinct.select(value.alias(name), F.inline(F.array(*pairs)))

    candidates = tables(queries, "query").join(tables(prints, "found").hint("merge"), ["table", "first", "second"])
    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("found")))
    return candidates.select("query", "found", distance.alias("distance")).where(F.col("distance") <= radius).distinct()


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th document, the documents whose fingerprints lie within the radius.

    Documents with equal fingerprints form a class, named by its smallest doc_id.
    The result has two kinds of rows with ``doc_id``, ``class_id`` and ``distance``.
    Where ``distance`` is null, the document belongs to the class; every document has
    one such row. Elsewhere the document was asked for, and the class lies at that
    distance. Its own class is found, at distance 0, if it has other members.

    All that is joined grows with the documents, so no side is broadcast.
    """
    prints = kept(fingerprint(spark.read.parquet(table_path(data_dir, "documents")), ["doc_id"]))
    classes = kept(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("_members")))
    members = prints.join(classes.hint("merge"), "fingerprint").select("doc_id", "class_id", F.lit(None).cast("int").alias("distance"))
    asked = prints.where("doc_id % 50 = 0").withColumnRenamed("fingerprint", "query")
    near = near_fingerprints(asked.select(F.col("query").alias("fingerprint")), classes)
    found = near.join(classes.withColumnRenamed("fingerprint", "found").hint("merge"), "found")
    links = asked.join(found.where("distance > 0 or _members > 1").hint("merge"), "query")
    return members.union(links.select("doc_id", "class_id", "distance"))
