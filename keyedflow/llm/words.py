"""Column expressions for words and for matches of a pattern, with no Python at run time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def running_sums(lengths: Column) -> Column:
    """The sums of the first 1, 2, 3, ... entries of an array of integers.

    Adding an entry to an array copies the array, so sums are made in blocks of about the
    square root of the size and then raised by the sum of the blocks before."""
    last = lambda sums: F.element_at(sums, -1)

    def grown(part: Column) -> Column:
        """0 and the running sums of ``part``."""
        return F.aggregate(part, F.array(F.lit(0)), lambda sums, x: F.concat(sums, F.array(last(sums) + x)))

    def in_blocks(values: Column) -> Column:
        size = F.greatest(F.size(values), F.lit(1))
        width = F.ceil(F.sqrt(size)).cast("int")
        blocks = F.transform(F.sequence(F.lit(1), size, width), lambda at: grown(F.slice(values, at, width)))
        return once(blocks, raised)

    def raised(blocks: Column) -> Column:
        before = grown(F.transform(blocks, last))
        own = lambda sums: F.slice(sums, F.lit(2), F.size(sums))
        return once(before, lambda b: F.flatten(F.transform(blocks, lambda sums, i: F.transform(own(sums), lambda x: x + b[i]))))

    return once(lengths, in_blocks)


def matches(text: Column, pattern: str) -> Column:
    """Matches of a Java pattern: array of ``start``, ``end`` (code points, end
    exclusive) and ``value``; empty when there is none. The pattern must not
    match an empty string."""
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def placed(pairs: Column) -> Column:
        ends = running_sums(F.transform(pairs, lambda p: F.char_length(p["gap"]) + F.char_length(p["value"])))
        place = lambda p, end: F.struct((end - F.char_length(p["value"])).alias("start"), end.alias("end"), p["value"].alias("value"))
        return F.zip_with(pairs, ends, place)

    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), found.alias("value")), lambda p: p["value"].isNotNull())
    return F.when(F.regexp_like(text, F.lit(pattern)), once(pairs, placed)).otherwise(none)


def count_up_to(ordered: Column, limit: Column) -> Column:
    """How many values of an ascending array are at most ``limit``, by binary search."""
    jumps = F.array(*[F.lit(1 << bit) for bit in reversed(range(30))])
    return F.aggregate(jumps, F.lit(0), lambda n, jump: F.when(F.get(ordered, n + jump - 1) <= limit, n + jump).otherwise(n))
