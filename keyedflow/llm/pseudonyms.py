"""Format-preserving pseudonyms for personal data in text.

Valid card numbers, phone numbers, network addresses, dates and social security
numbers are replaced by others of the same format. A keyed Feistel network permutes
the values of each format, so equal values get equal pseudonyms in all documents,
different ones stay different, and whoever holds the key can undo it. Card numbers
stay valid. Mail addresses get a keyed name at a reserved domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.config import prepare_session, table_path
from keyedflow.llm.words import once

ROUNDS = 8
#: Its repeats give nothing back and begin at most once in a run, so long runs take one pass and no stack.
MAIL = r"(?<!%)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: Country codes of phone numbers, and whole numbers of 8 to 15 digits. Those of +1 have 11.
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
PHONE = r"\+(?:1(?:[ ./-]?[()]?[ .-]?\d){10}|[2-9](?:[ ./-]?[()]?[ .-]?\d){7,14})(?!\d)"
#: Numbers without a country code: North American ones, and those that begin with 0.
NATIONAL = (
    r"(?:(?:1[ .-])?(?:\([2-9]\d\d\)[ ]?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}"
    r"|0[1-9](?:[ .-]?\d\d){4}|(?:\(0\d{2,4}\)[ ]?|0\d{2,4}[ /-])\d{3,4}[ -]?\d{3,4})"
)
_YEAR, _MONTH, _DAY = r"(?:19|20)\d\d", r"(?:1[0-2]|0?[1-9])", r"(?:3[01]|[12]\d|0?[1-9])"
YEAR_LAST = rf"(?:{_DAY}[-/.]{_MONTH}|{_MONTH}[-/.]{_DAY})[-/.]{_YEAR}"
#: Also at the beginning of a timestamp.
DATE = rf"(?:{'|'.join(rf'{_YEAR}{c}(?:0[1-9]|1[0-2]){c}(?:0[1-9]|[12]\d|3[01])' for c in ('-', '/', '[.]'))}|{YEAR_LAST})"
SOCIAL = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"
#: Everything but card numbers, which ``_cards`` finds by their check digit.
OTHERS = rf"(?<![\w.+-])(?:{MAIL}|{PHONE}|{DATE}(?=T\d\d:)|(?:{ADDRESS}|{DATE}|{SOCIAL}|{NATIONAL})(?![\w-]|\.\d))"
BEFORE_CARD, AFTER_CARD = r"(?<![\w.+])", r"(?!\w|\.\d)"
#: The longest run of digits that can be a card number.
LONGEST = r"\d(?:[ -]?\d){12,18}"
#: Card numbers next to other digits: one group, or as many digits as the issuer uses in
#: groups of three or more.
_MORE = r"(?:(?:[ -](?=\d{3}))?\d)"
GROUPED = rf"\d{{13,19}}(?!\d)|(?=\d{{3}})(?:(?:[4-6]\d|2[2-7]|35){_MORE}{{14}}|3[47]{_MORE}{{13}}|3[0689]{_MORE}{{12}})"
#: Days from 1900 to 2099, as the product of two sizes for the two halves.
FIRST_DAY, DAYS = "1900-01-01", (229, 319)


def permuted(value: Column, left: Column, right: Column, kind: str, key: str) -> Column:
    """A keyed permutation of the numbers below ``left * right``."""

    def mixed(half: Column, round_: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), left.cast("string"), right.cast("string"), round_.cast("string"), half.cast("string")), 256)
        return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint"), size)

    def step(halves: Column, round_: Column) -> Column:
        moved = F.pmod(halves["r"] + mixed(halves["l"], round_, right), right)
        return once(moved, lambda r: F.struct(F.pmod(halves["l"] + mixed(r, round_ + ROUNDS, left), left).alias("l"), r.alias("r")))

    start = F.struct(F.floor(value / right).cast("bigint").alias("l"), F.pmod(value, right).alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda h: h["l"] * right + h["r"])


def _number(size: int) -> Column:
    return F.lit(size).cast("bigint")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _permuted_digits(digits: Column, kind: str, key: str) -> Column:
    """As many digits, permuted among all numbers of that length (at most 18)."""
    half = F.floor(F.char_length(digits) / 2)
    sizes = [F.pow(F.lit(10.0), n).cast("bigint") for n in (half, F.char_length(digits) - half)]
    return F.lpad(permuted(digits.cast("bigint"), *sizes, kind, key).cast("string"), F.char_length(digits), F.lit("0"))


def _luhn(digits: Column) -> Column:
    """Luhn sum of ``digits``, whose last one is the check digit."""
    reversed_ = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    twice = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    terms = F.transform(reversed_, lambda c, i: F.when(i % 2 == 1, twice(c.cast("int"))).otherwise(c.cast("int")))
    return F.aggregate(terms, F.lit(0), lambda a, b: a + b)


def _cards(text: Column) -> Column:
    """The distinct card numbers in ``text`` whose check digit is right.

    Digits before or after a number, such as its expiry date, can make a longer run with
    it. So every group of digits is tried as the beginning of a number, and the
    longest runs come last."""
    grouped = F.regexp_extract_all(text, F.lit(f"{BEFORE_CARD}(?=({GROUPED}){AFTER_CARD})"), F.lit(1))
    longest = F.regexp_extract_all(text, F.lit(f"{BEFORE_CARD}{LONGEST}{AFTER_CARD}"), F.lit(0))
    return F.filter(F.array_distinct(F.concat(grouped, longest)), lambda c: _luhn(_digits(c)) % 10 == 0)


def _refilled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced, in order, by ``digits``."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))

    def step(done: Column, c: Column) -> Column:
        digit = c.rlike(r"\d")
        out = F.concat(done["out"], F.when(digit, F.substring(digits, done["next"], F.lit(1))).otherwise(c))
        return F.struct(out.alias("out"), (done["next"] + digit.cast("int")).alias("next"))

    return F.aggregate(F.split(form, ""), start, step, lambda d: d["out"])


def _other_date(value: Column, key: str) -> Column:
    """Another date in the form of ``value``; null if that is no date.

    With the year last, the month comes first before a slash and the day before other
    signs. If only the other order makes a date, its day is above 12. The new date's
    day is so too, which keeps the two orders apart."""
    first, second, third = (F.get(F.split(value, "[-/.]"), i) for i in range(3))
    year_first, slash = F.char_length(first) == 4, value.contains("/")
    month_first = F.when(slash, first.cast("int") <= 12).otherwise(second.cast("int") > 12)
    parts = F.when(year_first, F.array(first, second, third)).when(month_first, F.array(third, first, second)).otherwise(F.array(third, second, first))
    unusual = ~year_first & (slash != month_first)
    start = F.lit(FIRST_DAY).cast("date")
    date = lambda n: F.date_add(start, n.cast("int"))
    moved = lambda n: permuted(n, *map(_number, DAYS), "date", key)
    number = F.datediff(F.try_to_date(F.array_join(parts, "-")), start).cast("bigint")
    again = lambda n, _: F.when(unusual & (F.dayofmonth(date(n)) <= 12), moved(n)).otherwise(n)
    new = F.when(unusual, F.aggregate(F.sequence(F.lit(1), F.lit(64)), moved(number), again)).otherwise(moved(number))

    def written(n: Column) -> Column:
        # A part of one digit had no leading zero, so the new one has none.
        part = lambda old, x: F.when(F.char_length(old) == 1, x.cast("string")).otherwise(F.lpad(x.cast("string"), 2, "0"))
        year, month, day = F.year(date(n)).cast("string"), F.month(date(n)), F.dayofmonth(date(n))
        signs = F.regexp_extract_all(value, F.lit("[-/.]"), F.lit(0))
        in_order = (
            F.when(year_first, F.array(year, part(second, month), part(third, day)))
            .when(month_first, F.array(part(first, month), part(second, day), year))
            .otherwise(F.array(part(first, day), part(second, month), year))
        )
        return once(in_order, lambda p: F.concat(p[0], signs[0], p[1], signs[1], p[2]))

    return once(new, written)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``OTHERS`` or card number; the value itself if it is not valid."""
    digits = _digits(value)
    mail = F.concat(F.lit("u"), F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("mail"), F.lower(value)), 256), 1, 12), F.lit("@mail.invalid"))
    octets = F.split(value, r"\.")
    as_number = F.aggregate(F.transform(octets, lambda o: o.cast("bigint")), _number(0), lambda a, b: a * 256 + b)
    address = once(
        permuted(as_number, _number(1 << 16), _number(1 << 16), "address", key),
        lambda n: F.concat_ws(".", *[F.shiftright(n, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)]),
    )
    local = F.regexp_extract(value, rf"^(?:{COUNTRY}|1(?=[ .-]))?", 0)
    number = F.substring(value, F.char_length(local) + 1, F.char_length(value))
    phone = F.concat(local, _refilled(number, _permuted_digits(_digits(number), "phone", key)))
    payload = F.substring(digits, F.lit(1), F.char_length(digits) - 1)
    card = once(
        _permuted_digits(payload, "card", key),
        lambda p: _refilled(value, F.concat(p, F.pmod(10 - _luhn(F.concat(p, F.lit("0"))) % 10, F.lit(10)).cast("string"))),
    )
    return (
        F.when(value.contains("@"), mail)
        .when(value.startswith("+"), phone)
        .when(value.rlike(f"^{ADDRESS}$"), address)
        .when(value.rlike(f"^{DATE}$"), F.coalesce(_other_date(value, key), value))
        .when(value.rlike(f"^{SOCIAL}$"), _refilled(value, _permuted_digits(digits, "social", key)))
        .when(value.rlike(f"^{NATIONAL}$"), phone)
        .when(_luhn(digits) % 10 == 0, card)
        .otherwise(value)
    )


def pseudonymize(docs: DataFrame, key: str, text: str = "text", replaced: str = "n_replaced") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``replaced``, their number.

    Null texts stay null with nothing replaced; rows and other columns stay as
    they are. A column already called ``replaced`` is overwritten.
    """
    prepare_session(docs.sparkSession)

    def replaced_in(pattern: Column) -> Column:
        gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
        names = F.transform(found, lambda v: F.struct(v.alias("value"), pseudonym(v, key).alias("name")))

        def rebuilt(pairs: Column) -> Column:
            whole = F.array_join(F.transform(F.arrays_zip(gaps.alias("gap"), pairs.alias("m")), lambda p: F.concat(p["gap"], F.coalesce(p["m"]["name"], F.lit("")))), "")
            return F.struct(whole.alias("text"), F.size(F.filter(pairs, lambda m: m["name"] != m["value"])).alias("n"))

        return once(names, rebuilt)

    # The pattern of a text names its valid card numbers, so no other digits can hide them.
    with_cards = lambda c: F.concat(F.lit(f"{OTHERS}|{BEFORE_CARD}(?:"), F.array_join(c, "|"), F.lit(f"){AFTER_CARD}"))
    pattern = once(_cards(F.col(text)), lambda c: F.when(F.size(c) > 0, with_cards(c)).otherwise(F.lit(OTHERS)))
    unchanged = F.struct(F.col(text).alias("text"), F.lit(0).alias("n"))
    result = F.when(F.regexp_like(text, F.lit(rf"{OTHERS}|{BEFORE_CARD}{LONGEST}")), once(pattern, replaced_in)).otherwise(unchanged)
    own = [c for c in docs.columns if c not in (text, replaced)]
    rows = docs.select(*own, F.explode(F.array(result)).alias("_result"))
    fields = {text: F.col("_result.text"), replaced: F.col("_result.n").cast("bigint")}
    return rows.select(*[fields.get(c, F.col(c)).alias(c) for c in [*dict.fromkeys([*docs.columns, replaced])]])


def private_documents(spark: SparkSession, data_dir: str, key: str = "documents") -> DataFrame:
    """Every document with pseudonyms for its personal data. Pass a secret ``key``
    to make them irreversible for others."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return pseudonymize(docs, key)
