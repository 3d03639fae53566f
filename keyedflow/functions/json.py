"""Parsing JSON record values and reading typed fields from them.

A value is parsed once into a VARIANT; fields are then read by path. Field
readers distinguish the JSON type of a field, because the jobs treat a JSON
string differently from a number holding the same digits.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest and smallest 32-bit signed integers.
INT_MAX = 2147483647
INT_MIN = -2147483648

# A decimal number written as text: optional sign, digits, optional fraction,
# optionally padded with spaces.
DECIMAL_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"
# A strict integer written as text: optional sign and ASCII digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A string of a JSON text, and a number outside of strings.
STRING = r'"(?:[^"\\]++|\\.)*+"'
NUMBER = r"-?[0-9][0-9.eE+-]*"
# The first non-blank character of a JSON object text.
OBJECT_START = r"^[ \t\r\n]*\{"
# Marks the end of a text that is parsed; no input can hold it.
END = uuid.uuid4().hex


def utf8_text(raw: Column) -> Column:
    """Bytes as UTF-8 text; null when they are not valid UTF-8."""
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parse_json(text: Column) -> Column:
    """VARIANT of one complete JSON text, or null when the text is not valid JSON.

    ``try_parse_json`` stops after the first JSON value, so the text is parsed as
    the first element of an array that ends with ``END``. Where ``END`` is the
    second element, the text was one complete value. The text is parsed once. A
    repeated field name keeps its last value once the session is prepared with
    ``keyedflow.prepare_session``.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END}"]')))
    whole = lambda v: F.try_variant_get(v, "$[1]", "string") == END
    return F.get(F.transform(F.array(pair), lambda v: F.when(whole(v), F.variant_get(v, "$[0]", "variant"))), F.lit(0))


def is_object_text(text: Column) -> Column:
    """True when a text that parsed as JSON is an object."""
    return F.regexp_like(text, F.lit(OBJECT_START))


def json_type(v: Column, path: str) -> Column:
    """Type name of the field at ``path``: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, OBJECT<...>, ARRAY<...>, VOID for JSON null; null when missing."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def json_string(v: Column, path: str) -> Column:
    """The field when it is a JSON string, else null."""
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def json_integer(v: Column, path: str) -> Column:
    """The field as BIGINT when it is a JSON integer, else null."""
    return F.when(json_type(v, path) == "BIGINT", F.try_variant_get(v, path, "bigint"))


def json_text(v: Column, path: str) -> Column:
    """Text form of a field: a string as is, '' when missing or null, otherwise
    the JSON text of the value (numbers, booleans, objects, arrays)."""
    t = json_type(v, path)
    return (
        F.when(t.isNull() | (t == "VOID"), F.lit(""))
        .when(t == "STRING", F.try_variant_get(v, path, "string"))
        .otherwise(F.to_json(F.variant_get(v, path, "variant")))
    )


def _is_number(t: Column) -> Column:
    return (t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL")


def numbers_as_strings(text: Column) -> Column:
    """A JSON text with its numbers in quotes. They are looked for between the strings only."""
    between = F.transform(F.split(text, STRING, -1), lambda part: F.regexp_replace(part, NUMBER, '"$0"'))
    strings = F.regexp_extract_all(text, F.lit(STRING), F.lit(0))
    pairs = F.arrays_zip(between.alias("between"), strings.alias("string"))
    return F.array_join(F.transform(pairs, lambda p: F.concat(p["between"], F.coalesce(p["string"], F.lit("")))), "")


def json_raw_text(v: Column, path: str, text: Column) -> Column:
    """JSON text of a field (strings quoted) of ``v``, parsed from ``text``; null when the field is absent.

    A VARIANT holds the value of a number but not its spelling, such as 12.50. So where a
    number is no plain integer, the text is parsed again with its numbers as strings."""
    t = json_type(v, path)
    spelled = F.try_variant_get(F.try_parse_json(numbers_as_strings(text)), path, "string")
    return F.when(_is_number(t) & (t != "BIGINT"), spelled).otherwise(F.to_json(F.variant_get(v, path, "variant")))


def _whole_part(number: Column) -> Column:
    """The digits before the point of a decimal number written as text, as a
    DECIMAL: truncated toward zero however many digits follow."""
    return F.coalesce(F.regexp_extract(number, r"^ *([+-]?[0-9]*)", 1).try_cast("decimal(38,0)"), F.lit(0))


def lenient_int(v: Column, path: str) -> Column:
    """A number, or a string holding a decimal number, truncated toward zero.

    0 when the field is missing, null, not numeric or outside the INT range.
    """
    t = json_type(v, path)
    as_text = F.try_variant_get(v, path, "string")
    as_double = F.try_variant_get(v, path, "double")
    truncated = F.when(as_double >= 0, F.floor(as_double)).otherwise(F.ceil(as_double)).cast("decimal(38,0)")
    within = (as_double > INT_MIN - 1) & (as_double < INT_MAX + 1)
    whole = F.when((t == "DOUBLE") & within, truncated).when(
        (t != "DOUBLE") & (_is_number(t) | (t == "STRING")) & F.regexp_like(as_text, F.lit(DECIMAL_TEXT)), _whole_part(as_text)
    )
    return F.coalesce(F.when((whole >= INT_MIN) & (whole <= INT_MAX), whole.cast("int")), F.lit(0))


def strict_int(v: Column, path: str) -> Column:
    """A JSON integer, or a string of an optional sign and ASCII digits, within
    the INT range; null for anything else (missing, null, fractional, padded)."""
    t = json_type(v, path)
    as_text = F.try_variant_get(v, path, "string")
    whole = (
        F.when(t == "BIGINT", F.try_variant_get(v, path, "decimal(38,0)"))
        .when((t == "STRING") & F.regexp_like(as_text, F.lit(INTEGER_TEXT)), as_text.try_cast("decimal(38,0)"))
    )
    return F.when((whole >= INT_MIN) & (whole <= INT_MAX), whole.cast("int"))


def required(v: Column, path: str, value: Column) -> Column:
    """``value`` read at ``path``, failing the job when the field is missing
    (strict access, for inputs whose fields must always be present)."""
    return F.when(json_type(v, path).isNull(), F.raise_error(F.lit(f"missing JSON field {path}"))).otherwise(value)
