"""Text functions with the semantics of the JVM string methods the jobs mirror."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_on_space(text: Column) -> Column:
    """Tokens of ``text`` split at every single space (U+0020).

    Empty tokens at the end are dropped and others kept, as ``String.split(" ")``
    does: '' gives [''], ' ' gives [], 'a  b' gives ['a', '', 'b'], ' a' gives
    ['', 'a'] and 'a b  ' gives ['a', 'b']. Tabs and no-break spaces are not
    separators. Null gives null.
    """
    trimmed = F.rtrim(text)  # rtrim drops trailing U+0020 only
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: a character outside the Basic Multilingual
    Plane counts 2, as ``String.length()`` on the JVM."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")
