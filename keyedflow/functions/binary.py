"""Big-endian integer codecs for binary record values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int32_be(raw: Column) -> Column:
    """A 4-byte value read as a big-endian two's-complement 32-bit integer;
    null for any other length."""
    unsigned = F.conv(F.hex(raw), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned)
    return F.when(F.octet_length(raw) == 4, signed.cast("int"))


def int32_be_bytes(n: Column) -> Column:
    """A 32-bit integer as 4 big-endian bytes."""
    return F.unhex(F.substring(F.lpad(F.hex(n.cast("bigint")), 16, "0"), 9, 8))


def utf8_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text; null stays null."""
    return F.encode(text, "UTF-8")
