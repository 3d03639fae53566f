"""Event-time parsing and hourly windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant: date, 'T', time with optional seconds and fraction, then 'Z'
# or a numeric offset. Text without an offset is not an instant.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"

HOUR_MICROS = 3_600_000_000
# First and last millisecond of the years 1 to 9999 (UTC).
FIRST_MILLI, LAST_MILLI = -62_135_596_800_000, 253_402_300_799_999


def iso_instant(text: Column) -> Column:
    """Parse an ISO-8601 instant with 'Z' or a numeric offset into a UTC timestamp
    at millisecond precision; null when missing, offsetless or unparseable."""
    parsed = F.try_to_timestamp(text)
    return F.when(F.regexp_like(text, F.lit(ISO_INSTANT)), F.timestamp_millis(F.unix_millis(parsed)))


def epoch_millis(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp; null outside the years 1 to 9999."""
    return F.timestamp_millis(F.when(ms.between(FIRST_MILLI, LAST_MILLI), ms))


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts`` (independent of the session zone)."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(HOUR_MICROS)) * F.lit(HOUR_MICROS))


def time_bucket(ts: Column, width_seconds: int) -> Column:
    """Index of the fixed-width slice of time holding ``ts``; grows with ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(int(width_seconds * 1_000_000)))


def utc_date(ts: Column) -> Column:
    """Calendar date (UTC) of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
