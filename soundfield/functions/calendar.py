"""UTC calendar fields computed from epoch arithmetic.

They do not depend on the session time zone, so hourly and daily reports are the
same whatever ``spark.sql.session.timeZone`` a caller runs with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400
_FIRST_MS, _LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(_SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def iso_year(date: Column) -> Column:
    """ISO-8601 week-numbering year of a date (2025-12-29 belongs to 2026)."""
    return F.extract(F.lit("YEAROFWEEK"), date).cast("int")


def iso_week(date: Column) -> Column:
    """ISO-8601 week number of a date (weeks start on Monday)."""
    return F.weekofyear(date).cast("int")


def ts_from_epoch_ms(ms: Column) -> Column:
    """Timestamp from epoch milliseconds; null outside the years 1 to 9999."""
    return F.when(ms.between(F.lit(_FIRST_MS), F.lit(_LAST_MS)), F.timestamp_millis(ms))


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp (sub-millisecond digits dropped)."""
    return F.unix_millis(ts)


def as_of_literal(value: dt.datetime | str) -> Column:
    """A timestamp literal for a reference time given as an aware datetime or
    as ISO text read in UTC; never the wall clock."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(round(value.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))
