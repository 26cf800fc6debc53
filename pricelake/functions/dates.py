"""Dates from text, epoch instants and local business days.

Local dates are computed without the session time zone: an instant is shifted
into the zone with ``from_utc_timestamp`` and its day counted from the epoch,
so results do not depend on where the job runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO = "yyyy-MM-dd"
DAY_FIRST = "dd.MM.yyyy"
DAY_MONTH_NAME = "dd. MMMM yyyy"
MONTH_NAME_DAY = "MMMM d, yyyy"
DAY_SHORT_MONTH = "d MMM yyyy"

MICROS_PER_DAY = 86_400_000_000


def to_business_date(col: Column, formats: Sequence[str]) -> Column:
    """The first declared format that reads the whole trimmed text; none gives null."""
    text = F.trim(col)
    return F.coalesce(*[F.try_to_date(text, f) for f in formats])


def local_date(ts: Column, tz: str | Column) -> Column:
    """Calendar date of an instant in a time zone."""
    zone = tz if isinstance(tz, Column) else F.lit(tz)
    shifted = F.unix_micros(F.from_utc_timestamp(ts, zone))
    return F.date_from_unix_date(F.floor(shifted / F.lit(MICROS_PER_DAY)).cast("int"))


def whole_second(ms: Column) -> Column:
    """Epoch milliseconds truncated to a whole-second timestamp."""
    return F.timestamp_seconds(F.floor(ms / 1000))


def local_midnight_ms(date: Column, tz: str) -> Column:
    """Epoch milliseconds of a date's midnight in a time zone."""
    wall = F.timestamp_micros(F.unix_date(date).cast("long") * F.lit(MICROS_PER_DAY))
    return F.unix_millis(F.to_utc_timestamp(wall, F.lit(tz)))
