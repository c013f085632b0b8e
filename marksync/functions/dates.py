"""Epoch seconds to the registrar's local calendar text, and free-text grade dates.

The conversions go through ``timestamp_ntz`` and ``convert_timezone`` with explicit zones, so
results never depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from marksync.config import GRADE_DATE_FORMATS, REGISTRAR_DATE_FORMAT

def epoch_to_utc_ntz(epoch: Column) -> Column:
    """Epoch seconds as a UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", epoch, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def epoch_to_local(epoch: Column, zone: str) -> Column:
    """Epoch seconds as wall-clock time in ``zone`` (daylight saving honoured)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), epoch_to_utc_ntz(epoch))


def local_wallclock(as_of: int, zone: str) -> Column:
    """A run time as a ``timestamp_ntz`` literal in local wall-clock time, for ``timemodified``."""
    return epoch_to_local(F.lit(as_of).cast("bigint"), zone)


def registrar_date(epoch: Column, zone: str) -> Column:
    """Local calendar date of an epoch second as ``dd MMM yyyy``, e.g. ``05 Nov 2022``."""
    return F.date_format(epoch_to_local(epoch, zone), REGISTRAR_DATE_FORMAT)


def parse_grade_date(text: Column, formats: Sequence[str] = GRADE_DATE_FORMATS) -> Column:
    """The first format that reads the whole text as a real date; NULL if none does."""
    return F.coalesce(*[F.try_to_date(text, f) for f in formats])


def normalize_grade_date(text: Column, formats: Sequence[str] = GRADE_DATE_FORMATS) -> Column:
    """Free-text grade date rewritten as ``dd MMM yyyy``; unreadable or missing gives NULL."""
    return F.date_format(parse_grade_date(text, formats), REGISTRAR_DATE_FORMAT)


def registrar_date_to_date(text: Column) -> Column:
    """Inverse of :func:`registrar_date` for grouping by calendar month."""
    return F.try_to_date(text, REGISTRAR_DATE_FORMAT)
