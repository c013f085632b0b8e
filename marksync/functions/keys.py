"""Course keys: ``<coursenumber>__<sectionnumber>``, e.g. ``ACCT 10231__002``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIMITER = "__"


def course_number(key: Column) -> Column:
    """Text before the first ``__``; the whole key when there is none. Never trimmed or cast."""
    return F.substring_index(key, DELIMITER, 1)


def section_number(key: Column) -> Column:
    """Text after the last ``__``; the whole key when there is none. Stays text ('001')."""
    return F.substring_index(key, DELIMITER, -1)


def rebuild_key(coursenumber: Column, sectionnumber: Column) -> Column:
    return F.concat(coursenumber, F.lit(DELIMITER), sectionnumber)


def key_roundtrips(key: Column) -> Column:
    """True when splitting and rejoining gives the key back exactly; NULL for a NULL key."""
    return rebuild_key(course_number(key), section_number(key)) == key


def delimiter_count(key: Column) -> Column:
    """Non-overlapping occurrences of ``__`` in the key."""
    return F.floor(
        (F.length(key) - F.length(F.replace(key, F.lit(DELIMITER), F.lit("")))) / len(DELIMITER)
    ).cast("int")
