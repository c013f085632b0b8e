"""Text comparisons used by the eligibility rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(c: Column) -> Column:
    """Lower-cased with trailing spaces removed (leading spaces, dashes and accents kept)."""
    return F.lower(F.rtrim(c))


def folded_name_matches(name: Column, names: Sequence[str], prefixes: Sequence[str]) -> Column:
    """The folded name is one of ``names`` or starts with one of ``prefixes``; NULL -> false."""
    f = fold(name)
    test = f.isin(list(names)) if names else F.lit(False)
    for p in prefixes:
        test = test | f.startswith(F.lit(p))
    return F.coalesce(test, F.lit(False))


def starts_with_any_ci(c: Column, prefixes: Sequence[str]) -> Column:
    """Case-insensitive literal prefix test (no wildcards); NULL stays NULL."""
    low = F.lower(c)
    test = F.lit(False)
    for p in prefixes:
        test = test | low.startswith(F.lit(p.lower()))
    return test


def contains_ci(c: Column, fragment: str) -> Column:
    """Case-insensitive literal substring test; NULL stays NULL."""
    return F.lower(c).contains(F.lit(fragment.lower()))


def email_key(c: Column) -> Column:
    """Emails compared ignoring case and trailing spaces."""
    return F.lower(F.rtrim(c))
