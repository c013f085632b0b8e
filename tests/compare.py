"""Comparing a Spark result with rows from elsewhere as multisets, with a tolerance on
numbers (decimals and doubles are compared to 6 places)."""

from collections import Counter
from decimal import Decimal


def norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float, Decimal)):
        return ("n", round(float(v), 6))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, norm(x)) for k, x in v.items())))
    if hasattr(v, "isoformat"):
        return ("t", v.isoformat())
    return ("s", str(v))


def rows_of(df, columns=None):
    cols = columns or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    left = list((a - b).elements())[:limit]
    right = list((b - a).elements())[:limit]
    return f"only left: {left}\nonly right: {right}"
