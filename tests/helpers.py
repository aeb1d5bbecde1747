"""Comparison helpers for tests."""

from __future__ import annotations

import math
from collections import Counter


def norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    return v


def bag(rows, cols, digits=9):
    """Multiset of row tuples over ``cols`` with floats rounded."""
    return Counter(tuple(norm(r[c], digits) for c in cols) for r in rows)


def spark_rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def assert_same(actual, expected, cols, digits=9):
    a, e = bag(actual, cols, digits), bag(expected, cols, digits)
    missing, extra = e - a, a - e
    assert not missing and not extra, (
        f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}")
