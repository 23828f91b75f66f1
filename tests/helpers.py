"""Comparison helpers for tests."""

from __future__ import annotations

import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows) -> Counter:
    """Rows (Spark ``Row`` or tuples) as a multiset of normalised tuples."""
    return Counter(tuple(_norm(x) for x in r) for r in rows)
