"""Small helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from shelfsight.schema import RAW_SCHEMA

LOADED = dt.datetime(2024, 2, 1, 12, 0, 0)


def raw_frame(spark, rows):
    """Raw rows given as 11-tuples of business values; landing columns are added."""
    full = [tuple(r) + (LOADED, "raw/test.csv") if len(r) == 11 else tuple(r) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.{digits + 4}g}") if abs(v) >= 1 else round(v, digits)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def as_bag(rows, digits=6):
    """Multiset of rows with floats rounded, for order-free comparison."""
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)
