"""Comparison of Spark results with expected rows as multisets."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def norm_value(v):
    if isinstance(v, dt.datetime):
        return ("ts", round(v.timestamp() * 1000))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm_value(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm_value(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows):
    return Counter(tuple(norm_value(x) for x in r) for r in rows)


def assert_same_rows(actual, expected, label=""):
    a, e = norm_rows(actual), norm_rows(expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"{label}: {sum(a.values())} rows vs {sum(e.values())} expected; "
            f"missing {missing}; unexpected {extra}")
