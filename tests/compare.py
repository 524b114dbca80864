"""Row comparison between Spark results and DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(spark_rows, duck_rows, ordered: bool, label: str = "") -> None:
    a, b = normalize(spark_rows), normalize(duck_rows)
    assert len(a) == len(b), f"{label}: {len(a)} rows from Spark, {len(b)} from the reference"
    if not ordered:
        a, b = sorted(a, key=sort_key), sorted(b, key=sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"{label}: row {i} differs\n spark: {x}\n   ref: {y}"
