"""Order-insensitive comparison of result sets from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def normalized_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(actual, expected, label: str = "") -> None:
    a = normalized_rows(actual)
    e = normalized_rows(expected)
    if a == e:
        return
    extra = [r for r in a if r not in e][:5]
    missing = [r for r in e if r not in a][:5]
    raise AssertionError(
        f"{label}: {len(a)} rows vs {len(e)} expected; unexpected {extra}; missing {missing}"
    )
