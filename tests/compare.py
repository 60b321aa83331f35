"""Order-insensitive comparison of result rows, NULL-aware, floats to 12 digits."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def diff(spark_rows, other_rows, limit: int = 3) -> str:
    a, b = normalize(spark_rows), normalize(other_rows)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    return (f"{len(a)} vs {len(b)} rows; only in Spark: {sorted(sa - sb, key=repr)[:limit]}; "
            f"only in reference: {sorted(sb - sa, key=repr)[:limit]}")
