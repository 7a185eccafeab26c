"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    """Empty string when both sides hold the same rows (floats compared with
    a small tolerance), else a short description of the difference."""
    a, b = normalize(spark_rows), normalize(duck_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    # pair up near-equal float rows
    rest_b = list(only_b)
    unmatched = []
    for row in only_a:
        for i, other in enumerate(rest_b):
            if len(row) == len(other) and all(_close(x, y) for x, y in zip(row, other)):
                rest_b.pop(i)
                break
        else:
            unmatched.append(row)
    if not unmatched and not rest_b:
        return ""
    return (f"{len(unmatched)} rows only in Spark, {len(rest_b)} only in DuckDB\n"
            f"spark: {unmatched[:limit]}\nduckdb: {rest_b[:limit]}")


def files_scanned(df) -> list[str]:
    """The paths of all file scans in the plan of ``df``; one that is scanned twice stands there twice."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaves = [leaves.apply(k) for k in range(leaves.size())]
    return [leaf.relation().location().rootPaths().mkString(",") for leaf in leaves if leaf.nodeName() == "LogicalRelation"]
