"""Reusable business metrics: growth rate, safe ratio, gap-free calendar and
reporting window."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import pct


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def growth_rate(current, previous, places: int = 2) -> Column:
    """(current - previous) * 100 / previous, rounded; NULL when previous is 0 or NULL."""
    return pct(_col(current) - _col(previous), _col(previous), places)


def safe_ratio(num, den, default=0) -> Column:
    """num / den, or ``default`` when den is 0 or NULL; a NULL num over a valid den stays NULL."""
    d = _col(den)
    return F.when(d.isNull() | (d == 0), F.lit(default)).otherwise(_col(num) / d)


def date_spine(dates: DataFrame, start: str = "lo", end: str = "hi", name: str = "date_day") -> DataFrame:
    """One row per day from ``start`` to ``end`` (both included) for each row of
    ``dates``; a start after the end gives the start day alone. The result
    grows with the span of days, not with any table's row count."""
    s, e = F.col(start), F.col(end)
    return dates.where(s.isNotNull()).select(F.explode(F.sequence(s, F.greatest(s, e))).alias(name))


def filter_period(df: DataFrame, column: str, start: date | None, end: date | None) -> DataFrame:
    """Rows whose ``column`` lies in [start, end]; an open bound is not applied."""
    cond = F.col(column).isNotNull()
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(end))
    return df.where(cond)
