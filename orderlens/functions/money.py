"""Exact money and rounding as column expressions.

Money is ``decimal(18,2)`` dollars. Cents are converted with decimal
arithmetic, never through doubles, so a sum that lands on a threshold is
exact. Rounding is half away from zero (Spark's ``round``, not ``bround``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents_to_usd(cents) -> Column:
    """Integer cents to exact ``decimal(18,2)`` dollars; NULL stays NULL."""
    return (_col(cents).cast("decimal(20,0)") / F.lit(100)).cast(MONEY)


def money(x) -> Column:
    """Cast an exact sum back to ``decimal(18,2)``."""
    return _col(x).cast(MONEY)


def round_to(x, places: int) -> Column:
    """Round half away from zero and type the result ``decimal(18,places)``."""
    return F.round(_col(x), places).cast(f"decimal(18,{places})")


def ratio(num, den, places: int = 2, scale: int = 1) -> Column:
    """``num * scale / den`` rounded once; NULL when ``den`` is 0 or NULL.

    Both sides become ``decimal(20,2)`` so that Spark keeps 14 fractional
    digits in the quotient; the single rounding that follows is then exact for
    any denominator below 10**12.
    """
    n = _col(num).cast("decimal(20,2)") * F.lit(scale)
    d = _col(den).cast("decimal(20,2)")
    return round_to(F.try_divide(n, F.nullif(d, F.lit(0))), places)


def pct(num, den, places: int = 2) -> Column:
    """Percentage ``num * 100 / den``, rounded to ``places``."""
    return ratio(num, den, places, scale=100)


def mean(x, places: int = 2) -> Column:
    """Aggregate mean of the non-NULL values, rounded half away from zero once."""
    return ratio(F.sum(_col(x)), F.count(_col(x)), places)


def sum_money(x) -> Column:
    """Aggregate sum of money; 0 (not NULL) for a group with no values."""
    return money(F.coalesce(F.sum(_col(x)), F.lit(0)))
