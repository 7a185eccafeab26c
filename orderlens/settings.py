"""Run settings: report dates and business thresholds, in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone


@dataclass(frozen=True)
class Settings:
    """Parameters shared by the models.

    ``as_of`` is the day recency and customer status are measured against;
    the raw extract of the shop is taken at 2025-07-01 00:00 UTC, so that is
    the default. Thresholds are in dollars (spend) or days (recency).
    """

    as_of: date = date(2025, 7, 1)
    run_ts: datetime = datetime(2025, 7, 1, tzinfo=timezone.utc)
    # customer value segment, on completed spend in dollars
    high_value_spend: float = 50
    medium_value_spend: float = 20
    # customer status, on days since the last order
    active_days: int = 30
    churn_days: int = 90
    # order value segment, on the order total in dollars
    high_value_order: float = 30
    medium_value_order: float = 15
    # dashboard look-back window, in days before the latest order date
    recent_days: int = 30
    # top-k report sizes
    top_spenders: int = 10
    top_customers: int = 5
    # optional reporting window of order dates
    period_start: date = date(2018, 1, 1)
    period_end: date = date(2024, 12, 31)


DEFAULT = Settings()
