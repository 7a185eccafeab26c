"""A small hand-checked shop, and the same shop with planted faults.

All names and amounts are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from orderlens.sources.raw import RawTables
from orderlens.sources.schemas import RAW_CUSTOMERS, RAW_ORDERS, RAW_PAYMENTS

LOADED = datetime(2024, 4, 30, tzinfo=timezone.utc)

CUSTOMERS = [(1, "ana", "ROY"), (2, "Bo", "Li"), (3, "Cy", "Fox"), (4, "Di", "Orr"), (5, "Ed", "Poe")]
ORDERS = [
    (1, 1, date(2023, 12, 31), "completed"),
    (2, 1, date(2024, 1, 1), "completed"),
    (3, 1, date(2024, 3, 31), "returned"),
    (4, 2, date(2023, 12, 15), "completed"),
    (5, 2, date(2024, 1, 31), "completed"),
    (6, 3, date(2024, 1, 30), "completed"),
    (7, 4, date(2024, 3, 1), "shipped"),
    (8, 4, date(2024, 3, 30), "return_pending"),
]
PAYMENTS = [
    (1, 1, "credit_card", 2000), (2, 1, "coupon", 1000),
    (3, 2, "credit_card", 1500), (4, 2, "gift_card", 500),
    (5, 3, "bank_transfer", 1500),
    (6, 4, "credit_card", 1000), (7, 4, "bank_transfer", 1000),
    (8, 6, "gift_card", 1499),
    (9, 7, "coupon", 0),
    (10, 8, "coupon", 100),
]

DIRTY_CUSTOMERS = [(5, "Ed", "Poe"), (6, None, "Kay")]
DIRTY_ORDERS = [(9, 99, date(2024, 1, 5), "completed"), (10, 1, date(2024, 1, 5), "lost"),
                (11, None, date(2024, 1, 5), None)]
DIRTY_PAYMENTS = [(11, 99, "crypto", 100)]


def shop(spark, dirty: bool = False) -> RawTables:
    c = CUSTOMERS + (DIRTY_CUSTOMERS if dirty else [])
    o = ORDERS + (DIRTY_ORDERS if dirty else [])
    p = PAYMENTS + (DIRTY_PAYMENTS if dirty else [])
    return RawTables(
        customers=spark.createDataFrame([r + (LOADED,) for r in c], RAW_CUSTOMERS),
        orders=spark.createDataFrame([r + (LOADED,) for r in o], RAW_ORDERS),
        payments=spark.createDataFrame([r + (LOADED,) for r in p], RAW_PAYMENTS),
    )
