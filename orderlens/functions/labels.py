"""Business labels as column expressions.

Every rule list is evaluated in order and the first match wins; the label
texts and thresholds below are the published business vocabulary and must
stay exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.settings import DEFAULT, Settings

# Order statuses the shop emits, and payment methods it accepts (exact text).
ORDER_STATUSES = ["completed", "returned", "return_pending", "shipped", "placed"]
PAYMENT_METHODS = ["credit_card", "coupon", "bank_transfer", "gift_card"]
RETURN_STATUSES = ["returned", "return_pending"]


def first_match(rules: list[tuple[Column, object]], default=None) -> Column:
    """``CASE WHEN`` chain: the first true condition gives its value."""
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if default is None:
        return expr
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def customer_segment(spend: Column, s: Settings = DEFAULT) -> Column:
    """Value segment of a customer from completed spend in dollars."""
    return first_match([
        (spend >= s.high_value_spend, "High Value"),
        (spend >= s.medium_value_spend, "Medium Value"),
        (spend > 0, "Low Value"),
    ], "No Purchase")


def customer_status(days_since_last: Column, s: Settings = DEFAULT) -> Column:
    """Activity status from days since the last order of any status."""
    return first_match([
        (days_since_last.isNull(), "Never Ordered"),
        (days_since_last <= s.active_days, "Active"),
        (days_since_last <= s.churn_days, "At Risk"),
    ], "Churned")


def order_value_segment(total: Column, s: Settings = DEFAULT) -> Column:
    """Value band of one order from its payment total in dollars."""
    return first_match([
        (total >= s.high_value_order, "High Value Order"),
        (total >= s.medium_value_order, "Medium Value Order"),
        (total > 0, "Low Value Order"),
    ], "No Payment")


def value_tier(revenue: Column, frequency: Column) -> Column:
    """Customer tier from completed spend and completed order count."""
    return first_match([
        ((revenue >= 500) & (frequency >= 5), "VIP"),
        ((revenue >= 200) & (frequency >= 3), "Premium"),
        ((revenue >= 50) & (frequency >= 2), "Regular"),
    ], "Basic")


def period_label(n: Column) -> Column:
    """Cohort period description, e.g. 'Period 2 (Early Retention)'."""
    label = first_match([
        (n == 0, "Acquisition"),
        (n == 1, "Month 1"),
        (n <= 3, "Early Retention"),
        (n <= 6, "Mid Retention"),
    ], "Long-term")
    return F.concat(F.lit("Period "), n.cast("string"), F.lit(" ("), label, F.lit(")"))


def payment_mix(card: Column, bank: Column, coupon: Column, payment_count: Column) -> Column:
    """Payment mix of an order from its card, bank and coupon amounts."""
    return first_match([
        ((card > 0) & (bank == 0) & (coupon == 0), "Credit Card Only"),
        ((bank > 0) & (card == 0) & (coupon == 0), "Bank Transfer Only"),
        ((coupon > 0) & (card == 0) & (bank == 0), "Coupon Only"),
        ((card > 0) & (coupon > 0), "Credit Card + Coupon"),
        ((bank > 0) & (coupon > 0), "Bank Transfer + Coupon"),
        (payment_count > 1, "Mixed Payments"),
    ], "Other")


# RFM segments in rule order: (name, condition on recency R, frequency F, monetary M).
def rfm_segment_rules(r: Column, f: Column, m: Column) -> list[tuple[Column, str]]:
    return [
        ((r >= 4) & (f >= 4) & (m >= 4), "Champions"),
        ((r >= 3) & (f >= 4) & (m >= 3), "Loyal Customers"),
        ((r >= 4) & (f >= 2) & (m >= 2), "Potential Loyalists"),
        ((r >= 4) & (f <= 2), "New Customers"),
        ((r >= 2) & (f <= 3) & (m >= 4), "Promising"),
        ((r >= 2) & (f >= 3) & (m >= 3), "Need Attention"),
        ((r <= 3) & (f <= 3) & (m <= 3), "About to Sleep"),
        ((r <= 2) & (f >= 3) & (m >= 3), "At Risk"),
        ((r <= 2) & (f >= 4) & (m >= 4), "Cannot Lose Them"),
        ((r <= 2) & (f <= 2) & (m >= 2), "Hibernating"),
    ]


RFM_SEGMENTS = [
    "Champions", "Loyal Customers", "Potential Loyalists", "New Customers", "Promising",
    "Need Attention", "About to Sleep", "At Risk", "Cannot Lose Them", "Hibernating", "Lost",
]


def rfm_segment(r: Column, f: Column, m: Column) -> Column:
    return first_match(rfm_segment_rules(r, f, m), "Lost")


# Action priorities in rule order, and the business order used to sort reports.
ACTION_PRIORITY_ORDER = [
    "P1 - Retain & Reward", "P1 - Win Back", "P2 - Develop", "P2 - Monitor", "P3 - Re-engage",
]


def action_priority(r: Column, f: Column, m: Column) -> Column:
    return first_match([
        ((r >= 4) & (f >= 4) & (m >= 4), "P1 - Retain & Reward"),
        ((r <= 2) & (f >= 4) & (m >= 4), "P1 - Win Back"),
        ((r >= 4) & (f <= 2), "P2 - Develop"),
        ((r <= 2) & (f <= 2), "P3 - Re-engage"),
    ], "P2 - Monitor")


def ordinal(col: Column, order: list[str]) -> Column:
    """Position of ``col`` in ``order`` (1-based); values not listed sort last."""
    return first_match([(col == v, i + 1) for i, v in enumerate(order)], len(order) + 1)
