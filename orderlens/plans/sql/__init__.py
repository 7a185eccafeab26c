"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file in this folder is the final ``SELECT`` of one query;
the files in ``base/`` are the shared steps (staging, dimension, fact, RFM
inputs), kept in integer cents so every rounding can be done exactly with
integer arithmetic. ``reference_sql(name)`` returns one self-contained
statement over the raw tables, registered as views under their own names.
The Spark jobs are tested against these statements.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent

# shared steps, in dependency order
BASE_STEPS = [
    "stg_customers", "stg_orders", "stg_payments", "customer_order_stats", "customer_spend_cents",
    "customer_dimension_cents", "order_payment_rollup_cents", "order_fact_cents",
    "rfm_metrics_base", "rfm_scored", "rfm_segmented",
]

_RQ = re.compile(r"\{rq\('([^']*)', '([^']*)'\)\}")


def _round_quotient(match: re.Match) -> str:
    """``n / d`` rounded half away from zero to an integer, in exact integer
    arithmetic; NULL when either side is NULL or ``d`` is 0."""
    n, d = match.group(1), match.group(2)
    return (f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL "
            f"ELSE sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END)")


def _expand(text: str) -> str:
    return _RQ.sub(_round_quotient, text.strip().rstrip(";"))


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The complete reference statement for query ``name``."""
    steps = ",\n".join(f"{step} AS (\n{_expand((_DIR / 'base' / f'{step}.sql').read_text())}\n)"
                       for step in BASE_STEPS)
    final = _expand((_DIR / f"{name}.sql").read_text())
    if final[:5].upper() == "WITH ":
        return f"WITH {steps},\n{final[5:]}"
    return f"WITH {steps}\n{final}"
