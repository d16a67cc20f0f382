"""Exact money arithmetic.

Prices are DECIMAL(12,2) and discounts DECIMAL(4,2), so a line's net revenue
``quantity * unit_price * (1 - discount)`` is exact in DECIMAL(37,4); sums are
kept in DECIMAL(38,4) so their value never depends on summation order, and
rounding happens once, at the end, with halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,4)"
CENTS = "decimal(38,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_revenue(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price",
                discount: str | Column = "discount") -> Column:
    """``quantity * unit_price * (1 - discount)``, exact; negative for returns."""
    return (col(quantity) * col(unit_price) * (F.lit(1) - col(discount))).cast(EXACT)


def round_cents(c: str | Column) -> Column:
    """Round an exact decimal to 2 places, halves away from zero."""
    return F.round(col(c), 2).cast(CENTS)


def round_half_up(c: str | Column, places: int) -> Column:
    """Round a double to ``places`` decimals, halves up, as its decimal text reads.

    ``round`` on a double works on the binary value, so 2 + 1.65 * 1 (stored
    as 3.64999...) would give 3.6. Passing through a 12-place decimal first
    rounds the value as written, 3.65, to 3.7. NaN and infinities give NULL.
    """
    return F.round(col(c).cast("double").try_cast("decimal(38,12)"), places).cast("double")


round_ratio = round_half_up


def exact_sum(c: str | Column) -> Column:
    return F.sum(col(c)).cast(EXACT)


def exact_mean(total: str | Column, count: str | Column) -> Column:
    """``total / count`` for an exact decimal total, kept as a decimal with 14 places."""
    return col(total).cast("decimal(28,4)") / col(count).cast("decimal(18,0)")
