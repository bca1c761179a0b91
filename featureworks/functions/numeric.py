"""Numeric helpers: NaN handling and exact sums and means of money amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts are dollars with two decimals; 18 digits hold any single amount.
MONEY_DECIMAL = "decimal(18,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; Spark otherwise treats NaN as an ordinary, largest value."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def to_money_decimal(c) -> Column:
    """The amount as an exact two-decimal number (NaN must already be NULL)."""
    return _col(c).cast(MONEY_DECIMAL)


def exact_sum(c) -> Column:
    """Sum of amounts computed in decimal, so the result does not depend on row order."""
    return F.sum(to_money_decimal(c)).cast("double")


def exact_mean(c) -> Column:
    """Mean of the non-null amounts: exact decimal sum divided by the count.

    NULL when there are no amounts. Works as an aggregate and over a window frame
    (call ``.over`` on the pieces via :func:`exact_mean_over`).
    """
    c = _col(c)
    n = F.count(c)
    return F.when(n > 0, exact_sum(c) / n)


def exact_mean_over(c, window) -> Column:
    """:func:`exact_mean` over a window frame."""
    c = _col(c)
    n = F.count(c).over(window)
    return F.when(n > 0, F.sum(to_money_decimal(c)).over(window).cast("double") / n)
