"""Exact decimal arithmetic for monetary amounts and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
WEIGHTED_MONEY = "decimal(24,6)"
MONTHS_PER_YEAR = 12


def cents_to_dollars(cents: Column | str) -> Column:
    """Convert integer cents to decimal dollars. No currency conversion is applied."""
    cents = F.col(cents) if isinstance(cents, str) else cents
    return (cents.cast("decimal(20,0)") / 100).cast(MONEY)


def annualize(monthly_col: str) -> Column:
    """Convert a monthly amount to an annual amount."""
    return (F.col(monthly_col) * MONTHS_PER_YEAR).cast(MONEY)


def money_sum(amount: Column | str, data_type: str = MONEY) -> Column:
    """Sum `amount`, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(data_type)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return a decimal percentage, rounded half away from zero to 2 places; null unless `denominator` is positive."""
    return F.when(
        denominator > 0,
        (numerator.cast(MONEY) * 100 / denominator.cast(MONEY)).cast(MONEY),
    )


def money_text(amount: Column) -> Column:
    """Format an amount with one decimal place, or two where needed: 1200.0, 19.5, 7.25."""
    return F.regexp_replace(amount.cast(MONEY).cast("string"), "0$", "")
