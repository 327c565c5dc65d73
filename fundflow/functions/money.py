"""Formulas and null handling shared by the financial reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

TRADING_DAYS_PER_YEAR = 252
BASIS_POINTS = 10_000


def daily_fee(assets: Column, expense_ratio: Column) -> Column:
    """Return the fee accrued in one trading day at an annual expense ratio."""
    return assets * (expense_ratio / TRADING_DAYS_PER_YEAR)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0))


def total(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 instead of null for empty or all-null input."""
    return coalesce_zero(F.sum(amount))
