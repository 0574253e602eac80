"""Number formatting for display. All functions round half to even and preserve nulls."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENCY = "₱"


def format_count(count: Column) -> Column:
    """Format a count with thousands separators: ``1234567`` becomes ``1,234,567``."""
    return F.format_number(count, 0)


def format_money(amount: Column, symbol: str = CURRENCY, places: int = 0) -> Column:
    """Format an amount as currency: ``12344.50`` becomes ``₱12,344``."""
    return F.concat(F.lit(symbol), F.format_number(F.bround(amount, places), places))


def format_millions(amount: Column, symbol: str = CURRENCY) -> Column:
    """Format an amount in millions: ``12300000`` becomes ``₱12.30M``."""
    millions = F.bround(amount * F.lit(Decimal("0.000001")), 2).cast("decimal(32,2)")
    return F.concat(F.lit(symbol), millions.cast("string"), F.lit("M"))
