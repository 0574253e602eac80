"""Numeric parsing, division and rounding.

Monetary amounts are summed as decimals so that totals do not depend on partitioning.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.schemas import MONEY

_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal as a double, else null. A plain cast would accept ``88d`` and ``inf``."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def truncate_int(number: Column) -> Column:
    """Truncate to an integer, returning null on overflow."""
    return number.try_cast("int")


def round_to_money(amount: Column) -> Column:
    """Convert a double to a two-place decimal by scaling to cents and rounding half to even.

    ``round`` and ``bround`` use the double's decimal representation and can differ by a cent.
    """
    cents = F.rint(amount * 100).try_cast("bigint")
    return (cents * F.lit(Decimal("0.01"))).try_cast(MONEY)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Return the truncated quotient, which is exact even where a double would lose precision."""
    return F.call_function("div", numerator, denominator)


def single_bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at the zero-based ``position`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)


def percent(part: Column, whole: Column) -> Column:
    """Return the unrounded percentage, or null if ``whole`` is zero."""
    return ratio(part * 100, whole)


def rounded_ratio(total: Column, count: Column, places: int) -> Column:
    """Divide an integer or decimal by a count, rounding half away from zero; null for a zero count.

    Integer division keeps the result exact. Decimal division would cause double rounding, which
    can round up a quotient just below the midpoint.
    """
    scale = 10**places
    scaled_quotient = integer_divide(F.abs(total) * (2 * scale) + count, count * 2)
    return F.when(
        count > 0,
        F.when(total < 0, -scaled_quotient).otherwise(scaled_quotient) / scale,
    )


def rounded_percent(part: Column, count: Column) -> Column:
    """Return ``part`` as a percentage of ``count``, rounded to one decimal place."""
    return rounded_ratio(part * 100, count, 1)
