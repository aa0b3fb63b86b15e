"""Deterministic ratios and means, rounded to one decimal place.

Floating-point sums of values such as 0.05 depend on row order, so ties can round differently
between runs. These helpers use fixed-point arithmetic, adding and dividing only integers. The
integers are stored as doubles, which are exact up to 2**53 and, unlike longs, cannot fail a job
with an overflow caused by a single extreme outlier.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    floor,
    isnotnull,
    lit,
    rint,
    signum,
    try_divide,
    when,
)

from spokehouse.functions import ColumnOrName, as_column


def to_scaled_int(value: ColumnOrName, decimals: int) -> Column:
    """Scale a value to a fixed-point integer, e.g. 12.35 with two decimals becomes 1235."""
    return rint(as_column(value) * float(10**decimals))


def ratio_in_tenths(numerator: ColumnOrName, denominator: Column | int) -> Column:
    """Return the ``ratio`` as an integer number of tenths."""
    tenths = try_divide(as_column(numerator) * 10.0, lit(denominator))
    # The division is correctly rounded, so it produces a tie only if the exact ratio is a tie.
    return signum(tenths) * floor(F.abs(tenths) + 0.5)


def ratio(numerator: ColumnOrName, denominator: Column | int) -> Column:
    """Divide two integers, rounding half away from zero; null if the denominator is 0."""
    # Adding 0.0 normalizes negative zero.
    return ratio_in_tenths(numerator, denominator) / 10 + 0.0


def decimal_ratio(numerator: Column, denominator: Column) -> Column:
    """Compute ``ratio`` for decimals beyond double precision; null unless the denominator > 0."""
    tenths = call_function("div", 20 * F.abs(numerator) + denominator, 2 * denominator)
    return when(denominator > 0, signum(numerator) * tenths / 10 + 0.0)


def percent(numerator: ColumnOrName, denominator: Column) -> Column:
    """Return one integer as a percentage of another."""
    return ratio(as_column(numerator) * 100.0, denominator)


def round_to_tenths(value: ColumnOrName, decimals: int) -> Column:
    """Round a value with ``decimals`` decimal places to one decimal place."""
    return ratio(to_scaled_int(value, decimals), 10**decimals)


def total(value: ColumnOrName, decimals: int, divisor: int) -> Column:
    """Sum values with ``decimals`` decimal places and divide the result by ``divisor``."""
    return ratio(F.sum(to_scaled_int(value, decimals)), divisor * 10**decimals)


def mean(value: ColumnOrName, decimals: int, summed: Column | None = None) -> Column:
    """Average values with ``decimals`` decimal places; null if there are no values.

    For pre-aggregated rows, ``summed`` is the number of values in each row's subtotal.
    """
    count = F.count(value) if summed is None else F.sum(when(isnotnull(value), summed))
    return ratio(F.sum(to_scaled_int(value, decimals)), count * 10**decimals)
