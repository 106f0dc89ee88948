"""Exact arithmetic on counts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    format_string,
    lit,
    try_divide,
)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return call_function("div", dividend.cast("bigint"), lit(divisor).cast("bigint"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio of counts as a percentage such as ``3.12%``, rounding half to even."""
    scaled = numerator * 10_000
    basis_points = integer_divide(scaled, denominator)
    should_round_up = 2 * (scaled % denominator) + basis_points % 2 > denominator
    basis_points = basis_points + should_round_up.cast("bigint")
    return format_string(
        "%d.%02d%%", integer_divide(basis_points, 100), basis_points % 100
    )
