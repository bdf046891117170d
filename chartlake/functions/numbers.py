"""Numeric expressions for counts, division and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_zero(count: Column | str) -> Column:
    """Replace a null count, such as one from an outer join or an empty sum, with 0."""
    return F.coalesce(count, F.lit(0).cast("bigint"))


def divide_to_two_decimals(total: Column, count: Column, digits: int = 10) -> Column:
    """Return ``total / count`` rounded half up to two decimals, or null if ``count`` is 0.

    ``avg`` over decimals keeps only four decimal places, which would round 2.00499 twice: to 2.0050
    and then to 2.01. Dividing decimals of scale 0 keeps eighteen.
    """
    quotient = F.try_divide(total.cast("decimal(20,0)"), count.cast("decimal(20,0)"))
    return quotient.cast(f"decimal({digits},2)")


def format_two_decimals(value: Column) -> Column:
    """Format a double's exact binary value to two decimals, ties to even: 2.675 gives ``2.67``."""
    return F.call_function("format_number", value, F.lit("0.00"))
