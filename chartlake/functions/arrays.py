"""Array expressions that run in near-linear time on very long arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a cumulative aggregate over an array, such as a running sum or maximum.

    Appending to an accumulator would copy it for every element. This uses a Hillis-Steele scan
    instead: each pass combines every element with an earlier one, doubling the offset each time.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        offset = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= offset, combine(acc[i - offset], x)).otherwise(x),
        )

    def scan_array(array: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(levels, array, scan_step)

    return bind_once(values, scan_array)
