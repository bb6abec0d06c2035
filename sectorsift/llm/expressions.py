"""Row-level column expression helpers built from native Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often the body references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sums or maxima of an array of non-negative numbers.

    Appending one result at a time would copy the array for every element. This uses a Hillis-Steele
    scan instead, combining each element with the one 1, 2, 4, ... positions before it.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        def combine_element(value: Column, index: Column) -> Column:
            return combine(
                value, F.zeroifnull(F.get(acc, index - F.pow(2, exponent).cast("int")))
            )

        return F.transform(acc, combine_element)

    def scan(initial: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int"))
        return F.aggregate(exponents, initial, scan_step)

    return let(values, scan)
