"""Exact decimal results for the age reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean_2dp(total: Column, count: Column) -> Column:
    """total / count rounded once to two decimals, halves away from zero, as DECIMAL(10,2).

    Integer arithmetic keeps the quotient exact: no intermediate rounding happens, so 200 ages
    of 20 and one of 21 give 20.00 rather than the 20.01 of a rounded average.
    """
    magnitude = F.abs(total).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    numerator = magnitude * 200 + n
    # Subtracting the remainder first makes the division exact, so no rounding can creep in.
    hundredths = ((numerator - F.pmod(numerator, n * 2)) / (n * 2)).cast("decimal(36,0)")
    signed = F.when(total < 0, -hundredths).otherwise(hundredths)
    return F.when(
        count > 0, (signed * F.lit(0.01).cast("decimal(3,2)")).cast("decimal(10,2)")
    )


def whole_to_2dp(value: Column) -> Column:
    """A whole number written with two decimals, as DECIMAL(10,2)."""
    return value.cast("decimal(10,2)")
