"""Half-even rounding for reported values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, rint, when

FLOAT_TOLERANCE = 1e-9
_STABLE_DIGITS = 11


def remove_float_noise(value: Column) -> Column:
    """Round away floating-point noise that depends on the order in which partial sums were merged."""
    return F.round(value, _STABLE_DIGITS)


def round_half_even(value: Column, digits: int) -> Column:
    """Round an aggregate half-even, resolving ties consistently regardless of partitioning."""
    return bround(remove_float_noise(value), digits)


def round_to_hundredths(value: Column) -> Column:
    """Round half-even to two decimals without allocating a decimal object for every row.

    Adding 0.0 normalises the -0.0 produced by rounding a tiny negative error.
    """
    return rint(value * 100) / 100 + 0.0


def zero_if_tiny(value: Column) -> Column:
    """Zero out values within ``FLOAT_TOLERANCE`` of zero, so errors that cancel out are reported as exactly zero."""
    return when(F.abs(value) <= FLOAT_TOLERANCE, 0.0).otherwise(value)
