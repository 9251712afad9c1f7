"""Finiteness checks and rounding, using floating-point arithmetic to avoid per-row decimal conversion."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions import ColumnOrName, as_column

# Tolerance for ties: well below the rounding precision, but above the error from a few floating-point operations.
# An absolute epsilon has no effect on large values, so a relative one of two units in the last place (ULPs) is added.
_ABSOLUTE_EPSILON = 1e-9
_RELATIVE_EPSILON = 2.0**-51


def is_finite(value: ColumnOrName, *others: ColumnOrName) -> Column:
    """Check whether all values are finite (neither NaN nor infinite). Never true for null."""
    finite = F.abs(value) < math.inf
    return finite & is_finite(*others) if others else finite


def without_nan(value: ColumnOrName) -> Column:
    """Cast to double and replace NaN, which marks a missing measure, with null."""
    return F.nanvl(as_column(value).cast("double"), F.lit(None).cast("double"))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to `low`..`high`. Nulls propagate, whereas `greatest` and `least` would skip them."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _round_half_up(value: Column) -> Column:
    return F.rint(
        value
        + (_ABSOLUTE_EPSILON + F.least(F.abs(value) * _RELATIVE_EPSILON, F.lit(0.25)))
    )


def round_half_up(value: ColumnOrName, digits: int) -> Column:
    """Round a computed value to `digits` decimal places, with ties toward positive infinity."""
    scale = 10.0**digits
    return _round_half_up(as_column(value) * scale) / scale


def to_scaled_integer(value: ColumnOrName, digits: int) -> Column:
    """Scale a stored value by 10^digits and round it to a whole number, with ties away from zero.

    A 32-bit 1.1 reads as 1.10000002, which compares greater than 1.1. Scaled to hundredths, both are 110.
    """
    scaled = as_column(value).cast("double") * 10.0**digits
    return F.signum(scaled) * _round_half_up(F.abs(scaled))


def round_half_even(value: Column, digits: int) -> Column:
    """Round by the exact binary value, as Python's `round` does: 4.125 gives 4.12, and 2.675 gives 2.67.

    Rounding error in the scaling step can create a false tie. Splitting the value into a 32-bit high part and a
    remainder makes both products exact and recovers the sign of the error, which breaks the tie. This holds for
    values in the range of a 32-bit float.
    """
    scale = 10.0**digits
    scaled = value * scale
    high_part = value.cast("float").cast("double")
    rounding_error = (high_part * scale - scaled) + (value - high_part) * scale
    is_tie = F.abs(scaled - F.rint(scaled)) == 0.5
    return (
        F.rint(F.when(is_tie, scaled + F.signum(rounding_error) / 4).otherwise(scaled))
        / scale
    )


def format_fixed_point(value: ColumnOrName, digits: int) -> Column:
    """Format a number as Python does, rounding its binary value half to even. Missing values become `nan`."""
    number = F.coalesce(as_column(value), F.lit(math.nan))
    formatted = F.translate(F.format_number(number, digits), ",", "")
    return (
        F.when(is_finite(number), formatted)
        .when(F.isnan(number), "nan")
        .when(number > 0, "inf")
        .otherwise("-inf")
    )
