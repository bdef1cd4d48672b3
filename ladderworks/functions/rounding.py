"""Rounding functions for the three supported modes, which differ only at or near ties.

========  =====  =====  =====
mode      0.125  2.675  0.025
========  =====  =====  =====
exact     0.12   2.67   0.03
half up   0.13   2.68   0.03
scaled    0.12   2.68   0.02
========  =====  =====  =====
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this limit, a double cannot represent every integer.
_EXACT_INTEGER_LIMIT = 2.0**53


def round_exact(value: Column, digits: int = 2) -> Column:
    """Round the double's exact binary value, ties to even, like Python's ``round``. Supports 0 to 6 digits.

    Scaling error only affects the result when the product is exactly halfway between two integers. In that case,
    the product is recomputed losslessly from the value's high and low bits to determine the rounding direction.
    """
    if not 0 <= digits <= 6:
        raise ValueError(f"digits must be from 0 to 6, not {digits}")
    scale = F.lit(10.0**digits)
    scaled = value * scale
    nearest = F.rint(scaled)
    high_bits = value.cast("float").cast("double")
    scaling_error = (high_bits * scale - scaled) + (value - high_bits) * scale
    return (
        F.when(
            F.abs(scaled - nearest) == 0.5,
            F.rint(scaled + F.signum(scaling_error) * 0.5) / scale,
        )
        .when(F.abs(scaled) < _EXACT_INTEGER_LIMIT, nearest / scale)
        .otherwise(value)
    )


def round_half_up(value: Column, digits: int = 2) -> Column:
    """Round the double's shortest decimal representation, ties away from zero."""
    return F.round(value, digits)


def round_scaled(value: Column, digits: int = 2) -> Column:
    """Scale as a double, round to the nearest integer (ties to even) and scale back, like numpy's ``round``."""
    scale = F.lit(10.0**digits)
    return F.rint(value * scale) / scale


def to_hundredths(value: Column) -> Column:
    """Multiply ``value`` by 100, exactly for two-decimal values: 0.29 gives 29, not 28.999999999999996."""
    scaled = value * 100
    rounded = F.rint(scaled)
    return F.when(rounded / 100 == value, rounded).otherwise(scaled)


def to_integer_hundredths(value: Column) -> Column:
    """A two-decimal number as an integer count of hundredths; null if it has more decimals or is too large."""
    rounded = F.rint(value * 100)
    return F.when(
        (rounded / 100 == value) & (F.abs(rounded) < _EXACT_INTEGER_LIMIT),
        rounded.try_cast("bigint"),
    )


def rounded_mean(value: Column) -> Column:
    """Return an aggregate expression for the mean, rounded to two decimals with ties to even.

    Two-decimal values are summed as integers, so summation order cannot affect how a tie is rounded. Groups
    containing other values fall back to ``round_scaled`` on the floating-point mean.
    """
    hundredths = to_integer_hundredths(value)
    total = F.sum(hundredths.cast("decimal(18,0)"))
    count = F.count(value)
    remainder = F.pmod(total, count)
    quotient = ((total - remainder) / count).cast("bigint")
    should_round_up = remainder * 2 + F.pmod(quotient, F.lit(2)) > count
    exact_mean = (quotient + should_round_up.cast("int")) / 100
    return F.when((count > 0) & (F.count(hundredths) == count), exact_mean).otherwise(
        round_scaled(F.avg(value))
    )
