"""Numeric parsing for dirty text, and guards against invalid values in arithmetic."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]*+"
_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
_MAGNITUDE = (
    rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:e[+-]?{_DIGITS})?|inf(?:inity)?"
)
# The sign of a NaN is excluded from the capture group because Spark's cast rejects it.
_LENIENT_NUMBER = (
    rf"(?i)\A{_SPACE}(?:[+-](?=nan))?(nan|[+-]?(?:{_MAGNITUDE})){_SPACE}\z"
)

PLAIN_INTEGER = r"\A[+-]?[0-9]++\z"
PLAIN_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, terms)


def is_finite(*values: Column | str) -> Column:
    """Check that no value is null, NaN or infinite. Spark orders NaN above infinity, so one comparison covers both."""
    return all_of(F.abs(value) < math.inf for value in values)


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null. Aggregates skip nulls, whereas one NaN makes the mean and maximum NaN."""
    return F.when(is_finite(value), value)


def is_nonzero(*values: Column) -> Column:
    """Check that every value is non-null and nonzero. Negative values and NaN pass."""
    return all_of(value != 0 for value in values)


def divide_floor_one(dividend: Column, divisor: Column) -> Column:
    """Divide with the divisor clamped to a minimum of 1, including fractional and negative divisors."""
    return dividend / F.greatest(divisor, F.lit(1.0))


def divide_zero_safe(dividend: Column, divisor: Column) -> Column:
    """Divide, replacing a divisor of exactly 0 with 1 and leaving other divisors unchanged."""
    return dividend / F.when(divisor == 0, 1.0).otherwise(divisor)


def read_number(text: Column) -> Column:
    """Parse a loosely formatted number such as ``" 1,155 "``, ``"3_500"`` or ``"-inf"``, returning null if invalid.

    A plain cast is not enough: it rejects separators but accepts ``7d`` and hexadecimal floats.
    """
    number = F.regexp_extract(F.replace(text, F.lit(",")), _LENIENT_NUMBER, 1)
    return F.replace(number, F.lit("_")).try_cast("double")


def clean_number(text: Column) -> Column:
    """Parse a counter from a CSV cell, returning NaN for an empty (null) cell and 0 for non-numeric text."""
    return F.when(text.isNull(), math.nan).otherwise(
        F.coalesce(read_number(text), F.lit(0.0))
    )


def parse_plain_decimal(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number without separators, returning null for any other input."""
    trimmed = F.trim(text)
    return F.when(
        trimmed.rlike(PLAIN_DECIMAL), finite_or_null(trimmed.try_cast("double"))
    )
