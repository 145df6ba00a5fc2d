"""Exact integer arithmetic for values that would lose precision as doubles."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, struct

_EIGHTEEN_DIGITS = 10**18


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return call_function("div", dividend, lit(divisor))


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Return an exact sort key for the fraction `numerator / denominator` in [0, 1].

    The key holds the first 36 decimal places, enough to distinguish any two fractions with
    denominators below 10^18. Doubles start to collide at denominators of about 10^8.
    """
    scaled = numerator.cast("decimal(19,0)") * _EIGHTEEN_DIGITS
    remainder = (scaled % denominator).cast("decimal(19,0)") * _EIGHTEEN_DIGITS
    return struct(
        integer_divide(scaled, denominator), integer_divide(remainder, denominator)
    )
