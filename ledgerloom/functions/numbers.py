"""Strict parsing of numeric strings, and arithmetic helpers that never raise."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches strings of only ASCII digits, signs, decimal points, exponent markers and whitespace.
# Listing the characters instead of using ranges lets Java test each with a single lookup.
_NUMERIC_CHARS_PATTERN = r"^[0123456789+\-.eE \t\n\x0b\f\r]*\z"


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is infinite or NaN.

    ``x % inf`` is ``x`` for finite ``x`` and NaN otherwise. ``number`` is referenced only once
    because Spark would re-evaluate the upstream parsing for each reference in a filter or branch.
    """
    return F.nanvl(number % math.inf, F.lit(None))


def parse_number(text: Column) -> Column:
    """Parse digits with an optional sign, decimal point and exponent as a finite double, else null.

    A plain cast would also accept '1.5d', '0x1p3' or 'NaN'.
    """
    return finite_or_null(
        F.when(text.rlike(_NUMERIC_CHARS_PATTERN), text.try_cast("double"))
    )


def positive_or_null(number: Column) -> Column:
    """Return the number if it is positive, otherwise null so that aggregates skip it."""
    return F.when(number > 0, number)


def sum_if(condition: Column, column: str) -> Column:
    """Sum a column over the rows matching ``condition``, returning zero if none match."""
    return F.sum(
        F.when(condition & F.col(column).isNotNull(), F.col(column)).otherwise(0)
    )
