"""Numeric expressions: probability parsing, exact rounding, arg-max."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with an optional exponent, as written inside 'tensor(...)'
# or bare ('87.25', '100.', '1.2000e-05').
NUMBER_PATTERN = "[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?"


def parse_probability(text: Column) -> Column:
    """The number inside a probability text as a double; NULL if there is none."""
    found = F.regexp_extract(text, NUMBER_PATTERN, 0)
    return F.when(found != "", found).try_cast("double")


def argmax_class(*values: Column) -> Column:
    """1-based position of the largest value, the first position winning ties."""
    arr = F.array(*values)
    return F.array_position(arr, F.array_max(arr)).cast("int")


def ten_thousandths(value: Column) -> Column:
    """A score with at most four decimals as an exact integer count of 1e-4."""
    return F.round(value * 10000).cast("long")


def mean_hundredths(units_sum: Column, n_rows: Column) -> Column:
    """Exact mean rounded half away from zero to two decimals.

    ``units_sum`` is a sum of ten-thousandths and ``n_rows`` the divisor, so the
    rounding is integer arithmetic and never sees binary floating-point error:
    hundredths = floor((2|S| + 100n) / (200n)). NULL when ``units_sum`` is NULL
    (every value was NULL).
    """
    num = F.abs(units_sum).cast("long") * 2 + n_rows.cast("long") * 100
    den = n_rows.cast("long") * 200
    steps = ((num - F.pmod(num, den)) / den).cast("long")
    return (F.when(units_sum.isNull(), F.lit(None).cast("double"))
            .when(steps == 0, F.lit(0.0))
            .when(units_sum < 0, -steps.cast("double") / 100)
            .otherwise(steps.cast("double") / 100))


def half_star(mean: Column) -> Column:
    """Mean star rating rounded to the nearest half star, halves away from zero."""
    return F.round(mean * 2) / 2
