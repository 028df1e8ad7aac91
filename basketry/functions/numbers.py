"""Rounding and rate calculations used by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint


def round_even(value: Column, decimals: int) -> Column:
    """Scale the double, round half to even and scale back.

    Spark's `round` rounds half up and `bround` works on decimal digits, so they give different results
    for values such as 4.125 and 1.015.
    """
    scale = float(10**decimals)
    return rint(value * scale) / scale


def percent(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Return `numerator` as a rounded percentage of `denominator`."""
    return round_even(numerator * 100.0 / denominator, decimals)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce_zero(F.sum(value))
