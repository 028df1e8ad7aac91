"""Derived feature columns for orders and order lines."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, when

from basketry.schemas import UNKNOWN

# Names of the weekday numbers 0 to 6 in the feed, whose week starts on Saturday.
DAY_NAMES = (
    "Saturday",
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
)

# Inclusive hour range of each time-of-day category; all remaining hours are night.
DAY_PARTS = {"morning": (5, 11), "afternoon": (12, 16), "evening": (17, 20)}
NIGHT = "night"


def code_to_label(code: Column, labels: Sequence[str]) -> Column:
    """Map a zero-based code to its label, or to null if the code is out of range."""
    return get(lit(list(labels)), code.try_cast("int"))


def day_name(weekday: Column) -> Column:
    """Map a weekday number to its English name."""
    return coalesce(code_to_label(weekday, DAY_NAMES), lit(UNKNOWN))


def time_category(hour: Column) -> Column:
    """Map an hour to its time-of-day category."""
    cases = [
        when(hour.between(*hour_range), name) for name, hour_range in DAY_PARTS.items()
    ]
    return coalesce(*cases, lit(NIGHT))


def first_order_flag(gap_days: Column) -> Column:
    """Return 1 for a gap of zero days. A same-day repeat order is therefore also flagged as a first order."""
    return (gap_days == 0).cast("int")


def reorder_flag(reordered: Column) -> Column:
    """Return 1 if the source flag is exactly 1, and 0 for any other non-null value."""
    return (reordered == 1).cast("int")
