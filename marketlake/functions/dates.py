"""Calendar helpers over timestamps without a time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def purchase_date(col: str = "purchased_at") -> Column:
    return F.to_date(F.col(col))


def month_start(col: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.to_date(c), "month")


def seconds_between(start: str, end: str) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", F.col(start), F.col(end))


def month_index(col: Column | str) -> Column:
    """Months since year 0, so differences count whole calendar months."""
    c = F.col(col) if isinstance(col, str) else col
    return F.year(c) * 12 + F.month(c)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Exact numerator as double divided once; NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
