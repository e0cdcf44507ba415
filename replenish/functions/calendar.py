"""Calendar helpers. Planning weeks start on Sunday."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(date_col: Column) -> Column:
    """The Sunday on or before the date (``dayofweek`` is 1 on Sunday)."""
    return F.date_sub(date_col, F.dayofweek(date_col) - 1)


def week_of_year(date_col: Column) -> Column:
    """Week number 0 to 53 where days before the year's first Sunday are week 0."""
    return F.floor((F.dayofyear(date_col) + 7 - F.dayofweek(date_col)) / 7).cast("bigint")


def month_start(date_col: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(date_col, "month")
