"""Strict parsers for the string-typed raw feeds.

Each parser returns NULL for anything that is not exactly the expected
shape instead of guessing, so that bad values surface as data quality
findings rather than silently changed numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd and nothing else: no padding, no time part, no trailing newline.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# An optional minus sign followed only by ASCII digits.
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+\z"
# An optional minus sign, digits, and optionally a point and more digits.
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def parse_iso_date(col: Column) -> Column:
    """Parse an untrimmed ``yyyy-MM-dd`` string that is a real calendar date.

    Impossible dates such as 2023-02-30 give NULL rather than an error. The cast
    alone would take other shapes too, but is faster than parsing by a format.
    """
    return F.when(col.rlike(ISO_DATE_PATTERN), col.try_cast("date"))


def parse_whole_number(col: Column) -> Column:
    """Parse a whole number as BIGINT; '2.0', ' 35', '1e2' and '1,200' are NULL."""
    return F.when(col.rlike(WHOLE_NUMBER_PATTERN), col.try_cast("bigint"))


def parse_plain_decimal(col: Column, decimal_type: str = "decimal(28,8)") -> Column:
    """Parse '14' or '21.5' exactly as a decimal; '14d', ' 18' and 'N/A' are NULL."""
    return F.when(col.rlike(PLAIN_DECIMAL_PATTERN), col.try_cast(decimal_type))


def parse_flag(col: Column) -> Column:
    """True exactly when the raw value is '1'; never NULL."""
    return col.eqNullSafe("1")
