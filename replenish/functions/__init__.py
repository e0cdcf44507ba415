"""Column expressions shared by the jobs.

All helpers return ``pyspark.sql.Column`` objects built from built-in
functions, so they stay inside whole-stage code generation.
"""

from replenish.functions.text import WHITESPACE, blank_missing, trim_ws
from replenish.functions.parsing import (
    parse_iso_date,
    parse_whole_number,
    parse_plain_decimal,
    parse_flag,
)
from replenish.functions.codes import (
    lookup_code,
    normalize_size,
    normalize_region,
    item_category,
    is_dirty_size,
)
from replenish.functions.calendar import week_start, week_of_year, month_start
from replenish.functions.numbers import (
    round_ratio,
    round_half_up,
    plain_number,
    sample_stddev,
)

__all__ = [
    "WHITESPACE", "blank_missing", "trim_ws",
    "parse_iso_date", "parse_whole_number", "parse_plain_decimal", "parse_flag",
    "lookup_code", "normalize_size", "normalize_region", "item_category", "is_dirty_size",
    "week_start", "week_of_year", "month_start",
    "round_ratio", "round_half_up", "plain_number", "sample_stddev",
]
