"""Exact arithmetic for published figures.

Planning figures are rounded half away from zero on the exact value.
Averages of whole numbers are therefore rounded from the integer sum and
count, never from a binary double, and variance comes from exact integer
or decimal moments, so that results do not depend on summation order or on
how the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operands of the rounding division are kept at 20 integer digits so that
# Spark's decimal division keeps 18 fractional digits in the quotient.
_WHOLE = "decimal(20,0)"


def round_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places``, exactly.

    ``num`` and ``den`` are whole numbers. The rounded magnitude is
    ``floor((2 |num| 10^p + den) / (2 den))``; with 18 fractional digits in
    the quotient the floor is exact for any denominator below 10^17. The
    result is a DECIMAL with ``places`` fractional digits, NULL when ``den``
    is not positive or either side is NULL.
    """
    scale = 10 ** places
    n = num.cast(_WHOLE)
    d = den.cast(_WHOLE)
    top = (F.abs(n) * F.lit(2 * scale) + d).cast(_WHOLE)
    bottom = (d * F.lit(2)).cast(_WHOLE)
    magnitude = F.floor(top / bottom)
    return F.when(d > 0, (F.signum(n).cast("decimal(1,0)") * magnitude / F.lit(scale))
                  ).cast(f"decimal(38,{places})")


def round_half_up(col: Column, places: int) -> Column:
    """Round a DECIMAL half away from zero to ``places``."""
    return F.round(col, places)


def plain_number(col: Column) -> Column:
    """Print a rounded DECIMAL without trailing zeros or point (10, 14.3, -93)."""
    text = col.cast("string")
    no_zeros = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(no_zeros, r"\.$", "")


def sample_stddev(n: Column, s1: Column, s2: Column) -> Column:
    """Sample standard deviation from exact moments (count, sum, sum of squares).

    ``n*s2 - s1^2`` is computed exactly in decimals before the single
    floating-point division and square root; NULL with fewer than two values.
    """
    num = n.cast("decimal(20,0)") * s2 - squared(s1)
    den = n.cast("double") * (n.cast("double") - F.lit(1.0))
    return F.when(n > 1, F.sqrt(F.greatest(num.cast("double"), F.lit(0.0)) / den))


def squared(col: Column) -> Column:
    """The exact square of whole units, which can exceed a BIGINT."""
    return col.cast("decimal(19,0)") * col.cast("decimal(19,0)")
