"""Text cleaning: whitespace trimming and missing-value blanking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from replenish.config import NA_TOKENS

# The Unicode White_Space characters: tab, line feed, vertical tab, form
# feed, carriage return, space, next line, no-break space, ogham space,
# en quad to hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_ws(col: Column) -> Column:
    """Strip leading and trailing Unicode whitespace (tabs and U+00A0 too).

    Spark's ``trim`` only removes the ASCII space, so the character set is
    given explicitly.
    """
    return F.btrim(col, F.lit(WHITESPACE))


def blank_missing(col: Column, tokens=NA_TOKENS) -> Column:
    """NULL and exact NA tokens become ''; every other value is unchanged."""
    return F.when(col.isNull() | col.isin(*tokens), F.lit("")).otherwise(col)
