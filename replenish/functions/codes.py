"""Code normalisation: sizes, regions and garment categories."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from replenish.config import (
    ITEM_CATEGORIES,
    OTHER_CATEGORY,
    REGION_CITY_NAMES,
    SIZE_ALIASES_ISSUES,
    UNKNOWN_REGION,
    UNKNOWN_SIZE,
    VALID_REGIONS,
    VALID_SIZES,
)
from replenish.functions.text import trim_ws


def lookup_code(key: Column, mapping: dict[str, str], default: str) -> Column:
    """Map ``key`` through a literal dictionary, else ``default``.

    The map literal is constant-folded by Catalyst, so this is a hash lookup
    per row inside generated code.
    """
    if not mapping:
        return F.lit(default)
    pairs = chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items())
    return F.coalesce(F.try_element_at(F.create_map(*pairs), key), F.lit(default))


def normalize_size(col: Column, aliases: dict[str, str] = SIZE_ALIASES_ISSUES,
                   valid=VALID_SIZES, unknown: str = UNKNOWN_SIZE) -> Column:
    """Trimmed, upper-cased size code, an alias's code, or ``unknown``."""
    key = F.upper(trim_ws(col))
    mapping = {code: code for code in valid}
    mapping.update(aliases)
    return lookup_code(key, mapping, unknown)


def normalize_region(col: Column, valid=VALID_REGIONS, cities=REGION_CITY_NAMES,
                     unknown: str = UNKNOWN_REGION) -> Column:
    """Region code from a code in any case or a city name, else ``unknown``."""
    trimmed = trim_ws(col)
    by_code = lookup_code(F.upper(trimmed), {c: c for c in valid}, unknown)
    by_city = lookup_code(F.lower(trimmed), cities, unknown)
    return F.when(by_code != F.lit(unknown), by_code).otherwise(by_city)


def is_dirty_size(col: Column, valid=VALID_SIZES) -> Column:
    """True when the trimmed, upper-cased size is not a valid code ('' is dirty).

    NULL input gives false, as a missing value is not a misspelling.
    """
    return F.coalesce(~F.upper(trim_ws(col)).isin(*valid), F.lit(False))


def item_category(col: Column, categories=ITEM_CATEGORIES, other: str = OTHER_CATEGORY) -> Column:
    """Garment category by exact, case-sensitive item name."""
    return lookup_code(col, categories, other)
