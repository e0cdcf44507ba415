"""SQL text for the same column rules, in DuckDB's dialect.

The SQL checks of the jobs are written in SQL over the raw feed tables and
run by DuckDB; these helpers spell the shared rules (blanking, trimming,
parsing, code maps, exact rounding) once so that every check uses the same
definitions.
"""

from __future__ import annotations

from replenish.config import (
    ITEM_CATEGORIES,
    NA_TOKENS,
    OTHER_CATEGORY,
    REGION_CITY_NAMES,
    UNKNOWN_REGION,
    UNKNOWN_SIZE,
    VALID_REGIONS,
    VALID_SIZES,
)
from replenish.functions.text import WHITESPACE


def lit(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("'", "''") + "'"


def lit_list(values) -> str:
    return ", ".join(lit(v) for v in values)


WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)


def blank(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR {col} IN ({lit_list(NA_TOKENS)}) THEN '' ELSE {col} END"


def trim_ws(col: str) -> str:
    return f"trim({col}, {WS})"


def parse_date(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_cast({col} AS DATE) END")


def parse_int(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '-?[0-9]+') THEN try_cast({col} AS BIGINT) END"


def parse_decimal(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '-?[0-9]+([.][0-9]+)?') "
            f"THEN try_cast({col} AS DECIMAL(24,4)) END")


def size_code(col: str, aliases: dict[str, str]) -> str:
    key = f"upper({trim_ws(col)})"
    whens = " ".join(f"WHEN {key} = {lit(k)} THEN {lit(v)}" for k, v in aliases.items())
    return (f"CASE WHEN {key} IN ({lit_list(VALID_SIZES)}) THEN {key} {whens} "
            f"ELSE {lit(UNKNOWN_SIZE)} END")


def region_code(col: str) -> str:
    up, low = f"upper({trim_ws(col)})", f"lower({trim_ws(col)})"
    whens = " ".join(f"WHEN {low} = {lit(k)} THEN {lit(v)}" for k, v in REGION_CITY_NAMES.items())
    return (f"CASE WHEN {up} IN ({lit_list(VALID_REGIONS)}) THEN {up} {whens} "
            f"ELSE {lit(UNKNOWN_REGION)} END")


def dirty_size(col: str) -> str:
    return f"coalesce(upper({trim_ws(col)}) NOT IN ({lit_list(VALID_SIZES)}), false)"


def category(col: str) -> str:
    whens = " ".join(f"WHEN {col} = {lit(k)} THEN {lit(v)}" for k, v in ITEM_CATEGORIES.items())
    return f"CASE {whens} ELSE {lit(OTHER_CATEGORY)} END"


def week(col: str) -> str:
    """Sunday on or before the date (DuckDB's dayofweek is 0 on Sunday)."""
    return f"({col} - CAST(dayofweek({col}) AS INTEGER))"


def round_ratio_units(num: str, den: str, places: int) -> str:
    """``num/den`` rounded half away from zero, in units of 10^-places (a whole number)."""
    s = 10 ** places
    return (f"(sign({num}) * ((2 * abs(CAST({num} AS HUGEINT)) * {s} + ({den})) "
            f"// (2 * CAST({den} AS HUGEINT))))")


def round_ratio(num: str, den: str, places: int) -> str:
    """``num/den`` rounded half away from zero to ``places``, as a double."""
    return f"(CAST({round_ratio_units(num, den, places)} AS DOUBLE) / {10 ** places})"


def round_double(col: str, places: int) -> str:
    """Round a double half away from zero at its shortest decimal form."""
    return f"CAST(round(CAST({col} AS DECIMAL(38,10)), {places}) AS DOUBLE)"


def plain(col: str) -> str:
    """A rounded number as text without trailing zeros or point."""
    text = f"CAST(CAST({col} AS DECIMAL(38,10)) AS VARCHAR)"
    return f"regexp_replace(regexp_replace({text}, '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '')"


def with_ctes(ctes: list[str], final: str) -> str:
    """Assemble ``WITH a AS (...), b AS (...) <final>`` from CTE fragments, de-duplicated."""
    seen, parts = set(), []
    for c in ctes:
        if c not in seen:
            seen.add(c)
            parts.append(c)
    return "WITH " + ",\n".join(parts) + "\n" + final
