"""Comparison of a Spark result with the result of its SQL check in DuckDB.

Rows are compared as multisets. Doubles are compared after rounding to 9
significant digits, which absorbs the last-bit differences of independent
floating-point evaluation while still catching any real difference.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

FEED_TABLES = ["uniform_issues", "uniform_returns", "inventory_snapshots", "employees",
               "lead_times", "regions", "sizes"]


def duckdb_views(source_dir: str):
    """A DuckDB connection with the raw feed tables registered under their names."""
    import duckdb

    con = duckdb.connect()
    for t in FEED_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, ref_rows, limit: int = 5) -> str:
    """Empty when the multisets agree, else a short description of the difference."""
    a, b = normalized(spark_rows), normalized(ref_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark rows={sum(a.values())} sql check rows={sum(b.values())}\n"
            f"only in spark: {only_a}\nonly in sql check: {only_b}")
