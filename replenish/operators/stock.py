"""Stock figures derived from the sparse snapshot fact.

The latest count of an SKU is chosen by date (NULL dates below every
date), then by the greatest snapshot id, then by the greatest stock with
NULL lowest. Spark orders NULL struct fields below any value, so a grouped
``max`` over ``struct(date, id, stock)`` implements exactly that rule and
aggregates partially before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

STOCK_SKU = ["region_code", "item", "size_code"]


def _latest(cols=("snapshot_date", "snapshot_id", "stock_qty")):
    return F.max(F.struct(*[F.col(c) for c in cols])).alias("latest")


def current_stock(fact: DataFrame) -> DataFrame:
    """Each SKU's stock from its latest snapshot; same-day counts are never added."""
    latest = fact.groupBy(*STOCK_SKU).agg(_latest())
    return latest.select(
        "region_code", F.col("item").alias("item_name"), "size_code",
        F.col("latest.snapshot_date").alias("snapshot_date"),
        F.col("latest.stock_qty").alias("stock_qty"),
    )


def daily_counts(fact: DataFrame) -> DataFrame:
    """The winning count of each SKU and dated day."""
    return (fact.filter(F.col("snapshot_date").isNotNull())
            .groupBy(*STOCK_SKU, "snapshot_date").agg(_latest())
            .select(*STOCK_SKU, "snapshot_date", F.col("latest.stock_qty").alias("stock_qty")))


def inventory_daily_filled(fact: DataFrame, end: dt.date) -> DataFrame:
    """Daily stock per SKU from its first count to ``end``, carrying counts forward.

    Each day's winning count covers the days up to the next count (or
    ``end``); exploding those intervals gives the series without a join.
    The window only orders an SKU's count dates, at most one per day.
    """
    counts = daily_counts(fact).filter(F.col("snapshot_date") <= F.lit(end))
    nxt = F.lead("snapshot_date").over(W.partitionBy(*STOCK_SKU).orderBy("snapshot_date"))
    spans = counts.withColumn(
        "last_day", F.coalesce(F.date_sub(nxt, 1), F.lit(end)))
    days = spans.select(
        *STOCK_SKU, "stock_qty", "snapshot_date",
        F.explode(F.sequence(F.col("snapshot_date"), F.col("last_day"),
                             F.expr("interval 1 day"))).alias("day"))
    return days.select(
        *STOCK_SKU, "day", "stock_qty",
        (F.col("day") == F.col("snapshot_date")).alias("observed"),
        F.col("snapshot_date").alias("source_date"),
    )


def stale_snapshots(fact: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """SKUs whose latest dated count is ``days`` or more days old, or undated."""
    last = fact.groupBy(*STOCK_SKU).agg(F.max("snapshot_date").alias("last_snapshot_date"))
    since = F.datediff(F.lit(as_of), F.col("last_snapshot_date")).cast("bigint")
    return (last.withColumn("days_since", since)
            .filter(F.col("last_snapshot_date").isNull() | (F.col("days_since") >= days))
            .select(*STOCK_SKU, "last_snapshot_date", "days_since"))


def replace_snapshot_date(stored: DataFrame, recount: DataFrame, day: dt.date) -> DataFrame:
    """The stored fact with ``day``'s rows replaced by ``recount``.

    Rows of other dates, and rows without a date, are untouched; applying the
    same recount twice gives the same rows.
    """
    keep = stored.filter(~F.col("snapshot_date").eqNullSafe(F.lit(day)))
    return keep.unionByName(recount.filter(F.col("snapshot_date") == F.lit(day)))


# SQL check (DuckDB) of the latest stock per SKU.

def _checks_sql() -> tuple[str, str]:
    from replenish.functions import sql
    from replenish.operators.facts import fact_ctes

    cte = """current_stock AS (
  SELECT region_code, item AS item_name, size_code, snapshot_date, stock_qty FROM (
    SELECT *, row_number() OVER (PARTITION BY region_code, item, size_code
      ORDER BY snapshot_date DESC NULLS LAST, snapshot_id DESC, stock_qty DESC NULLS LAST) AS rn
    FROM inventory_fact) t
  WHERE rn = 1)"""
    return cte, sql.with_ctes([*fact_ctes(), cte], "SELECT * FROM current_stock")


CURRENT_STOCK_CTE, CURRENT_STOCK_SQL = _checks_sql()
