"""Fact tables: the signed movement ledger, the stock snapshot fact and the
ledger with its dimension attributes attached."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish.functions import item_category, week_start

LEDGER_COLUMNS = [
    "transaction_id", "transaction_type", "employee_id", "item_name", "size_code",
    "region_code", "issue_date", "quantity", "is_size_dirty", "is_date_missing",
]
ISSUE, RETURN = "ISSUE", "RETURN"
SKU = ["region_code", "item_name", "size_code"]


def transaction_ledger(clean_issues: DataFrame, clean_returns: DataFrame, keep=()) -> DataFrame:
    """Issues as positive and returns as negative quantities in one fact.

    ``keep`` names columns of both inputs to carry along. Returns carry both quality flags as false and their return date in
    ``issue_date``. The sum of ``quantity`` is issued minus returned units.
    """
    issues = clean_issues.select(*keep,
        F.col("issue_id").alias("transaction_id"),
        F.lit(ISSUE).alias("transaction_type"),
        "employee_id",
        F.col("item").alias("item_name"),
        F.col("size_normalized").alias("size_code"),
        F.col("region_normalized").alias("region_code"),
        F.col("issue_date_parsed").alias("issue_date"),
        F.col("quantity_int").alias("quantity"),
        "is_size_dirty", "is_date_missing",
    )
    returns = clean_returns.select(*keep,
        F.col("return_id").alias("transaction_id"),
        F.lit(RETURN).alias("transaction_type"),
        "employee_id",
        F.col("item").alias("item_name"),
        F.col("size_normalized").alias("size_code"),
        F.col("region_normalized").alias("region_code"),
        F.col("return_date_parsed").alias("issue_date"),
        (-F.col("quantity_int")).alias("quantity"),
        F.lit(False).alias("is_size_dirty"),
        F.lit(False).alias("is_date_missing"),
    )
    return issues.unionByName(returns)


def with_week(ledger: DataFrame) -> DataFrame:
    """Add ``week``, the Sunday on or before the movement date."""
    return ledger.withColumn("week", week_start(F.col("issue_date")))


def inventory_fact(clean_inventory: DataFrame, keep=()) -> DataFrame:
    """Cleaned stock counts under the warehouse's column names, and ``keep``; nothing filled in."""
    return clean_inventory.select(*keep,
        "snapshot_id", "snapshot_date",
        F.col("region_normalized").alias("region_code"),
        "item",
        F.col("size_normalized").alias("size_code"),
        "stock_qty",
    )


def star_ledger(ledger: DataFrame, dim_region: DataFrame, dim_size: DataFrame,
                dim_item: DataFrame, dim_employee: DataFrame,
                calendar_start: dt.date = dt.date(2022, 1, 1),
                calendar_end: dt.date = dt.date(2027, 12, 31)) -> DataFrame:
    """Every ledger row with region, size, item, employee and calendar attributes.

    All joins are left joins on exact keys, so unknown members keep their
    rows with NULL attributes. The calendar attributes are derived from the
    date itself for dates inside the calendar's span, which equals a join
    with ``dim_date`` without shuffling the ledger for it. An issue's item is
    always among the items, so its category follows from the name; only returns
    meet ``dim_item``. The employee join
    is the only one whose build side grows with the data; adaptive execution
    splits the partition of a hot employee id (such as a pooled account).
    """
    regions = dim_region.select("region_code", "region_name", "country", "cluster")
    sizes = dim_size.select("size_code", "size_label", "sort_order")
    items = dim_item.select("item_name", "category")
    people = dim_employee.select(
        "employee_id", F.col("role").alias("employee_role"),
        F.col("is_active").alias("employee_active"))
    in_calendar = F.col("issue_date").between(F.lit(calendar_start), F.lit(calendar_end))
    rows = ledger.select(*LEDGER_COLUMNS[:8])
    issues = rows.filter(F.col("transaction_type") == ISSUE).withColumn("category", item_category(F.col("item_name")))
    returns = rows.filter(F.col("transaction_type") == RETURN).join(items, "item_name", "left")
    joined = (issues.unionByName(returns)
              .join(regions, "region_code", "left")
              .join(sizes, "size_code", "left")
              .join(people, "employee_id", "left"))
    return joined.select(
        *LEDGER_COLUMNS[:8],
        "region_name", "country", "cluster", "size_label", "sort_order", "category",
        "employee_role", "employee_active",
        F.when(in_calendar, F.year("issue_date").cast("bigint")).alias("year"),
        F.when(in_calendar, F.month("issue_date").cast("bigint")).alias("month"),
        F.when(in_calendar, week_start(F.col("issue_date"))).alias("week_start"),
    )


# SQL check (DuckDB) of the facts.

def _checks_sql() -> tuple[str, str, str, str]:
    from replenish.functions import sql
    from replenish.operators.cleaning import (
        CLEAN_INVENTORY_CTE,
        CLEAN_ISSUES_CTE,
        CLEAN_RETURNS_CTE,
        ISSUES_CTE,
        RANKED_ISSUES_CTE,
        RETURNS_CTE,
        SNAPSHOTS_CTE,
    )

    ledger = """ledger AS (
  SELECT issue_id AS transaction_id, 'ISSUE' AS transaction_type, employee_id,
         item AS item_name, size_normalized AS size_code, region_normalized AS region_code,
         issue_date_parsed AS issue_date, quantity_int AS quantity, is_size_dirty,
         is_date_missing
  FROM clean_issues
  UNION ALL
  SELECT return_id, 'RETURN', employee_id, item, size_normalized, region_normalized,
         return_date_parsed, -quantity_int, false, false
  FROM clean_returns)"""
    fact = """inventory_fact AS (
  SELECT snapshot_id, snapshot_date, region_normalized AS region_code, item,
         size_normalized AS size_code, stock_qty
  FROM clean_inventory)"""
    ledger_ctes = [ISSUES_CTE, RANKED_ISSUES_CTE, CLEAN_ISSUES_CTE, RETURNS_CTE,
                   CLEAN_RETURNS_CTE, ledger]
    fact_ctes = [SNAPSHOTS_CTE, CLEAN_INVENTORY_CTE, fact]
    return (ledger, fact, sql.with_ctes(ledger_ctes, "SELECT * FROM ledger"),
            sql.with_ctes(fact_ctes, "SELECT * FROM inventory_fact"))


LEDGER_CTE, INVENTORY_FACT_CTE, TRANSACTION_LEDGER_SQL, INVENTORY_FACT_SQL = _checks_sql()


def ledger_ctes() -> list[str]:
    """CTE fragments that define ``ledger`` from the raw feed tables."""
    from replenish.operators import cleaning as c

    return [c.ISSUES_CTE, c.RANKED_ISSUES_CTE, c.CLEAN_ISSUES_CTE, c.RETURNS_CTE,
            c.CLEAN_RETURNS_CTE, LEDGER_CTE]


def fact_ctes() -> list[str]:
    """CTE fragments that define ``inventory_fact`` from the raw feed tables."""
    from replenish.operators import cleaning as c

    return [c.SNAPSHOTS_CTE, c.CLEAN_INVENTORY_CTE, INVENTORY_FACT_CTE]
