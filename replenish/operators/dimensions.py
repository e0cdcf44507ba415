"""Dimensions of the star schema: region, size, item, employee and date.

Dimensions carry natural keys and current state only. None of them has a
row for the unknown members, so facts join them with left joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.config import UNKNOWN_SIZE, VALID_REGIONS, VALID_SIZES
from replenish.functions import (
    item_category,
    month_start,
    normalize_region,
    parse_flag,
    parse_iso_date,
    parse_whole_number,
    week_of_year,
    week_start,
)

EMPLOYEE_ORDER = ["hire_date", "name", "role", "region_code", "is_active"]


def dim_region(regions: DataFrame, valid=VALID_REGIONS) -> DataFrame:
    """Rows of the region list whose code is exactly a planning region."""
    return (regions.filter(F.col("region_code").isin(*valid))
            .select("region_code", "region_name", "country", "cluster"))


def dim_size(sizes: DataFrame, valid=VALID_SIZES, unknown: str = UNKNOWN_SIZE) -> DataFrame:
    """The six sizes and the unknown size, with a numeric sort order."""
    return (sizes.filter(F.col("size_code").isin(*valid, unknown))
            .select("size_code", "size_label",
                    parse_whole_number(F.col("sort_order")).alias("sort_order"), "notes"))


def dim_item(clean_issues: DataFrame) -> DataFrame:
    """Distinct item names of the cleaned issues, byte-exact, with a category."""
    items = clean_issues.select(F.col("item").alias("item_name")).distinct()
    return items.select("item_name", item_category(F.col("item_name")).alias("category"))


def dim_employee(employees: DataFrame) -> DataFrame:
    """One current row per employee id.

    The winner of an id has the greatest raw hire date string, ties broken
    by name, role, region and active flag, all descending. A grouped ``max``
    of a struct finds it with map-side partial aggregation.
    """
    winner = F.max(F.struct(*[F.col(c) for c in EMPLOYEE_ORDER])).alias("w")
    latest = (employees.filter(F.col("employee_id") != "")
              .groupBy("employee_id").agg(winner))
    return latest.select(
        "employee_id",
        F.col("w.name").alias("name"),
        F.col("w.role").alias("role"),
        normalize_region(F.col("w.region_code")).alias("region_code"),
        parse_iso_date(F.col("w.hire_date")).alias("hire_date"),
        parse_flag(F.col("w.is_active")).alias("is_active"),
    )


def calendar_columns(date_col) -> list:
    """Calendar attributes of a date column, as in ``dim_date``."""
    return [
        F.year(date_col).cast("bigint").alias("year"),
        F.quarter(date_col).cast("bigint").alias("quarter"),
        F.month(date_col).cast("bigint").alias("month"),
        F.date_format(date_col, "MMMM").alias("month_name"),
        week_of_year(date_col).alias("week_of_year"),
        month_start(date_col).alias("first_day_of_month"),
        week_start(date_col).alias("first_day_of_week"),
    ]


def dim_date(spark: SparkSession, start: dt.date = dt.date(2022, 1, 1),
             end: dt.date = dt.date(2027, 12, 31)) -> DataFrame:
    """Daily calendar from ``start`` to ``end`` inclusive."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date_day"))
    return days.select("date_day", *calendar_columns(F.col("date_day")))


# SQL check (DuckDB) of the dimensions.

def _checks_sql() -> dict[str, str]:
    from replenish.functions import sql
    from replenish.operators.cleaning import CLEAN_ISSUES_CTE, ISSUES_CTE, RANKED_ISSUES_CTE

    def blanked(table: str, cols: list[str]) -> str:
        return "SELECT " + ", ".join(f"{sql.blank(c)} AS {c}" for c in cols) + f" FROM {table}"

    regions = (f"SELECT * FROM ({blanked('regions', ['region_code', 'region_name', 'country', 'cluster'])}) r "
               f"WHERE region_code IN ({sql.lit_list(VALID_REGIONS)})")
    sizes = (f"SELECT size_code, size_label, {sql.parse_int('sort_order')} AS sort_order, notes "
             f"FROM ({blanked('sizes', ['size_code', 'size_label', 'sort_order', 'notes'])}) s "
             f"WHERE size_code IN ({sql.lit_list([*VALID_SIZES, UNKNOWN_SIZE])})")
    items = sql.with_ctes([ISSUES_CTE, RANKED_ISSUES_CTE, CLEAN_ISSUES_CTE],
                          f"SELECT item_name, {sql.category('item_name')} AS category "
                          f"FROM (SELECT DISTINCT item AS item_name FROM clean_issues) i")
    order = ", ".join(f"{c} DESC" for c in EMPLOYEE_ORDER)
    employees = f"""SELECT employee_id, name, role, {sql.region_code('region_code')} AS region_code,
       {sql.parse_date('hire_date')} AS hire_date, is_active = '1' AS is_active
FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY {order}) AS rn
      FROM ({blanked('employees', ['employee_id', 'name', 'role', 'region_code', 'hire_date', 'is_active'])}) e
      WHERE employee_id <> '') t
WHERE rn = 1"""
    return {"DIM_REGION_SQL": regions, "DIM_SIZE_SQL": sizes, "DIM_ITEM_SQL": items,
            "DIM_EMPLOYEE_SQL": employees}


_SQL = _checks_sql()
DIM_REGION_SQL = _SQL["DIM_REGION_SQL"]
DIM_SIZE_SQL = _SQL["DIM_SIZE_SQL"]
DIM_ITEM_SQL = _SQL["DIM_ITEM_SQL"]
DIM_EMPLOYEE_SQL = _SQL["DIM_EMPLOYEE_SQL"]
