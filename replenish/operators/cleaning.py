"""Cleaning of the raw issue, return and stock feeds.

Issues are deduplicated before validation: of the rows sharing an
``issue_id`` the one with the greatest raw date string wins (ties broken by
the other columns, all descending), and only then is it validated, so an id
whose winning row is invalid disappears. The winner is found with a grouped
``max`` over a struct of the ordering columns, which aggregates partially on
the map side; a hot id therefore never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish.config import (
    SIZE_ALIASES_INVENTORY,
    SIZE_ALIASES_ISSUES,
    SIZE_ALIASES_RETURNS,
)
from replenish.functions import (
    is_dirty_size,
    normalize_region,
    normalize_size,
    parse_iso_date,
    parse_whole_number,
)

# Winner order among rows of one issue id: raw date first, then the rest.
ISSUE_ORDER = ["issue_date", "employee_id", "item", "size", "region_code", "quantity", "loaded_at"]
ISSUE_RAW_COLUMNS = ["issue_id"] + ISSUE_ORDER
RAW_ISSUE_COLUMNS = ["issue_id", "employee_id", "item", "size", "region_code", "issue_date",
                     "quantity", "loaded_at"]

CLEAN_ISSUE_COLUMNS = [
    "issue_id", "employee_id", "item", "size_normalized", "size_original",
    "region_normalized", "region_original", "issue_date_parsed", "quantity_int",
    "is_size_dirty", "is_date_missing",
]

REJECT_BLANK_ID = "BLANK_ID"
REJECT_SUPERSEDED = "SUPERSEDED"
REJECT_BAD_DATE = "BAD_DATE"
REJECT_BAD_QUANTITY = "BAD_QUANTITY"


def winning_issue_rows(issues: DataFrame) -> DataFrame:
    """One raw row per non-blank issue id: the winner of the id's rows.

    Spark sorts the rows for this aggregate. Ids often begin alike, so the id's
    hash leads the key: two numbers tell most rows apart without reading the ids.
    """
    winner = F.max(F.struct(*[F.col(c) for c in ISSUE_ORDER])).alias("w")
    return (issues.filter(F.col("issue_id") != "")
            .groupBy(F.xxhash64("issue_id"), "issue_id").agg(winner)
            .select("issue_id", *[F.col(f"w.{c}").alias(c) for c in ISSUE_ORDER]))


def issue_row_checks(df: DataFrame, aliases=SIZE_ALIASES_ISSUES, keep=()) -> DataFrame:
    """Typed and normalised columns of raw issue rows (no filtering), and the columns in ``keep``."""
    return df.select(*keep,
        "issue_id", "employee_id", "item",
        normalize_size(F.col("size"), aliases).alias("size_normalized"),
        F.col("size").alias("size_original"),
        normalize_region(F.col("region_code")).alias("region_normalized"),
        F.col("region_code").alias("region_original"),
        parse_iso_date(F.col("issue_date")).alias("issue_date_parsed"),
        parse_whole_number(F.col("quantity")).alias("quantity_int"),
        is_dirty_size(F.col("size")).alias("is_size_dirty"),
        (F.col("issue_date") == "").alias("is_date_missing"),
    )


def valid_movement(date_col: str, qty_col: str = "quantity_int"):
    """A movement is valid with a parsed date and a quantity above zero."""
    return F.col(date_col).isNotNull() & (F.col(qty_col) > 0)


def clean_issues(issues: DataFrame) -> DataFrame:
    """One typed row per issue id: deduplicate, normalise, parse, flag, validate."""
    typed = issue_row_checks(winning_issue_rows(issues))
    return typed.filter(valid_movement("issue_date_parsed")).select(*CLEAN_ISSUE_COLUMNS)


def rejected_issue_rows(issues: DataFrame) -> DataFrame:
    """Every raw issue row that ``clean_issues`` does not keep, with the first reason.

    Reasons, in order: BLANK_ID; SUPERSEDED (another row of the id won,
    including all but one exact copy of the winner); BAD_DATE and
    BAD_QUANTITY for a winner that fails validation. Identical raw rows are
    counted once per distinct row and expanded again at the end, so a
    heavily repeated row costs one aggregate entry, not one sort slot each.
    """
    blank = (issues.filter(F.col("issue_id") == "")
             .select(*ISSUE_RAW_COLUMNS, F.lit(REJECT_BLANK_ID).alias("reason")))
    nonblank = issues.filter(F.col("issue_id") != "")
    versions = nonblank.groupBy(*ISSUE_RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    winners = (nonblank.groupBy("issue_id")
               .agg(F.max(F.struct(*[F.col(c) for c in ISSUE_ORDER])).alias("w")))
    row = F.struct(*[F.col(c) for c in ISSUE_ORDER])
    is_winner = row == F.col("w")
    date_ok = parse_iso_date(F.col("issue_date")).isNotNull()
    qty = parse_whole_number(F.col("quantity"))
    qty_ok = F.coalesce(qty > 0, F.lit(False))
    winner_reason = (F.when(~date_ok, F.lit(REJECT_BAD_DATE))
                     .when(~qty_ok, F.lit(REJECT_BAD_QUANTITY)))
    joined = versions.join(winners, "issue_id")
    superseded = F.when(is_winner, F.col("copies") - 1).otherwise(F.col("copies"))
    parts = joined.select(
        *ISSUE_RAW_COLUMNS,
        F.array(
            F.struct(F.lit(REJECT_SUPERSEDED).alias("reason"), superseded.alias("n")),
            F.struct(winner_reason.alias("reason"),
                     F.when(is_winner & winner_reason.isNotNull(), F.lit(1)).otherwise(F.lit(0))
                     .cast("bigint").alias("n")),
        ).alias("parts"))
    expanded = (parts.select(*ISSUE_RAW_COLUMNS, F.explode("parts").alias("p"))
                .filter(F.col("p.n") > 0)
                .select(*ISSUE_RAW_COLUMNS, F.col("p.reason").alias("reason"),
                        F.explode(F.array_repeat(F.lit(0), F.col("p.n").cast("int"))).alias("_")))
    return blank.unionByName(expanded.drop("_")).select(*RAW_ISSUE_COLUMNS, "reason")


def clean_returns(returns: DataFrame, keep=()) -> DataFrame:
    """Typed return rows; no deduplication, every valid row kept with its reason.

    ``keep`` names raw columns to carry along.
    """
    typed = returns.filter(F.col("return_id") != "").select(*keep,
        "return_id", "employee_id", "item",
        normalize_size(F.col("size"), SIZE_ALIASES_RETURNS).alias("size_normalized"),
        F.col("size").alias("size_original"),
        normalize_region(F.col("region_code")).alias("region_normalized"),
        F.col("region_code").alias("region_original"),
        parse_iso_date(F.col("return_date")).alias("return_date_parsed"),
        "reason",
        parse_whole_number(F.col("quantity")).alias("quantity_int"),
    )
    return typed.filter(valid_movement("return_date_parsed"))


def clean_inventory(snapshots: DataFrame, keep=()) -> DataFrame:
    """Typed stock counts: drop blank raw dates only, normalise codes, clamp stock.

    A malformed date survives as NULL; unparseable stock stays NULL and a
    negative count becomes 0. ``keep`` names raw columns to carry along
    (such as ``loaded_at`` for incremental loads).
    """
    stock = parse_whole_number(F.col("stock_qty"))
    return snapshots.filter(F.col("snapshot_date") != "").select(*keep,
        "snapshot_id",
        parse_iso_date(F.col("snapshot_date")).alias("snapshot_date"),
        normalize_region(F.col("region_code")).alias("region_normalized"),
        "item",
        normalize_size(F.col("size"), SIZE_ALIASES_INVENTORY).alias("size_normalized"),
        F.when(stock < 0, F.lit(0).cast("bigint")).otherwise(stock).alias("stock_qty"),
    )


# SQL check (DuckDB, over the raw feed tables) of the cleaning rules.

def _blanked_cte(name: str, table: str, columns: list[str], landed: bool = True) -> str:
    from replenish.functions import sql

    cols = ", ".join(f"{sql.blank(c)} AS {c}" for c in columns)
    return f"{name} AS (SELECT {cols}{', loaded_at' if landed else ''} FROM {table})"


def _clean_issue_sql() -> tuple[str, str, str, str, str]:
    from replenish.functions import sql

    issues = _blanked_cte("issues", "uniform_issues", RAW_ISSUE_COLUMNS[:-1])
    returns = _blanked_cte("returns", "uniform_returns", [
        "return_id", "employee_id", "item", "size", "region_code", "return_date", "reason",
        "quantity"])
    snapshots = _blanked_cte("snapshots", "inventory_snapshots", [
        "snapshot_id", "snapshot_date", "region_code", "item", "size", "stock_qty"])
    order = ", ".join(f"{c} DESC" for c in ISSUE_ORDER)
    ranked = (f"ranked_issues AS (SELECT *, CASE WHEN issue_id <> '' THEN row_number() OVER "
              f"(PARTITION BY issue_id ORDER BY {order}) END AS rn FROM issues)")
    clean_issues = f"""clean_issues AS (
  SELECT issue_id, employee_id, item,
         {sql.size_code('size', SIZE_ALIASES_ISSUES)} AS size_normalized,
         size AS size_original,
         {sql.region_code('region_code')} AS region_normalized,
         region_code AS region_original,
         {sql.parse_date('issue_date')} AS issue_date_parsed,
         {sql.parse_int('quantity')} AS quantity_int,
         {sql.dirty_size('size')} AS is_size_dirty,
         issue_date = '' AS is_date_missing
  FROM ranked_issues
  WHERE rn = 1 AND {sql.parse_date('issue_date')} IS NOT NULL AND {sql.parse_int('quantity')} > 0)"""
    return issues, returns, snapshots, ranked, clean_issues


ISSUES_CTE, RETURNS_CTE, SNAPSHOTS_CTE, RANKED_ISSUES_CTE, CLEAN_ISSUES_CTE = _clean_issue_sql()


def _clean_other_sql() -> tuple[str, str]:
    from replenish.functions import sql

    clean_returns = f"""clean_returns AS (
  SELECT return_id, employee_id, item,
         {sql.size_code('size', SIZE_ALIASES_RETURNS)} AS size_normalized,
         size AS size_original,
         {sql.region_code('region_code')} AS region_normalized,
         region_code AS region_original,
         {sql.parse_date('return_date')} AS return_date_parsed,
         reason,
         {sql.parse_int('quantity')} AS quantity_int
  FROM returns
  WHERE return_id <> '' AND {sql.parse_date('return_date')} IS NOT NULL
    AND {sql.parse_int('quantity')} > 0)"""
    clean_inventory = f"""clean_inventory AS (
  SELECT snapshot_id,
         {sql.parse_date('snapshot_date')} AS snapshot_date,
         {sql.region_code('region_code')} AS region_normalized,
         item,
         {sql.size_code('size', SIZE_ALIASES_INVENTORY)} AS size_normalized,
         CASE WHEN {sql.parse_int('stock_qty')} < 0 THEN CAST(0 AS BIGINT)
              ELSE {sql.parse_int('stock_qty')} END AS stock_qty
  FROM snapshots
  WHERE snapshot_date <> '')"""
    return clean_returns, clean_inventory


CLEAN_RETURNS_CTE, CLEAN_INVENTORY_CTE = _clean_other_sql()


def _check_queries() -> tuple[str, str, str, str]:
    from replenish.functions import sql

    clean_issues_sql = sql.with_ctes([ISSUES_CTE, RANKED_ISSUES_CTE, CLEAN_ISSUES_CTE],
                                     "SELECT * FROM clean_issues")
    clean_returns_sql = sql.with_ctes([RETURNS_CTE, CLEAN_RETURNS_CTE],
                                      "SELECT * FROM clean_returns")
    clean_inventory_sql = sql.with_ctes([SNAPSHOTS_CTE, CLEAN_INVENTORY_CTE],
                                        "SELECT * FROM clean_inventory")
    cols = ", ".join(RAW_ISSUE_COLUMNS)
    rejected_sql = sql.with_ctes([ISSUES_CTE, RANKED_ISSUES_CTE], f"""
SELECT {cols}, reason FROM (
  SELECT {cols},
         CASE WHEN issue_id = '' THEN 'BLANK_ID'
              WHEN rn > 1 THEN 'SUPERSEDED'
              WHEN {sql.parse_date('issue_date')} IS NULL THEN 'BAD_DATE'
              WHEN NOT coalesce({sql.parse_int('quantity')} > 0, false) THEN 'BAD_QUANTITY'
         END AS reason
  FROM ranked_issues) t
WHERE reason IS NOT NULL""")
    return clean_issues_sql, clean_returns_sql, clean_inventory_sql, rejected_sql


CLEAN_ISSUES_SQL, CLEAN_RETURNS_SQL, CLEAN_INVENTORY_SQL, REJECTED_ISSUE_ROWS_SQL = (
    _check_queries())
