"""Reports over the marts: executive summary, dashboard views, breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from replenish.config import (
    EXPORT_LABELS,
    OTHER_CATEGORY,
    PRIORITY_CRITICAL,
    PRIORITY_LOW,
    PRIORITY_STOCKOUT,
    UNKNOWN_SIZE,
    VALID_SIZES,
)
from replenish.functions import month_start, trim_ws
from replenish.operators.facts import ISSUE, RETURN, SKU
from replenish.operators.policy import PLAN_COLUMNS
from replenish.operators.ranking import global_row_number

TOTAL = "TOTAL"


def _units(c: str):
    """Exact sum of a whole-valued double column."""
    return F.sum(F.col(c).cast("decimal(38,0)")).cast("double")


def priority_summary(plan: DataFrame) -> DataFrame:
    """SKUs and units to buy per priority band, plus a TOTAL row, ordered."""
    per_band = plan.groupBy("priority").agg(
        F.count(F.lit(1)).alias("skus"),
        _units("qty_to_buy_base").alias("units_base"),
        _units("qty_to_buy_stress").alias("units_stress"))
    total = per_band.agg(
        F.lit(TOTAL).alias("priority"),
        F.sum("skus").cast("bigint").alias("skus"),
        F.sum(F.col("units_base").cast("decimal(38,0)")).cast("double").alias("units_base"),
        F.sum(F.col("units_stress").cast("decimal(38,0)")).cast("double").alias("units_stress"))
    return (per_band.unionByName(total)
            .orderBy((F.col("priority") == TOTAL).asc(), F.col("priority").asc()))


def top_critical_skus(plan: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most critical SKUs by rank, then SKU, with their position.

    ``orderBy(...).limit(k)`` runs as a distributed top-k; numbering the k
    survivors is a window over at most k rows.
    """
    order = [F.col("criticality_rank").asc(), *[F.col(c).asc() for c in SKU]]
    top = plan.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(W.orderBy(*order)).cast("bigint").alias("position"),
        *SKU, "on_hand", "annual_demand_base", "qty_to_buy_base", "priority",
        "criticality_rank").orderBy("position")


def plan_by_demand(plan: DataFrame) -> DataFrame:
    """Plan SKUs from highest to lowest annual base demand, numbered from 1."""
    order = [F.col("annual_demand_base").desc(), *[F.col(c).asc() for c in SKU]]
    numbered = global_row_number(plan.select(*SKU, "annual_demand_base", "on_hand", "priority"),
                                 order, "position")
    return numbered.select("position", *SKU, "annual_demand_base", "on_hand", "priority") \
                   .orderBy("position")


def executive_export(plan: DataFrame, labels=EXPORT_LABELS) -> DataFrame:
    """The plan under business labels, most critical first."""
    ordered = plan.select(*PLAN_COLUMNS).orderBy(
        F.col("criticality_rank").asc(), *[F.col(c).asc() for c in SKU])
    return ordered.toDF(*labels)


def scorecards(plan: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row: base units to buy, SKUs at risk (P1 to P3), P1 alerts.

    Both inputs are stacked into one frame and reduced by a single
    aggregation, so no join of one-row results is needed.
    """
    at_risk = F.col("priority").isin(PRIORITY_STOCKOUT, PRIORITY_CRITICAL, PRIORITY_LOW)
    a = plan.select(F.col("qty_to_buy_base").cast("decimal(38,0)").alias("u"),
                    at_risk.cast("int").alias("r"), F.lit(0).alias("p"))
    b = alerts.select(F.lit(None).cast("decimal(38,0)").alias("u"), F.lit(0).alias("r"),
                      (F.col("severity") == "P1").cast("int").alias("p"))
    return a.unionByName(b).agg(
        F.coalesce(F.sum("u"), F.lit(0)).cast("double").alias("units_to_buy_base"),
        F.sum("r").cast("bigint").alias("skus_at_risk"),
        F.sum("p").cast("bigint").alias("p1_alerts"))


def size_region_pivot(heatmap: DataFrame, sizes=(*VALID_SIZES, UNKNOWN_SIZE)) -> DataFrame:
    """Issued units as a region-by-size grid, summed over items.

    The size columns are listed up front, so the pivot needs no extra pass
    to discover them.
    """
    return (heatmap.groupBy("region_code").pivot("size_code", list(sizes))
            .agg(F.sum("total_issues")))


def net_demand_by_region(kpis: DataFrame) -> DataFrame:
    """Regions ranked by total net demand; regions are a small fixed vocabulary."""
    per_region = kpis.groupBy("region_code").agg(F.sum("net_demand").alias("net_demand"))
    order = [F.col("net_demand").desc(), F.col("region_code").asc()]
    return per_region.select(
        F.row_number().over(W.orderBy(*order)).cast("bigint").alias("position"),
        "region_code", "net_demand").orderBy("position")


def returns_by_reason(clean_returns: DataFrame) -> DataFrame:
    """Returned rows and units per region, raw item and normalised reason.

    Reasons are free text, so a pair can have many reasons; the pair totals
    come from a separate aggregate joined back rather than a window over
    all of a pair's reasons.
    """
    keyed = clean_returns.select(
        F.col("region_normalized").alias("region_code"), "item",
        F.lower(trim_ws(F.col("reason"))).alias("reason_key"), "quantity_int")
    per_reason = keyed.groupBy("region_code", "item", "reason_key").agg(
        F.count(F.lit(1)).alias("returns"), F.sum("quantity_int").alias("units"))
    per_pair = keyed.groupBy("region_code", "item").agg(F.sum("quantity_int").alias("_pair"))
    return per_reason.join(per_pair, ["region_code", "item"]).select(
        "region_code", "item", "reason_key", "returns", "units",
        (F.col("units").cast("double") / F.col("_pair").cast("double")).alias("share"))


def employee_issue_totals(ledger: DataFrame, employees: DataFrame) -> DataFrame:
    """Per employee id of the ledger: issued and returned units, last issue date.

    The ledger is reduced to one row per id before the join with the
    employee dimension, so a pooled account with a large share of rows is
    combined on the map side.
    """
    q = F.col("quantity")
    is_issue = F.col("transaction_type") == ISSUE
    per_emp = ledger.groupBy("employee_id").agg(
        F.coalesce(F.sum(F.when(is_issue, q)), F.lit(0).cast("bigint")).alias("issued_units"),
        F.count_if(is_issue).alias("issue_rows"),
        F.coalesce(F.sum(F.when(~is_issue, -q)), F.lit(0).cast("bigint")).alias("returned_units"),
        F.max(F.when(is_issue, F.col("issue_date"))).alias("last_issue_date"))
    people = employees.select("employee_id", "role", F.col("region_code").alias("home_region"),
                              "is_active")
    return per_emp.join(people, "employee_id", "left").select(
        "employee_id", "issued_units", "issue_rows", "returned_units", "last_issue_date",
        "role", "home_region", "is_active")


def demand_per_recipient(ledger: DataFrame) -> DataFrame:
    """Issued units per distinct recipient by region and calendar year."""
    issues = ledger.filter(F.col("transaction_type") == ISSUE)
    per = issues.groupBy("region_code", F.year("issue_date").cast("bigint").alias("year")).agg(
        F.sum("quantity").alias("units"),
        F.count_distinct("employee_id").alias("recipients"))
    return per.withColumn(
        "units_per_recipient", F.col("units").cast("double") / F.col("recipients").cast("double"))


def return_rate_by_sku(ledger: DataFrame) -> DataFrame:
    """Issued and returned units per SKU and their ratio (NULL without issues)."""
    q = F.col("quantity")
    is_issue = F.col("transaction_type") == ISSUE
    per = ledger.groupBy(*SKU).agg(
        F.sum(F.when(is_issue, q).otherwise(F.lit(0))).alias("issued_units"),
        F.sum(F.when(F.col("transaction_type") == RETURN, -q).otherwise(F.lit(0)))
        .alias("returned_units"))
    rate = F.when(F.col("issued_units") != 0,
                  F.col("returned_units").cast("double") / F.col("issued_units").cast("double"))
    return per.withColumn("return_rate", rate)


def monthly_demand_by_category(star: DataFrame) -> DataFrame:
    """Monthly issued, returned and net units per region and garment category."""
    q = F.col("quantity")
    keyed = star.select(
        month_start(F.col("issue_date")).alias("month"), "region_code",
        F.coalesce(F.col("category"), F.lit(OTHER_CATEGORY)).alias("category"),
        "transaction_type", "quantity")
    per = keyed.groupBy("month", "region_code", "category").agg(
        F.sum(F.when(F.col("transaction_type") == ISSUE, q).otherwise(F.lit(0)))
        .alias("issued_units"),
        F.sum(F.when(F.col("transaction_type") == RETURN, -q).otherwise(F.lit(0)))
        .alias("returned_units"))
    return per.withColumn("net_units", F.col("issued_units") - F.col("returned_units"))


def sku_coverage(history: DataFrame, current: DataFrame, lead_stats: DataFrame) -> DataFrame:
    """Which SKUs have demand history, a stock count and a lead time.

    The two SKU sets are stacked and reduced with one aggregation instead of
    a full outer join.
    """
    h = history.select(*SKU).distinct().select(*SKU, F.lit(True).alias("h"), F.lit(False).alias("s"))
    s = current.select(*SKU).select(*SKU, F.lit(False).alias("h"), F.lit(True).alias("s"))
    both = h.unionByName(s).groupBy(*SKU).agg(
        F.max("h").alias("in_history"), F.max("s").alias("in_stock"))
    lead = (lead_stats.filter(F.col("avg_lead_time_days").isNotNull())
            .select("region_code", F.col("item").alias("item_name"), F.lit(True).alias("_lt")))
    return both.join(lead, ["region_code", "item_name"], "left").select(
        *SKU, "in_history", "in_stock", F.coalesce("_lt", F.lit(False)).alias("has_lead_time"))


# SQL check (DuckDB) of reports whose result SQL states directly.

def _checks_sql() -> dict[str, str]:
    from replenish.functions import sql
    from replenish.operators.demand import kpi_ctes
    from replenish.operators.facts import ledger_ctes
    from replenish.operators.policy import plan_ctes

    return {
        "PRIORITY_SUMMARY_SQL": sql.with_ctes(plan_ctes(), """
SELECT priority, count(*) AS skus, sum(qty_to_buy_base) AS units_base,
       sum(qty_to_buy_stress) AS units_stress FROM plan GROUP BY priority
UNION ALL
SELECT 'TOTAL', count(*), sum(qty_to_buy_base), sum(qty_to_buy_stress) FROM plan"""),
        "TOP_CRITICAL_SKUS_SQL": sql.with_ctes(plan_ctes(), """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY criticality_rank, region_code, item_name, size_code)
           AS position, region_code, item_name, size_code, on_hand, annual_demand_base,
         qty_to_buy_base, priority, criticality_rank FROM plan) t
WHERE position <= 10"""),
        "PLAN_BY_DEMAND_SQL": sql.with_ctes(plan_ctes(), """
SELECT row_number() OVER (ORDER BY annual_demand_base DESC, region_code, item_name, size_code)
         AS position, region_code, item_name, size_code, annual_demand_base, on_hand, priority
FROM plan"""),
        "TRANSFER_CANDIDATES_SQL": sql.with_ctes(plan_ctes(), """
SELECT s.region_code, s.item_name, s.size_code, s.priority, s.on_hand,
       d.region_code AS donor_region, d.on_hand AS donor_on_hand,
       d.reorder_point AS donor_reorder_point
FROM plan s JOIN plan d ON d.item_name = s.item_name AND d.size_code = s.size_code
 AND d.region_code <> s.region_code
WHERE s.priority IN ('P1 - STOCKOUT', 'P2 - CRITICO') AND d.priority = 'P4 - OK'"""),
        "NET_DEMAND_BY_REGION_SQL": sql.with_ctes(kpi_ctes(), """
SELECT row_number() OVER (ORDER BY net_demand DESC, region_code) AS position, region_code,
       net_demand
FROM (SELECT region_code, CAST(sum(net_demand) AS BIGINT) AS net_demand FROM kpis
      GROUP BY region_code) t"""),
        "RETURN_RATE_BY_SKU_SQL": sql.with_ctes(ledger_ctes(), """
SELECT region_code, item_name, size_code, issued_units, returned_units,
       CASE WHEN issued_units <> 0 THEN CAST(returned_units AS DOUBLE) / CAST(issued_units AS DOUBLE)
       END AS return_rate
FROM (SELECT region_code, item_name, size_code,
             CAST(sum(CASE WHEN transaction_type = 'ISSUE' THEN quantity ELSE 0 END) AS BIGINT)
               AS issued_units,
             CAST(sum(CASE WHEN transaction_type = 'RETURN' THEN -quantity ELSE 0 END) AS BIGINT)
               AS returned_units
      FROM ledger GROUP BY ALL) t"""),
        "DEMAND_PER_RECIPIENT_SQL": sql.with_ctes(ledger_ctes(), """
SELECT region_code, year(issue_date) AS year, sum(quantity) AS units,
       count(DISTINCT employee_id) AS recipients,
       CAST(sum(quantity) AS DOUBLE) / CAST(count(DISTINCT employee_id) AS DOUBLE)
         AS units_per_recipient
FROM ledger WHERE transaction_type = 'ISSUE' GROUP BY ALL"""),
    }


_SQL = _checks_sql()
PRIORITY_SUMMARY_SQL = _SQL["PRIORITY_SUMMARY_SQL"]
TOP_CRITICAL_SKUS_SQL = _SQL["TOP_CRITICAL_SKUS_SQL"]
PLAN_BY_DEMAND_SQL = _SQL["PLAN_BY_DEMAND_SQL"]
TRANSFER_CANDIDATES_SQL = _SQL["TRANSFER_CANDIDATES_SQL"]
NET_DEMAND_BY_REGION_SQL = _SQL["NET_DEMAND_BY_REGION_SQL"]
RETURN_RATE_BY_SKU_SQL = _SQL["RETURN_RATE_BY_SKU_SQL"]
DEMAND_PER_RECIPIENT_SQL = _SQL["DEMAND_PER_RECIPIENT_SQL"]
