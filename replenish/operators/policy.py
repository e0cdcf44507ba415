"""Stock policy and the purchase plan.

Safety stock at 95 percent service combines demand and lead-time
variability: ``SS = z sqrt(L sD^2 + D^2 sL^2)`` where D, sD are the mean and
sample deviation of weekly demand and L, sL those of quoted lead time in
days (the published policy mixes the units on purpose; ``consistent_units``
converts L and sL to weeks under the root). The reorder point is
``D L / 7 + SS``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from replenish.functions.numbers import squared
from replenish.config import (
    PRIORITY_CRITICAL,
    PRIORITY_LOW,
    PRIORITY_OK,
    PRIORITY_STOCKOUT,
)
from replenish.functions import round_ratio
from replenish.operators.facts import SKU
from replenish.operators.forecast import demand_moments
from replenish.operators.ranking import global_rank

POLICY_COLUMNS = [
    *SKU, "avg_demand", "stddev_demand", "avg_lead_time_days", "safety_stock_95", "reorder_point",
]
PLAN_COLUMNS = [
    *SKU, "on_hand", "reorder_point", "safety_stock_95", "annual_demand_base",
    "annual_demand_stress", "qty_to_buy_base", "qty_to_buy_stress", "priority",
    "criticality_rank",
]


def safety_stock_policy(history: DataFrame, lead_stats: DataFrame, z: float = 1.645,
                        default_lead: float = 14.0, default_lead_sd: float = 2.0,
                        consistent_units: bool = False) -> DataFrame:
    """Safety stock and reorder point per SKU of the demand history.

    ``lead_stats`` is the output of ``lead_time_stats`` (one row per raw
    region and item); SKUs without a usable quote take the default lead time
    and deviation, SKUs with a single week of demand a zero deviation.
    Variances enter the root directly (not squared deviations), computed from
    exact moments.
    """
    m = demand_moments(history)
    lead = lead_stats.select(
        "region_code", F.col("item").alias("item_name"), "quotes", "lead_sum", "lead_sum_sq",
        "avg_lead_time_days", "lead_sum_scaled", "quotes_scaled")
    j = m.join(lead, ["region_code", "item_name"], "left")
    n, s1, s2 = F.col("n"), F.col("s1"), F.col("s2")
    d = s1.cast("double") / n.cast("double")
    var_d = F.when(n > 1, (n.cast("decimal(20,0)") * s2 - squared(s1)).cast("double")
                   / (n.cast("double") * (n.cast("double") - 1.0)))
    q = F.col("quotes")
    var_l = F.when(q > 1, (q.cast("decimal(20,0)") * F.col("lead_sum_sq")
                           - F.col("lead_sum") * F.col("lead_sum")).cast("double")
                   / (q.cast("double") * (q.cast("double") - 1.0)))
    lead_days = F.coalesce(F.col("avg_lead_time_days"), F.lit(default_lead))
    lead_var = F.coalesce(var_l, F.lit(default_lead_sd * default_lead_sd))
    demand_var = F.coalesce(var_d, F.lit(0.0))
    if consistent_units:
        inner = (lead_days / 7.0) * demand_var + d * d * (lead_var / 49.0)
    else:
        inner = lead_days * demand_var + d * d * lead_var
    ss = F.lit(z) * F.sqrt(inner)
    rop = d * lead_days / 7.0 + ss
    lead_shown = F.when(F.col("avg_lead_time_days").isNotNull(),
                        round_ratio(F.col("lead_sum_scaled"), F.col("quotes_scaled"), 1)
                        .cast("double")).otherwise(F.lit(default_lead))
    return j.select(
        *SKU,
        round_ratio(s1, n, 2).cast("double").alias("avg_demand"),
        F.round(F.sqrt(var_d), 2).alias("stddev_demand"),
        lead_shown.alias("avg_lead_time_days"),
        F.round(ss, 0).alias("safety_stock_95"),
        F.round(rop, 0).alias("reorder_point"),
    )


def annual_demand(forecast: DataFrame) -> DataFrame:
    """Sum of the rounded weekly base and stress figures per SKU, exactly.

    Weekly figures have one decimal place, so they are summed as decimals.
    """
    return forecast.groupBy(*SKU).agg(
        F.sum(F.col("demand_base").cast("decimal(38,1)")).alias("annual_base"),
        F.sum(F.col("demand_stress").cast("decimal(38,1)")).alias("annual_stress"))


def purchase_quantity(annual: Column, safety: Column, on_hand: Column) -> Column:
    """``max(0, ceil(annual + safety - on_hand))`` computed exactly in decimals."""
    need = F.ceil(annual.cast("decimal(20,1)") + safety.cast("decimal(20,1)")
                  - on_hand.cast("decimal(20,0)"))
    return F.greatest(need, F.lit(0)).cast("double")


def purchase_priority(on_hand: Column, rop: Column, low_factor: float = 1.5) -> Column:
    """P1 at zero stock, P2 below the reorder point, P3 below 1.5 of it, else P4."""
    return (F.when(on_hand == 0, F.lit(PRIORITY_STOCKOUT))
            .when(on_hand < rop, F.lit(PRIORITY_CRITICAL))
            .when(on_hand < rop * F.lit(low_factor), F.lit(PRIORITY_LOW))
            .otherwise(F.lit(PRIORITY_OK)))


def plan_inputs(forecast: DataFrame, current: DataFrame, policy: DataFrame) -> DataFrame:
    """Annual demand per SKU with positive base demand, stock on hand and policy."""
    annual = annual_demand(forecast).filter(F.col("annual_base") > 0)
    stock = current.select(*SKU, F.col("stock_qty"))
    pol = policy.select(*SKU, "reorder_point", "safety_stock_95")
    j = annual.join(stock, SKU, "left").join(pol, SKU, "left")
    return j.select(
        *SKU, "annual_base", "annual_stress",
        F.coalesce(F.col("stock_qty"), F.lit(0).cast("bigint")).alias("on_hand"),
        F.coalesce(F.col("reorder_point"), F.lit(0.0)).alias("reorder_point"),
        F.coalesce(F.col("safety_stock_95"), F.lit(0.0)).alias("safety_stock_95"))


def unranked_plan(forecast: DataFrame, current: DataFrame, policy: DataFrame,
                  low_factor: float = 1.5) -> DataFrame:
    """Purchase quantities and priority per SKU, for reports that don't read the rank."""
    return plan_inputs(forecast, current, policy).select(
        *SKU, "on_hand", "reorder_point", "safety_stock_95",
        F.round("annual_base", 0).cast("double").alias("annual_demand_base"),
        F.round("annual_stress", 0).cast("double").alias("annual_demand_stress"),
        purchase_quantity(F.col("annual_base"), F.col("safety_stock_95"), F.col("on_hand"))
        .alias("qty_to_buy_base"),
        purchase_quantity(F.col("annual_stress"), F.col("safety_stock_95"), F.col("on_hand"))
        .alias("qty_to_buy_stress"),
        purchase_priority(F.col("on_hand"), F.col("reorder_point"), low_factor).alias("priority"),
        "annual_base",
    )


def purchase_plan(forecast: DataFrame, current: DataFrame, policy: DataFrame,
                  low_factor: float = 1.5) -> DataFrame:
    """Purchase quantities, priority and global criticality rank per SKU.

    The rank orders by stock on hand ascending, then unrounded annual base
    demand descending; ties share a rank. It is computed by range
    partitioning (``global_rank``), never on a single partition.
    """
    plan = unranked_plan(forecast, current, policy, low_factor)
    ranked = global_rank(plan, [F.col("on_hand").asc(), F.col("annual_base").desc()],
                         ["on_hand", "annual_base"], "criticality_rank")
    return ranked.select(*PLAN_COLUMNS)


def plan_method_comparison(plan: DataFrame, mean_fc: DataFrame, percentile_fc: DataFrame,
                           zero_filled_fc: DataFrame) -> DataFrame:
    """Purchase quantities per plan SKU under three forecasts.

    Stock on hand and safety stock are the plan's; only the annual sums
    change with the forecast.
    """
    base = plan.select(*SKU, "on_hand", "safety_stock_95")

    def sums(fc: DataFrame, tag: str) -> DataFrame:
        a = annual_demand(fc)
        return a.select(*SKU, F.col("annual_base").alias(f"b_{tag}"),
                        F.col("annual_stress").alias(f"s_{tag}"))

    j = (base.join(sums(mean_fc, "mean"), SKU, "left")
         .join(sums(percentile_fc, "pct"), SKU, "left")
         .join(sums(zero_filled_fc, "zero"), SKU, "left"))
    ss, oh = F.col("safety_stock_95"), F.col("on_hand")

    def qty(c: str) -> Column:
        return purchase_quantity(F.col(c), ss, oh)

    return j.select(
        *SKU,
        qty("b_mean").alias("qty_base_mean"),
        qty("s_mean").alias("qty_stress_mean"),
        qty("s_pct").alias("qty_stress_percentile"),
        qty("b_zero").alias("qty_base_zero_filled"),
        qty("s_zero").alias("qty_stress_zero_filled"),
    )


def transfer_candidates(plan: DataFrame) -> DataFrame:
    """Short SKUs (P1, P2) paired with healthy (P4) SKUs of the same item and size.

    The plan has one row per (region, item, size) and regions are a fixed
    vocabulary, so each (item, size) key matches at most one donor per other
    region: an equi-join with a bounded fan-out.
    """
    short = plan.filter(F.col("priority").isin(PRIORITY_STOCKOUT, PRIORITY_CRITICAL)).select(
        *SKU, "priority", "on_hand")
    donors = plan.filter(F.col("priority") == PRIORITY_OK).select(
        F.col("region_code").alias("donor_region"), "item_name", "size_code",
        F.col("on_hand").alias("donor_on_hand"),
        F.col("reorder_point").alias("donor_reorder_point"))
    j = short.join(donors, ["item_name", "size_code"])
    return j.filter(F.col("donor_region") != F.col("region_code")).select(
        *SKU, "priority", "on_hand", "donor_region", "donor_on_hand", "donor_reorder_point")


def projected_stockout_week(plan: DataFrame, forecast: DataFrame) -> DataFrame:
    """First horizon week whose cumulative base demand exceeds stock on hand.

    Cumulative demand is a running sum over an SKU's horizon weeks (a window
    bounded by the horizon length), summed exactly as decimals. Forecast
    demand is never negative, so the weeks of cover are the weeks whose
    cumulative demand is still within stock.
    """
    fc = forecast.select(*SKU, "week", F.col("demand_base").cast("decimal(20,1)").alias("d"))
    w = W.partitionBy(*SKU).orderBy("week").rowsBetween(W.unboundedPreceding, W.currentRow)
    stock = plan.select(*SKU, "on_hand")
    cum = fc.withColumn("cum", F.sum("d").over(w)).join(stock, SKU)
    short = F.col("cum") > F.col("on_hand")
    per_sku = cum.groupBy(*SKU).agg(
        F.min(F.when(short, F.col("week"))).alias("stockout_week"),
        F.count_if(~short).alias("weeks_of_cover"))
    return stock.join(per_sku, SKU, "left").select(
        *SKU, "on_hand", "stockout_week", F.col("weeks_of_cover").cast("bigint"))


# SQL check (DuckDB) of the stock policy and the purchase plan.

def _checks_sql() -> dict[str, str]:
    from replenish.functions import sql
    from replenish.operators.demand import HISTORY_CTE
    from replenish.operators.facts import fact_ctes, ledger_ctes
    from replenish.operators.forecast import FORECAST_CTE
    from replenish.operators.lead_times import LEAD_QUOTES_CTE, LEAD_STATS_CTE
    from replenish.operators.stock import CURRENT_STOCK_CTE

    def policy(name: str, consistent: bool) -> str:
        inner = ("(lead_days / 7.0) * var_d + d * d * (var_l / 49.0)" if consistent
                 else "lead_days * var_d + d * d * var_l")
        return f"""{name} AS (
  SELECT region_code, item_name, size_code,
         {sql.round_ratio('s1', 'n', 2)} AS avg_demand,
         {sql.round_double('sqrt(raw_var_d)', 2)} AS stddev_demand,
         CASE WHEN quotes > 0 THEN {sql.round_ratio('CAST(lead_sum * 10000 AS HUGEINT)', 'quotes * 10000', 1)}
              ELSE 14.0 END AS avg_lead_time_days,
         round(1.645 * sqrt({inner}), 0) AS safety_stock_95,
         round(d * lead_days / 7.0 + 1.645 * sqrt({inner}), 0) AS reorder_point
  FROM (
    SELECT h.*, l.quotes, l.lead_sum,
           CAST(h.s1 AS DOUBLE) / CAST(h.n AS DOUBLE) AS d,
           CASE WHEN h.n > 1 THEN CAST(h.n * h.s2 - h.s1 * h.s1 AS DOUBLE)
                / (CAST(h.n AS DOUBLE) * (CAST(h.n AS DOUBLE) - 1.0)) END AS raw_var_d,
           coalesce(CASE WHEN h.n > 1 THEN CAST(h.n * h.s2 - h.s1 * h.s1 AS DOUBLE)
                / (CAST(h.n AS DOUBLE) * (CAST(h.n AS DOUBLE) - 1.0)) END, 0.0) AS var_d,
           coalesce(l.avg_lead_time_days, 14.0) AS lead_days,
           coalesce(CASE WHEN l.quotes > 1 THEN CAST(l.quotes * l.lead_sum_sq - l.lead_sum * l.lead_sum
                AS DOUBLE) / (CAST(l.quotes AS DOUBLE) * (CAST(l.quotes AS DOUBLE) - 1.0)) END,
                4.0) AS var_l
    FROM (SELECT region_code, item_name, size_code, count(*) AS n, sum(weekly_demand) AS s1,
                 sum(weekly_demand * weekly_demand) AS s2 FROM history GROUP BY ALL) h
    LEFT JOIN lead_stats l ON l.region_code = h.region_code AND l.item = h.item_name) p)"""

    plan = """plan AS (
  SELECT region_code, item_name, size_code, on_hand, reorder_point, safety_stock_95,
         CAST((a_t + 5) // 10 AS DOUBLE) AS annual_demand_base,
         CAST((s_t + 5) // 10 AS DOUBLE) AS annual_demand_stress,
         greatest(ceil(CAST(a_t + CAST(safety_stock_95 * 10 AS HUGEINT) - on_hand * 10 AS DOUBLE) / 10), 0)
           AS qty_to_buy_base,
         greatest(ceil(CAST(s_t + CAST(safety_stock_95 * 10 AS HUGEINT) - on_hand * 10 AS DOUBLE) / 10), 0)
           AS qty_to_buy_stress,
         CASE WHEN on_hand = 0 THEN 'P1 - STOCKOUT'
              WHEN on_hand < reorder_point THEN 'P2 - CRITICO'
              WHEN on_hand < reorder_point * 1.5 THEN 'P3 - BAJO'
              ELSE 'P4 - OK' END AS priority,
         rank() OVER (ORDER BY on_hand ASC, a_t DESC) AS criticality_rank
  FROM (
    SELECT a.region_code, a.item_name, a.size_code, a.a_t, a.s_t,
           coalesce(s.stock_qty, 0) AS on_hand,
           coalesce(p.reorder_point, 0.0) AS reorder_point,
           coalesce(p.safety_stock_95, 0.0) AS safety_stock_95
    FROM (SELECT region_code, item_name, size_code, sum(base_t) AS a_t, sum(stress_t) AS s_t
          FROM fc GROUP BY ALL HAVING sum(base_t) > 0) a
    LEFT JOIN current_stock s USING (region_code, item_name, size_code)
    LEFT JOIN policy p USING (region_code, item_name, size_code)) x)"""
    base = [*ledger_ctes(), HISTORY_CTE, LEAD_QUOTES_CTE, LEAD_STATS_CTE]
    plan_ctes = [*base, policy("policy", False), FORECAST_CTE, *fact_ctes(), CURRENT_STOCK_CTE,
                 plan]
    return {
        "POLICY_CTE": policy("policy", False),
        "PLAN_CTE": plan,
        "SAFETY_STOCK_POLICY_SQL": sql.with_ctes([*base, policy("policy", False)],
                                                 "SELECT * FROM policy"),
        "SAFETY_STOCK_CONSISTENT_UNITS_SQL": sql.with_ctes([*base, policy("policy", True)],
                                                           "SELECT * FROM policy"),
        "PURCHASE_PLAN_SQL": sql.with_ctes(plan_ctes, "SELECT * FROM plan"),
    }


_SQL = _checks_sql()
POLICY_CTE = _SQL["POLICY_CTE"]
PLAN_CTE = _SQL["PLAN_CTE"]
SAFETY_STOCK_POLICY_SQL = _SQL["SAFETY_STOCK_POLICY_SQL"]
SAFETY_STOCK_CONSISTENT_UNITS_SQL = _SQL["SAFETY_STOCK_CONSISTENT_UNITS_SQL"]
PURCHASE_PLAN_SQL = _SQL["PURCHASE_PLAN_SQL"]


def plan_ctes() -> list[str]:
    """CTE fragments that define ``plan`` from the raw feed tables."""
    from replenish.operators.demand import HISTORY_CTE
    from replenish.operators.facts import fact_ctes, ledger_ctes
    from replenish.operators.forecast import FORECAST_CTE
    from replenish.operators.lead_times import LEAD_QUOTES_CTE, LEAD_STATS_CTE
    from replenish.operators.stock import CURRENT_STOCK_CTE

    return [*ledger_ctes(), HISTORY_CTE, LEAD_QUOTES_CTE, LEAD_STATS_CTE, POLICY_CTE,
            FORECAST_CTE, *fact_ctes(), CURRENT_STOCK_CTE, PLAN_CTE]
