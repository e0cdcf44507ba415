"""Each job against its SQL check, run by DuckDB over the same raw tables.

Run on the smallest sample and on the odd-rows folder (nulls, repeated rows
and repeated keys).
"""

from __future__ import annotations

import pytest

from compare import diff, duckdb_views
from replenish.operators import (
    alerts,
    cleaning,
    demand,
    dimensions,
    facts,
    forecast,
    lead_times,
    policy,
    reports,
    stock,
)
from replenish.plans import jobs
from replenish.streaming import jobs as stream_jobs

CASES = {
    "clean_issues": (jobs.clean_issues, cleaning.CLEAN_ISSUES_SQL),
    "clean_returns": (jobs.clean_returns, cleaning.CLEAN_RETURNS_SQL),
    "clean_inventory": (jobs.clean_inventory, cleaning.CLEAN_INVENTORY_SQL),
    "rejected_issue_rows": (jobs.rejected_issue_rows, cleaning.REJECTED_ISSUE_ROWS_SQL),
    "dim_region": (jobs.dim_region, dimensions.DIM_REGION_SQL),
    "dim_size": (jobs.dim_size, dimensions.DIM_SIZE_SQL),
    "dim_item": (jobs.dim_item, dimensions.DIM_ITEM_SQL),
    "dim_employee": (jobs.dim_employee, dimensions.DIM_EMPLOYEE_SQL),
    "transaction_ledger": (jobs.transaction_ledger, facts.TRANSACTION_LEDGER_SQL),
    "inventory_fact": (jobs.inventory_fact, facts.INVENTORY_FACT_SQL),
    "current_stock": (jobs.current_stock, stock.CURRENT_STOCK_SQL),
    "lead_time_stats": (jobs.lead_time_stats, lead_times.LEAD_TIME_STATS_SQL),
    "demand_history": (jobs.demand_history, demand.DEMAND_HISTORY_SQL),
    "weekly_kpis": (jobs.weekly_kpis, demand.WEEKLY_KPIS_SQL),
    "weekly_kpis_consistent_units": (jobs.weekly_kpis_consistent_units,
                                     demand.WEEKLY_KPIS_CONSISTENT_UNITS_SQL),
    "size_heatmap": (jobs.size_heatmap, demand.SIZE_HEATMAP_SQL),
    "demand_forecast": (jobs.demand_forecast, forecast.DEMAND_FORECAST_SQL),
    "safety_stock_policy": (jobs.safety_stock_policy, policy.SAFETY_STOCK_POLICY_SQL),
    "safety_stock_consistent_units": (jobs.safety_stock_consistent_units,
                                      policy.SAFETY_STOCK_CONSISTENT_UNITS_SQL),
    "purchase_plan": (jobs.purchase_plan, policy.PURCHASE_PLAN_SQL),
    "priority_summary": (jobs.priority_summary, reports.PRIORITY_SUMMARY_SQL),
    "top_critical_skus": (jobs.top_critical_skus, reports.TOP_CRITICAL_SKUS_SQL),
    "plan_by_demand": (jobs.plan_by_demand, reports.PLAN_BY_DEMAND_SQL),
    "transfer_candidates": (jobs.transfer_candidates, reports.TRANSFER_CANDIDATES_SQL),
    "net_demand_by_region": (jobs.net_demand_by_region, reports.NET_DEMAND_BY_REGION_SQL),
    "return_rate_by_sku": (jobs.return_rate_by_sku, reports.RETURN_RATE_BY_SKU_SQL),
    "demand_per_recipient": (jobs.demand_per_recipient, reports.DEMAND_PER_RECIPIENT_SQL),
    "daily_alerts": (jobs.daily_alerts, alerts.DAILY_ALERTS_SQL),
    "drift_weeks": (jobs.drift_weeks, alerts.DRIFT_WEEKS_SQL),
    "weekly_unknown_size_rate": (jobs.weekly_unknown_size_rate,
                                 alerts.WEEKLY_UNKNOWN_SIZE_RATE_SQL),
    "stream_clean_issues": (stream_jobs.stream_clean_issues, cleaning.CLEAN_ISSUES_SQL),
    "stream_latest_stock": (stream_jobs.stream_latest_stock, stock.CURRENT_STOCK_SQL),
    "stream_weekly_demand": (stream_jobs.stream_weekly_demand, demand.DEMAND_HISTORY_SQL),
    "stream_stockout_alerts": (stream_jobs.stream_stockout_alerts,
                               alerts.STREAM_STOCKOUT_ALERTS_SQL),
    "stream_weekly_flows_watermarked": (stream_jobs.stream_weekly_flows_watermarked,
                                        alerts.WEEKLY_FLOWS_WATERMARKED_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_check(spark, data_dir, folder, name):
    source = f"{data_dir}/{folder}"
    job, sql = CASES[name]
    got = [tuple(r) for r in job(spark, source).collect()]
    ref = duckdb_views(source).sql(sql).fetchall()
    assert got, f"{name} returned no rows"
    problem = diff(got, ref)
    assert not problem, problem
