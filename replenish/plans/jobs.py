"""One job per published table or report.

Every job takes a Spark session and the folder holding the raw feeds, reads
the feeds with their declared schemas, builds its table from the operators
and returns it. Jobs that publish a stored table replace it in the table
store (see ``replenish.sources.store``) and return the stored copy, so the
returned rows are exactly what readers of the table see.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.config import DEFAULT_CONFIG, PlanConfig
from replenish.operators import (
    alerts,
    approx,
    cleaning,
    demand,
    dimensions,
    forecast,
    lead_times,
    movements,
    policy,
    purchasing,
    quality,
    reports,
    rollup,
    stock,
)
from replenish.operators.facts import LEDGER_COLUMNS
from replenish.operators.lead_times import LEAD_TIME_COLUMNS
from replenish.plans.marts import Marts
from replenish.sources import FEED_NAMES, TableStore
from replenish.sources.feeds import blank_feed, read_feed_csv
from replenish.sources.store import run_copy


def _store(spark: SparkSession, source_dir: str, store: TableStore | None) -> TableStore:
    return store or TableStore.for_source(spark, source_dir)


def _publish(df: DataFrame, spark: SparkSession, source_dir: str, store: TableStore | None,
             name: str) -> DataFrame:
    return _store(spark, source_dir, store).write(df, name)


def _with_stored_ledger(m: Marts) -> Marts:
    """Copy the ledger once and build the marts from that copy.

    Alerts and the plan read the ledger through several marts; starting them
    from the copy runs the cleaning once instead of once per mart. The copy is
    this run's own, so other runs can replace the published ledger meanwhile.
    """
    return m.use("ledger", run_copy(m.ledger.select(*LEDGER_COLUMNS)))


def row_counts(tables: dict[str, DataFrame], name_col: str = "table_name",
               count_col: str = "rows") -> DataFrame:
    """One row per table with its row count, computed on the executors."""
    parts = [df.agg(F.lit(name).alias(name_col), F.count(F.lit(1)).alias(count_col))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


# Loading.

def load_raw_feeds(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load the seven raw feeds, blank missing values, replace each raw table."""
    st = _store(spark, source_dir, store)
    m = Marts(spark, source_dir)
    stored = {name: st.write(m.feed(name), f"raw/{name}") for name in FEED_NAMES}
    return row_counts(stored, "table_name", "rows_loaded")


def load_csv_feeds(spark: SparkSession, paths: dict[str, str], store: TableStore) -> DataFrame:
    """Load delimited feed files, blank missing values and replace each loaded table.

    ``paths`` gives the file or folder of each feed. Returns every loaded row as
    ``table_name`` and ``fields``, its values in column order.
    """
    loaded = {name: store.write(blank_feed(read_feed_csv(spark, path, name)), f"delivered/{name}")
              for name, path in paths.items()}
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("table_name"), F.array(*df.columns).alias("fields")) for name, df in loaded.items()])


# Cleaning.

def clean_issues(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """One typed row per issue id, stored as the cleaned issue table."""
    return _publish(Marts(spark, source_dir).clean_issues, spark, source_dir, store, "clean_issues")


def clean_returns(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Typed return rows, repeats kept, stored as the cleaned return table."""
    return _publish(Marts(spark, source_dir).clean_returns, spark, source_dir, store,
                    "clean_returns")


def clean_inventory(spark: SparkSession, source_dir: str,
                    store: TableStore | None = None) -> DataFrame:
    """Typed stock counts, stored as the cleaned snapshot table."""
    return _publish(Marts(spark, source_dir).clean_inventory, spark, source_dir, store,
                    "clean_inventory")


def rejected_issue_rows(spark: SparkSession, source_dir: str,
                        store: TableStore | None = None) -> DataFrame:
    """Raw issue rows the cleaning drops, with the reason, stored beside the cleaned table."""
    m = Marts(spark, source_dir)
    return _publish(cleaning.rejected_issue_rows(m.issues), spark, source_dir, store,
                    "rejected_issue_rows")


def duplicate_issue_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issue ids sent more than once and what deduplication kept of them."""
    m = Marts(spark, source_dir)
    return quality.duplicate_issue_ids(m.issues, m.clean_issues)


def size_region_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue of raw size and region spellings with their cleaned codes."""
    m = Marts(spark, source_dir)
    return quality.size_region_codes(m.issues, m.returns, m.snapshots, m.employees)


def raw_quality_profile(spark: SparkSession, source_dir: str,
                        config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Defect rates of the raw movement and snapshot feeds."""
    m = Marts(spark, source_dir)
    return quality.raw_quality_profile(m.issues, m.returns, m.snapshots, config.missing_date_limit)


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late raw rows land after their business date, per feed and month."""
    m = Marts(spark, source_dir)
    return quality.late_arrival_profile(m.issues, m.returns, m.snapshots)


# Dimensions and facts.

def dim_region(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """The six planning regions from the region list, stored."""
    return _publish(Marts(spark, source_dir).dim_region, spark, source_dir, store, "dim_region")


def dim_size(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """The six sizes and the unknown size with a numeric sort order, stored."""
    return _publish(Marts(spark, source_dir).dim_size, spark, source_dir, store, "dim_size")


def dim_item(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Items of the cleaned issues with their category, stored."""
    return _publish(Marts(spark, source_dir).dim_item, spark, source_dir, store, "dim_item")


def dim_employee(spark: SparkSession, source_dir: str,
                 store: TableStore | None = None) -> DataFrame:
    """Current row per employee id, stored."""
    return _publish(Marts(spark, source_dir).dim_employee, spark, source_dir, store,
                    "dim_employee")


def transaction_ledger(spark: SparkSession, source_dir: str,
                       store: TableStore | None = None) -> DataFrame:
    """The signed movement ledger, stored."""
    return _publish(Marts(spark, source_dir).ledger.select(*LEDGER_COLUMNS), spark, source_dir,
                    store, "fct_transactions")


def inventory_fact(spark: SparkSession, source_dir: str,
                   store: TableStore | None = None) -> DataFrame:
    """The stock snapshot fact, stored."""
    return _publish(Marts(spark, source_dir).inventory_fact, spark, source_dir, store,
                    "fct_inventory")


def partitioned_ledger_write(spark: SparkSession, source_dir: str,
                             store: TableStore | None = None) -> DataFrame:
    """Store the ledger partitioned by date (and the snapshot fact likewise); read it back.

    Readers that filter on the date prune partitions. A ``rebalance`` hint
    clusters rows by date before the write, so a task writes few partition
    folders, while adaptive execution splits a busy date over several tasks
    and merges quiet ones. On overwrite every previous partition is replaced.
    """
    st = _store(spark, source_dir, store)
    m = Marts(spark, source_dir)
    ledger = m.ledger.select(*LEDGER_COLUMNS)
    st.write(m.inventory_fact.hint("rebalance", "snapshot_date"), "fct_inventory_by_date",
             ["snapshot_date"], read_back=False)
    stored = st.write(ledger.hint("rebalance", "issue_date"), "fct_transactions_by_date",
                      ["issue_date"])
    return stored.select(*LEDGER_COLUMNS)


def star_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger rows with region, size, item, employee and calendar attributes."""
    return Marts(spark, source_dir).star_ledger


def current_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each SKU's stock from its latest snapshot."""
    return Marts(spark, source_dir).current_stock


def inventory_daily_filled(spark: SparkSession, source_dir: str,
                           config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily stock series per SKU, counts carried forward to the history end."""
    return stock.inventory_daily_filled(Marts(spark, source_dir).inventory_fact,
                                        config.history_end)


def stale_snapshots(spark: SparkSession, source_dir: str,
                    config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """SKUs whose latest stock count is a week or more old."""
    return stock.stale_snapshots(Marts(spark, source_dir).inventory_fact, config.as_of,
                                 config.stale_after_days)


def lead_time_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and sample deviation of quoted lead time per region and item."""
    return Marts(spark, source_dir).lead_stats.select(*LEAD_TIME_COLUMNS)


def lead_time_valid_stats(spark: SparkSession, source_dir: str,
                          config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lead-time statistics over the quotes valid on the planning date."""
    quotes = Marts(spark, source_dir).lead_time_quotes
    return lead_times.lead_time_valid_stats(quotes, config.as_of).select(*LEAD_TIME_COLUMNS)


def lead_time_by_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lead-time statistics per supplier, region and item."""
    return lead_times.lead_time_by_supplier(Marts(spark, source_dir).lead_time_quotes)


def inventory_weekly_position(spark: SparkSession, source_dir: str, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Opening stock per SKU and week from counts and movements, and its drift at recounts."""
    m = Marts(spark, source_dir)
    return movements.inventory_weekly_position(m.inventory_fact, m.ledger, config.history_start, config.history_end)


def size_exchanges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which sizes are returned and which are issued next."""
    return movements.size_exchanges(Marts(spark, source_dir).ledger)


def item_spelling_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item spellings of the feeds, the garment they mean, and the units issued under each."""
    m = Marts(spark, source_dir)
    return movements.item_spelling_map(m.issues, m.returns, m.snapshots, m.clean_issues)


# Demand and KPIs.

def demand_history(spark: SparkSession, source_dir: str,
                   store: TableStore | None = None) -> DataFrame:
    """Weekly gross demand and recipients per known SKU, stored."""
    return _publish(Marts(spark, source_dir).history, spark, source_dir, store,
                    "demand_history")


def zero_filled_demand_history(spark: SparkSession, source_dir: str,
                               config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weekly history with every SKU at every week of the span."""
    return demand.zero_filled_history(Marts(spark, source_dir).history, config.history_start,
                                      config.history_end)


def weekly_kpis(spark: SparkSession, source_dir: str,
                config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weekly flows, stock, cover and status per SKU, published as the view ``weekly_kpis``."""
    df = Marts(spark, source_dir, config).kpis
    df.createOrReplaceTempView("weekly_kpis")
    return df


def weekly_kpis_consistent_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly KPIs with cover in days."""
    return Marts(spark, source_dir, DEFAULT_CONFIG.with_(consistent_units=True)).kpis


def weekly_kpis_asof_stock(spark: SparkSession, source_dir: str,
                           config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weekly KPIs where each week sees the stock known at its end."""
    m = Marts(spark, source_dir, config)
    return demand.weekly_kpis_asof_stock(m.ledger, m.inventory_fact, m.lead_stats,
                                         config.low_stock_factor)


def size_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size mix per region and item, published as the view ``size_heatmap``."""
    df = Marts(spark, source_dir).heatmap
    df.createOrReplaceTempView("size_heatmap")
    return df


def size_region_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issued units as a region-by-size grid."""
    return reports.size_region_pivot(Marts(spark, source_dir).heatmap)


def net_demand_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regions ranked by total net demand."""
    return reports.net_demand_by_region(Marts(spark, source_dir).kpis)


def weekly_unknown_size_rate(spark: SparkSession, source_dir: str,
                             config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of unknown-size movements per region and week."""
    return alerts.weekly_unknown_size_rate(Marts(spark, source_dir).ledger,
                                           config.unknown_size_limit)


def returns_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned units by region, item and normalised reason."""
    return reports.returns_by_reason(Marts(spark, source_dir).clean_returns)


def employee_issue_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issued and returned units per employee with role and home region."""
    m = Marts(spark, source_dir)
    return reports.employee_issue_totals(m.ledger, m.dim_employee)


def demand_per_recipient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issued units per distinct recipient by region and year."""
    return reports.demand_per_recipient(Marts(spark, source_dir).ledger)


def return_rate_by_sku(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned over issued units per SKU."""
    return reports.return_rate_by_sku(Marts(spark, source_dir).ledger)


def monthly_demand_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly issued and returned units per region and garment category."""
    return reports.monthly_demand_by_category(Marts(spark, source_dir).star_ledger)


def sku_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which SKUs have history, a stock count and a lead time."""
    m = Marts(spark, source_dir)
    return reports.sku_coverage(m.history, m.current_stock, m.lead_stats)


def approx_weekly_recipients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly demand with sketched distinct recipient counts."""
    return approx.approx_weekly_recipients(Marts(spark, source_dir).ledger)


def approx_top_recipients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees receiving at least one percent of all issued units."""
    return approx.approx_top_recipients(Marts(spark, source_dir).ledger)


# Forecasts.

def demand_forecast(spark: SparkSession, source_dir: str,
                    store: TableStore | None = None) -> DataFrame:
    """The published 2027 scenario forecast, stored."""
    return _publish(Marts(spark, source_dir).forecast, spark, source_dir, store,
                    "demand_forecast")


def percentile_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast with conservative = P25 and stress = 1.2 x P90."""
    return Marts(spark, source_dir).percentile_forecast


def approx_percentile_forecast(spark: SparkSession, source_dir: str,
                               config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Percentile forecast from per-SKU quantile sketches."""
    return forecast.approx_percentile_forecast(Marts(spark, source_dir).history,
                                               config.horizon_start, config.horizon_end,
                                               config.stress_uplift)


def zero_filled_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast counting idle weeks of the history span as zero demand."""
    return Marts(spark, source_dir).zero_filled_forecast


def recent_forecast(spark: SparkSession, source_dir: str,
                    config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Forecast refitted on the last months of history before the run date."""
    m = Marts(spark, source_dir, config)
    return forecast.recent_forecast(m.history, m.recent_since, config.horizon_start,
                                    config.horizon_end, config.stress_uplift)


def adjusted_forecast(spark: SparkSession, source_dir: str,
                      config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Forecast with a margin for regions under a size-quality alert."""
    m = Marts(spark, source_dir, config)
    flagged = alerts.regions_over_unknown_limit(m.ledger, config.unknown_size_limit)
    return forecast.adjusted_forecast(m.forecast, flagged, config.quality_margin)


def headcount_adjusted_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast scaled by each region's planned change in headcount."""
    m = Marts(spark, source_dir)
    return forecast.headcount_adjusted_forecast(m.forecast, m.feed("headcount_plan"))


def scenario_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scenario units per horizon week and month."""
    return forecast.scenario_totals(Marts(spark, source_dir).forecast)


def forecast_backtest(spark: SparkSession, source_dir: str,
                      config: PlanConfig = DEFAULT_CONFIG,
                      test_year: int = 2025) -> DataFrame:
    """Fit on history before ``test_year``; score on its weeks."""
    first = dt.date(test_year, 1, 1)
    first_sunday = first + dt.timedelta(days=(6 - first.weekday()) % 7)
    last_sunday = demand.sunday_on_or_before(dt.date(test_year, 12, 31))
    return forecast.forecast_backtest(Marts(spark, source_dir).history, first, first_sunday,
                                      last_sunday, config.stress_uplift, config.drift_low_factor)


def rolling_forecast_backtest(spark: SparkSession, source_dir: str,
                              config: PlanConfig = DEFAULT_CONFIG,
                              first_origin: dt.date = dt.date(2023, 1, 1),
                              last_origin: dt.date = dt.date(2025, 10, 1)) -> DataFrame:
    """Refit at each quarter start and score the following 13 weeks."""
    origins = forecast.quarter_starts(first_origin, last_origin)
    return forecast.rolling_forecast_backtest(Marts(spark, source_dir).history, origins, 91,
                                              config.stress_uplift, config.drift_low_factor)


# Policy and plan.

def safety_stock_policy(spark: SparkSession, source_dir: str,
                        store: TableStore | None = None) -> DataFrame:
    """Safety stock and reorder point per SKU, stored."""
    return _publish(Marts(spark, source_dir).policy, spark, source_dir, store, "stock_policy")


def safety_stock_consistent_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Safety stock with lead time in weeks under the root."""
    return Marts(spark, source_dir, DEFAULT_CONFIG.with_(consistent_units=True)).policy


def purchase_plan(spark: SparkSession, source_dir: str,
                  store: TableStore | None = None) -> DataFrame:
    """The ranked 2027 purchase plan, stored."""
    m = _with_stored_ledger(Marts(spark, source_dir))
    return _publish(m.plan, spark, source_dir, store, "purchase_plan")


def plan_method_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase quantities per SKU under the mean, percentile and zero-filled forecasts."""
    m = Marts(spark, source_dir)
    return policy.plan_method_comparison(m.unranked_plan, m.forecast, m.percentile_forecast,
                                         m.zero_filled_forecast)


def priority_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """SKUs and units to buy per priority band with a total."""
    return reports.priority_summary(Marts(spark, source_dir).unranked_plan)


def top_critical_skus(spark: SparkSession, source_dir: str,
                      config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """The most critical SKUs of the plan."""
    return reports.top_critical_skus(Marts(spark, source_dir).plan, config.top_k)


def plan_by_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan SKUs by annual base demand, highest first."""
    return reports.plan_by_demand(Marts(spark, source_dir).plan)


def transfer_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Healthy regions that could transfer stock to short SKUs."""
    return policy.transfer_candidates(Marts(spark, source_dir).unranked_plan)


def projected_stockout_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """First horizon week in which forecast demand exhausts stock on hand."""
    m = Marts(spark, source_dir)
    return policy.projected_stockout_week(m.unranked_plan, m.forecast)


def executive_export(spark: SparkSession, source_dir: str,
                     store: TableStore | None = None) -> DataFrame:
    """The plan under business labels, most critical first, also written as CSV."""
    df = reports.executive_export(Marts(spark, source_dir).plan)
    _store(spark, source_dir, store).write_csv(df, "executive_export_csv")
    return df


def purchase_schedule(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Units that must arrive per SKU and week of the plan and when to order them, stored."""
    m = _with_stored_ledger(Marts(spark, source_dir))
    return _publish(purchasing.purchase_schedule(m.unranked_plan, m.forecast, m.policy), spark, source_dir, store,
                    "purchase_schedule")


def purchase_spend(spark: SparkSession, source_dir: str, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Spend of the plan per region and item in both scenarios, with a total."""
    m = Marts(spark, source_dir, config)
    return purchasing.purchase_spend(m.unranked_plan, m.feed("unit_costs"), config.as_of)


def transfer_plan(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Units that regions with surplus stock send to short regions, stored."""
    m = _with_stored_ledger(Marts(spark, source_dir))
    return _publish(purchasing.transfer_plan(m.plan), spark, source_dir, store, "transfer_plan")


# Alerts.

def daily_alerts(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                 config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """The day's alert feed, stored (replacing the previous run)."""
    m = _with_stored_ledger(Marts(spark, source_dir, config))
    return _publish(m.alerts(), spark, source_dir, store, "alerts_daily")


def scorecards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Executive scorecards: units to buy, SKUs at risk, P1 alerts."""
    m = _with_stored_ledger(Marts(spark, source_dir))
    return reports.scorecards(m.unranked_plan, m.alerts())


def drift_weeks(spark: SparkSession, source_dir: str, config: PlanConfig = DEFAULT_CONFIG,
                horizon_start: dt.date = dt.date(2025, 1, 1),
                horizon_end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """SKU-weeks outside the forecast band on a horizon overlapping the history."""
    m = Marts(spark, source_dir, config)
    fc = forecast.demand_forecast(m.history, horizon_start, horizon_end, config.stress_uplift)
    return alerts.drift_weeks(m.history, fc, config.drift_low_factor)


def persistent_drift_alerts(spark: SparkSession, source_dir: str,
                            config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """SKUs drifting for three or more consecutive weeks."""
    return alerts.persistent_drift(drift_weeks(spark, source_dir, config),
                                   config.persistent_drift_weeks)



# Multi-table runs.

def refresh_all_marts(spark: SparkSession, source_dir: str,
                      store: TableStore | None = None) -> DataFrame:
    """Rebuild every stored table from the raw feeds; one row per table with its rows."""
    from replenish.plans.refresh import refresh_all_marts as run

    return run(spark, source_dir, store)


def lead_time_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The supplier quotes in force in each week with demand, per region and item."""
    m = Marts(spark, source_dir)
    return lead_times.lead_time_history(m.history, m.lead_time_quotes)


def dashboard_rollup(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Units and recipients at every level of period, region and item, from the stored monthly summaries."""
    months = _publish(rollup.monthly_summaries(Marts(spark, source_dir).ledger), spark, source_dir, store,
                      "monthly_summaries")
    return rollup.rollup(months)
