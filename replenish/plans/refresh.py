"""Multi-table runs: the full rebuild, alert history and snapshot recounts.

Each step reads what the previous steps stored, so every published table
is built once from files, and a rerun (also after a failure part-way)
rebuilds everything from the raw feeds with the same result.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from replenish.config import DEFAULT_CONFIG, PlanConfig
from replenish.operators import (
    alerts,
    cleaning,
    demand,
    dimensions,
    facts,
    forecast,
    lead_times,
    policy,
    replay,
    stock,
)
from replenish.operators.alerts import ALERT_COLUMNS
from replenish.operators.facts import SKU
from replenish.plans.marts import Marts
from replenish.sources import FEED_NAMES, TableStore, blanked_feed
from replenish.sources.store import run_copy


#: Jobs whose table is stored under another name.
STORED_AS = {
    **{name: f"raw/{name}" for name in FEED_NAMES},
    "transaction_ledger": "fct_transactions",
    "inventory_fact": "fct_inventory",
    "safety_stock_policy": "stock_policy",
    "daily_alerts": "alerts_daily",
}


class RefreshFailed(RuntimeError):
    """A step of a full refresh failed; later steps did not run."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"refresh stopped at {step}: {type(cause).__name__}: {cause}")
        self.step = step


def refresh_all_marts(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                      config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rebuild every stored table from the raw feeds, in dependency order.

    Replaces the tables that the single jobs publish and returns one row per
    table, named as its job, with its row count, taken while the table is
    written. The first failing step stops the run with ``RefreshFailed`` naming it.
    """
    st = store or TableStore.for_source(spark, source_dir)
    c = config
    counts: list[tuple[str, int]] = []

    def step(name: str, build):
        written = Observation()
        try:
            table = st.write(build().observe(written, F.count(F.lit(1)).alias("rows")), STORED_AS.get(name, name))
        except Exception as exc:
            raise RefreshFailed(name, exc) from exc
        counts.append((name, written.get["rows"]))
        return table

    raw = {name: step(name, lambda n=name: blanked_feed(spark, source_dir, n))
           for name in FEED_NAMES}
    ci = step("clean_issues", lambda: cleaning.clean_issues(raw["uniform_issues"]))
    cr = step("clean_returns", lambda: cleaning.clean_returns(raw["uniform_returns"]))
    cinv = step("clean_inventory", lambda: cleaning.clean_inventory(raw["inventory_snapshots"]))
    step("dim_region", lambda: dimensions.dim_region(raw["regions"]))
    step("dim_size", lambda: dimensions.dim_size(raw["sizes"]))
    step("dim_item", lambda: dimensions.dim_item(ci))
    step("dim_employee", lambda: dimensions.dim_employee(raw["employees"]))
    step("dim_date", lambda: dimensions.dim_date(spark))
    ledger = step("transaction_ledger", lambda: facts.transaction_ledger(ci, cr))
    fact = step("inventory_fact", lambda: facts.inventory_fact(cinv))
    lead = lead_times.lead_time_stats(raw["lead_times"])
    current = stock.current_stock(fact)
    kpis = step("weekly_kpis", lambda: demand.weekly_kpis(
        ledger, current, lead, c.consistent_units, c.low_stock_factor))
    step("size_heatmap", lambda: demand.size_heatmap(ledger))
    hist = step("demand_history", lambda: demand.demand_history(ledger))
    fc = step("demand_forecast", lambda: forecast.demand_forecast(
        hist, c.horizon_start, c.horizon_end, c.stress_uplift))
    pol = step("safety_stock_policy", lambda: policy.safety_stock_policy(
        hist, lead, c.service_z, c.default_lead_time_days, c.default_lead_time_stddev,
        c.consistent_units))
    step("purchase_plan", lambda: policy.purchase_plan(fc, current, pol, c.low_stock_factor))
    step("daily_alerts", lambda: alerts.daily_alerts(
        kpis, ledger, hist, fc, c.as_of, c.unknown_size_limit, c.drift_low_factor))
    return spark.createDataFrame(counts, "table_name string not null, rows bigint not null")


# Alert history.

ALERT_HISTORY = "alert_history"


def append_alert_run(store: TableStore, run: DataFrame, as_of: dt.date) -> None:
    """Store one day's alert run in the history, replacing that day's rows.

    Each day is a table of its own below the history, so re-running a day
    replaces exactly its rows, also when the new run has no alerts.
    """
    day = run.filter(F.col("alert_date") == F.lit(as_of)).select(*ALERT_COLUMNS)
    store.write(day, f"{ALERT_HISTORY}/{as_of}")


#: The Saturdays of 2025, when the weeks that began in 2025 ended.
BACKFILL_DATES = [dt.date(2025, 1, 4) + dt.timedelta(weeks=i) for i in range(52)]


def alert_backfill(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                   run_dates: list[dt.date] = BACKFILL_DATES, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Store the alerts of past run dates in the history, each from what was known then, and return them.

    Replaces what the history holds for these dates and leaves other dates as
    they are, so running it again changes nothing.
    """
    st = store or TableStore.for_source(spark, source_dir)
    m, days = Marts(spark, source_dir, config), sorted(set(run_dates))
    known = run_copy(replay.known_movements(m.issues, m.returns, days).select(
        "start", "until", "transaction_type", *SKU, "issue_date", "quantity"))
    found = run_copy(replay.replayed_alerts(
        known, replay.known_stock(m.snapshots, days), m.lead_stats, days, config).coalesce(1))
    with ThreadPoolExecutor(8) as pool:  # small writes, which mostly wait
        list(pool.map(lambda day: append_alert_run(st, found, day), days))
    return alert_history(st).filter(F.col("alert_date").isin(days))


def alert_history(store: TableStore) -> DataFrame:
    """All stored alert runs; at least one must have been stored."""
    return store.read_all(ALERT_HISTORY).select(*ALERT_COLUMNS)


# Snapshot recounts.

SNAPSHOT_FACT = "fct_inventory_by_date"
SNAPSHOT_COLUMNS = ["snapshot_id", "snapshot_date", "region_code", "item", "size_code",
                    "stock_qty"]


def store_snapshot_fact(store: TableStore, fact: DataFrame) -> None:
    """Store the snapshot fact partitioned by ``snapshot_date`` (NULL dates included)."""
    store.write(fact.select(*SNAPSHOT_COLUMNS).hint("rebalance", "snapshot_date"),
                SNAPSHOT_FACT, ["snapshot_date"], read_back=False)


def _recounts(store: TableStore) -> str:
    """Folder of the recounts made since the snapshot fact was last stored."""
    return f"{SNAPSHOT_FACT}_recounts/{store.newest(SNAPSHOT_FACT).rsplit('/', 1)[1]}"


def snapshot_fact(store: TableStore) -> DataFrame:
    """The stored snapshot fact, with recounted days as their last recount has them."""
    folder = _recounts(store)
    fact = store.read(SNAPSHOT_FACT).select(*SNAPSHOT_COLUMNS)
    days = [dt.date.fromisoformat(day) for day in store.names(folder) if store.exists(f"{folder}/{day}")]
    if not days:
        return fact
    kept = fact.filter(F.col("snapshot_date").isNull() | ~F.col("snapshot_date").isin(days))
    return kept.unionByName(store.read_all(folder))


def replace_snapshot(store: TableStore, recount: DataFrame, day: dt.date) -> DataFrame:
    """Replace ``day``'s counts in the stored snapshot fact with ``recount``.

    The recount is stored beside the fact and hides the day's partition, so
    its cost doesn't grow with the history. Other dates and undated rows are
    untouched, an empty recount leaves the day empty, and applying the same
    recount again changes nothing.
    """
    rows = recount.filter(F.col("snapshot_date") == F.lit(day)).select(*SNAPSHOT_COLUMNS)
    store.write(rows, f"{_recounts(store)}/{day}")
    return snapshot_fact(store)
