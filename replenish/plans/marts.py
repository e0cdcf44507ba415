"""Lazy declaration of every table of the pipeline over one source folder.

Each property is a DataFrame plan, built once per ``Marts`` object, so a
job that needs several tables composes them into one logical plan and
Catalyst prunes, pushes down and reuses exchanges across them.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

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
    stock,
)
from replenish.sources import blanked_feed


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic, clamping to the month's last day."""
    y, m = divmod(day.month - 1 + months, 12)
    year, month = day.year + y, m + 1
    for d in (day.day, 30, 29, 28):
        try:
            return dt.date(year, month, d)
        except ValueError:
            continue
    raise ValueError(day)


class Marts:
    """All tables of the pipeline, declared over the feeds in ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, config: PlanConfig = DEFAULT_CONFIG,
                 feeds: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.config = config
        self._feeds = dict(feeds or {})

    def use(self, name: str, df: DataFrame) -> "Marts":
        """Replace a table of the pipeline, e.g. by its stored copy.

        Tables built later read the given DataFrame instead of recomputing
        it, which cuts the lineage when several marts share an input.
        """
        self.__dict__[name] = df
        return self

    def feed(self, name: str) -> DataFrame:
        """A blanked raw feed (or a feed given explicitly, e.g. a stored one)."""
        if name not in self._feeds:
            self._feeds[name] = blanked_feed(self.spark, self.source_dir, name)
        return self._feeds[name]

    # Raw feeds, blanked.
    @property
    def issues(self) -> DataFrame:
        return self.feed("uniform_issues")

    @property
    def returns(self) -> DataFrame:
        return self.feed("uniform_returns")

    @property
    def snapshots(self) -> DataFrame:
        return self.feed("inventory_snapshots")

    @property
    def employees(self) -> DataFrame:
        return self.feed("employees")

    @property
    def lead_time_quotes(self) -> DataFrame:
        return self.feed("lead_times")

    @property
    def regions(self) -> DataFrame:
        return self.feed("regions")

    @property
    def sizes(self) -> DataFrame:
        return self.feed("sizes")

    # Cleaned tables.
    @cached_property
    def clean_issues(self) -> DataFrame:
        return cleaning.clean_issues(self.issues)

    @cached_property
    def clean_returns(self) -> DataFrame:
        return cleaning.clean_returns(self.returns)

    @cached_property
    def clean_inventory(self) -> DataFrame:
        return cleaning.clean_inventory(self.snapshots)

    # Dimensions.
    @cached_property
    def dim_region(self) -> DataFrame:
        return dimensions.dim_region(self.regions)

    @cached_property
    def dim_size(self) -> DataFrame:
        return dimensions.dim_size(self.sizes)

    @cached_property
    def dim_item(self) -> DataFrame:
        return dimensions.dim_item(self.clean_issues)

    @cached_property
    def dim_employee(self) -> DataFrame:
        return dimensions.dim_employee(self.employees)

    # Facts.
    @cached_property
    def ledger(self) -> DataFrame:
        return facts.transaction_ledger(self.clean_issues, self.clean_returns)

    @cached_property
    def inventory_fact(self) -> DataFrame:
        return facts.inventory_fact(self.clean_inventory)

    @cached_property
    def star_ledger(self) -> DataFrame:
        return facts.star_ledger(self.ledger, self.dim_region, self.dim_size, self.dim_item,
                                 self.dim_employee)

    # Stock and lead times.
    @cached_property
    def current_stock(self) -> DataFrame:
        return stock.current_stock(self.inventory_fact)

    @cached_property
    def lead_stats(self) -> DataFrame:
        """Lead-time statistics with the exact moments used by the policy."""
        return lead_times.lead_time_stats(self.lead_time_quotes)

    # Demand.
    @cached_property
    def history(self) -> DataFrame:
        return demand.demand_history(self.ledger)

    @cached_property
    def kpis(self) -> DataFrame:
        c = self.config
        return demand.weekly_kpis(self.ledger, self.current_stock, self.lead_stats,
                                  c.consistent_units, c.low_stock_factor)

    @cached_property
    def heatmap(self) -> DataFrame:
        return demand.size_heatmap(self.ledger)

    # Forecasts.
    @cached_property
    def forecast(self) -> DataFrame:
        c = self.config
        return forecast.demand_forecast(self.history, c.horizon_start, c.horizon_end,
                                        c.stress_uplift)

    @cached_property
    def percentile_forecast(self) -> DataFrame:
        c = self.config
        return forecast.percentile_forecast(self.history, c.horizon_start, c.horizon_end,
                                            c.stress_uplift)

    @cached_property
    def zero_filled_forecast(self) -> DataFrame:
        c = self.config
        return forecast.zero_filled_forecast(self.history, c.history_start, c.history_end,
                                             c.horizon_start, c.horizon_end, c.stress_uplift)

    # Policy and plan.
    @cached_property
    def policy(self) -> DataFrame:
        c = self.config
        return policy.safety_stock_policy(
            self.history, self.lead_stats, c.service_z, c.default_lead_time_days,
            c.default_lead_time_stddev, c.consistent_units)

    @cached_property
    def plan(self) -> DataFrame:
        return policy.purchase_plan(self.forecast, self.current_stock, self.policy,
                                    self.config.low_stock_factor)

    @cached_property
    def unranked_plan(self) -> DataFrame:
        """The plan without its rank, which takes a sort of all SKUs."""
        return policy.unranked_plan(self.forecast, self.current_stock, self.policy,
                                    self.config.low_stock_factor)

    # Alerts.
    def alerts(self, as_of: dt.date | None = None) -> DataFrame:
        c = self.config
        return alerts.daily_alerts(self.kpis, self.ledger, self.history, self.forecast,
                                   as_of or c.as_of, c.unknown_size_limit, c.drift_low_factor)

    @property
    def recent_since(self) -> dt.date:
        return add_months(self.config.as_of, -self.config.recent_months)
