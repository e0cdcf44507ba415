"""Keep the demand history, policy and purchase plan up to date batch by batch.

Every table is a log: each batch adds the rows that it changed, and a key's row
is the one of its last batch. So a batch writes in proportion to what it touches,
not to what is stored, and an interrupted batch is taken up where it stopped.

A corrected issue replaces an earlier version that already counted. Its units
are taken out again: demand is stored as changes per week, SKU and recipient,
which add up to the current figures, whatever the order of the batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.config import DEFAULT_CONFIG, PlanConfig
from replenish.operators import cleaning, demand, facts, forecast, lead_times, policy
from replenish.operators.cleaning import ISSUE_ORDER
from replenish.operators.facts import SKU
from replenish.operators.ranking import global_rank
from replenish.sources import TableStore
from replenish.sources.store import run_copy


class ChangeLog:
    """A table with one row per ``keys``, stored as the rows that each numbered batch changed."""

    def __init__(self, store: TableStore, name: str, keys: list[str]):
        self.store, self.name, self.keys = store, name, keys

    def _table(self, batch: int) -> str:
        return f"{self.name}/{batch:012d}"

    def write(self, batch: int, rows: Callable[[], DataFrame], present: Column | None = None) -> DataFrame:
        """Store what a batch changed; rows that are not ``present`` remove their key.

        A stored batch stays as it is, and its ``rows`` aren't asked for again.
        """
        if not self.store.exists(self._table(batch)):
            gone = F.lit(False) if present is None else ~present
            self.store.write(rows().withColumn("gone", gone).withColumn("batch", F.lit(batch).cast("long")),
                             self._table(batch))
        return self.store.read(self._table(batch))

    def changes(self, before: int, only: DataFrame | None = None) -> DataFrame | None:
        """All stored changes of batches before a number, of the keys in ``only`` if given; None without such batches."""
        earlier = any(int(name) < before for name in self.store.names(self.name))
        rows = self.store.read_all(self.name) if earlier else None
        if rows is None:
            return None
        rows = rows.filter(F.col("batch") < before)
        return rows if only is None else rows.join(only, only.columns, "left_semi")

    def read(self, before: int = 1 << 62, only: DataFrame | None = None) -> DataFrame | None:
        """The current rows, or those before a batch; ``only`` has some of the keys as its columns."""
        rows = self.changes(before, only)
        if rows is None:
            return None
        values = [c for c in rows.columns if c not in (*self.keys, "batch")]
        last = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch").alias("last"))
        return last.filter("not last.gone").select(*self.keys, "last.*").drop("gone")


class IncrementalPlan:
    """The stored planning tables, and ``apply`` to bring them up to date with a batch of blanked raw rows."""

    def __init__(self, store: TableStore, config: PlanConfig = DEFAULT_CONFIG):
        self.store, self.config = store, config
        self.winners = ChangeLog(store, "issue_winners", ["issue_id"])
        self.recipients = ChangeLog(store, "recipient_changes", ["week", *SKU, "employee_id"])
        self.history = ChangeLog(store, "demand_history", ["week", *SKU])
        self.stock = ChangeLog(store, "latest_counts", SKU)
        self.scenarios = ChangeLog(store, "demand_scenarios", SKU)
        self.policy = ChangeLog(store, "stock_policy", SKU)
        self.plans = ChangeLog(store, "purchase_plan", SKU)

    def apply(self, batch: int, issues: DataFrame, returns: DataFrame, snapshots: DataFrame,
              lead_quotes: DataFrame, every_sku: bool = False) -> None:
        """Merge a batch; numbers must ascend, and a repeated batch changes nothing.

        Only SKUs that the batch touches are planned anew, with ``lead_quotes``.
        Ask for ``every_sku`` when the quotes have changed.
        """
        if self.store.exists(self.plans._table(batch)):
            return
        if not self.store.exists(f"clean_returns/{batch:012d}"):
            self.store.write(cleaning.clean_returns(returns), f"clean_returns/{batch:012d}")
        won = self.winners.write(batch, lambda: self._new_winners(batch, issues))
        changed = self.recipients.write(batch, lambda: _recipient_changes(won))
        history = self.history.write(batch, lambda: self._history_of(batch, changed), F.col("weekly_demand").isNotNull())
        counted = self.stock.write(batch, lambda: self._new_counts(batch, snapshots))
        skus = history.select(*SKU).union(counted.select(*SKU)).distinct()
        if every_sku:
            skus = self.history.read().select(*SKU).union(skus).distinct()
        self._plan(batch, run_copy(skus), lead_quotes)

    def _new_winners(self, batch: int, issues: DataFrame) -> DataFrame:
        """The ids whose winning row the batch changes, with that row and the one ``replaced``."""
        row = F.struct(*ISSUE_ORDER)
        mine = cleaning.winning_issue_rows(issues)
        if self.winners.changes(batch) is None:
            return mine.withColumn("replaced", F.lit(None).cast(mine.select(row.alias("r")).schema["r"].dataType))
        mine = run_copy(mine)  # their ids find the stored rows that they are compared with
        before = self.winners.read(batch, mine.select("issue_id"))
        both = mine.join(before.select("issue_id", row.alias("replaced")), "issue_id", "left")
        return both.filter(F.col("replaced").isNull() | (row > F.col("replaced")))

    def _history_of(self, batch: int, changed: DataFrame) -> DataFrame:
        """Demand and recipients of the weeks of SKUs that a batch ``changed``; no demand where nobody is left."""
        week = ["week", *SKU]
        people = changed.dropna(subset=week)  # a row per recipient
        if self.recipients.changes(batch) is not None:
            people = self.recipients.changes(batch + 1, people.select(*week).distinct()).groupBy(
                *week, "employee_id").agg(F.sum("rows").alias("rows"), F.sum("units").alias("units"))
        served = F.col("rows") > 0
        return people.groupBy(*week).agg(F.sum(F.when(served, F.col("units"))).alias("weekly_demand"),
                                         F.count(F.when(served, F.col("employee_id"))).alias("active_employees"))

    def _new_counts(self, batch: int, snapshots: DataFrame) -> DataFrame:
        """The SKUs whose latest stock count the batch changes."""
        count = F.struct("snapshot_date", "snapshot_id", "stock_qty")
        fact = facts.inventory_fact(cleaning.clean_inventory(snapshots)).withColumnRenamed("item", "item_name")
        mine = fact.groupBy(*SKU).agg(F.max(count).alias("latest"))
        if self.stock.changes(batch) is not None:
            mine = run_copy(mine)
            old = self.stock.read(batch, mine.select(*SKU)).select(*SKU, count.alias("before"))
            mine = mine.join(old, SKU, "left").filter(F.col("before").isNull() | (F.col("latest") > F.col("before")))
        return mine.select(*SKU, "latest.*")

    def _plan(self, batch: int, skus: DataFrame, lead_quotes: DataFrame) -> None:
        """Store scenarios, policy and plan of the touched SKUs; those without demand leave the tables."""
        c = self.config
        history = self.history.read(only=skus)
        lead = lead_times.lead_time_stats(lead_quotes)
        there = lambda df, column: (lambda: skus.join(df, SKU, "left"), F.col(column).isNotNull())
        scenarios = forecast.mean_scenarios(forecast.demand_moments(history), c.stress_uplift)
        self.scenarios.write(batch, *there(scenarios, "demand_base"))
        limits = policy.safety_stock_policy(history, lead, c.service_z, c.default_lead_time_days,
                                            c.default_lead_time_stddev, c.consistent_units)
        self.policy.write(batch, *there(limits, "avg_demand"))
        plan = policy.unranked_plan(self.forecast(skus), self.stock.read(only=skus), self.policy.read(only=skus),
                                    c.low_stock_factor)
        self.plans.write(batch, *there(plan, "priority"))

    def forecast(self, only: DataFrame | None = None) -> DataFrame:
        """The forecast for every week of the horizon."""
        weeks = forecast.horizon_weeks(self.config.horizon_start, self.config.horizon_end)
        return forecast.expand_horizon(self.scenarios.read(only=only), weeks).select(*forecast.FORECAST_COLUMNS)

    def plan(self) -> DataFrame:
        """The purchase plan; a rank can change with any SKU, so it is given on reading."""
        ranked = global_rank(self.plans.read(), [F.col("on_hand").asc(), F.col("annual_base").desc()],
                             ["on_hand", "annual_base"], "criticality_rank")
        return ranked.select(*policy.PLAN_COLUMNS)


def _recipient_changes(won: DataFrame) -> DataFrame:
    """What new winning rows add to and take from each recipient's issues, per week and SKU."""
    rows = won.select("issue_id", F.inline(F.array(
        F.struct(F.lit(1).alias("sign"), F.struct(*ISSUE_ORDER).alias("row")),
        F.struct(F.lit(-1).alias("sign"), F.col("replaced").alias("row")))))
    typed = cleaning.issue_row_checks(
        rows.filter(F.col("row").isNotNull()).select("issue_id", "sign", "row.*"), keep=("sign",))
    valid = typed.filter(cleaning.valid_movement("issue_date_parsed"))
    issues = valid.select(
        "sign", "employee_id", F.col("item").alias("item_name"), F.col("size_normalized").alias("size_code"),
        F.col("region_normalized").alias("region_code"), F.col("issue_date_parsed").alias("issue_date"),
        F.col("quantity_int").alias("quantity"), F.lit(facts.ISSUE).alias("transaction_type"))
    return (facts.with_week(demand.known_issues(issues)).groupBy("week", *SKU, "employee_id")
            .agg(F.sum("sign").alias("rows"), F.sum(F.col("sign") * F.col("quantity")).alias("units"))
            .filter("rows <> 0 or units <> 0"))
