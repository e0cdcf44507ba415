"""The alerts of many past run dates, each from what was known on its date.

A row counts from the first run date on or after the day it arrived and the day
it is dated, and an issue id's version until a winning correction arrives. Every
row thus holds over a span of run dates, given by their positions in the sorted
list. All dates are built from these spans in one pass over the feeds: no date
reads them again, and no row is repeated for each date it holds on.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from replenish.config import UNKNOWN_SIZE, PlanConfig
from replenish.functions import week_start
from replenish.operators import alerts, cleaning, demand, facts
from replenish.operators.facts import SKU
from replenish.operators.forecast import horizon_weeks
from replenish.operators.stock import STOCK_SKU


def first_run(day: Column, run_dates: list[dt.date]) -> Column:
    """Position of the first of the sorted ``run_dates`` on or after ``day``; their number if there is none.

    A missing day counts as before all of them. The positions are looked up by
    day, in a list as long as the run dates' span.
    """
    first, last = run_dates[0], run_dates[-1]
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    found = F.array(*[F.lit(bisect_left(run_dates, d)) for d in days])
    place = F.datediff(day, F.lit(first))
    return (F.when(place > len(days) - 1, len(run_dates))
            .when(place >= 0, F.get(found, place)).otherwise(0))


def _until_next(df: DataFrame, keys: list[str], ends: int) -> DataFrame:
    """Of rows with a ``start`` and a ``best``, keep those that beat all earlier ones of their key, each ``until`` the next.

    There is at most one row per key and run date.
    """
    order = W.partitionBy(*keys).orderBy("start")
    top = F.max("best").over(order.rowsBetween(W.unboundedPreceding, -1))
    winning = df.withColumn("before", top).filter(F.col("before").isNull() | (F.col("best") > F.col("before")))
    return winning.drop("before").withColumn("until", F.coalesce(F.lead("start").over(order), F.lit(ends)))


def known_movements(issues: DataFrame, returns: DataFrame, run_dates: list[dt.date]) -> DataFrame:
    """Ledger rows with the span of run dates, ``start`` to before ``until``, on which each was known."""
    n = len(run_dates)
    arrived = first_run(F.to_date("loaded_at"), run_dates)
    versions = (issues.filter(F.col("issue_id") != "").withColumn("start", arrived).filter(F.col("start") < n)
                .groupBy(F.xxhash64("issue_id").alias("_hash"), "issue_id", "start")
                .agg(F.max(F.struct(*cleaning.ISSUE_ORDER)).alias("best")))
    winners = _until_next(versions, ["_hash", "issue_id"], n).select("issue_id", "start", "until", "best.*")
    clean = cleaning.issue_row_checks(winners, keep=("start", "until")).filter(
        cleaning.valid_movement("issue_date_parsed"))
    returned = cleaning.clean_returns(returns.withColumn("start", arrived).withColumn("until", F.lit(n)),
                                      keep=("start", "until"))
    ledger = facts.transaction_ledger(clean, returned, keep=("start", "until"))
    dated = ledger.withColumn("start", F.greatest("start", first_run(F.col("issue_date"), run_dates)))
    return dated.filter(F.col("start") < F.col("until"))


def known_stock(snapshots: DataFrame, run_dates: list[dt.date]) -> DataFrame:
    """The latest known count of each SKU on each run date: ``run``, the SKU and ``current_stock``."""
    n = len(run_dates)
    fact = facts.inventory_fact(
        cleaning.clean_inventory(snapshots, keep=("loaded_at",)), keep=("loaded_at",))
    start = F.greatest(first_run(F.to_date("loaded_at"), run_dates), first_run(F.col("snapshot_date"), run_dates))
    best = (fact.withColumn("start", start).filter(F.col("start") < n).groupBy(*STOCK_SKU, "start")
            .agg(F.max(F.struct("snapshot_date", "snapshot_id", "stock_qty")).alias("best")))
    return _until_next(best, STOCK_SKU, n).select(
        F.explode(F.sequence("start", F.col("until") - 1)).alias("run"),
        "region_code", F.col("item").alias("item_name"), "size_code", F.col("best.stock_qty").alias("current_stock"))


def movement_counts(known: DataFrame, ends: int) -> DataFrame:
    """``movements`` and those of ``unknown`` size per ``run``, region and week.

    Each row adds one where its span starts and takes it away where it ends; the
    sums of these are then added up over the run dates, for which there are at
    most as many rows as regions, weeks and run dates.
    """
    unknown = F.when(F.col("size_code") == UNKNOWN_SIZE, 1).otherwise(0)
    steps = (known.select("region_code", week_start(F.col("issue_date")).alias("week"), unknown.alias("unknown"),
                          F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
                                            F.struct(F.col("until").alias("at"), F.lit(-1).alias("step")))).alias("s"))
             .filter(F.col("s.at") < ends)
             .groupBy("region_code", "week", "s.at")
             .agg(F.sum("s.step").alias("movements"), F.sum(F.col("s.step") * F.col("unknown")).alias("unknown")))
    return (steps.withColumn("run", F.explode(F.sequence("at", F.lit(ends - 1))))
            .groupBy("run", "region_code", "week")
            .agg(F.sum("movements").alias("movements"), F.sum("unknown").alias("unknown"))
            .filter(F.col("movements") > 0))


def replayed_alerts(known: DataFrame, stock: DataFrame, lead_stats: DataFrame, run_dates: list[dt.date],
                    config: PlanConfig) -> DataFrame:
    """``daily_alerts`` of every run date, from ``known_movements`` (read twice) and ``known_stock``.

    The forecast's horizon must begin after the last run date: no movement then
    falls into it, so there is no drift to report.
    """
    if run_dates[-1] >= horizon_weeks(config.horizon_start, config.horizon_end)[0]:
        raise ValueError("the forecast horizon must begin after the last run date")
    date = F.get(F.array(*[F.lit(d) for d in run_dates]), F.col("run"))
    counts = movement_counts(known, len(run_dates))
    latest = counts.groupBy("run").agg(F.max("week").alias("latest"))  # a row per run date
    in_latest = known.join(F.broadcast(latest), (week_start(F.col("issue_date")) == F.col("latest"))
                           & (F.col("run") >= F.col("start")) & (F.col("run") < F.col("until")))
    kpis = demand.kpis_of_flows(demand.weekly_flows(in_latest, keep=("run",)), stock, lead_stats,
                                config.consistent_units, config.low_stock_factor, keep=("run",))
    rates = counts.groupBy("run", "region_code").agg(
        F.sum("movements").alias("movements"), F.sum("unknown").alias("unknown"))
    return alerts.stockout_alerts(kpis, date).unionByName(
        alerts.size_quality_alerts(rates, date, config.unknown_size_limit)).select(*alerts.ALERT_COLUMNS)
