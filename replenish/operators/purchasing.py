"""What follows from the purchase plan: when units must arrive, what they cost, and what regions can send each other."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from replenish.config import PRIORITY_CRITICAL, PRIORITY_OK, PRIORITY_STOCKOUT
from replenish.functions import parse_iso_date, parse_plain_decimal
from replenish.operators.facts import SKU
from replenish.operators.policy import purchase_quantity
from replenish.operators.ranking import checkpoint

TOTAL = "TOTAL"
#: Days from 1970-01-01 to the first and last date of the years 1 to 9999.
_FIRST_DAY, _LAST_DAY = -719_162, 2_932_896


def purchase_schedule(plan: DataFrame, forecast: DataFrame, policy: DataFrame) -> DataFrame:
    """Units of each SKU that must arrive per horizon week, and the last day to order them.

    A week's receipts lift what has arrived so far to the demand through that
    week plus safety stock, less the stock on hand; so they add up to the plan's
    base quantity. The window runs over one SKU's horizon weeks.
    """
    weeks = W.partitionBy(*SKU).orderBy("week")
    needed = (forecast.select("week", *SKU, "demand_base")
              .join(plan.select(*SKU, "on_hand", "safety_stock_95"), SKU)
              .withColumn("demand", F.sum(F.col("demand_base").cast("decimal(20,1)")).over(weeks))
              .withColumn("needed", purchase_quantity(F.col("demand"), F.col("safety_stock_95"), F.col("on_hand"))))
    receipts = needed.select("week", *SKU, (F.col("needed") - F.coalesce(F.lag("needed").over(weeks), F.lit(0.0)))
                             .alias("receipt_qty")).filter("receipt_qty > 0")
    lead = F.col("avg_lead_time_days")
    day = F.when(F.abs(lead) < 10_000_000, F.unix_date("week") - F.ceil(lead))
    return receipts.join(policy.select(*SKU, "avg_lead_time_days"), SKU, "left").select(
        "week", *SKU, "receipt_qty",
        F.when(day.between(_FIRST_DAY, _LAST_DAY), F.date_from_unix_date(day.cast("int"))).alias("order_by"))


def current_costs(unit_costs: DataFrame, as_of: dt.date) -> DataFrame:
    """``item``, ``size`` and ``cost``: the latest price in effect on ``as_of``; of several, the greatest."""
    cost = F.when(~F.startswith("unit_cost", F.lit("-")), parse_plain_decimal(F.col("unit_cost"), "decimal(18,6)"))
    priced = unit_costs.select("item", "size", cost.alias("cost"), parse_iso_date(F.col("valid_from")).alias("since"))
    return (priced.filter(F.col("cost").isNotNull() & (F.col("since") <= F.lit(as_of)))
            .groupBy("item", "size").agg(F.max(F.struct("since", "cost")).alias("last"))
            .select("item", "size", "last.cost"))


def purchase_spend(plan: DataFrame, unit_costs: DataFrame, as_of: dt.date) -> DataFrame:
    """Units and spend per region and item in both scenarios, with a total row.

    SKUs without a price add nothing to the spend; their units are in
    ``unpriced_units_base``. Sums are exact decimals.
    """
    costs = current_costs(unit_costs, as_of).select(
        F.col("item").alias("item_name"), F.col("size").alias("size_code"), "cost")
    priced = plan.join(costs, ["item_name", "size_code"], "left")
    units = {s: F.col(f"qty_to_buy_{s}").cast("decimal(20,0)") for s in ("base", "stress")}
    figures = {
        "units_base": units["base"], "spend_base": units["base"] * F.col("cost"),
        "spend_stress": units["stress"] * F.col("cost"),
        "unpriced_units_base": F.when(F.col("cost").isNull(), units["base"])}
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    pairs = checkpoint(priced.groupBy("region_code", "item_name").agg(*[total(c).alias(n) for n, c in figures.items()]))
    whole = pairs.agg(*[total(F.col(n)).alias(n) for n in figures]).select(
        F.lit(TOTAL).alias("region_code"), F.lit(TOTAL).alias("item_name"), *figures)
    return pairs.unionByName(whole).select(
        "region_code", "item_name", *[F.col(n).cast("double").alias(n) for n in figures])


def transfer_plan(plan: DataFrame, low_factor: Decimal = Decimal("1.5")) -> DataFrame:
    """Units that regions with surplus stock send to regions short of the same item and size.

    Short SKUs are served by criticality, from the donor with the most to spare
    on. All go through the donors in the same order, so needs and spare units
    can be laid end to end on two lines: a transfer is where a need and a
    donor's stock overlap. Windows hold one row per region.
    """
    key = ["item_name", "size_code"]
    reorder = F.greatest(F.col("reorder_point"), F.lit(0.0)).cast("decimal(20,1)")
    on_hand = F.col("on_hand").cast("decimal(20,1)")

    def laid_out(rows: DataFrame, side: str, units, *order) -> DataFrame:
        line = W.partitionBy(*key).orderBy(*order, "region_code")
        sized = rows.withColumn("units", units.cast("bigint")).filter("units > 0")
        return sized.withColumn("end", F.sum("units").over(line.rowsBetween(W.unboundedPreceding, 0))).select(
            *key, F.col("region_code").alias(f"{side}_region"), (F.col("end") - F.col("units")).alias(f"{side}_begin"),
            F.col("end").alias(f"{side}_end"))

    short = plan.filter(F.col("priority").isin(PRIORITY_STOCKOUT, PRIORITY_CRITICAL))
    needs = laid_out(short, "to", F.ceil(reorder - on_hand), "criticality_rank")
    spare = laid_out(plan.filter(F.col("priority") == PRIORITY_OK), "from",
                     F.floor(on_hand - reorder * F.lit(low_factor)), F.desc("units"))
    units = F.least("to_end", "from_end") - F.greatest("to_begin", "from_begin")
    return needs.join(spare, key).withColumn("units", units).filter("units > 0").select(
        *key, "from_region", "to_region", "units")
