"""Reports that follow single movements: size exchanges, counts against the ledger, and item spellings."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replenish.config import ITEM_CATEGORIES
from replenish.functions import week_start
from replenish.functions.text import trim_ws
from replenish.operators.demand import sunday_on_or_before
from replenish.operators.facts import ISSUE, RETURN, SKU
from replenish.operators.stock import daily_counts

NO_EXCHANGE = "NONE"


def size_exchanges(ledger: DataFrame, days: int = 30) -> DataFrame:
    """Returned sizes and the size of the employee's next issue of the same garment within ``days``.

    Both sides are reduced to one row per employee, item and day (and SKU)
    first, so the window over one employee and item is bounded by the calendar,
    also for a pooled account that takes a large share of all movements.
    """
    person = ["employee_id", "item_name"]
    day = F.unix_date("issue_date").alias("day")
    issues = (ledger.filter((F.col("transaction_type") == ISSUE) & (F.col("employee_id") != ""))
              .groupBy(*person, day).agg(F.min(F.struct("transaction_id", "size_code")).alias("issue")))
    returns = (ledger.filter(F.col("transaction_type") == RETURN)
               .groupBy(*person, day, "region_code", F.col("size_code").alias("returned_size"))
               .agg(F.count("*").alias("rows"), F.sum(F.abs("quantity")).alias("units")))
    window = W.partitionBy(*person).orderBy("day").rangeBetween(0, days)
    followed = (returns.unionByName(issues, allowMissingColumns=True)
                .withColumn("next", F.first("issue", ignorenulls=True).over(window)).filter("rows is not null"))
    return followed.groupBy(
        "region_code", "item_name", "returned_size",
        F.coalesce("next.size_code", F.lit(NO_EXCHANGE)).alias("next_size")).agg(
        F.sum("rows").alias("return_rows"), F.sum("units").alias("returned_units"))


def inventory_weekly_position(fact: DataFrame, ledger: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Opening stock per SKU and week from the latest count and the movements since, and its drift at a recount.

    Movements are summed per day and then run up per SKU, so movements between
    two dates are a difference of two running totals. Windows hold one SKU's
    days or weeks.
    """
    first = start + dt.timedelta(days=(6 - start.weekday()) % 7)
    weeks = F.sequence(F.lit(first), F.lit(sunday_on_or_before(end)), F.expr("interval 7 days"))
    counts = daily_counts(fact.filter("stock_qty is not null")).select(
        "region_code", F.col("item").alias("item_name"), "size_code", F.col("snapshot_date").alias("day"), "stock_qty")
    moved = ledger.groupBy(*SKU, F.col("issue_date").alias("day")).agg((-F.sum("quantity")).alias("moved"))
    days = counts.join(moved, [*SKU, "day"], "full").withColumn(
        "total", F.sum(F.coalesce("moved", F.lit(0))).over(W.partitionBy(*SKU).orderBy("day")))
    by_week = days.select(
        week_start(F.col("day")).alias("week"), *SKU, F.struct("day", "total").alias("moved"),
        F.when(F.col("stock_qty").isNotNull(), F.struct("day", "stock_qty", "total")).alias("count"))
    spine = counts.select(*SKU).distinct().select(F.explode(weeks).alias("week"), *SKU)
    merged = by_week.unionByName(spine, allowMissingColumns=True).groupBy("week", *SKU).agg(
        F.max("moved").alias("moved"), F.max("count").alias("recount"))
    before = W.partitionBy(*SKU).orderBy("week").rowsBetween(W.unboundedPreceding, -1)
    known = (merged.withColumn("count", F.last("recount", ignorenulls=True).over(before))
             .withColumn("last", F.last("moved", ignorenulls=True).over(before))
             .filter(F.col("count").isNotNull() & F.col("week").between(F.lit(first), F.lit(end))))
    net = F.col("last.total") - F.col("count.total")
    return known.select(
        "week", *SKU, F.col("count.day").alias("count_date"), F.col("count.stock_qty").alias("counted_qty"),
        net.alias("net_movements"), (F.col("count.stock_qty") + net).alias("opening_stock"),
        F.col("recount.stock_qty").alias("recount_qty"),
        (F.col("recount.stock_qty") - F.col("count.stock_qty") - F.col("recount.total") + F.col("count.total"))
        .alias("drift"))


@F.pandas_udf(T.StringType())
def without_accents(texts: pd.Series) -> pd.Series:
    """Texts in lower case without combining marks, which Spark has no function for."""
    return texts.map(lambda t: "".join(
        c for c in unicodedata.normalize("NFD", t.lower()) if not unicodedata.category(c).startswith("M")))


def item_spelling_map(issues: DataFrame, returns: DataFrame, snapshots: DataFrame, clean_issues: DataFrame) -> DataFrame:
    """Every item spelling of the feeds, the core garment it means, its rows per feed and its issued units.

    A spelling means a garment if, without case, accents and outer white
    space, it differs from it by at most one character. Only distinct spellings
    go through Python.
    """
    sides = {"issue_rows": issues, "return_rows": returns, "stock_rows": snapshots}
    parts = [df.groupBy("item").agg(F.count("*").alias(name)) for name, df in sides.items()]
    parts.append(clean_issues.groupBy("item").agg(F.sum("quantity_int").alias("issued_units")))
    figures = [*sides, "issued_units"]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    items = rows.groupBy("item").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in figures])
    folded = items.withColumn("folded", without_accents(trim_ws(F.col("item"))))
    garment = F.coalesce(*[F.when(F.levenshtein("folded", F.lit(g.lower())) <= 1, F.lit(g)) for g in ITEM_CATEGORIES])
    return folded.select("item", garment.alias("garment"), *figures)
