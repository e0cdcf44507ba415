"""Units and people at every level of period, region and item, from monthly summaries.

People can't be added up: one person counts in several months and items. The
monthly summaries therefore keep a sketch of the recipients, which can be
merged into that of any coarser group, so the movements are read once and never
again for another level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish.functions import month_start
from replenish.operators.facts import ISSUE

#: Size of a sketch as a power of two; with 14 the standard error is below 1 percent.
SKETCH_SIZE = 14
ROLLUP_COLUMNS = ["period_level", "period_start", "region_code", "item_name", "issued_units", "returned_units",
                  "recipients_approx"]


def monthly_summaries(ledger: DataFrame) -> DataFrame:
    """Issued and returned units and a sketch of the recipients per month, region and item."""
    issued = F.col("transaction_type") == ISSUE
    person = F.concat(F.lit("="), "employee_id")  # sketches leave out empty strings
    return (ledger.groupBy(month_start(F.col("issue_date")).alias("month"), "region_code", "item_name")
            .agg(F.sum(F.when(issued, F.col("quantity")).otherwise(0)).alias("issued_units"),
                 F.sum(F.when(issued, 0).otherwise(-F.col("quantity"))).alias("returned_units"),
                 F.hll_sketch_agg(F.when(issued, person), F.lit(SKETCH_SIZE)).alias("recipients")))


def rollup(months: DataFrame) -> DataFrame:
    """One row per group of each of twelve levels: by month, year or not, by region or not, by item or not.

    A column that a level covers whole is NULL; ``period_level`` tells the
    period. Units add up exactly, recipients are estimates.
    """
    dated = months.withColumn("year", F.trunc("month", "year"))
    sets = [[*period, *region, *item] for period in (["year", "month"], ["year"], [])
            for region in (["region_code"], []) for item in (["item_name"], [])]
    columns = ["year", "month", "region_code", "item_name"]
    every = dated.groupingSets([[F.col(c) for c in s] for s in sets], *columns).agg(
        F.sum("issued_units").alias("issued_units"), F.sum("returned_units").alias("returned_units"),
        F.hll_sketch_estimate(F.hll_union_agg("recipients")).cast("double").alias("recipients_approx"),
        F.grouping("month").alias("no_month"), F.grouping("year").alias("no_year"))
    level = F.when(F.col("no_month") == 0, "MONTH").when(F.col("no_year") == 0, "YEAR").otherwise("ALL")
    return every.withColumn("period_level", level).withColumn(
        "period_start", F.coalesce("month", "year")).select(*ROLLUP_COLUMNS)
