"""Data quality views of the raw feeds.

They read the blanked raw rows, before any cleaning, and count defects
with one aggregation per feed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish.config import (
    SIZE_ALIASES_INVENTORY,
    SIZE_ALIASES_ISSUES,
    SIZE_ALIASES_RETURNS,
    UNKNOWN_REGION,
)
from replenish.functions import (
    is_dirty_size,
    normalize_region,
    normalize_size,
    parse_iso_date,
    parse_whole_number,
)
from replenish.operators.cleaning import ISSUE_ORDER, valid_movement

FEED_ISSUES, FEED_RETURNS, FEED_INVENTORY, FEED_EMPLOYEES = (
    "issues", "returns", "inventory", "employees")


def _codes(df: DataFrame, feed: str, column: str, code_fn) -> DataFrame:
    counts = df.groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("raw_rows"))
    return counts.select(
        F.lit(feed).alias("feed"),
        F.lit("size" if column == "size" else "region").alias("column_name"),
        "raw_value", code_fn(F.col("raw_value")).alias("code"), "raw_rows")


def size_region_codes(issues: DataFrame, returns: DataFrame, inventory: DataFrame,
                      employees: DataFrame) -> DataFrame:
    """Every distinct raw size and region spelling per feed with its code and row count.

    Rows are first counted per distinct spelling; the code is then derived
    once per spelling.
    """
    parts = [
        _codes(issues, FEED_ISSUES, "size", lambda c: normalize_size(c, SIZE_ALIASES_ISSUES)),
        _codes(issues, FEED_ISSUES, "region_code", normalize_region),
        _codes(returns, FEED_RETURNS, "size", lambda c: normalize_size(c, SIZE_ALIASES_RETURNS)),
        _codes(returns, FEED_RETURNS, "region_code", normalize_region),
        _codes(inventory, FEED_INVENTORY, "size",
               lambda c: normalize_size(c, SIZE_ALIASES_INVENTORY)),
        _codes(inventory, FEED_INVENTORY, "region_code", normalize_region),
        _codes(employees, FEED_EMPLOYEES, "region_code", normalize_region),
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_issue_ids(issues: DataFrame, clean: DataFrame) -> DataFrame:
    """Issue ids sent more than once: versions, exact copies, kept date, lost ids.

    Counting is staged: identical rows, then versions (rows without
    ``loaded_at``), then ids, each a partial aggregation, so a heavily
    repeated id never needs its rows in one place.
    """
    nonblank = issues.filter(F.col("issue_id") != "")
    version_cols = [c for c in ["issue_id", *ISSUE_ORDER] if c != "loaded_at"]
    passes = valid_movement("d", "q")
    rows = nonblank.groupBy("issue_id", *ISSUE_ORDER).agg(F.count(F.lit(1)).alias("c"))
    versions = (rows.groupBy(*version_cols)
                .agg(F.sum("c").alias("c"), F.count(F.lit(1)).alias("full_distinct")))
    checked = versions.withColumn("d", parse_iso_date(F.col("issue_date"))) \
                      .withColumn("q", parse_whole_number(F.col("quantity")))
    per_id = checked.groupBy("issue_id").agg(
        F.sum("c").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.sum("full_distinct").alias("full_distinct"),
        F.max(F.coalesce(passes, F.lit(False))).alias("some_valid"))
    dup = per_id.filter(F.col("raw_rows") >= 2)
    kept = clean.select("issue_id", F.col("issue_date_parsed").alias("kept_date"))
    j = dup.join(kept, "issue_id", "left")
    return j.select(
        "issue_id", F.col("raw_rows").cast("bigint"),
        F.col("distinct_versions").cast("bigint"),
        (F.col("raw_rows") - F.col("full_distinct")).cast("bigint").alias("exact_copies"),
        "kept_date",
        (F.col("kept_date").isNull() & F.col("some_valid")).alias("lost"))


def _profile(df: DataFrame, feed: str, metrics: dict) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [expr.alias(name) for name, expr in metrics.items()]
    one = df.agg(*aggs)
    stacked = one.select(
        "_total",
        F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("bigint")
                                     .alias("bad_rows")) for n in metrics])).alias("m"))
    return stacked.select(F.lit(feed).alias("feed"), "m.metric", "m.bad_rows",
                          F.col("_total").alias("total_rows"))


def _movement_metrics(df: DataFrame, id_col: str, date_col: str) -> dict:
    date = F.col(date_col)
    qty = parse_whole_number(F.col("quantity"))
    nonblank_id = F.col(id_col) != ""
    return {
        "missing_date": F.count_if(date == ""),
        "bad_date": F.count_if((date != "") & parse_iso_date(date).isNull()),
        "bad_quantity": F.count_if(~F.coalesce(qty > 0, F.lit(False))),
        "dirty_size": F.count_if(is_dirty_size(F.col("size"))),
        "unknown_region": F.count_if(normalize_region(F.col("region_code")) == UNKNOWN_REGION),
        "duplicate_id": F.count_if(nonblank_id)
                        - F.count_distinct(F.when(nonblank_id, F.col(id_col))),
    }


def raw_quality_profile(issues: DataFrame, returns: DataFrame, inventory: DataFrame,
                        missing_limit: float = 0.15) -> DataFrame:
    """Defect counts and rates per raw feed; flags a missing-date rate above the limit."""
    date = F.col("snapshot_date")
    stock = parse_whole_number(F.col("stock_qty"))
    inv_metrics = {
        "missing_date": F.count_if(date == ""),
        "bad_date": F.count_if((date != "") & parse_iso_date(date).isNull()),
        "negative_stock": F.count_if(F.coalesce(stock < 0, F.lit(False))),
        "bad_stock": F.count_if(stock.isNull()),
        "dirty_size": F.count_if(is_dirty_size(F.col("size"))),
        "unknown_region": F.count_if(normalize_region(F.col("region_code")) == UNKNOWN_REGION),
    }
    parts = [
        _profile(issues, FEED_ISSUES, _movement_metrics(issues, "issue_id", "issue_date")),
        _profile(returns, FEED_RETURNS, _movement_metrics(returns, "return_id", "return_date")),
        _profile(inventory, FEED_INVENTORY, inv_metrics),
    ]
    out = reduce(DataFrame.unionByName, parts)
    rate = F.when(F.col("total_rows") > 0,
                  F.col("bad_rows").cast("double") / F.col("total_rows").cast("double"))
    flagged = (F.col("metric") == "missing_date") & F.coalesce(rate > missing_limit, F.lit(False))
    return out.select("feed", "metric", "bad_rows", "total_rows", rate.alias("rate"),
                      flagged.alias("flagged"))


def late_arrival_profile(issues: DataFrame, returns: DataFrame, inventory: DataFrame,
                         late_after_days: float = 7.0) -> DataFrame:
    """How late raw rows land after their business date, per feed and month.

    ``delay_days`` is the landing instant minus the business date at
    midnight UTC, computed from epoch microseconds and epoch days so it does
    not depend on the session time zone.
    """
    def delays(df: DataFrame, feed: str, date_col: str) -> DataFrame:
        d = parse_iso_date(F.col(date_col))
        delay = ((F.unix_micros(F.col("loaded_at")) - F.unix_date(d).cast("bigint") * 86_400_000_000)
                 .cast("double") / 86_400_000_000.0)
        return df.select(F.lit(feed).alias("feed"), d.alias("d"), delay.alias("delay_days")) \
                 .filter(F.col("d").isNotNull())

    rows = reduce(DataFrame.unionByName, [
        delays(issues, FEED_ISSUES, "issue_date"),
        delays(returns, FEED_RETURNS, "return_date"),
        delays(inventory, FEED_INVENTORY, "snapshot_date"),
    ])
    per = rows.groupBy("feed", F.trunc("d", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay_days") > late_after_days).alias("late_rows"),
        F.max("delay_days").alias("max_delay_days"))
    return per.select("feed", "month", "rows", "late_rows",
                      (F.col("late_rows").cast("double") / F.col("rows").cast("double"))
                      .alias("late_share"), "max_delay_days")
