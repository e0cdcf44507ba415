"""Supplier lead-time statistics per region and item.

Quotes are used raw: region and item are not cleaned, supplier is
ignored. The mean and sample deviation take the quotes as they are. Exact
decimal moments stand beside them for the stock policy, whose rounded figures
must not depend on the order in which quotes are summed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish.functions import parse_iso_date, parse_plain_decimal

LEAD_KEY = ["region_code", "item"]
# Lead times parse to four decimal places; moments stay exact at that scale.
_LEAD_DECIMAL = "decimal(24,4)"
_LEAD_SCALE = 10_000


def lead_time_moments(lead_times: DataFrame, keys: list[str] = LEAD_KEY) -> DataFrame:
    """Count, mean, deviation, sum and sum of squares of the usable quotes per ``keys``.

    ``sum_scaled`` is the sum times 10^4 as a whole number, for exact
    rounding of the mean.
    """
    x = parse_plain_decimal(F.col("lead_time_days"), _LEAD_DECIMAL)
    return (lead_times.filter(F.col("lead_time_days") != "")
            .withColumn("x", x)
            .withColumn("days", F.when(F.col("x").isNotNull(), F.col("lead_time_days").try_cast("double")))
            .groupBy(*keys)
            .agg(F.count("x").alias("quotes"),
                 F.avg("days").alias("avg_lead_time_days"),
                 F.stddev_samp("days").alias("stddev_lead_time_days"),
                 F.sum("x").alias("lead_sum"),
                 F.sum(F.col("x") * F.col("x")).alias("lead_sum_sq")))


def lead_time_summary(moments: DataFrame, keys: list[str] = LEAD_KEY) -> DataFrame:
    """Statistics of quoted days, with the moments scaled to whole numbers.

    The moments stay on the result for consumers that need exact figures
    (the stock policy); ``LEAD_TIME_COLUMNS`` is the published shape.
    """
    n = F.col("quotes")
    return moments.select(
        *keys, "quotes", "avg_lead_time_days", "stddev_lead_time_days",
        "lead_sum", "lead_sum_sq",
        (F.col("lead_sum") * F.lit(_LEAD_SCALE)).cast("decimal(38,0)").alias("lead_sum_scaled"),
        (n * F.lit(_LEAD_SCALE)).alias("quotes_scaled"),
    )


LEAD_TIME_COLUMNS = ["region_code", "item", "quotes", "avg_lead_time_days", "stddev_lead_time_days"]


def lead_time_stats(lead_times: DataFrame) -> DataFrame:
    """Mean and sample deviation of quoted days per raw region and item."""
    return lead_time_summary(lead_time_moments(lead_times))


def lead_time_by_supplier(lead_times: DataFrame) -> DataFrame:
    """``lead_time_stats`` for each supplier of a region and item."""
    keys = ["supplier", *LEAD_KEY]
    return lead_time_summary(lead_time_moments(lead_times, keys), keys).select("supplier", *LEAD_TIME_COLUMNS)


def valid_quotes(lead_times: DataFrame, as_of: dt.date) -> DataFrame:
    """Quotes whose validity window contains ``as_of``.

    ``valid_from`` must parse and be on or before ``as_of``; ``valid_to``
    is open when '' and otherwise must parse and be on or after it.
    """
    start = parse_iso_date(F.col("valid_from"))
    end = parse_iso_date(F.col("valid_to"))
    ok = (start <= F.lit(as_of)) & ((F.col("valid_to") == "") | (end >= F.lit(as_of)))
    return lead_times.filter(F.coalesce(ok, F.lit(False)))


def lead_time_valid_stats(lead_times: DataFrame, as_of: dt.date) -> DataFrame:
    """``lead_time_stats`` over the quotes valid on ``as_of`` only."""
    return lead_time_stats(valid_quotes(lead_times, as_of))


#: Days of a bucket of time, by which weeks meet the quotes that may be valid in them.
BUCKET_DAYS = 91


def lead_time_history(history: DataFrame, lead_times: DataFrame) -> DataFrame:
    """The quotes in force on the Sunday of each week with demand, per region and item.

    Weeks without a valid quote stay, with 0 quotes. Each quote is repeated for
    the quarters that it is valid in, up to the last week with demand, so a week
    only meets the quotes of its own region, item and quarter.
    """
    bucket = lambda day: F.floor(F.datediff(day, F.lit(dt.date(1970, 1, 4))) / BUCKET_DAYS)
    weeks = (history.groupBy("week", "region_code", "item_name").agg(F.sum("weekly_demand").alias("weekly_demand"))
             .withColumn("bucket", bucket(F.col("week"))))
    span = history.agg(F.min("week").alias("first"), F.max("week").alias("last"))
    start, end = parse_iso_date(F.col("valid_from")), parse_iso_date(F.col("valid_to"))
    quotes = lead_times.select(
        "region_code", F.col("item").alias("item_name"), "supplier", start.alias("start"),
        F.when(F.col("valid_to") == "", span.select("last").scalar()).otherwise(end).alias("end"),
        parse_plain_decimal(F.col("lead_time_days"), _LEAD_DECIMAL).alias("days"))
    begin = F.greatest("start", span.select("first").scalar())
    stop = F.least("end", span.select("last").scalar())
    spread = quotes.filter(F.col("days").isNotNull() & (begin <= stop)).withColumn(
        "bucket", F.explode(F.sequence(bucket(begin), bucket(stop))))
    met = (weeks.join(spread, ["region_code", "item_name", "bucket"])
           .filter(F.col("week").between(F.col("start"), F.col("end")))
           .groupBy("week", "region_code", "item_name").agg(
               F.count("*").alias("quotes"), F.count_distinct("supplier").alias("suppliers"),
               (F.sum("days").cast("double") / F.count("*")).alias("avg_lead_time_days"),
               F.min("days").cast("double").alias("min_lead_time_days")))
    none = F.lit(0).cast("bigint")
    return weeks.join(met, ["week", "region_code", "item_name"], "left").select(
        "week", "region_code", "item_name", "weekly_demand", F.coalesce("quotes", none).alias("quotes"),
        F.coalesce("suppliers", none).alias("suppliers"), "avg_lead_time_days", "min_lead_time_days")


# SQL check (DuckDB) of the lead-time statistics.

def _checks_sql() -> tuple[str, str, str]:
    from replenish.functions import sql

    cols = ["lt_id", "region_code", "item", "supplier", "lead_time_days", "valid_from",
            "valid_to"]
    quotes = ("lead_quotes AS (SELECT " + ", ".join(f"{sql.blank(c)} AS {c}" for c in cols)
              + " FROM lead_times)")
    x = sql.parse_decimal("lead_time_days")
    cte = f"""lead_stats AS (
  SELECT region_code, item, count(x) AS quotes,
         CASE WHEN count(x) > 0 THEN CAST(sum(x) AS DOUBLE) / CAST(count(x) AS DOUBLE) END
           AS avg_lead_time_days,
         CASE WHEN count(x) > 1 THEN sqrt(greatest(CAST(count(x) * sum(x * x) - sum(x) * sum(x)
           AS DOUBLE), 0) / (CAST(count(x) AS DOUBLE) * (CAST(count(x) AS DOUBLE) - 1.0))) END
           AS stddev_lead_time_days,
         sum(x) AS lead_sum, sum(x * x) AS lead_sum_sq
  FROM (SELECT region_code, item, {x} AS x FROM lead_quotes WHERE lead_time_days <> '') q
  GROUP BY region_code, item)"""
    final = ("SELECT region_code, item, quotes, avg_lead_time_days, stddev_lead_time_days "
             "FROM lead_stats")
    return quotes, cte, sql.with_ctes([quotes, cte], final)


LEAD_QUOTES_CTE, LEAD_STATS_CTE, LEAD_TIME_STATS_SQL = _checks_sql()
