"""Weekly demand: history, flows, KPIs, size mix.

All weekly figures use planning weeks that start on Sunday. Aggregations
group by week and SKU, which Spark computes with partial aggregation before
the shuffle, so the many rows of a busy SKU or of the pooled stores
account are combined on the map side first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from replenish.functions.numbers import squared
from replenish.config import (
    STATUS_CRITICAL,
    STATUS_LOW,
    STATUS_OK,
    STATUS_STOCKOUT,
    UNKNOWN_REGION,
    UNKNOWN_SIZE,
)
from replenish.functions import sample_stddev, week_start
from replenish.operators.facts import ISSUE, RETURN, SKU, with_week
from replenish.operators.stock import daily_counts

HISTORY_COLUMNS = ["week", *SKU, "weekly_demand", "active_employees"]
KPI_COLUMNS = [
    "week", *SKU, "issues_qty", "returns_qty", "net_demand", "current_stock",
    "days_on_hand", "lead_time_days", "stock_status",
]


def known_issues(ledger: DataFrame) -> DataFrame:
    """Issue rows of known size and region: the rows demand is planned from."""
    return ledger.filter(
        (F.col("transaction_type") == ISSUE)
        & (F.col("size_code") != UNKNOWN_SIZE)
        & (F.col("region_code") != UNKNOWN_REGION))


def demand_history(ledger: DataFrame) -> DataFrame:
    """Weekly gross issued units and distinct recipients per known SKU.

    Returns are not subtracted; weeks without issues have no row. Recipients
    are distinct raw employee ids, '' counting as one.
    """
    return (with_week(known_issues(ledger))
            .groupBy("week", *SKU)
            .agg(F.sum("quantity").alias("weekly_demand"),
                 F.count_distinct("employee_id").alias("active_employees"))
            .select(*HISTORY_COLUMNS))


def week_spine(first_week: dt.date, last_week: dt.date) -> list[dt.date]:
    """The Sundays from ``first_week`` to ``last_week`` (both Sundays)."""
    weeks, day = [], first_week
    while day <= last_week:
        weeks.append(day)
        day += dt.timedelta(days=7)
    return weeks


def sunday_on_or_before(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=(day.weekday() + 1) % 7)


def zero_filled_history(history: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every SKU of the history at every week of the span; idle weeks are zero.

    The span's weeks are a short literal list (one per week of the span),
    exploded per SKU, so the fill is a generator followed by a join on
    (week, SKU) with the history rather than a cross join.
    """
    weeks = week_spine(sunday_on_or_before(start), sunday_on_or_before(end))
    skus = history.select(*SKU).distinct()
    grid = skus.select(*SKU, F.explode(F.array(*[F.lit(w) for w in weeks])).alias("week"))
    filled = grid.join(history, ["week", *SKU], "left")
    return filled.select(
        "week", *SKU,
        F.coalesce("weekly_demand", F.lit(0).cast("bigint")).alias("weekly_demand"),
        F.coalesce("active_employees", F.lit(0).cast("bigint")).alias("active_employees"),
        F.col("weekly_demand").isNull().alias("filled"),
    )


def weekly_flows(ledger: DataFrame, keep=()) -> DataFrame:
    """Issued, returned (absolute) and net units per week and SKU, and per ``keep``; unknowns kept."""
    q = F.col("quantity")
    is_issue = F.col("transaction_type") == ISSUE
    is_return = F.col("transaction_type") == RETURN
    flows = (with_week(ledger).groupBy(*keep, "week", *SKU)
             .agg(F.sum(F.when(is_issue, q).otherwise(F.lit(0))).alias("issues_qty"),
                  F.sum(F.when(is_return, -q).otherwise(F.lit(0))).alias("returns_qty")))
    return flows.withColumn("net_demand", F.col("issues_qty") - F.col("returns_qty"))


def stock_status(stock, cover, lead, low_factor: float = 1.5):
    """STOCKOUT at zero stock, CRITICO below lead time, BAJO below 1.5 lead times.

    A NULL comparison falls through, so NULL cover or lead time gives OK.
    """
    return (F.when(stock == 0, F.lit(STATUS_STOCKOUT))
            .when(cover < lead, F.lit(STATUS_CRITICAL))
            .when(cover < lead * F.lit(low_factor), F.lit(STATUS_LOW))
            .otherwise(F.lit(STATUS_OK)))


def kpis_of_flows(flows: DataFrame, stock: DataFrame, lead_stats: DataFrame,
                  consistent_units: bool = False, low_factor: float = 1.5, keep=()) -> DataFrame:
    """Attach stock and lead time to weekly flows and derive cover and status; ``keep`` stays on the rows.

    ``stock`` has one row per SKU (and week, for as-of stock); ``lead_stats``
    one row per raw region and item pair.
    """
    lead = lead_stats.select(F.col("region_code"), F.col("item").alias("item_name"),
                             F.col("avg_lead_time_days").alias("lead_time_days"))
    joined = flows.join(stock, [c for c in stock.columns if c != "current_stock"], "left") \
                  .join(lead, ["region_code", "item_name"], "left")
    current = F.coalesce(F.col("current_stock"), F.lit(0).cast("bigint"))
    factor = 7.0 if consistent_units else 1.0
    cover = F.when(F.col("net_demand") != 0,
                   current.cast("double") * F.lit(factor) / F.col("net_demand").cast("double"))
    out = (joined.withColumn("current_stock", current)
           .withColumn("days_on_hand", cover))
    return out.withColumn(
        "stock_status",
        stock_status(F.col("current_stock"), F.col("days_on_hand"), F.col("lead_time_days"),
                     low_factor)).select(*keep, *KPI_COLUMNS)


def weekly_kpis(ledger: DataFrame, current: DataFrame, lead_stats: DataFrame,
                consistent_units: bool = False, low_factor: float = 1.5) -> DataFrame:
    """Weekly flows per SKU with today's stock, cover, lead time and status.

    Every week sees the SKU's latest stock count. ``days_on_hand`` is stock
    over weekly net demand (weeks of cover) compared with lead time in days,
    as published; ``consistent_units`` multiplies cover by 7 so both are days.
    """
    stock = current.select(*SKU, F.col("stock_qty").alias("current_stock"))
    return kpis_of_flows(weekly_flows(ledger), stock, lead_stats, consistent_units, low_factor)


def stock_at_week_end(flows: DataFrame, fact: DataFrame) -> DataFrame:
    """Per flow row, the stock of the SKU's latest count on or before the week's Saturday.

    An as-of join written as a union and a carry-forward window: each SKU's
    weekly last counts and its flow weeks are ordered by week, the count
    sorting first within a week, and the last count seen so far is carried
    to each flow row. Both sides are at weekly grain, so a window partition
    holds at most two rows per calendar week of one SKU.
    """
    counts = daily_counts(fact).select(
        F.col("region_code"), F.col("item").alias("item_name"), "size_code",
        week_start(F.col("snapshot_date")).alias("week"),
        F.struct("snapshot_date", "stock_qty").alias("c"))
    weekly_last = counts.groupBy("week", *SKU).agg(F.max("c").alias("c"))
    events = (weekly_last.select("week", *SKU, "c", F.lit(0).alias("_o"))
              .unionByName(flows.select("week", *SKU).withColumn("c", F.lit(None).cast(
                  weekly_last.schema["c"].dataType)).withColumn("_o", F.lit(1))))
    w = (W.partitionBy(*SKU).orderBy("week", "_o")
         .rowsBetween(W.unboundedPreceding, W.currentRow))
    carried = events.withColumn("known", F.last("c", ignorenulls=True).over(w))
    return (carried.filter(F.col("_o") == 1)
            .select("week", *SKU, F.col("known.stock_qty").alias("current_stock")))


def weekly_kpis_asof_stock(ledger: DataFrame, fact: DataFrame, lead_stats: DataFrame,
                           low_factor: float = 1.5) -> DataFrame:
    """Weekly KPIs where each week sees the stock known at that week's end."""
    flows = weekly_flows(ledger)
    stock = stock_at_week_end(flows, fact)
    return kpis_of_flows(flows, stock, lead_stats, False, low_factor)


def size_heatmap(ledger: DataFrame) -> DataFrame:
    """Per SKU: issued units, per-issue deviation, share of its pair and rank.

    The share and rank windows partition by region and item over SKU-level
    rows, at most one per size code.
    """
    issues = ledger.filter(F.col("transaction_type") == ISSUE)
    q = F.col("quantity")
    per_sku = issues.groupBy(*SKU).agg(
        F.sum(q).alias("total_issues"),
        F.count(q).alias("_n"),
        F.sum(squared(q)).alias("_s2"))
    pair = W.partitionBy("region_code", "item_name")
    return per_sku.select(
        *SKU, "total_issues",
        sample_stddev(F.col("_n"), F.col("total_issues"), F.col("_s2")).alias("demand_stddev"),
        (F.col("total_issues").cast("double")
         / F.sum("total_issues").over(pair).cast("double")).alias("pct_share"),
        F.rank().over(pair.orderBy(F.desc("total_issues"))).cast("bigint").alias("rank_by_volume"),
    )


# SQL check (DuckDB) of the demand marts.

def _checks_sql() -> dict[str, str]:
    from replenish.functions import sql
    from replenish.operators.facts import fact_ctes, ledger_ctes
    from replenish.operators.lead_times import LEAD_QUOTES_CTE, LEAD_STATS_CTE
    from replenish.operators.stock import CURRENT_STOCK_CTE

    wk = sql.week("issue_date")
    history = f"""history AS (
  SELECT {wk} AS week, region_code, item_name, size_code, sum(quantity) AS weekly_demand,
         count(DISTINCT employee_id) AS active_employees
  FROM ledger
  WHERE transaction_type = 'ISSUE' AND size_code <> 'UNK' AND region_code <> 'UNK_REGION'
  GROUP BY ALL)"""
    flows = f"""flows AS (
  SELECT {wk} AS week, region_code, item_name, size_code,
         sum(CASE WHEN transaction_type = 'ISSUE' THEN quantity ELSE 0 END) AS issues_qty,
         sum(CASE WHEN transaction_type = 'RETURN' THEN -quantity ELSE 0 END) AS returns_qty
  FROM ledger GROUP BY ALL)"""

    def kpis(name: str, factor: str) -> str:
        return f"""{name} AS (
  SELECT week, region_code, item_name, size_code, issues_qty, returns_qty, net_demand,
         current_stock, days_on_hand, lead_time_days,
         CASE WHEN current_stock = 0 THEN 'STOCKOUT'
              WHEN days_on_hand < lead_time_days THEN 'CRITICO'
              WHEN days_on_hand < lead_time_days * 1.5 THEN 'BAJO'
              ELSE 'OK' END AS stock_status
  FROM (
    SELECT f.week, f.region_code, f.item_name, f.size_code,
           CAST(f.issues_qty AS BIGINT) AS issues_qty, CAST(f.returns_qty AS BIGINT) AS returns_qty,
           CAST(f.issues_qty - f.returns_qty AS BIGINT) AS net_demand,
           coalesce(s.stock_qty, 0) AS current_stock,
           CASE WHEN f.issues_qty - f.returns_qty <> 0
                THEN CAST(coalesce(s.stock_qty, 0) AS DOUBLE) * {factor}
                     / CAST(f.issues_qty - f.returns_qty AS DOUBLE) END AS days_on_hand,
           l.avg_lead_time_days AS lead_time_days
    FROM flows f
    LEFT JOIN current_stock s USING (region_code, item_name, size_code)
    LEFT JOIN lead_stats l ON l.region_code = f.region_code AND l.item = f.item_name) k)"""

    kpi_ctes = [*ledger_ctes(), *fact_ctes(), CURRENT_STOCK_CTE, LEAD_QUOTES_CTE, LEAD_STATS_CTE,
                flows]
    heatmap = """SELECT region_code, item_name, size_code, total_issues,
       CASE WHEN n > 1 THEN sqrt(greatest(CAST(n * s2 - total_issues * total_issues AS DOUBLE), 0)
            / (CAST(n AS DOUBLE) * (CAST(n AS DOUBLE) - 1.0))) END AS demand_stddev,
       CAST(total_issues AS DOUBLE)
         / CAST(sum(total_issues) OVER (PARTITION BY region_code, item_name) AS DOUBLE) AS pct_share,
       rank() OVER (PARTITION BY region_code, item_name ORDER BY total_issues DESC) AS rank_by_volume
FROM (SELECT region_code, item_name, size_code, sum(quantity) AS total_issues, count(*) AS n,
             sum(quantity * quantity) AS s2
      FROM ledger WHERE transaction_type = 'ISSUE' GROUP BY ALL) t"""
    return {
        "HISTORY_CTE": history,
        "FLOWS_CTE": flows,
        "KPIS_CTE": kpis("kpis", "1.0"),
        "DEMAND_HISTORY_SQL": sql.with_ctes([*ledger_ctes(), history], "SELECT * FROM history"),
        "WEEKLY_KPIS_SQL": sql.with_ctes([*kpi_ctes, kpis("kpis", "1.0")], "SELECT * FROM kpis"),
        "WEEKLY_KPIS_CONSISTENT_UNITS_SQL": sql.with_ctes([*kpi_ctes, kpis("kpis", "7.0")],
                                                          "SELECT * FROM kpis"),
        "SIZE_HEATMAP_SQL": sql.with_ctes(ledger_ctes(), heatmap),
    }


_SQL = _checks_sql()
HISTORY_CTE = _SQL["HISTORY_CTE"]
FLOWS_CTE = _SQL["FLOWS_CTE"]
KPIS_CTE = _SQL["KPIS_CTE"]
DEMAND_HISTORY_SQL = _SQL["DEMAND_HISTORY_SQL"]
WEEKLY_KPIS_SQL = _SQL["WEEKLY_KPIS_SQL"]
WEEKLY_KPIS_CONSISTENT_UNITS_SQL = _SQL["WEEKLY_KPIS_CONSISTENT_UNITS_SQL"]
SIZE_HEATMAP_SQL = _SQL["SIZE_HEATMAP_SQL"]


def kpi_ctes() -> list[str]:
    """CTE fragments that define ``kpis`` (and the ledger) from the raw feed tables."""
    from replenish.operators.facts import fact_ctes, ledger_ctes
    from replenish.operators.lead_times import LEAD_QUOTES_CTE, LEAD_STATS_CTE
    from replenish.operators.stock import CURRENT_STOCK_CTE

    return [*ledger_ctes(), *fact_ctes(), CURRENT_STOCK_CTE, LEAD_QUOTES_CTE, LEAD_STATS_CTE,
            FLOWS_CTE, KPIS_CTE]
