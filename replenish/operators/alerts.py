"""Operational alerts: stock-out risk, size data quality and forecast drift.

The daily feed stacks three rules and keeps duplicates. Numbers in the
detail texts are exact roundings printed without a trailing '.0'.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from replenish.config import (
    ALERT_DRIFT,
    ALERT_NOT_APPLICABLE,
    ALERT_SIZE_QUALITY,
    ALERT_STOCKOUT,
    DETAIL_DRIFT,
    STATUS_CRITICAL,
    STATUS_STOCKOUT,
    UNKNOWN_SIZE,
)
from replenish.functions import plain_number, round_ratio, week_start
from replenish.operators.facts import SKU, with_week
from replenish.operators.forecast import drifting

ALERT_COLUMNS = [
    "alert_date", "region_code", "item_name", "size_code", "alert_type", "severity", "owner",
    "detail",
]


def _stamp(df: DataFrame, kind: tuple[str, str, str], as_of: dt.date | Column) -> DataFrame:
    alert_type, severity, owner = kind
    return df.select(
        F.lit(as_of).alias("alert_date"), *SKU,
        F.lit(alert_type).alias("alert_type"), F.lit(severity).alias("severity"),
        F.lit(owner).alias("owner"), "detail")


def latest_week_rows(kpis: DataFrame, ledger: DataFrame) -> DataFrame:
    """KPI rows of the single latest week with a movement.

    The latest week is an uncorrelated scalar subquery over the ledger's
    dates, evaluated once and used as a literal in the filter.
    """
    latest = ledger.agg(week_start(F.max("issue_date"))).scalar()
    return kpis.filter(F.col("week") == latest)


def stockout_alerts(kpis: DataFrame, as_of: dt.date | Column) -> DataFrame:
    """STOCKOUT or CRITICO SKUs among the KPI rows of a latest week.

    Detail: ``DoH=<cover, 1 place> dias < LT=<lead time, 0 places> dias``;
    NULL when either figure is NULL.
    """
    rows = kpis.filter(
        F.col("stock_status").isin(STATUS_STOCKOUT, STATUS_CRITICAL))
    cover = F.round(F.col("days_on_hand"), 1).cast("decimal(38,1)")
    lead = F.round(F.col("lead_time_days"), 0).cast("decimal(38,0)")
    detail = F.concat(F.lit("DoH="), plain_number(cover), F.lit(" dias < LT="),
                      plain_number(lead), F.lit(" dias"))
    return _stamp(rows.withColumn("detail", detail), ALERT_STOCKOUT, as_of)


def unknown_size_rates(ledger: DataFrame, keys: list[str]) -> DataFrame:
    """Movements (rows, not units) and unknown-size movements per ``keys``."""
    return ledger.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("movements"),
        F.count_if(F.col("size_code") == UNKNOWN_SIZE).alias("unknown"))


def over_limit(unknown, movements, limit: float):
    """``unknown / movements > limit``, compared exactly.

    Operands stay at 20 digits so the comparison's common decimal type keeps
    every fractional digit of the product (at 38 digits Spark would drop
    them).
    """
    lim = Decimal(str(limit))
    return unknown.cast("decimal(20,0)") > movements.cast("decimal(20,0)") * F.lit(lim)


def regions_over_unknown_limit(ledger: DataFrame, limit: float = 0.10) -> DataFrame:
    """Regions whose all-time share of unknown-size movements exceeds ``limit``.

    Region codes are normalised, so the result has at most one row per code
    of the region vocabulary plus the unknown region.
    """
    rates = unknown_size_rates(ledger, ["region_code"])
    return rates.filter(over_limit(F.col("unknown"), F.col("movements"), limit))


def size_quality_alerts(rates: DataFrame, as_of: dt.date | Column, limit: float = 0.10) -> DataFrame:
    """One DATA_QUALITY_SIZE alert per row of ``rates`` over the unknown-size limit."""
    rates = rates.filter(over_limit(F.col("unknown"), F.col("movements"), limit))
    pct = round_ratio(F.col("unknown") * F.lit(100), F.col("movements"), 1)
    rows = rates.select(
        "*",
        F.lit(ALERT_NOT_APPLICABLE).alias("item_name"),
        F.lit(ALERT_NOT_APPLICABLE).alias("size_code"),
        F.concat(plain_number(pct), F.lit("% tallas UNK en region")).alias("detail"))
    return _stamp(rows, ALERT_SIZE_QUALITY, as_of)


def drift_weeks(history: DataFrame, forecast: DataFrame,
                low_factor: Decimal = Decimal("0.5")) -> DataFrame:
    """History weeks whose demand lies outside the forecast's band.

    ABOVE: demand above stress; BELOW: demand below ``low_factor`` times
    conservative. Only weeks present in both are considered.
    """
    j = history.select("week", *SKU, "weekly_demand").join(
        forecast.select("week", *SKU, "demand_conservative", "demand_stress"), ["week", *SKU])
    above, below = drifting(F.col("weekly_demand"), F.col("demand_conservative"),
                            F.col("demand_stress"), low_factor)
    return j.select(
        "week", *SKU, "weekly_demand", "demand_conservative", "demand_stress",
        F.when(above, F.lit("ABOVE")).when(below, F.lit("BELOW")).alias("direction"),
    ).filter(F.col("direction").isNotNull())


def drift_alerts(history: DataFrame, forecast: DataFrame, as_of: dt.date,
                 low_factor: Decimal = Decimal("0.5")) -> DataFrame:
    """One FORECAST_DRIFT alert per drifting history row (the week is not kept)."""
    rows = drift_weeks(history, forecast, low_factor).select(
        *SKU, F.lit(DETAIL_DRIFT).alias("detail"))
    return _stamp(rows, ALERT_DRIFT, as_of)


def daily_alerts(kpis: DataFrame, ledger: DataFrame, history: DataFrame, forecast: DataFrame,
                 as_of: dt.date, limit: float = 0.10,
                 low_factor: Decimal = Decimal("0.5")) -> DataFrame:
    """The day's alert feed: the three rules stacked, duplicates kept."""
    feeds = [
        stockout_alerts(latest_week_rows(kpis, ledger), as_of),
        size_quality_alerts(unknown_size_rates(ledger, ["region_code"]), as_of, limit),
        drift_alerts(history, forecast, as_of, low_factor),
    ]
    return reduce(DataFrame.unionByName, feeds).select(*ALERT_COLUMNS)


def persistent_drift(drifts: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Maximal runs of consecutive drifting weeks per SKU lasting ``min_weeks`` or more.

    Gaps and islands: within a run, ``week - 7 * row_number`` is constant.
    The window orders one SKU's drifting weeks, at most one per week of the
    forecast horizon.
    """
    rn = F.row_number().over(W.partitionBy(*SKU).orderBy("week"))
    keyed = drifts.select(*SKU, "week").distinct().withColumn(
        "_island", F.date_sub(F.col("week"), rn * 7))
    runs = keyed.groupBy(*SKU, "_island").agg(
        F.min("week").alias("run_start"), F.max("week").alias("run_end"),
        F.count(F.lit(1)).alias("weeks"))
    return runs.filter(F.col("weeks") >= min_weeks).select(*SKU, "run_start", "run_end", "weeks")


def alert_counts(alerts: DataFrame) -> DataFrame:
    """Alerts per date, type, severity, owner and region, duplicates included."""
    keys = ["alert_date", "alert_type", "severity", "owner", "region_code"]
    return alerts.groupBy(*keys).agg(F.count(F.lit(1)).alias("alerts"))


def weekly_unknown_size_rate(ledger: DataFrame, limit: float = 0.10) -> DataFrame:
    """Share of unknown-size movements per region and week."""
    rates = unknown_size_rates(with_week(ledger), ["region_code", "week"])
    return rates.select(
        "region_code", "week", "movements", "unknown",
        (F.col("unknown").cast("double") / F.col("movements").cast("double")).alias("rate"),
        over_limit(F.col("unknown"), F.col("movements"), limit).alias("over_limit"))


# SQL check (DuckDB) of the alert feed and its companions.

def _checks_sql() -> dict[str, str]:
    from replenish.config import DEFAULT_CONFIG as C
    from replenish.functions import sql
    from replenish.operators.demand import HISTORY_CTE, kpi_ctes
    from replenish.operators.facts import ledger_ctes
    from replenish.operators.forecast import FORECAST_CTE, forecast_cte, horizon_weeks

    as_of = f"DATE '{C.as_of.isoformat()}'"
    stockout = f"""SELECT {as_of} AS alert_date, region_code, item_name, size_code,
       'STOCKOUT_RISK' AS alert_type, 'P1' AS severity, 'Procurement' AS owner,
       'DoH=' || {sql.plain(sql.round_double('days_on_hand', 1))} || ' dias < LT='
         || {sql.plain(sql.round_double('lead_time_days', 0))} || ' dias' AS detail
FROM kpis
WHERE week = (SELECT max(week) FROM kpis) AND stock_status IN ('STOCKOUT', 'CRITICO')"""
    quality = f"""SELECT {as_of}, region_code, 'N/A', 'N/A', 'DATA_QUALITY_SIZE', 'P2',
       'Data Engineering',
       {sql.plain(sql.round_ratio('unknown * 100', 'movements', 1))} || '% tallas UNK en region'
FROM (SELECT region_code, count(*) AS movements,
             count(*) FILTER (WHERE size_code = 'UNK') AS unknown
      FROM ledger GROUP BY region_code) r
WHERE unknown * 10 > movements"""
    drift = f"""SELECT {as_of}, h.region_code, h.item_name, h.size_code, 'FORECAST_DRIFT', 'P2',
       'Demand Planning', 'Demanda real fuera del rango conservador-estres'
FROM history h JOIN fc f USING (week, region_code, item_name, size_code)
WHERE h.weekly_demand * 10 > f.stress_t OR h.weekly_demand * 20 < f.base_t"""
    daily = sql.with_ctes([*kpi_ctes(), HISTORY_CTE, FORECAST_CTE],
                          f"{stockout}\nUNION ALL\n{quality}\nUNION ALL\n{drift}")
    fc2025 = forecast_cte("fc25", "history", horizon_weeks(dt.date(2025, 1, 1),
                                                          dt.date(2025, 12, 31)))
    drift_weeks_sql = sql.with_ctes([*ledger_ctes(), HISTORY_CTE, fc2025], """
SELECT h.week, h.region_code, h.item_name, h.size_code, h.weekly_demand,
       f.demand_conservative, f.demand_stress,
       CASE WHEN h.weekly_demand * 10 > f.stress_t THEN 'ABOVE' ELSE 'BELOW' END AS direction
FROM history h JOIN fc25 f USING (week, region_code, item_name, size_code)
WHERE h.weekly_demand * 10 > f.stress_t OR h.weekly_demand * 20 < f.base_t""")
    unknown_rate = sql.with_ctes(ledger_ctes(), f"""
SELECT region_code, week, movements, unknown,
       CAST(unknown AS DOUBLE) / CAST(movements AS DOUBLE) AS rate,
       unknown * 10 > movements AS over_limit
FROM (SELECT region_code, {sql.week('issue_date')} AS week, count(*) AS movements,
             count(*) FILTER (WHERE size_code = 'UNK') AS unknown
      FROM ledger GROUP BY ALL) t""")
    return {"DAILY_ALERTS_SQL": daily, "DRIFT_WEEKS_SQL": drift_weeks_sql,
            "WEEKLY_UNKNOWN_SIZE_RATE_SQL": unknown_rate}


_SQL = _checks_sql()
DAILY_ALERTS_SQL = _SQL["DAILY_ALERTS_SQL"]
DRIFT_WEEKS_SQL = _SQL["DRIFT_WEEKS_SQL"]
WEEKLY_UNKNOWN_SIZE_RATE_SQL = _SQL["WEEKLY_UNKNOWN_SIZE_RATE_SQL"]


def _stream_checks() -> dict[str, str]:
    from replenish.config import SIZE_ALIASES_ISSUES, SIZE_ALIASES_RETURNS
    from replenish.functions import sql
    from replenish.operators.cleaning import ISSUES_CTE, RETURNS_CTE

    stockout_only = (f"SELECT * FROM ({DAILY_ALERTS_SQL.split(chr(10) + 'UNION ALL')[0]}) a")
    ws = sql.week("d")

    def rows(kind: str, id_col: str, date_col: str, aliases: dict, src: str) -> str:
        reason = "reason" if kind == "RETURN" else "CAST(NULL AS VARCHAR)"
        return f"""SELECT DISTINCT '{kind}' AS t, {id_col} AS id, employee_id, item, size, region_code,
       {date_col} AS raw_date, quantity AS raw_q, {reason} AS reason, loaded_at,
       {sql.size_code('size', aliases)} AS size_code, {sql.region_code('region_code')} AS region,
       {sql.parse_date(date_col)} AS d, {sql.parse_int('quantity')} AS q
FROM {src}
WHERE {id_col} <> '' AND {sql.parse_date(date_col)} IS NOT NULL AND {sql.parse_int('quantity')} > 0"""

    flows = sql.with_ctes([ISSUES_CTE, RETURNS_CTE], f"""
SELECT week, region AS region_code, item AS item_name, size_code,
       CAST(sum(CASE WHEN on_time AND t = 'ISSUE' THEN q ELSE 0 END) AS BIGINT) AS issues_qty,
       CAST(sum(CASE WHEN on_time AND t = 'RETURN' THEN q ELSE 0 END) AS BIGINT) AS returns_qty,
       CAST(sum(CASE WHEN on_time THEN (CASE WHEN t = 'ISSUE' THEN q ELSE -q END) ELSE 0 END)
            AS BIGINT) AS net_demand,
       count(*) FILTER (WHERE NOT on_time) AS late_rows
FROM (SELECT *, {ws} AS week,
             loaded_at < CAST({ws} + INTERVAL 35 DAY AS TIMESTAMP) AS on_time
      FROM ({rows('ISSUE', 'issue_id', 'issue_date', SIZE_ALIASES_ISSUES, 'issues')}
            UNION ALL
            {rows('RETURN', 'return_id', 'return_date', SIZE_ALIASES_RETURNS, 'returns')}) r) w
GROUP BY week, region, item, size_code
HAVING count(*) FILTER (WHERE on_time) > 0""")
    return {"STREAM_STOCKOUT_ALERTS_SQL": stockout_only, "WEEKLY_FLOWS_WATERMARKED_SQL": flows}


_STREAM_SQL = _stream_checks()
STREAM_STOCKOUT_ALERTS_SQL = _STREAM_SQL["STREAM_STOCKOUT_ALERTS_SQL"]
WEEKLY_FLOWS_WATERMARKED_SQL = _STREAM_SQL["WEEKLY_FLOWS_WATERMARKED_SQL"]
