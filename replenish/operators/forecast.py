"""Scenario forecasts of weekly demand per SKU.

A forecast is flat: per SKU one base, conservative and stress figure,
repeated for every week of the horizon. The published method uses the mean
of the SKU's weeks with issues (idle weeks absent) for base and
conservative and 1.2 times it for stress; variants use percentiles, count
idle weeks as zero or refit on a recent window.

Figures are rounded half away from zero from exact integer moments
(count, sum, sum of squares), and the horizon is a literal list of week
dates exploded per SKU, bounded by the horizon length.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.functions.numbers import squared
from replenish.functions import parse_whole_number, round_ratio, sample_stddev
from replenish.operators.demand import sunday_on_or_before
from replenish.operators.facts import SKU

FORECAST_COLUMNS = [
    "week", *SKU, "demand_base", "demand_conservative", "demand_stress",
    "weeks_of_data", "stddev_demand",
]


def horizon_weeks(start: dt.date, end: dt.date) -> list[dt.date]:
    """Distinct Sundays on or before each date ``start + 7k`` up to ``end``."""
    weeks, day = [], start
    while day <= end:
        sunday = sunday_on_or_before(day)
        if not weeks or weeks[-1] != sunday:
            weeks.append(sunday)
        day += dt.timedelta(days=7)
    return weeks


def demand_moments(history: DataFrame, value: str = "weekly_demand") -> DataFrame:
    """Per SKU: number of weeks, sum and sum of squares of weekly demand."""
    x = F.col(value)
    return history.groupBy(*SKU).agg(
        F.count(x).alias("n"), F.sum(x).alias("s1"), F.sum(squared(x)).alias("s2"))


def fraction(value: Decimal) -> tuple[int, int]:
    """A decimal parameter as an exact integer ratio."""
    num, den = value.as_integer_ratio()
    return int(num), int(den)


def scaled_round(num: Column, den: Column, factor: Decimal, places: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero, as a double."""
    fnum, fden = fraction(factor)
    return round_ratio(num * F.lit(fnum), den * F.lit(fden), places).cast("double")


def expand_horizon(per_sku: DataFrame, weeks: list[dt.date]) -> DataFrame:
    """Repeat each SKU row for every horizon week (a literal, bounded list)."""
    return per_sku.withColumn("week", F.explode(F.array(*[F.lit(w) for w in weeks])))


def mean_scenarios(moments: DataFrame, uplift: Decimal, keys=()) -> DataFrame:
    """Base = conservative = mean, stress = uplift x mean; rounded to 1 place.

    ``keys`` are grouping columns besides the SKU (such as a backtest origin).
    """
    base = round_ratio(F.col("s1"), F.col("n"), 1).cast("double")
    return moments.select(
        *keys, *SKU,
        base.alias("demand_base"),
        base.alias("demand_conservative"),
        scaled_round(F.col("s1"), F.col("n"), uplift).alias("demand_stress"),
        F.col("n").cast("bigint").alias("weeks_of_data"),
        F.round(sample_stddev(F.col("n"), F.col("s1"), F.col("s2")), 2).alias("stddev_demand"),
    )


def demand_forecast(history: DataFrame, start: dt.date, end: dt.date,
                    uplift: Decimal = Decimal("1.2")) -> DataFrame:
    """The published flat forecast for every SKU of the history and horizon week."""
    scen = mean_scenarios(demand_moments(history), uplift)
    return expand_horizon(scen, horizon_weeks(start, end)).select(*FORECAST_COLUMNS)


def _percentile_parts(value_at: Callable[[Column], Column], n: Column, q: Decimal):
    """Continuous percentile q of n values as ``(numerator, denominator)``.

    ``value_at`` gives the i-th smallest value, counted from 0. With position ``q (n - 1) = i + r / b`` the value is
    ``(b x[i] + r (x[i+1] - x[i])) / b``: whole numbers only.
    """
    a, b = fraction(q)
    pos = (n - 1) * F.lit(a)
    i = F.floor(pos / F.lit(b)).cast("int")
    r = pos - i * F.lit(b)
    lo, hi = value_at(i), value_at(F.least(i + 1, n.cast("int") - 1))
    return lo * F.lit(b) + r * (hi - lo), F.lit(b)


def percentile_scenarios(history: DataFrame, uplift: Decimal,
                         low_q: Decimal = Decimal("0.25"),
                         high_q: Decimal = Decimal("0.9")) -> DataFrame:
    """Base = mean, conservative = P25, stress = uplift x P90 per SKU.

    The percentiles need the SKU's weekly values in order. At weekly grain
    that list holds at most one value per week of history, so the sorted
    array per SKU is bounded by the history's length, not by data volume.
    """
    x = F.col("weekly_demand")
    per_sku = history.groupBy(*SKU).agg(
        F.count(x).alias("n"), F.sum(x).alias("s1"), F.sum(squared(x)).alias("s2"),
        F.sort_array(F.collect_list(x)).alias("xs"))
    value_at = lambda i: F.try_element_at(F.col("xs"), i + 1)
    lo_num, lo_den = _percentile_parts(value_at, F.col("n"), low_q)
    hi_num, hi_den = _percentile_parts(value_at, F.col("n"), high_q)
    return per_sku.select(
        *SKU,
        round_ratio(F.col("s1"), F.col("n"), 1).cast("double").alias("demand_base"),
        round_ratio(lo_num, lo_den, 1).cast("double").alias("demand_conservative"),
        scaled_round(hi_num, hi_den, uplift).alias("demand_stress"),
        F.col("n").cast("bigint").alias("weeks_of_data"),
        F.round(sample_stddev(F.col("n"), F.col("s1"), F.col("s2")), 2).alias("stddev_demand"),
    )


def percentile_forecast(history: DataFrame, start: dt.date, end: dt.date,
                        uplift: Decimal = Decimal("1.2")) -> DataFrame:
    """The documented forecast: conservative is P25, stress is 1.2 x P90."""
    scen = percentile_scenarios(history, uplift)
    return expand_horizon(scen, horizon_weeks(start, end)).select(*FORECAST_COLUMNS)


def approx_percentile_scenarios(history: DataFrame, uplift: Decimal,
                                low_q: Decimal = Decimal("0.25"),
                                high_q: Decimal = Decimal("0.9"), steps: int = 400) -> DataFrame:
    """As ``percentile_scenarios`` with a quantile sketch per SKU for the percentiles.

    A sketch stays small however long the history, for histories too large to
    sort per SKU. It is asked for ``steps`` evenly spaced quantiles, which
    include every value of a history of up to ``steps`` weeks; beyond, ranks
    are off by at most half a step. As in the exact percentile, values between
    two neighbours are interpolated.
    """
    x = F.col("weekly_demand")
    per_sku = history.groupBy(*SKU).agg(
        F.count(x).alias("n"), F.sum(x).alias("s1"), F.sum(squared(x)).alias("s2"),
        F.percentile_approx(x, [(j + 0.5) / steps for j in range(steps)]).alias("quantiles"))
    # The i-th of n values covers the ranks from i / n to (i + 1) / n; take the step at the middle.
    value_at = lambda i: F.try_element_at(
        "quantiles", F.floor((2 * i + 1) * F.lit(steps) / (2 * F.col("n"))).cast("int") + 1)
    lo_num, lo_den = _percentile_parts(value_at, F.col("n"), low_q)
    hi_num, hi_den = _percentile_parts(value_at, F.col("n"), high_q)
    return per_sku.select(
        *SKU,
        round_ratio(F.col("s1"), F.col("n"), 1).cast("double").alias("demand_base"),
        round_ratio(lo_num, lo_den, 1).cast("double").alias("demand_conservative"),
        scaled_round(hi_num, hi_den, uplift).alias("demand_stress"),
        F.col("n").cast("bigint").alias("weeks_of_data"),
        F.round(sample_stddev(F.col("n"), F.col("s1"), F.col("s2")), 2).alias("stddev_demand"),
    )


def approx_percentile_forecast(history: DataFrame, start: dt.date, end: dt.date,
                               uplift: Decimal = Decimal("1.2")) -> DataFrame:
    """The percentile forecast from per-SKU quantile sketches."""
    scen = approx_percentile_scenarios(history, uplift)
    return expand_horizon(scen, horizon_weeks(start, end)).select(*FORECAST_COLUMNS)


def zero_filled_forecast(history: DataFrame, span_start: dt.date, span_end: dt.date,
                         start: dt.date, end: dt.date,
                         uplift: Decimal = Decimal("1.2")) -> DataFrame:
    """The mean forecast with idle weeks of the history span counted as zero.

    Zero weeks add nothing to the sum or the sum of squares, so the moments
    are the history's moments inside the span with ``n`` fixed to the number
    of weeks in the span; no zero rows are materialised.
    """
    first, last = sunday_on_or_before(span_start), sunday_on_or_before(span_end)
    weeks_in_span = (last - first).days // 7 + 1
    x = F.col("weekly_demand")
    inside = F.col("week").between(F.lit(first), F.lit(last))
    moments = history.groupBy(*SKU).agg(
        F.coalesce(F.sum(F.when(inside, x)), F.lit(0).cast("bigint")).alias("s1"),
        F.coalesce(F.sum(F.when(inside, squared(x))), F.lit(0)).alias("s2"),
    ).withColumn("n", F.lit(weeks_in_span).cast("bigint"))
    scen = mean_scenarios(moments, uplift)
    return expand_horizon(scen, horizon_weeks(start, end)).select(*FORECAST_COLUMNS)


def recent_forecast(history: DataFrame, since: dt.date, start: dt.date, end: dt.date,
                    uplift: Decimal = Decimal("1.2")) -> DataFrame:
    """The mean forecast refitted on history weeks on or after ``since``."""
    recent = history.filter(F.col("week") >= F.lit(since))
    return demand_forecast(recent, start, end, uplift)


def adjusted_forecast(forecast: DataFrame, regions_under_alert: DataFrame,
                      margin: Decimal = Decimal("1.1")) -> DataFrame:
    """Scale forecasts of regions under a size-quality alert by ``margin``.

    ``regions_under_alert`` has one row per region code (a set bounded by the
    region vocabulary). Products are exact decimals rounded to 1 place.
    """
    flagged = regions_under_alert.select("region_code", F.lit(True).alias("_flag"))
    joined = forecast.join(F.broadcast(flagged), "region_code", "left")
    factor = F.when(F.col("_flag"), F.lit(margin)).otherwise(F.lit(Decimal("1.0")))

    def scaled(c: str) -> Column:
        return F.round(F.col(c).cast("decimal(38,1)") * factor, 1).cast("double").alias(c)

    return joined.select(
        "week", *SKU, factor.cast("double").alias("factor"),
        scaled("demand_base"), scaled("demand_conservative"), scaled("demand_stress"))


def headcount_adjusted_forecast(forecast: DataFrame, headcount: DataFrame) -> DataFrame:
    """Scale each region's forecast by its planned over its current headcount.

    ``headcount`` has one row per region. A region without a plan, or with a
    figure that is no whole number above 0, keeps its forecast; ``factor`` is
    then 1. Products are rounded to 1 place from exact figures.
    """
    now, planned = (parse_whole_number(F.col(c)) for c in ("current_employees", "planned_employees"))
    change = headcount.select("region_code", now.alias("now"), planned.alias("planned")).filter("now > 0 and planned > 0")
    now, planned = (F.coalesce(c, F.lit(1).cast("bigint")) for c in ("now", "planned"))

    def scaled(c: str) -> Column:
        tenths = (F.col(c).cast("decimal(18,1)") * 10).cast("decimal(18,0)")
        return round_ratio(tenths * planned, now * 10, 1).cast("double").alias(c)

    return forecast.join(change, "region_code", "left").select(
        "week", *SKU, (planned / now).alias("factor"),
        scaled("demand_base"), scaled("demand_conservative"), scaled("demand_stress"))


def scenario_totals(forecast: DataFrame) -> DataFrame:
    """Total forecast units of each scenario per horizon week and per month.

    Weekly values carry one decimal place, so they are summed exactly as
    decimals; the month of a week is the month of its Sunday.
    """
    def total(c: str) -> Column:
        return F.sum(F.col(c).cast("decimal(38,1)")).cast("double")

    per_week = forecast.groupBy("week").agg(
        total("demand_base").alias("base_units"),
        total("demand_conservative").alias("conservative_units"),
        total("demand_stress").alias("stress_units"))
    weekly = per_week.select(F.lit("week").alias("grain"), F.col("week").alias("period_start"),
                             "base_units", "conservative_units", "stress_units")
    monthly = (per_week.groupBy(F.trunc("week", "month").alias("period_start"))
               .agg(F.sum(F.col("base_units").cast("decimal(38,1)")).cast("double").alias("base_units"),
                    F.sum(F.col("conservative_units").cast("decimal(38,1)")).cast("double")
                    .alias("conservative_units"),
                    F.sum(F.col("stress_units").cast("decimal(38,1)")).cast("double")
                    .alias("stress_units"))
               .select(F.lit("month").alias("grain"), "period_start", "base_units",
                       "conservative_units", "stress_units"))
    return weekly.unionByName(monthly)


def drifting(demand: Column, conservative: Column, stress: Column,
             low_factor: Decimal = Decimal("0.5")) -> tuple[Column, Column]:
    """(above, below): demand above stress, or below low_factor x conservative.

    The comparison is exact: forecasts are one-decimal values compared as
    decimals with whole-number demand; a value on a bound does not drift.
    """
    d = demand.cast("decimal(20,1)")
    above = d > stress.cast("decimal(20,1)")
    below = d < conservative.cast("decimal(20,1)") * F.lit(low_factor)
    return above, below


def forecast_backtest(history: DataFrame, train_before: dt.date, test_first: dt.date,
                      test_last: dt.date, uplift: Decimal = Decimal("1.2"),
                      low_factor: Decimal = Decimal("0.5")) -> DataFrame:
    """Fit the mean forecast on weeks before ``train_before``; score the test weeks.

    ``forecast_units`` is the base forecast times the number of test weeks.
    """
    train = history.filter(F.col("week") < F.lit(train_before))
    test = history.filter(F.col("week").between(F.lit(test_first), F.lit(test_last)))
    n_test = (test_last - test_first).days // 7 + 1
    scen = mean_scenarios(demand_moments(train), uplift)
    scored = test.select(*SKU, "weekly_demand").join(scen.select(*SKU, "demand_conservative",
                                                                 "demand_stress"), SKU)
    above, below = drifting(F.col("weekly_demand"), F.col("demand_conservative"),
                            F.col("demand_stress"), low_factor)
    actual = scored.groupBy(*SKU).agg(
        F.sum("weekly_demand").alias("actual_units"),
        F.count_if(above | below).alias("drift_weeks"))
    out = scen.join(actual, SKU, "left")
    return out.select(
        *SKU, "demand_base", "demand_conservative", "demand_stress",
        F.coalesce("actual_units", F.lit(0).cast("bigint")).alias("actual_units"),
        (F.col("demand_base").cast("decimal(38,1)") * F.lit(n_test)).cast("double")
        .alias("forecast_units"),
        F.coalesce("drift_weeks", F.lit(0).cast("bigint")).alias("drift_weeks"),
    )


def quarter_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of the quarters from ``first`` to ``last`` inclusive."""
    out, y, m = [], first.year, first.month
    while dt.date(y, m, 1) <= last:
        out.append(dt.date(y, m, 1))
        m += 3
        if m > 12:
            y, m = y + 1, m - 12
    return out


def rolling_forecast_backtest(history: DataFrame, origins: list[dt.date], test_days: int = 91,
                              uplift: Decimal = Decimal("1.2"),
                              low_factor: Decimal = Decimal("0.5")) -> DataFrame:
    """Refit at each origin on earlier weeks; score on the next ``test_days`` days.

    Each history row is exploded to the origins it trains (those after its
    week) and the origins it tests (at most a couple), a bounded fan-out of
    the origin count, and everything else is grouping by (origin, SKU).
    """
    origin_list = F.array(*[F.lit(o) for o in origins])
    week = F.col("week")
    train = history.select(
        *SKU, "weekly_demand",
        F.explode(F.filter(origin_list, lambda o: week < o)).alias("origin"))
    moments = train.groupBy("origin", *SKU).agg(
        F.count("weekly_demand").alias("n"), F.sum("weekly_demand").alias("s1"),
        F.sum(squared(F.col("weekly_demand"))).alias("s2"))
    scen = mean_scenarios(moments, uplift, ("origin",))
    test = history.select(
        *SKU, "weekly_demand",
        F.explode(F.filter(origin_list, lambda o: (o <= week) & (week < F.date_add(o, test_days))))
        .alias("origin"))
    scored = test.join(scen.select("origin", *SKU, "demand_conservative", "demand_stress"),
                       ["origin", *SKU])
    above, below = drifting(F.col("weekly_demand"), F.col("demand_conservative"),
                            F.col("demand_stress"), low_factor)
    actual = scored.groupBy("origin", *SKU).agg(
        F.sum("weekly_demand").alias("actual_units"),
        F.count_if(above | below).alias("drift_weeks"))
    sundays = {o: sum(1 for k in range(test_days)
                      if (o + dt.timedelta(days=k)).weekday() == 6) for o in origins}
    n_sundays = F.create_map(*[x for o in origins for x in (F.lit(o), F.lit(sundays[o]))])
    out = scen.join(actual, ["origin", *SKU], "left")
    return out.select(
        "origin", *SKU, "demand_base", "demand_conservative", "demand_stress",
        F.coalesce("actual_units", F.lit(0).cast("bigint")).alias("actual_units"),
        (F.col("demand_base").cast("decimal(38,1)") * F.element_at(n_sundays, F.col("origin")))
        .cast("double").alias("forecast_units"),
        F.coalesce("drift_weeks", F.lit(0).cast("bigint")).alias("drift_weeks"),
    )



# SQL check (DuckDB) of the published forecast.

def forecast_cte(name: str, history: str, weeks: list[dt.date]) -> str:
    """A CTE ``name`` with the mean forecast of ``history`` over ``weeks``.

    Base and stress are kept as exact tenths (``base_t``, ``stress_t``) for
    consumers that sum them.
    """
    from replenish.functions import sql

    week_list = ", ".join(f"DATE '{w.isoformat()}'" for w in weeks)
    return f"""{name} AS (
  SELECT w.week, m.region_code, m.item_name, m.size_code,
         CAST(m.base_t AS DOUBLE) / 10 AS demand_base,
         CAST(m.base_t AS DOUBLE) / 10 AS demand_conservative,
         CAST(m.stress_t AS DOUBLE) / 10 AS demand_stress,
         m.n AS weeks_of_data,
         {sql.round_double('m.sd', 2)} AS stddev_demand,
         m.base_t, m.stress_t
  FROM (
    SELECT region_code, item_name, size_code, n,
           {sql.round_ratio_units('s1', 'n', 1)} AS base_t,
           {sql.round_ratio_units('6 * s1', '5 * n', 1)} AS stress_t,
           CASE WHEN n > 1 THEN sqrt(greatest(CAST(n * s2 - s1 * s1 AS DOUBLE), 0)
                / (CAST(n AS DOUBLE) * (CAST(n AS DOUBLE) - 1.0))) END AS sd
    FROM (SELECT region_code, item_name, size_code, count(*) AS n, sum(weekly_demand) AS s1,
                 sum(weekly_demand * weekly_demand) AS s2
          FROM {history} GROUP BY ALL) g) m
  CROSS JOIN (SELECT unnest([{week_list}]) AS week) w)"""


def _checks_sql() -> tuple[str, str]:
    from replenish.config import DEFAULT_CONFIG as C
    from replenish.functions import sql
    from replenish.operators.demand import HISTORY_CTE
    from replenish.operators.facts import ledger_ctes

    cte = forecast_cte("fc", "history", horizon_weeks(C.horizon_start, C.horizon_end))
    cols = ", ".join(FORECAST_COLUMNS)
    return cte, sql.with_ctes([*ledger_ctes(), HISTORY_CTE, cte], f"SELECT {cols} FROM fc")


FORECAST_CTE, DEMAND_FORECAST_SQL = _checks_sql()
