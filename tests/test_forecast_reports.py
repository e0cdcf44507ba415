"""Forecast variants, plan reports and alert reports against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from replenish.operators import alerts, demand, forecast, policy, reports
from replenish.plans import jobs
from replenish.sources import TableStore

WEEK = dt.timedelta(days=7)
FIRST, LAST = dt.date(2027, 1, 1), dt.date(2027, 12, 31)
HORIZON = [dt.date(2026, 12, 27) + i * WEEK for i in range(53)]


def sku(r):
    return r.region_code, r.item_name, r.size_code


def rounded(x: Fraction) -> float:
    """To one decimal, halves up; ``x`` is not negative."""
    return math.floor(x * 10 + Fraction(1, 2)) / 10


def scenarios(weeks):
    """Base, conservative and stress demand of a list of weekly demands."""
    mean = Fraction(sum(weeks), len(weeks))
    return rounded(mean), rounded(mean), rounded(mean * Fraction(6, 5))


def deviation(weeks):
    """Sample deviation, published with two decimals."""
    mean = sum(weeks) / len(weeks)
    return pytest.approx((sum((w - mean) ** 2 for w in weeks) / (len(weeks) - 1)) ** 0.5, abs=0.00501) if len(weeks) > 1 else None


def drifts(demand_, scenario):
    return demand_ > scenario[2] or demand_ < 0.5 * scenario[1]


@pytest.fixture(scope="module")
def weekly(marts):
    """Weekly demand of each SKU by week."""
    out = defaultdict(dict)
    for r in marts.history.collect():
        out[sku(r)][r.week] = r.weekly_demand
    return out


def test_idle_weeks_count_as_zero(marts, weekly):
    start, end = dt.date(2022, 1, 1), dt.date(2025, 12, 31)
    people = {(r.week, *sku(r)): r.active_employees for r in marts.history.collect()}
    span = [dt.date(2021, 12, 26) + i * WEEK for i in range(210)]
    got = demand.zero_filled_history(marts.history, start, end).collect()
    assert len(got) == 210 * len(weekly)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got} == {
        (w, *k): (v.get(w, 0), people.get((w, *k), 0), w not in v) for k, v in weekly.items() for w in span}
    filled = {k: [v.get(w, 0) for w in span] for k, v in weekly.items()}
    got = forecast.zero_filled_forecast(marts.history, start, end, FIRST, LAST).collect()
    assert Counter(r.week for r in got) == dict.fromkeys(HORIZON, len(weekly))
    assert {sku(r): tuple(r)[4:] for r in got} == {k: (*scenarios(v), 210, deviation(v)) for k, v in filled.items()}


def test_recent_weeks_only(marts, weekly):
    since = dt.date(2025, 10, 1)
    recent = {k: [q for w, q in v.items() if w >= since] for k, v in weekly.items()}
    got = forecast.recent_forecast(marts.history, since, FIRST, LAST).collect()
    want = {k: (*scenarios(v), len(v), deviation(v)) for k, v in recent.items() if v}
    assert {sku(r): tuple(r)[4:] for r in got} == want and len(got) == 53 * len(want)
    assert len(want) < len(weekly)


def test_margin_for_regions_under_alert(marts):
    rows, unknown = Counter(), Counter()
    for r in marts.ledger.collect():
        rows[r.region_code] += 1
        unknown[r.region_code] += r.size_code == "UNK"
    shares = sorted(unknown[k] / rows[k] for k in rows)
    limit = sum(shares[3:5]) / 2  # so that some regions are above it
    flagged = {k for k in rows if unknown[k] / rows[k] > limit}
    got = forecast.adjusted_forecast(marts.forecast, alerts.regions_over_unknown_limit(marts.ledger, limit)).collect()
    want = {}
    for r in marts.forecast.collect():
        factor = Fraction(11, 10) if r.region_code in flagged else Fraction(1)
        want[(r.week, *sku(r))] = (float(factor), *[rounded(Fraction(round(x * 10), 10) * factor) for x in tuple(r)[4:7]])
    assert flagged and {tuple(r)[:4]: tuple(r)[4:] for r in got} == want


def test_scenario_totals_by_week_and_month(marts):
    want = defaultdict(lambda: [0, 0, 0])
    for r in marts.forecast.collect():
        for key in (("week", r.week), ("month", r.week.replace(day=1))):
            want[key] = [a + round(b * 10) for a, b in zip(want[key], tuple(r)[4:7])]
    got = forecast.scenario_totals(marts.forecast).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == {k: tuple(pytest.approx(x / 10) for x in v) for k, v in want.items()}
    assert len(got) == 53 + 13


def backtest(weekly, before, first, last, sundays):
    for key, weeks in weekly.items():
        if train := [q for w, q in weeks.items() if w < before]:
            fit, test = scenarios(train), [q for w, q in weeks.items() if first <= w <= last]
            yield key, (*fit, sum(test), pytest.approx(sundays * fit[0]), sum(drifts(q, fit) for q in test))


def test_backtests(marts, weekly):
    got = forecast.forecast_backtest(marts.history, dt.date(2025, 1, 1), dt.date(2025, 1, 5), dt.date(2025, 12, 28)).collect()
    want = dict(backtest(weekly, dt.date(2025, 1, 1), dt.date(2025, 1, 5), dt.date(2025, 12, 28), 52))
    assert {sku(r): tuple(r)[3:] for r in got} == want and any(v[5] for v in want.values())
    origins = [dt.date(y, m, 1) for y in (2023, 2024, 2025) for m in (1, 4, 7, 10)]
    assert forecast.quarter_starts(origins[0], origins[-1]) == origins
    got = forecast.rolling_forecast_backtest(marts.history, origins).collect()
    want = {(o, *k): v for o in origins for k, v in backtest(weekly, o, o, o + dt.timedelta(days=90), 13)}
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got} == want


def test_drift_that_lasts(marts, weekly):
    start, end = dt.date(2025, 1, 1), dt.date(2025, 12, 31)
    found = alerts.drift_weeks(marts.history, forecast.demand_forecast(marts.history, start, end))
    weeks = defaultdict(set)
    for k, v in weekly.items():
        fit = scenarios(list(v.values()))
        weeks[k] = {w for w, q in v.items() if dt.date(2024, 12, 29) <= w <= end and drifts(q, fit)}
    assert {(r.week, *sku(r)) for r in found.collect()} == {(w, *k) for k, v in weeks.items() for w in v}
    runs = set()
    for k, v in weeks.items():
        for w in (w for w in v if w - WEEK not in v):
            n = next(i for i in range(1, 60) if w + i * WEEK not in v)
            runs |= {(*k, w, w + (n - 1) * WEEK, n)} if n >= 3 else set()
    assert {tuple(r) for r in alerts.persistent_drift(found).collect()} == runs and runs


def test_plan_under_each_forecast(marts):
    annual = lambda df, column: {sku(r): r.total for r in df.groupBy("region_code", "item_name", "size_code").agg(
        {column: "sum"}).withColumnRenamed(f"sum({column})", "total").collect()}
    safety = {sku(r): r.safety_stock_95 for r in marts.policy.collect()}
    sums = [annual(marts.forecast, "demand_base"), annual(marts.forecast, "demand_stress"),
            annual(marts.percentile_forecast, "demand_stress"), annual(marts.zero_filled_forecast, "demand_base"),
            annual(marts.zero_filled_forecast, "demand_stress")]
    plan = marts.plan.collect()
    want = {sku(r): tuple(max(0, math.ceil(round(10 * (s[sku(r)] + safety[sku(r)] - r.on_hand)) / 10)) for s in sums)
            for r in plan}
    got = policy.plan_method_comparison(marts.plan, marts.forecast, marts.percentile_forecast, marts.zero_filled_forecast)
    assert {sku(r): tuple(r)[3:] for r in got.collect()} == want
    assert all(want[sku(r)][:2] == (r.qty_to_buy_base, r.qty_to_buy_stress) for r in plan)


def test_week_in_which_stock_runs_out(marts):
    base = {sku(r): round(r.demand_base * 10) for r in marts.forecast.collect()}
    want = {}
    for r in marts.plan.collect():
        weeks = next((i for i in range(53) if (i + 1) * base[sku(r)] > 10 * r.on_hand), 53)
        want[sku(r)] = (r.on_hand, HORIZON[weeks] if weeks < 53 else None, weeks)
    got = policy.projected_stockout_week(marts.plan, marts.forecast).collect()
    assert {sku(r): tuple(r)[3:] for r in got} == want
    assert len({v[2] for v in want.values()}) > 2


def test_scorecards_and_alert_counts(marts):
    found = marts.alerts()
    plan, rows = marts.plan.collect(), found.collect()
    card = reports.scorecards(marts.plan, found).collect()
    assert [tuple(r) for r in card] == [(sum(r.qty_to_buy_base for r in plan), sum(r.priority[:2] != "P4" for r in plan),
                                         sum(r.severity == "P1" for r in rows))]
    assert card[0].p1_alerts and card[0].skus_at_risk < len(plan)
    twice = alerts.alert_counts(found.unionByName(found)).collect()
    assert {tuple(r)[:5]: r.alerts for r in twice} == {k: 2 * n for k, n in Counter(
        (r.alert_date, r.alert_type, r.severity, r.owner, r.region_code) for r in rows).items()}


def test_exported_file_holds_the_plan_in_order(spark, data_dir, tmp_path):
    store = TableStore(spark, str(tmp_path))
    shown = jobs.executive_export(spark, f"{data_dir}/sf0.001", store).collect()
    files = sorted(f for f in tmp_path.rglob("*.csv") if f.stat().st_size)
    lines = [line for f in files for line in f.read_text().splitlines()]
    header = lines[0]
    assert len([x for x in lines if x != header]) == len(shown)
    ranks = [r[-1] for r in shown]
    assert len(header.split(",")) == len(shown[0]) and ranks == sorted(ranks)


def test_ledger_by_date_is_read_back_whole(spark, data_dir, marts, tmp_path):
    month = marts.ledger.filter("issue_date >= '2025-12-01'")
    stored = TableStore(spark, str(tmp_path)).write(month.hint("rebalance", "issue_date"), "by_date", ["issue_date"])
    assert Counter(stored.select(*month.columns).collect()) == Counter(month.collect())
    day = month.first().issue_date
    plan = stored.filter(f"issue_date = '{day}'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(issue_date" in plan
