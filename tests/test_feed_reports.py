"""Quality, stock and movement reports against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from replenish.operators import approx, demand, facts, lead_times, quality, reports, stock
from replenish.operators.ranking import checkpoint

SIZES = ("XS", "S", "M", "L", "XL", "XXL")
REGIONS = ("SCL", "LIM", "BOG", "GRU", "EZE", "MIA")
CITIES = {"santiago": "SCL", "stgo": "SCL", "lima": "LIM", "bogota": "BOG", "bogotá": "BOG", "sao paulo": "GRU",
          "buenos aires": "EZE", "miami": "MIA"}
DAY, WEEK = dt.timedelta(days=1), dt.timedelta(days=7)


def sku(r):
    return r.region_code, r.item_name, r.size_code


def stock_sku(r):
    return r.region_code, r.item, r.size_code


def week_of(day):
    return day - dt.timedelta(days=(day.weekday() + 1) % 7)


def parsed_date(text):
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None
    return None


def parsed_whole(text):
    return int(text) if re.fullmatch("-?[0-9]+", text) else None


def size_of(raw, aliases=()):
    key = raw.strip().upper()
    return key if key in SIZES else dict(aliases).get(key, "UNK")


def region_of(raw):
    key = raw.strip()
    return key.upper() if key.upper() in REGIONS else CITIES.get(key.lower(), "UNK_REGION")


@pytest.fixture(scope="module")
def feeds(marts):
    """Rows of the blanked feeds, with arrival times as seconds since 1970."""
    return {name: marts.feed(table).selectExpr("*", "unix_micros(loaded_at) / 1e6 AS landed").collect()
            for name, table in (("issues", "uniform_issues"), ("returns", "uniform_returns"),
                                ("inventory", "inventory_snapshots"))}


@pytest.fixture(scope="module")
def ledger(marts):
    return marts.ledger.collect()


DATE = {"issues": "issue_date", "returns": "return_date", "inventory": "snapshot_date"}


def test_defect_rates(marts, feeds):
    want = {}
    for feed, rows in feeds.items():
        dates = [r[DATE[feed]] for r in rows]
        bad = {"missing_date": dates.count(""), "bad_date": sum(d != "" and parsed_date(d) is None for d in dates),
               "dirty_size": sum(r["size"].strip().upper() not in SIZES for r in rows),
               "unknown_region": sum(region_of(r.region_code) == "UNK_REGION" for r in rows)}
        if feed == "inventory":
            counts = [parsed_whole(r.stock_qty) for r in rows]
            bad |= {"negative_stock": sum(c is not None and c < 0 for c in counts), "bad_stock": counts.count(None)}
        else:
            ids = [r[0] for r in rows if r[0] != ""]
            bad |= {"bad_quantity": sum((parsed_whole(r.quantity) or 0) <= 0 for r in rows),
                    "duplicate_id": len(ids) - len(set(ids))}
        for metric, n in bad.items():
            rate = n / len(rows)
            want[feed, metric] = (n, len(rows), pytest.approx(rate), metric == "missing_date" and rate > 0.15)
    got = quality.raw_quality_profile(marts.issues, marts.returns, marts.snapshots).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == want
    flagged = quality.raw_quality_profile(marts.issues, marts.returns, marts.snapshots, 0.01).filter("flagged").collect()
    assert {r.metric for r in flagged} == {"missing_date"}


def test_spellings_and_their_codes(marts, feeds):
    large = {"EXTRA LARGE": "XL", "EXTRA-LARGE": "XL", "LL": "L", "LARGE LARGE": "L"}
    aliases = {"issues": large | {"XSMALL": "XS", "X-SMALL": "XS"}, "returns": large, "inventory": {}}
    want = Counter()
    for feed, rows in feeds.items():
        want.update((feed, "size", r["size"], size_of(r["size"], aliases[feed])) for r in rows)
        want.update((feed, "region", r.region_code, region_of(r.region_code)) for r in rows)
    want.update(("employees", "region", r.region_code, region_of(r.region_code)) for r in marts.employees.collect())
    got = quality.size_region_codes(marts.issues, marts.returns, marts.snapshots, marts.employees).collect()
    assert {tuple(r)[:4]: r.raw_rows for r in got} == want and len(got) == len(want)


def test_repeated_issue_ids(marts, feeds):
    versions, kept = defaultdict(list), {r.issue_id: r.issue_date_parsed for r in marts.clean_issues.collect()}
    for r in feeds["issues"]:
        if r.issue_id != "":
            versions[r.issue_id].append(r)
    fields = len(marts.issues.columns) - 1
    assert marts.issues.columns[-1] == "loaded_at"
    want = {k: (len(v), len({tuple(r)[:fields] for r in v}), len(v) - len(set(v)), kept.get(k), k not in kept and any(
        parsed_date(r.issue_date) and (parsed_whole(r.quantity) or 0) > 0 for r in v))
        for k, v in versions.items() if len(v) > 1}
    got = quality.duplicate_issue_ids(marts.issues, marts.clean_issues).collect()
    assert {r.issue_id: tuple(r)[1:] for r in got} == want
    assert any(v[4] for v in want.values())


def test_arrival_delays(marts, feeds):
    delays = defaultdict(list)
    for feed, rows in feeds.items():
        for r in rows:
            if day := parsed_date(r[DATE[feed]]):
                delays[feed, day.replace(day=1)].append(r.landed / 86400 - (day - dt.date(1970, 1, 1)).days)
    got = quality.late_arrival_profile(marts.issues, marts.returns, marts.snapshots).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == {
        k: (len(v), sum(d > 7 for d in v), pytest.approx(sum(d > 7 for d in v) / len(v)), pytest.approx(max(v)))
        for k, v in delays.items()}


def counted(rows):
    """The count that stands for each SKU and day: the greatest id, then the greatest stock."""
    days = defaultdict(dict)
    for r in rows:
        if r.snapshot_date:
            new = (r.snapshot_id or "", -1 if r.stock_qty is None else r.stock_qty)
            days[stock_sku(r)][r.snapshot_date] = max(days[stock_sku(r)].get(r.snapshot_date, new), new)
    return {k: {d: None if q < 0 else q for d, (_, q) in v.items()} for k, v in days.items()}


def test_daily_stock_carries_counts_forward(marts):
    end, want = dt.date(2025, 12, 31), {}
    for key, days in counted(marts.inventory_fact.collect()).items():
        day = source = min(days)
        while day <= end:
            source = day if day in days else source
            want[(*key, day)] = (days[source], day in days, source)
            day += DAY
    got = stock.inventory_daily_filled(marts.inventory_fact, end).collect()
    assert len(got) == len(want)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got} == want


def test_stale_counts(marts):
    last = {}
    for r in marts.inventory_fact.collect():
        last[stock_sku(r)] = max(filter(None, (last.get(stock_sku(r)), r.snapshot_date)), default=None)
    for as_of in (dt.date(2026, 1, 1), max(filter(None, last.values())) + 6 * DAY):
        want = {k: (d, (as_of - d).days if d else None) for k, d in last.items() if not d or (as_of - d).days >= 7}
        got = stock.stale_snapshots(marts.inventory_fact, as_of).collect()
        assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want
    assert len(want) < len(last)


def test_weeks_see_the_stock_of_their_end(marts):
    days = counted(marts.inventory_fact.collect())
    want = {}
    for r in marts.kpis.collect():
        known = days.get(sku(r), {})
        last = max((d for d in known if d <= r.week + 6 * DAY), default=None)
        qty = (known[last] or 0) if last else 0
        cover = qty / r.net_demand if r.net_demand else None
        lead = r.lead_time_days
        below = lambda factor: cover is not None and lead is not None and cover < lead * factor
        status = "STOCKOUT" if qty == 0 else "CRITICO" if below(1) else "BAJO" if below(1.5) else "OK"
        want[(r.week, *sku(r))] = (r.issues_qty, r.returns_qty, r.net_demand, qty, cover, lead, status)
    got = demand.weekly_kpis_asof_stock(marts.ledger, marts.inventory_fact, marts.lead_stats).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got} == want


def test_quotes_valid_on_a_day_count_as_they_are(spark):
    quotes = [("1", "SCL", "Camisa", "A", "7.00001", "2025-01-01", ""), ("2", "SCL", "Camisa", "B", "7.00003", "2026-01-01", "2026-01-01"),
              ("3", "SCL", "Camisa", "B", "50", "2026-01-02", ""), ("4", "SCL", "Camisa", "B", "50", "2025-01-01", "2025-12-31"),
              ("5", "SCL", "Camisa", "B", "50", "", ""), ("6", "SCL", "Camisa", "B", "50", "2025-01-01", "31/12/2027"),
              ("7", "SCL", "Camisa", "B", "14d", "2025-01-01", ""), ("8", "LIM", "Camisa", "B", "N", "2025-01-01", ""),
              ("9", "MIA", "Camisa", "B", "", "2025-01-01", "")]
    rows = spark.createDataFrame(quotes, "lt_id string, region_code string, item string, supplier string, "
                                         "lead_time_days string, valid_from string, valid_to string")
    got = {r.region_code: tuple(r)[2:5] for r in lead_times.lead_time_valid_stats(rows, dt.date(2026, 1, 1)).collect()}
    assert got == {"SCL": (2, pytest.approx(7.00002, abs=1e-9), pytest.approx(0.00002 / 2 ** 0.5, rel=1e-6)), "LIM": (0, None, None)}


def test_star_keeps_every_row(marts):
    # A made-up garment that was only ever returned.
    only_returned = marts.ledger.filter("transaction_type = 'RETURN'").limit(1).withColumn("item_name", F.lit("Bufanda"))
    rows = checkpoint(marts.ledger.unionByName(only_returned))
    regions = {r.region_code: (r.region_name, r.country, r.cluster) for r in marts.dim_region.collect()}
    sizes = {r.size_code: (r.size_label, r.sort_order) for r in marts.dim_size.collect()}
    items = {r.item_name: r.category for r in marts.dim_item.collect()}
    people = {r.employee_id: (r.role, r.is_active) for r in marts.dim_employee.collect()}
    want = Counter((*tuple(r)[:8], *regions.get(r.region_code, (None,) * 3), *sizes.get(r.size_code, (None,) * 2),
                    items.get(r.item_name), *people.get(r.employee_id, (None,) * 2), r.issue_date.year,
                    r.issue_date.month, week_of(r.issue_date)) for r in rows.collect())
    star = facts.star_ledger(rows, marts.dim_region, marts.dim_size, marts.dim_item, marts.dim_employee)
    assert Counter(map(tuple, star.collect())) == want


def test_units_by_month_and_category(marts, ledger):
    items = {r.item_name: r.category for r in marts.dim_item.collect()}
    issued, returned = Counter(), Counter()
    for r in ledger:
        key = (r.issue_date.replace(day=1), r.region_code, items.get(r.item_name, "Otro"))
        (issued if r.transaction_type == "ISSUE" else returned)[key] += abs(r.quantity)
    got = reports.monthly_demand_by_category(marts.star_ledger).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {
        k: (issued[k], returned[k], issued[k] - returned[k]) for k in issued | returned}


def test_units_by_employee(marts, ledger):
    people = {r.employee_id: (r.role, r.region_code, r.is_active) for r in marts.dim_employee.collect()}
    rows = defaultdict(list)
    for r in ledger:
        rows[r.employee_id].append(r)
    want = {}
    for who, moves in rows.items():
        issues = [r for r in moves if r.transaction_type == "ISSUE"]
        want[who] = (sum(r.quantity for r in issues), len(issues), -sum(r.quantity for r in moves if r not in issues),
                     max((r.issue_date for r in issues), default=None), *people.get(who, (None,) * 3))
    got = reports.employee_issue_totals(marts.ledger, marts.dim_employee).collect()
    assert {r.employee_id: tuple(r)[1:] for r in got} == want and len(got) == len(want)


def test_reasons_of_returns(marts):
    rows, units, total = Counter(), Counter(), Counter()
    for r in marts.clean_returns.collect():
        key = (r.region_normalized, r.item, r.reason.strip().lower())
        rows[key] += 1
        units[key] += r.quantity_int
        total[key[:2]] += r.quantity_int
    got = reports.returns_by_reason(marts.clean_returns).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {
        k: (rows[k], units[k], pytest.approx(units[k] / total[k[:2]])) for k in rows}


def test_size_grid(marts, ledger):
    units = defaultdict(Counter)
    for r in ledger:
        if r.transaction_type == "ISSUE":
            units[r.region_code][r.size_code] += r.quantity
    got = reports.size_region_pivot(marts.heatmap).collect()
    assert {r.region_code: tuple(r)[1:] for r in got} == {
        k: tuple(v.get(s) for s in (*SIZES, "UNK")) for k, v in units.items()}


def test_coverage_of_skus(marts):
    history, counts = {sku(r) for r in marts.history.collect()}, {stock_sku(r) for r in marts.inventory_fact.collect()}
    quoted = {(r.region_code, r.item) for r in marts.lead_stats.collect() if r.avg_lead_time_days is not None}
    got = reports.sku_coverage(marts.history, marts.current_stock, marts.lead_stats).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {
        k: (k in history, k in counts, k[:2] in quoted) for k in history | counts}
    assert len(got) == len(history | counts)


def test_recipients_by_sketch_and_heavy_recipients(marts, ledger):
    exact = {(r.week, *sku(r)): (r.weekly_demand, r.active_employees) for r in marts.history.collect()}
    got = approx.approx_weekly_recipients(marts.ledger).collect()
    assert {tuple(r)[:4]: r.weekly_demand for r in got} == {k: v[0] for k, v in exact.items()}
    for r in got:
        n = exact[tuple(r)[:4]][1]
        assert abs(r.recipients_approx - n) <= max(0.1 * n, n < 10)
    units = Counter()
    for r in ledger:
        units[r.employee_id] += max(r.quantity, 0)
    heavy = {r.employee_id: r.units_approx for r in approx.approx_top_recipients(marts.ledger).collect()}
    assert heavy == {k: v for k, v in units.items() if 100 * v >= sum(units.values())} and heavy
