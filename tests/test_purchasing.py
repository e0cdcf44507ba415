"""Purchasing and movement reports against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from replenish.operators import forecast, lead_times, movements, purchasing
from replenish.operators.ranking import checkpoint
from replenish.plans import jobs
from replenish.plans.marts import Marts
from replenish.sources import FEED_SCHEMAS, TableStore

SKU = ("region_code", "item_name", "size_code")


def sku(row):
    return tuple(row[c] for c in SKU)


@pytest.fixture(scope="module")
def marts(spark, data_dir):
    m = Marts(spark, f"{data_dir}/sf0.001")
    for name in ("ledger", "inventory_fact", "forecast", "policy", "plan"):
        m.use(name, checkpoint(getattr(m, name)))
    return m


def test_receipts_add_up_to_the_plan(marts):
    plan = {sku(r): r for r in marts.plan.collect()}
    demand = defaultdict(dict)
    for r in marts.forecast.collect():
        demand[sku(r)][r.week] = round(r.demand_base * 10)
    want = {}
    for key, p in plan.items():
        total = before = 0
        for week, tenths in sorted(demand[key].items()):
            total += tenths
            now = max(0, math.ceil((total + round(p.safety_stock_95 * 10) - p.on_hand * 10) / 10))
            if now > before:
                want[(week, *key)] = now - before
            before = now
        assert before == p.qty_to_buy_base
    rows = purchasing.purchase_schedule(marts.plan, marts.forecast, marts.policy).collect()
    assert {(r.week, *sku(r)): r.receipt_qty for r in rows} == want
    lead = {sku(r): math.ceil(r.avg_lead_time_days) for r in marts.policy.collect()}
    assert all(r.order_by == r.week - dt.timedelta(days=lead[sku(r)]) for r in rows)


def test_transfers_are_served_in_turn(spark):
    # Made-up plan: the stores are short of 30, 9 and 0 units; the donors can spare 20, 14 and 14.
    rows = [("SCL", "Camisa", "M", 0, 30.0, "P1 - STOCKOUT", 1), ("LIM", "Camisa", "M", 1, 10.0, "P2 - CRITICO", 2),
            ("EZE", "Camisa", "M", 0, -4.0, "P1 - STOCKOUT", 1), ("BOG", "Camisa", "M", 35, 10.0, "P4 - OK", 5),
            ("GRU", "Camisa", "M", 29, 9.5, "P4 - OK", 6), ("MIA", "Camisa", "M", 14, -3.0, "P4 - OK", 7),
            ("MIA", "Camisa", "S", 99, 3.0, "P4 - OK", 7)]
    plan = spark.createDataFrame(rows, "region_code string, item_name string, size_code string, on_hand bigint, "
                                       "reorder_point double, priority string, criticality_rank bigint")
    got = {(r.from_region, r.to_region): r.units for r in purchasing.transfer_plan(plan).collect()}
    assert got == {("BOG", "SCL"): 20, ("GRU", "SCL"): 10, ("GRU", "LIM"): 4, ("MIA", "LIM"): 5}


def test_spend_uses_the_price_in_effect(spark):
    plan = spark.createDataFrame(
        [("SCL", "Camisa", "M", 10.0, 12.0), ("SCL", "Camisa", "S", 5.0, 6.0), ("MIA", "Zapatos", "M", 1.0, 1.0)],
        "region_code string, item_name string, size_code string, qty_to_buy_base double, qty_to_buy_stress double")
    costs = spark.createDataFrame(
        [("1", "Camisa", "M", "9", "2022-01-01"), ("2", "Camisa", "M", "10.25", "2025-01-01"),
         ("3", "Camisa", "M", "10.50", "2025-01-01"), ("4", "Camisa", "M", "99", "2026-01-02"),
         ("5", "Camisa", "M", "12,50", "2025-06-01"), ("6", "Camisa", "M", "-7", "2025-06-01"),
         ("7", "camisa", "S", "4", "2022-01-01"), ("8", "Zapatos", "M", "2", "")],
        "cost_id string, item string, size string, unit_cost string, valid_from string")
    rows = purchasing.purchase_spend(plan, costs, dt.date(2026, 1, 1)).collect()
    assert {tuple(r) for r in rows} == {
        ("SCL", "Camisa", 15.0, 105.0, 126.0, 5.0), ("MIA", "Zapatos", 1.0, 0.0, 0.0, 1.0),
        ("TOTAL", "TOTAL", 16.0, 105.0, 126.0, 6.0)}
    empty = purchasing.purchase_spend(plan.limit(0), costs, dt.date(2026, 1, 1)).collect()
    assert [tuple(r) for r in empty] == [("TOTAL", "TOTAL", 0.0, 0.0, 0.0, 0.0)]


def test_exchanges_follow_each_return(marts):
    ledger = marts.ledger.collect()
    issues = defaultdict(list)
    for r in ledger:
        if r.transaction_type == "ISSUE" and r.employee_id:
            issues[r.employee_id, r.item_name].append((r.issue_date, r.transaction_id.encode(), r.size_code))
    rows, units = Counter(), Counter()
    for r in ledger:
        if r.transaction_type == "RETURN":
            after = [i for i in issues[r.employee_id, r.item_name]
                     if r.issue_date <= i[0] <= r.issue_date + dt.timedelta(days=30)]
            key = (r.region_code, r.item_name, r.size_code, min(after)[2] if after else "NONE")
            rows[key] += 1
            units[key] -= r.quantity
    got = movements.size_exchanges(marts.ledger).collect()
    assert {tuple(r)[:4]: (r.return_rows, r.returned_units) for r in got} == {k: (rows[k], units[k]) for k in rows}
    assert any(k[3] != "NONE" for k in rows)


def test_weekly_positions_follow_counts_and_movements(marts):
    counts, moved = defaultdict(dict), defaultdict(list)
    for r in marts.inventory_fact.collect():
        if r.snapshot_date and r.stock_qty is not None:
            days = counts[r.region_code, r.item, r.size_code]
            days[r.snapshot_date] = max(days.get(r.snapshot_date, ("", -1)), (r.snapshot_id or "", r.stock_qty))
    for r in marts.ledger.collect():
        moved[sku(r)].append((r.issue_date, -r.quantity))
    want, week = {}, dt.timedelta(days=7)
    for key, days in counts.items():
        between = lambda a, b: sum(q for d, q in moved[key] if a < d <= b)
        day = dt.date(2022, 1, 2)
        while day <= dt.date(2025, 12, 28):
            if last := max((d for d in days if d < day), default=None):
                qty, net = days[last][1], between(last, day - dt.timedelta(days=1))
                again = max((d for d in days if day <= d < day + week), default=None)
                want[(day, *key)] = (last, qty, net, qty + net, *(
                    (days[again][1], days[again][1] - qty - between(last, again)) if again else (None, None)))
            day += week
    got = movements.inventory_weekly_position(
        marts.inventory_fact, marts.ledger, dt.date(2022, 1, 1), dt.date(2025, 12, 31)).collect()
    assert len(got) == len(want)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got} == want


def test_spellings_mean_garments(spark):
    spellings = {"Pantalón": "Pantalon", "  CAMISA\t": "Camisa", "Zapato": "Zapatos", "Corbatta": "Corbata",
                 "Chaleco Reflectante": None, "": None, "Xamiza": None}
    rows = spark.createDataFrame([(s,) for s in spellings] + [("Zapato",)], "item string")
    clean = spark.createDataFrame([("Zapato", 3), ("Zapato", 4)], "item string, quantity_int bigint")
    got = {r.item: r for r in movements.item_spelling_map(rows, rows.limit(0), rows, clean).collect()}
    assert {s: r.garment for s, r in got.items()} == spellings
    assert tuple(got["Zapato"])[2:] == (2, 0, 2, 7) and tuple(got[""])[2:] == (1, 0, 1, 0)


def test_supplier_quotes_add_up(marts):
    per_pair = {(r.region_code, r.item): r.quotes for r in lead_times.lead_time_stats(marts.lead_time_quotes).collect()}
    total = Counter()
    for r in lead_times.lead_time_by_supplier(marts.lead_time_quotes).collect():
        total[r.region_code, r.item] += r.quotes
        assert (r.avg_lead_time_days is None) == (r.quotes == 0) and (r.stddev_lead_time_days is None) == (r.quotes < 2)
    assert total == per_pair


def test_headcount_scales_the_forecast(spark):
    week = dt.date(2027, 1, 3)
    rows = spark.createDataFrame(
        [(week, r, "Camisa", "M", 4.5, 4.5, 5.4) for r in ("SCL", "LIM", "MIA")],
        "week date, region_code string, item_name string, size_code string, demand_base double, "
        "demand_conservative double, demand_stress double")
    plan = spark.createDataFrame([("SCL", "200", "250"), ("LIM", "100", "")],
                                 "region_code string, current_employees string, planned_employees string")
    got = {r.region_code: tuple(r)[4:] for r in forecast.headcount_adjusted_forecast(rows, plan).collect()}
    assert got == {"SCL": (1.25, 5.6, 5.6, 6.8), "LIM": (1.0, 4.5, 4.5, 5.4), "MIA": (1.0, 4.5, 4.5, 5.4)}


def test_delimited_files_keep_every_value(spark, tmp_path):
    # Made-up values with everything that delimited text has to quote.
    values = [' a, "b" \\', "line\nbreak", "cr\r\nlf\rx", "\\", '"', '\\"', "", None, "N/A", "ñandú ", "#x", "\t", ","]
    names = [f.name for f in FEED_SCHEMAS["regions"].fields]
    rows = [(v, "k", w, v) for v in values for w in values[:3]]
    store = TableStore(spark, str(tmp_path))
    path = store.write_csv(spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)), "regions")
    got = jobs.load_csv_feeds(spark, {"regions": path}, store).collect()
    blank = lambda v: "" if v in (None, "N/A") else v
    assert Counter(tuple(r.fields) for r in got) == Counter(tuple(map(blank, r)) for r in rows)
