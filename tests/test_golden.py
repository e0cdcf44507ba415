"""A small hand-worked case run through the whole chain.

All rows below are made up for the test: two SKUs, A = (SCL, Camisa, M)
and B = (MIA, Zapatos, XL), plus U = (SCL, Camisa, UNK), with duplicate
ids, a bad quantity, a blank id, an unparseable date and negative stock.
"""

from __future__ import annotations

import datetime as dt

import pytest

from replenish.config import DEFAULT_CONFIG
from replenish.operators import alerts
from replenish.plans.marts import Marts
from replenish.sources import FEED_SCHEMAS, blank_feed

LOADED = dt.datetime(2024, 2, 1, 12, 0, 0)

ISSUES = [
    ("I1", "E1", "Camisa", "M", "SCL", "2024-01-01", "9"),
    ("I1", "E1", "Camisa", "M", "SCL", "2024-01-06", "2"),
    ("I2", "E1", "Camisa", " m ", "Santiago", "2024-01-07", "1"),
    ("I3", "E2", "Camisa", "M", "stgo", "2024-01-13", "3"),
    ("I4", "E2", "Camisa", "M", "scl", "2024-01-14", "6"),
    ("I5", "E3", "Zapatos", "Extra Large", "miami", "2024-01-15", "3"),
    ("I6", "E1", "Camisa", "M.", "SCL", "2024-01-08", "4"),
    ("I7", "E1", "Camisa", "M", "SCL", "", "1"),
    ("I8", "E1", "Camisa", "M", "SCL", "2024-01-09", "2.0"),
    ("I9", "E1", "Camisa", "M", "SCL", "2024-01-09", "0"),
    ("I10", "E1", "Camisa", "M", "SCL", "2024-01-09", "5"),
    ("I10", "E1", "Camisa", "M", "SCL", "31/01/2024", "5"),
    ("", "E1", "Camisa", "M", "SCL", "2024-01-09", "5"),
]
RETURNS = [
    ("R1", "E1", "Camisa", "M", "SCL", "2024-01-10", "fit", "4"),
    ("R2", "E2", "Camisa", "M", "SCL", "2024-01-16", "fit", "1"),
]
SNAPSHOTS = [
    ("N1", "2024-01-01", "SCL", "Camisa", "M", "100"),
    ("N2", "2024-01-20", "SCL", "Camisa", "M", "50"),
    ("N3", "20/02/2024", "SCL", "Camisa", "M", "999"),
    ("N4", "2024-01-20", "MIA", "Zapatos", "XL", "-5"),
    ("N5", "", "SCL", "Camisa", "M", "7"),
    ("N6", "2024-01-20", "LIM", "Corbata", "Extra Large", "abc"),
]
LEAD_TIMES = [
    ("L1", "SCL", "Camisa", "V1", "7", "2020-01-01", "2020-12-31"),
    ("L2", "SCL", "Camisa", "V2", "14", "2023-01-01", ""),
    ("L3", "SCL", "Camisa", "V3", "21", "2023-01-01", ""),
    ("L4", "SCL", "Camisa", "V4", "", "2023-01-01", ""),
]
A = ("SCL", "Camisa", "M")
B = ("MIA", "Zapatos", "XL")


def frame(spark, name, rows):
    schema = FEED_SCHEMAS[name]
    landed = "loaded_at" in schema.fieldNames()
    data = [tuple(r) + ((LOADED,) if landed else ()) for r in rows]
    return blank_feed(spark.createDataFrame(data, schema))


@pytest.fixture(scope="module")
def marts(spark):
    feeds = {
        "uniform_issues": frame(spark, "uniform_issues", ISSUES),
        "uniform_returns": frame(spark, "uniform_returns", RETURNS),
        "inventory_snapshots": frame(spark, "inventory_snapshots", SNAPSHOTS),
        "lead_times": frame(spark, "lead_times", LEAD_TIMES),
        "employees": frame(spark, "employees", []),
        "regions": frame(spark, "regions", []),
        "sizes": frame(spark, "sizes", []),
    }
    return Marts(spark, "unused", DEFAULT_CONFIG, feeds)


def by_key(rows, *cols):
    return {tuple(r[c] for c in cols): r for r in rows}


def test_cleaning(marts):
    issues = by_key(marts.clean_issues.collect(), "issue_id")
    assert sorted(issues) == [("I1",), ("I2",), ("I3",), ("I4",), ("I5",), ("I6",)]
    assert issues[("I1",)]["quantity_int"] == 2
    assert issues[("I5",)]["is_size_dirty"] and issues[("I6",)]["is_size_dirty"]
    assert not issues[("I2",)]["is_size_dirty"]
    inv = marts.clean_inventory.collect()
    assert len(inv) == 5
    inv = by_key(inv, "snapshot_id")
    assert inv[("N3",)]["snapshot_date"] is None
    assert inv[("N4",)]["stock_qty"] == 0
    assert inv[("N6",)]["size_normalized"] == "UNK" and inv[("N6",)]["stock_qty"] is None
    ledger = marts.ledger.collect()
    assert len(ledger) == 8 and sum(r["quantity"] for r in ledger) == 14


def test_heatmap_and_history(marts):
    heat = by_key(marts.heatmap.collect(), "region_code", "item_name", "size_code")
    a = heat[A]
    assert (a["total_issues"], round(a["demand_stddev"], 4), a["pct_share"], a["rank_by_volume"]) \
        == (12, 2.1602, 0.75, 1)
    u = heat[("SCL", "Camisa", "UNK")]
    assert (u["total_issues"], u["demand_stddev"], u["pct_share"], u["rank_by_volume"]) \
        == (4, None, 0.25, 2)
    assert heat[B]["pct_share"] == 1.0
    hist = sorted((r["week"], r["weekly_demand"], r["active_employees"])
                  for r in marts.history.collect() if (r[1], r[2], r[3]) == A)
    assert hist == [(dt.date(2023, 12, 31), 2, 1), (dt.date(2024, 1, 7), 4, 2),
                    (dt.date(2024, 1, 14), 6, 1)]


def test_weekly_kpis(marts):
    rows = by_key(marts.kpis.collect(), "week", "region_code", "item_name", "size_code")
    w1, w2, w3 = dt.date(2023, 12, 31), dt.date(2024, 1, 7), dt.date(2024, 1, 14)
    expect = {
        (w1, *A): (2, 0, 2, 50, 25.0, 14.0, "OK"),
        (w2, *A): (4, 4, 0, 50, None, 14.0, "OK"),
        (w2, "SCL", "Camisa", "UNK"): (4, 0, 4, 0, 0.0, 14.0, "STOCKOUT"),
        (w3, *A): (6, 1, 5, 50, 10.0, 14.0, "CRITICO"),
        (w3, *B): (3, 0, 3, 0, 0.0, None, "STOCKOUT"),
    }
    assert set(rows) == set(expect)
    for k, v in expect.items():
        r = rows[k]
        assert (r["issues_qty"], r["returns_qty"], r["net_demand"], r["current_stock"],
                r["days_on_hand"], r["lead_time_days"], r["stock_status"]) == v


def test_forecast_policy_plan(marts):
    fc = marts.forecast.collect()
    assert len(fc) == 106
    fa = by_key(fc, "region_code", "item_name", "size_code")
    assert (fa[A]["demand_base"], fa[A]["demand_conservative"], fa[A]["demand_stress"],
            fa[A]["weeks_of_data"], fa[A]["stddev_demand"]) == (4.0, 4.0, 4.8, 3, 2.0)
    assert (fa[B]["demand_base"], fa[B]["demand_stress"], fa[B]["stddev_demand"]) == (3.0, 3.6, None)
    pct = by_key(marts.percentile_forecast.collect(), "region_code", "item_name", "size_code")
    assert (pct[A]["demand_base"], pct[A]["demand_conservative"], pct[A]["demand_stress"]) \
        == (4.0, 3.0, 6.7)
    pol = by_key(marts.policy.collect(), "region_code", "item_name", "size_code")
    assert (pol[A]["safety_stock_95"], pol[A]["reorder_point"]) == (48.0, 56.0)
    assert (pol[B]["safety_stock_95"], pol[B]["reorder_point"]) == (10.0, 16.0)
    plan = by_key(marts.plan.collect(), "region_code", "item_name", "size_code")
    a, b = plan[A], plan[B]
    assert (a["annual_demand_base"], a["annual_demand_stress"], a["on_hand"]) == (212.0, 254.0, 50)
    assert (a["qty_to_buy_base"], a["qty_to_buy_stress"]) == (210.0, 253.0)
    assert (a["priority"], a["criticality_rank"]) == ("P2 - CRITICO", 2)
    assert (b["annual_demand_base"], b["annual_demand_stress"], b["on_hand"]) == (159.0, 191.0, 0)
    assert (b["qty_to_buy_base"], b["qty_to_buy_stress"]) == (169.0, 201.0)
    assert (b["priority"], b["criticality_rank"]) == ("P1 - STOCKOUT", 1)


def test_alerts(marts):
    rows = marts.alerts(dt.date(2026, 1, 1)).collect()
    got = sorted((r["alert_type"], r["region_code"], r["item_name"], r["size_code"], r["detail"])
                 for r in rows)
    assert got == [
        ("DATA_QUALITY_SIZE", "SCL", "N/A", "N/A", "14.3% tallas UNK en region"),
        ("STOCKOUT_RISK", "MIA", "Zapatos", "XL", None),
        ("STOCKOUT_RISK", "SCL", "Camisa", "M", "DoH=10 dias < LT=14 dias"),
    ]


def test_drift_on_overlapping_horizon(marts):
    from replenish.operators import forecast

    fc = forecast.demand_forecast(marts.history, dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    drift = alerts.drift_alerts(marts.history, fc, dt.date(2026, 1, 1)).collect()
    assert [(r["region_code"], r["item_name"], r["size_code"]) for r in drift] == [A]


def test_huge_quantities_do_not_overflow(spark):
    """Squares of weekly units beyond 3 billion exceed a BIGINT but stay exact."""
    import datetime as dt

    from replenish.operators.forecast import demand_moments

    history = spark.createDataFrame(
        [("SCL", "Camisa", "M", dt.date(2024, 1, 7), 4_000_000_000), ("SCL", "Camisa", "M", dt.date(2024, 1, 14), 2)],
        "region_code string, item_name string, size_code string, week date, weekly_demand bigint")
    row = demand_moments(history).first()
    assert (row.n, row.s1, int(row.s2)) == (2, 4_000_000_002, 16 * 10**18 + 4)
