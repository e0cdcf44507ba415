"""Rollups and lead times in force, against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from replenish.operators import lead_times, rollup
from replenish.plans.marts import Marts


def test_every_level_equals_its_own_count(spark, data_dir):
    for name in ("sf0.001", "odd"):
        ledger = Marts(spark, f"{data_dir}/{name}").ledger.select(
            "transaction_type", "employee_id", "region_code", "item_name", "issue_date", "quantity")
        want = defaultdict(lambda: [0, 0, set()])
        for kind, person, region, item, day, quantity in ledger.collect():
            for period in (("MONTH", day.replace(day=1)), ("YEAR", day.replace(month=1, day=1)), ("ALL", None)):
                for r in (region, None):
                    for i in (item, None):
                        group = want[(*period, r, i)]
                        group[kind != "ISSUE"] += abs(quantity)
                        if kind == "ISSUE":
                            group[2].add(person)
        got = rollup.rollup(rollup.monthly_summaries(ledger)).collect()
        assert len(got) == len(want)
        for x in got:
            issued, returned, people = want[tuple(x)[:4]]
            assert (x.issued_units, x.returned_units) == (issued, returned)
            assert x.recipients_approx == pytest.approx(len(people), rel=0.05)


def test_lead_times_in_force(spark):
    weeks = [dt.date(2024, 12, 29) + dt.timedelta(weeks=i) for i in range(60)]
    history = [(w, "SCL", "Camisa", size, 2) for w in weeks for size in ("M", "L")] + [(weeks[3], "LIM", "Camisa", "M", 5)]
    quotes = [("SCL", "Camisa", "A", "10", "2025-01-12", "2025-01-26"), ("SCL", "Camisa", "A", "21.5", "2020-01-01", ""),
              ("SCL", "Camisa", "B", "7", "2025-01-13", "2025-10-01"), ("SCL", "Camisa", "B", "7", "2025-01-13", "2025-10-01"),
              ("SCL", "Camisa", "", "14d", "2025-01-01", ""), ("SCL", "Camisa", "", "9", "2025-06-01", "2030-01-01"),
              ("SCL", "Camisa", "C", "9", "", ""), ("SCL", "Camisa", "C", "9", "2025-01-01", "soon"),
              ("SCL", "camisa", "C", "9", "2025-01-01", ""), ("SCL", "Camisa", "C", "9", "2025-03-01", "2025-02-01")]
    got = lead_times.lead_time_history(
        spark.createDataFrame(history, "week date, region_code string, item_name string, size_code string, weekly_demand long"),
        spark.createDataFrame(quotes, "region_code string, item string, supplier string, lead_time_days string, valid_from string, valid_to string"))
    found = {(x.week, x.region_code): tuple(x)[3:] for x in got.collect()}
    assert len(found) == 61 and found[weeks[3], "LIM"] == (5, 0, 0, None, None)
    usable = [q for q in quotes if q[1] == "Camisa" and q[3] != "14d" and q[4] and q[5] != "soon"]
    for w in weeks:
        valid = [q for q in usable if q[4] <= str(w) <= (q[5] or "9")]
        days = [float(q[3]) for q in valid]
        assert found[w, "SCL"] == (4, len(valid), len({q[2] for q in valid}), sum(days) / len(days), min(days))
