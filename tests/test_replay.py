"""Backfilled alerts equal daily runs over feeds cut to what had arrived."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from replenish.operators.replay import known_movements
from replenish.plans.marts import Marts
from replenish.plans.refresh import alert_backfill, alert_history, append_alert_run
from replenish.sources import TableStore

DATES = [dt.date(2025, 1, 4), dt.date(2025, 6, 28), dt.date(2025, 12, 27)]


def run_by_hand(spark, source, day):
    """The alerts of a day, from only the rows that had arrived and were dated by then."""
    full = Marts(spark, source)
    cut = lambda df: df.filter(F.col("loaded_at") < F.lit(dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)))
    m = Marts(spark, source, feeds={
        "uniform_issues": cut(full.issues), "uniform_returns": cut(full.returns),
        "inventory_snapshots": cut(full.snapshots)})
    m.use("ledger", m.ledger.filter(F.col("issue_date") <= F.lit(day)))
    m.use("inventory_fact", m.inventory_fact.filter(
        F.col("snapshot_date").isNull() | (F.col("snapshot_date") <= F.lit(day))))
    return Counter(map(tuple, m.alerts(day).collect()))


def test_backfill_equals_runs_of_the_day(spark, data_dir, tmp_path):
    for name in ("sf0.001", "odd"):
        source, store = f"{data_dir}/{name}", TableStore(spark, str(tmp_path / name))
        other = dt.date(2026, 1, 1)
        kept = spark.createDataFrame([(other, "SCL", "x", "M", "T", "P1", "o", None)],
                                     "alert_date date, region_code string, "
                                     "item_name string, size_code string, alert_type string, severity string, "
                                     "owner string, detail string")
        append_alert_run(store, kept, other)
        want = sum((run_by_hand(spark, source, day) for day in DATES), Counter())
        for _ in range(2):  # again, without any change
            got = Counter(map(tuple, alert_backfill(spark, source, store, DATES).collect()))
            assert got == want and len(want) > 3
        assert alert_history(store).filter(F.col("alert_date") == F.lit(other)).count() == 1


def test_a_correction_counts_from_its_arrival(spark, tmp_path):
    at = lambda day: dt.datetime(2025, 3, day, 12)
    columns = "item string, size string, region_code string"
    issue = f"issue_id string, employee_id string, {columns}, issue_date string, quantity string, loaded_at timestamp"
    back = f"return_id string, employee_id string, {columns}, return_date string, reason string, quantity string, loaded_at timestamp"
    issues = spark.createDataFrame([
        ("I1", "E", "Camisa", "?", "SCL", "2025-03-02", "1", at(3)),
        ("I1", "E", "Camisa", "M", "SCL", "2025-03-04", "2", at(12)),  # corrects the size and the date
        ("I1", "E", "Camisa", "L", "SCL", "2025-03-01", "9", at(14)),  # older date: never wins
        ("I2", "E", "Camisa", "M", "SCL", "2025-03-20", "1", at(3)),  # typed ahead
    ], issue)
    days = [dt.date(2025, 3, d) for d in (1, 8, 15, 22)]
    got = {(r.transaction_id, r.size_code, r.quantity, r.start, r.until) for r in known_movements(issues, spark.createDataFrame([], back), days).collect()}
    assert got == {("I1", "UNK", 1, 1, 2), ("I1", "M", 2, 2, 4), ("I2", "M", 1, 3, 4)}
