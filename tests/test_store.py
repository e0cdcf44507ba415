"""Stored tables: replacement, readers and writers at the same time, days replaced by nothing."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest

from replenish.operators.alerts import ALERT_COLUMNS
from replenish.plans import jobs, refresh
from replenish.sources import FEED_SCHEMAS, TableStore


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


def test_readers_keep_the_version_they_began_with(spark, store):
    first = store.write(spark.range(3), "numbers")
    store.write(first.selectExpr("id + 10 AS id"), "numbers")  # reads what it replaces
    assert sorted(r.id for r in first.collect()) == [0, 1, 2]
    assert sorted(r.id for r in store.read("numbers").collect()) == [10, 11, 12]


def test_writers_at_once_never_add_up(spark, store):
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda _: store.write(spark.range(20_000), "numbers"), range(4)))
    assert store.read("numbers").count() == 20_000


def test_failed_write_leaves_the_table(spark, store):
    store.write(spark.range(3), "numbers")
    with pytest.raises(Exception, match="made to fail"):
        store.write(spark.range(3).selectExpr("raise_error('made to fail') AS id"), "numbers")
    assert store.read("numbers").count() == 3


def test_empty_partitioned_table_is_readable(spark, store):
    rows = spark.createDataFrame([], "day date, n int")
    assert store.write(rows, "empty", ["day"]).count() == 0


def test_alert_day_without_alerts_replaces_earlier_alerts(spark, store):
    days = [dt.date(2026, 1, 1), dt.date(2026, 1, 2)]
    schema = ", ".join(f"{c} {'date' if c == 'alert_date' else 'string'}" for c in ALERT_COLUMNS)
    runs = [spark.createDataFrame([(day, *["x"] * (len(ALERT_COLUMNS) - 1))], schema) for day in days]
    for run, day in zip(runs, days):
        refresh.append_alert_run(store, run, day)
    refresh.append_alert_run(store, runs[0].limit(0), days[0])
    assert [r.alert_date for r in refresh.alert_history(store).collect()] == days[1:]


def test_recounts_replace_one_day(spark, store):
    day, other = dt.date(2025, 12, 1), dt.date(2025, 12, 2)
    schema = "snapshot_id string, snapshot_date date, region_code string, item string, size_code string, stock_qty long"
    fact = spark.createDataFrame([(i, d, "R", "item", "M", 5) for i, d in
                                  [("a", day), ("b", day), ("c", other), ("d", None)]], schema)
    ids = lambda df: sorted(r.snapshot_id for r in df.collect())
    refresh.store_snapshot_fact(store, fact)
    recount = fact.filter("snapshot_id = 'b'")
    for _ in range(2):
        assert ids(refresh.replace_snapshot(store, recount, day)) == ["b", "c", "d"]
    assert ids(refresh.replace_snapshot(store, recount.limit(0), day)) == ["c", "d"]
    refresh.store_snapshot_fact(store, fact)  # a new fact starts without recounts
    assert ids(refresh.snapshot_fact(store)) == ["a", "b", "c", "d"]


def test_refresh_replaces_what_single_jobs_publish(spark, data_dir, store):
    source = f"{data_dir}/sf0.001"
    counts = {r.table_name: r.rows for r in refresh.refresh_all_marts(spark, source, store).collect()}
    for name, table in [("transaction_ledger", "fct_transactions"), ("purchase_plan", "purchase_plan"),
                        ("daily_alerts", "alerts_daily"), ("uniform_issues", "raw/uniform_issues")]:
        assert store.read(table).count() == counts[name]
    assert jobs.scorecards(spark, source).count() > 0


def test_refresh_counts_rows_while_writing_also_of_empty_feeds(spark, store, tmp_path):
    for name, schema in FEED_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/feeds/{name}.parquet")
    report = refresh.refresh_all_marts(spark, f"{tmp_path}/feeds", store)
    assert report.inputFiles() == []  # no stored table is read again to count it
    counts = {r.table_name: r.rows for r in report.collect()}
    assert counts.pop("dim_date") > 0 and set(counts.values()) == {0}
