"""Streaming jobs end where the batch jobs are, whatever the micro-batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from replenish.plans.marts import Marts
from replenish.sources import FEED_SCHEMAS, TableStore
from replenish.streaming import jobs as stream_jobs


def split_feed(spark, source, target, name, pieces):
    """Write a feed as several files in arrival order, as a landing folder would get it."""
    df = spark.read.parquet(f"{source}/{name}.parquet")
    bounds = df.select(F.percentile_approx("loaded_at", [i / pieces for i in range(1, pieces)])
                       .alias("b")).first()["b"]
    edges = [None, *bounds, None]
    for i in range(pieces):
        part = df
        if edges[i] is not None:
            part = part.filter(F.col("loaded_at") >= edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col("loaded_at") < edges[i + 1])
        part.coalesce(1).write.mode("overwrite").parquet(f"{target}/{name}_part{i}")


def test_clean_issues_stream_in_many_batches(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    landing = str(tmp_path / "landing")
    split_feed(spark, source, landing, "uniform_issues", 4)
    # Each part folder holds one file named by Spark; expose them under the feed name.
    files = []
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for i in range(4):
        folder = jvm.org.apache.hadoop.fs.Path(f"{landing}/uniform_issues_part{i}")
        fs = folder.getFileSystem(conf)
        for st in fs.listStatus(folder):
            if st.getPath().getName().endswith(".parquet"):
                files.append(st.getPath())
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    store = TableStore(spark, str(tmp_path / "store"))
    batch = sorted(tuple(r) for r in Marts(spark, source).clean_issues.collect())
    for i, path in enumerate(files):
        target = jvm.org.apache.hadoop.fs.Path(str(feed_dir / f"uniform_issues-{i}.parquet"))
        jvm.org.apache.hadoop.fs.FileUtil.copy(
            path.getFileSystem(conf), path, target.getFileSystem(conf), target, False, conf)
        # A later file lands after a restart of the stream.
        got = stream_jobs.stream_clean_issues(spark, str(feed_dir), store)
    assert sorted(tuple(r) for r in got.collect()) == batch


def test_weeks_close_once_when_the_slower_feed_has_passed(spark, data_dir, tmp_path):
    source, landing = f"{data_dir}/sf0.001", tmp_path / "landing"
    at = F.lit(dt.datetime(2025, 1, 1))
    early = lambda df: df.filter(F.col("loaded_at") < at)
    late = lambda df: df.filter(F.col("loaded_at") >= at)
    store = TableStore(spark, str(tmp_path / "store"))
    closed = store.child("streams/stream_weekly_flows_watermarked")
    run = lambda: {tuple(r)[:4]: tuple(r)[4:] for r in stream_jobs.stream_weekly_flows_watermarked(
        spark, str(landing), store).collect()}

    land = lambda feed, part, rows: rows(spark.read.parquet(f"{source}/{feed}.parquet")).write.parquet(
        f"{landing}/{feed}-{part}.parquet")
    land("uniform_issues", 0, early)
    land("uniform_returns", 0, early)
    first = run()
    assert first and max(k[0] for k in first) <= dt.date(2024, 11, 24)
    land("uniform_issues", 1, late)
    assert run().keys() == first.keys()  # no week closes before the returns have come
    land("uniform_returns", 1, late)
    last = run()
    weeks = [r.week for n in closed.names("flows_closed") for r in
             closed.read(f"flows_closed/{n}").select("week").distinct().collect()]
    assert len(weeks) == len(set(weeks))
    assert all(last[k][:3] == first[k][:3] for k in first)
    whole = stream_jobs.stream_weekly_flows_watermarked(spark, source, TableStore(spark, str(tmp_path / "whole")))
    assert last == {tuple(r)[:4]: tuple(r)[4:] for r in whole.collect()}


def test_weekly_demand_follows_corrections_and_keeps_winners_once(spark, tmp_path):
    columns = "issue_id string, employee_id string, item string, size string, region_code string, " \
              "issue_date string, quantity string, loaded_at timestamp"
    row = lambda i, day, n, who="E1": (i, who, "Camisa", "M", "SCL", day, n, dt.datetime(2025, 3, 1))
    land = lambda part, rows: spark.createDataFrame(rows, columns).write.parquet(
        f"{tmp_path}/landing/uniform_issues-{part}.parquet")
    store = TableStore(spark, str(tmp_path / "store"))
    run = lambda: {(r.week, r.weekly_demand, r.active_employees) for r in stream_jobs.stream_weekly_demand(
        spark, f"{tmp_path}/landing", store).collect()}

    land(0, [row("a", "2025-01-06", "5"), row("a", "2025-01-06", "5"), row("b", "2025-01-07", "2", "E2"),
             row("c", "2025-01-14", "1"), row("", "2025-01-06", "9"), row(None, "2025-01-06", "9")])
    assert run() == {(dt.date(2025, 1, 5), 7, 2), (dt.date(2025, 1, 12), 1, 1)}
    # One id moves to a later week, an older version of another one changes nothing, and a late row is new.
    land(1, [row("c", "2025-01-20", "4"), row("b", "2025-01-01", "8"), row("d", "2025-01-08", "3")])
    for _ in range(2):
        assert run() == {(dt.date(2025, 1, 5), 10, 2), (dt.date(2025, 1, 19), 4, 1)}
    # The stored winners are the only copy: the stream itself keeps no state.
    assert "state" not in store.child("streams/stream_weekly_demand").names("_checkpoints/issue_winners")


def test_weekly_flows_count_equal_rows_once_and_hold_them_narrow(spark, tmp_path):
    # Made-up rows: an exact copy, and rows that differ only in how one value is written.
    at, late = dt.datetime(2025, 1, 8), dt.datetime(2025, 3, 1)
    issue = lambda size="M", region="SCL", n="5", day="2025-01-06", loaded=at: (
        "a", None, "Camisa", size, region, day, n, loaded)
    issues = [issue(), issue(), issue(size="m"), issue(region="scl"), issue(n="05"), issue(loaded=late), issue(loaded=late),
              issue(size="m", loaded=late), issue(day="2025-01-12", loaded=late), issue(day="")]
    returns = [("r", "E1", "Camisa", "M", "SCL", "2025-01-07", reason, "1", at) for reason in ("small", "small", None)]
    returns.append(("r", "E1", "Camisa", "M", "SCL", "2025-03-01", None, "1", late))
    for feed, rows in (("uniform_issues", issues), ("uniform_returns", returns)):
        spark.createDataFrame(rows, FEED_SCHEMAS[feed]).write.parquet(f"{tmp_path}/landing/{feed}.parquet")
    store = TableStore(spark, str(tmp_path / "store"))
    got = stream_jobs.stream_weekly_flows_watermarked(spark, f"{tmp_path}/landing", store).collect()
    assert [tuple(r) for r in got] == [(dt.date(2025, 1, 5), "SCL", "Camisa", "M", 20, 2, 18, 2)]

    stored = store.child("streams/stream_weekly_flows_watermarked").read_all("flow_late_rows")
    held = stream_jobs._rows_once(stored)
    assert not {"week", "raw_date"} & set(held.columns)
    assert held.filter("raw_size = size_code or raw_region = region_code or raw_quantity = quantity").isEmpty()
