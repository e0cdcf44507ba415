"""Properties that must hold whatever the data or its partitioning."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window as W
from pyspark.sql import functions as F

from replenish.operators.ranking import global_rank, global_row_number
from replenish.plans.marts import Marts
from replenish.plans.refresh import alert_history, append_alert_run
from replenish.sources import TableStore


def test_global_rank_equals_window_rank(spark):
    rnd = random.Random(7)
    # Made-up keys with many ties and one key holding a third of the rows.
    rows = [(i, rnd.randint(0, 20) if i % 3 else 0, rnd.choice([1.5, 2.5, 3.5, None]))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, a long, b double")
    order = [F.col("a").asc(), F.col("b").desc_nulls_last()]
    want = {r["id"]: r["r"] for r in df.select(
        "id", F.rank().over(W.orderBy(*order)).alias("r")).collect()}
    for parts in (1, 3, 16):
        got = {r["id"]: r["r"] for r in global_rank(df, order, ["a", "b"], "r", parts).collect()}
        assert got == want
    numbered = global_row_number(df, [F.col("a"), F.col("id")], "pos", 5).collect()
    want_pos = {r["id"]: r["p"] for r in df.select(
        "id", F.row_number().over(W.orderBy("a", "id")).alias("p")).collect()}
    assert {r["id"]: r["pos"] for r in numbered} == want_pos


def test_plan_independent_of_partitioning(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    base = sorted(tuple(r) for r in Marts(spark, source).plan.collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(tuple(r) for r in Marts(spark, source).plan.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again


def test_plan_laws(spark, data_dir):
    m = Marts(spark, f"{data_dir}/sf0.01")
    plan = m.plan.collect()
    assert plan
    for r in plan:
        assert r["qty_to_buy_stress"] >= r["qty_to_buy_base"] >= 0
    pol = m.policy.collect()
    assert all(r["reorder_point"] >= r["safety_stock_95"] for r in pol)
    assert {r["priority"] for r in plan} == {"P1 - STOCKOUT", "P2 - CRITICO", "P3 - BAJO",
                                            "P4 - OK"}
    fc_rows = m.forecast.count()
    assert fc_rows == m.history.select("region_code", "item_name", "size_code").distinct().count() * 53


def test_ledger_and_shares(spark, data_dir):
    m = Marts(spark, f"{data_dir}/sf0.001")
    issued = m.clean_issues.agg(F.sum("quantity_int")).first()[0]
    returned = m.clean_returns.agg(F.sum("quantity_int")).first()[0]
    assert m.ledger.agg(F.sum("quantity")).first()[0] == issued - returned
    net = m.kpis.agg(F.sum("net_demand")).first()[0]
    assert net == issued - returned
    shares = m.heatmap.groupBy("region_code", "item_name").agg(F.sum("pct_share").alias("s"))
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in shares.collect())


def test_alert_history_replaces_a_day(spark, data_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    m = Marts(spark, f"{data_dir}/sf0.001")
    day1, day2 = dt.date(2025, 12, 31), dt.date(2026, 1, 1)
    run1, run2 = m.alerts(day1), m.alerts(day2)
    append_alert_run(store, run1, day1)
    append_alert_run(store, run2, day2)
    once = sorted(tuple(r) for r in alert_history(store).collect())
    append_alert_run(store, run2, day2)
    twice = sorted(tuple(r) for r in alert_history(store).collect())
    assert once == twice
    assert len(once) == run1.count() + run2.count()


def test_stored_tables_are_replaced(spark, data_dir, tmp_path):
    from replenish.plans import jobs

    store = TableStore(spark, str(tmp_path / "store"))
    source = f"{data_dir}/sf0.001"
    first = jobs.load_raw_feeds(spark, source, store).collect()
    second = jobs.load_raw_feeds(spark, source, store).collect()
    assert sorted(first) == sorted(second)
    counts = {r["table_name"]: r["rows_loaded"] for r in second}
    assert counts["uniform_issues"] == spark.read.parquet(f"{source}/uniform_issues.parquet").count()
