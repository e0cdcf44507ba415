"""Tables kept up to date in batches equal a full rebuild."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from replenish.operators.cleaning import winning_issue_rows
from replenish.plans.incremental import IncrementalPlan
from replenish.plans.marts import Marts
from replenish.sources import FEED_SCHEMAS, TableStore


def rows(df, like):
    return sorted((tuple(r) for r in df.select(*like.columns).collect()), key=repr)


def test_batches_equal_a_rebuild(spark, data_dir, tmp_path):
    for name in ("sf0.001", "odd"):
        store = TableStore(spark, str(tmp_path / name))
        m, inc = Marts(spark, f"{data_dir}/{name}"), IncrementalPlan(store)
        feeds, loaded = (m.issues, m.returns, m.snapshots), F.col("loaded_at")
        late, last = F.lit(dt.datetime(2024, 5, 1)), F.lit(dt.datetime(2025, 12, 20))
        # The newest rows come in the middle: the order of the batches must not matter.
        for batch, part in enumerate((loaded < late, loaded >= last, (loaded >= late) & (loaded < last))):
            inc.apply(batch, *[f.filter(part) for f in feeds], m.lead_time_quotes)
        assert rows(inc.history.read(), m.history) == rows(m.history, m.history)
        assert rows(inc.policy.read(), m.policy) == rows(m.policy, m.policy)
        assert rows(inc.plan(), m.plan) == rows(m.plan, m.plan)

        known = (F.col("size_normalized") != "UNK") & (F.col("region_normalized") != "UNK_REGION")
        issue = m.clean_issues.filter(known & (F.col("issue_date_parsed") < F.lit(dt.date(2025, 12, 1)))).first().issue_id
        one = winning_issue_rows(m.issues).filter(F.col("issue_id") == issue)
        corrected = one.withColumn("issue_date", F.lit("2025-12-30")).withColumn("quantity", F.lit("7"))
        none = [f.limit(0) for f in feeds[1:]]
        for _ in range(2):  # again, without any change
            inc.apply(3, corrected, *none, m.lead_time_quotes)
        touched = store.read(f"demand_history/{3:012d}")
        assert touched.count() == 2  # the week that lost the issue, and the one that has it now
        again = Marts(spark, "", feeds={"uniform_issues": m.issues.unionByName(corrected), "uniform_returns": m.returns,
                                        "inventory_snapshots": m.snapshots, "lead_times": m.lead_time_quotes})
        assert rows(inc.plan(), m.plan) == rows(again.plan, m.plan)


def test_a_batch_reads_each_of_its_feeds_once(spark, tmp_path):
    # Made-up rows: ids sent twice, a correction of the first batch, missing names and blank fields.
    at = dt.datetime(2025, 3, 1)
    issue = lambda i, item, day, n, who="E1": (i, who, item, "M", "SCL", day, n, at)
    batches = [
        [issue("a", "Camisa", "2025-01-06", "5"), issue("a", "Camisa", "2025-01-06", "5"),
         issue("b", "Camisa", "2025-01-07", "2", None), issue("c", None, "2025-01-07", "1"), issue("", "Camisa", "2025-01-06", "9")],
        [issue("a", "Camisa", "2025-01-13", "4"), issue("d", None, "2025-01-07", "1"), issue("e", "Camisa", "", "")],
    ]
    read = {"issues": spark.sparkContext.accumulator(0), "snapshots": spark.sparkContext.accumulator(0)}

    def counted(feed, rows, schema):
        def each(part):
            for row in part:
                read[feed].add(1)
                yield row
        return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).mapPartitions(each), schema, verifySchema=False)

    inc = IncrementalPlan(TableStore(spark, str(tmp_path / "store")))
    quotes = spark.createDataFrame([], FEED_SCHEMAS["lead_times"])
    returns = spark.createDataFrame([], FEED_SCHEMAS["uniform_returns"])
    counts = [("s1", "2025-02-01", "SCL", "Camisa", "M", "3", at), ("s2", "2025-02-02", "SCL", None, "M", "3", at)]
    for number, rows_of in enumerate(batches):
        for feed in read.values():
            feed.value = 0
        for _ in range(2):  # a repeated batch reads nothing
            inc.apply(number, counted("issues", rows_of, FEED_SCHEMAS["uniform_issues"]), returns,
                      counted("snapshots", counts, FEED_SCHEMAS["inventory_snapshots"]), quotes)
        assert {k: v.value for k, v in read.items()} == {"issues": len(rows_of), "snapshots": len(counts)}
        history = {(r.week, r.item_name, r.weekly_demand, r.active_employees) for r in inc.history.read().collect()}
        assert history == [{(dt.date(2025, 1, 5), "Camisa", 7, 1)},
                           {(dt.date(2025, 1, 5), "Camisa", 2, 0), (dt.date(2025, 1, 12), "Camisa", 4, 1)}][number]
