"""Streaming jobs over the raw feeds.

Each job reads its feeds as file streams from the source folder, runs
until everything available has been processed (``availableNow``) and
returns the maintained table. Run again, a job resumes from its
checkpoint and only processes new files.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.config import DEFAULT_CONFIG, PlanConfig
from replenish.config import SIZE_ALIASES_ISSUES, SIZE_ALIASES_RETURNS
from replenish.functions import (
    normalize_region,
    normalize_size,
    parse_iso_date,
    parse_whole_number,
    week_start,
)
from replenish.operators import alerts, cleaning, demand, facts, lead_times
from replenish.operators.alerts import ALERT_COLUMNS
from replenish.operators.cleaning import CLEAN_ISSUE_COLUMNS, ISSUE_RAW_COLUMNS
from replenish.operators.demand import HISTORY_COLUMNS
from replenish.operators.facts import ISSUE, LEDGER_COLUMNS, RETURN, SKU
from replenish.sources import FEED_SCHEMAS, TableStore, blank_feed, blanked_feed
from replenish.sources.store import run_copy
from replenish.streaming.state import VersionedTable

STOCK_COLUMNS = ["region_code", "item_name", "size_code", "snapshot_date", "stock_qty"]


def read_feed_stream(spark: SparkSession, source_dir: str, name: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw feed as a blanked file stream with its declared schema.

    The feed is ``<name>.parquet`` or ``<name>-<part>.parquet`` in the landing
    folder, each a file or a folder of files; each new file is picked up once.
    """
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return blank_feed(reader.parquet(f"{source_dir.rstrip('/')}/{name}*.parquet"))


def _stream_store(spark: SparkSession, source_dir: str, store: TableStore | None,
                  job: str) -> TableStore:
    """The namespace of one streaming job: its tables and query checkpoints."""
    return (store or TableStore.for_source(spark, source_dir)).child(f"streams/{job}")


def _run(df: DataFrame, store: TableStore, name: str, sink, mode: str = "update") -> None:
    """Run a streaming query over everything available, then stop."""
    query = (df.writeStream.outputMode(mode)
             .foreachBatch(sink)
             .option("checkpointLocation", store.path(f"_checkpoints/{name}"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _issue_winners(spark: SparkSession, source_dir: str, st: TableStore,
                   on_batch=None, max_files: int | None = None) -> VersionedTable:
    """Maintain the winning raw row per issue id from the issue stream.

    The stored table is the only state: the rows of a micro-batch compete with
    the winners stored before it, so a replayed batch gives the same version.
    ``on_batch`` gets the batch's raw rows, its number and the winners before it.
    """
    table = VersionedTable(st, "issue_winners", ["issue_id"])
    src = read_feed_stream(spark, source_dir, "uniform_issues", max_files).select(*ISSUE_RAW_COLUMNS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        prev = table.latest(before=batch_id)
        rows = batch if prev is None else prev.unionByName(batch)
        table.replace(cleaning.winning_issue_rows(rows), batch_id)
        if on_batch is not None:
            on_batch(batch, batch_id, prev)

    _run(src, st, "issue_winners", sink, mode="append")
    return table


def _clean_from_winners(winners: DataFrame) -> DataFrame:
    typed = cleaning.issue_row_checks(winners)
    return typed.filter(cleaning.valid_movement("issue_date_parsed")).select(*CLEAN_ISSUE_COLUMNS)


def stream_clean_issues(spark: SparkSession, source_dir: str,
                        store: TableStore | None = None) -> DataFrame:
    """Clean issues continuously; the result equals the batch cleaning.

    A later row of an id replaces the stored winner when it wins the
    cleaning order, and an id whose winner is invalid drops out even if an
    earlier valid version had been stored.
    """
    st = _stream_store(spark, source_dir, store, "stream_clean_issues")
    table = _issue_winners(spark, source_dir, st)
    return _clean_from_winners(table.latest())


def _returns_stream(spark: SparkSession, source_dir: str, st: TableStore,
                    on_batch=None) -> str:
    """Append each micro-batch of cleaned returns to its own batch folder."""
    src = read_feed_stream(spark, source_dir, "uniform_returns")
    cleaned = cleaning.clean_returns(src)

    def sink(batch: DataFrame, batch_id: int) -> None:
        st.write(batch, f"clean_returns/batch={batch_id:012d}")
        if on_batch is not None:
            on_batch(batch, batch_id)

    _run(cleaned, st, "clean_returns", sink, mode="append")
    return "clean_returns"


def _stored_returns(st: TableStore, name: str) -> DataFrame:
    return st.read_all(name)


def stream_transaction_ledger(spark: SparkSession, source_dir: str,
                              store: TableStore | None = None) -> DataFrame:
    """Maintain the signed ledger from the issue and return streams.

    Issue rows are upserted by issue id through the winners table; return
    rows are appended once each, a micro-batch writing its own folder so a
    replayed batch replaces its rows rather than doubling them.
    """
    st = _stream_store(spark, source_dir, store, "stream_transaction_ledger")
    winners = _issue_winners(spark, source_dir, st)
    returns_name = _returns_stream(spark, source_dir, st)
    return facts.transaction_ledger(_clean_from_winners(winners.latest()),
                                    _stored_returns(st, returns_name)).select(*LEDGER_COLUMNS)


def _latest_stock_table(spark: SparkSession, source_dir: str, st: TableStore,
                        on_batch=None) -> VersionedTable:
    """Maintain the latest count per SKU from the snapshot stream.

    The winner is decided by the struct order (date, id, stock), never by
    arrival, so a late row for an older date cannot replace a newer count.
    """
    table = VersionedTable(st, "latest_stock", SKU)
    src = read_feed_stream(spark, source_dir, "inventory_snapshots")
    fact = facts.inventory_fact(cleaning.clean_inventory(src))
    latest = (fact.groupBy("region_code", F.col("item").alias("item_name"), "size_code")
              .agg(F.max(F.struct("snapshot_date", "snapshot_id", "stock_qty")).alias("latest"))
              .select(*SKU, F.col("latest.snapshot_date").alias("snapshot_date"),
                      F.col("latest.stock_qty").alias("stock_qty")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)
        if on_batch is not None:
            on_batch(batch, batch_id)

    _run(latest, st, "latest_stock", sink)
    return table


def stream_latest_stock(spark: SparkSession, source_dir: str,
                        store: TableStore | None = None) -> DataFrame:
    """Keep each SKU's latest stock current as snapshot rows arrive."""
    st = _stream_store(spark, source_dir, store, "stream_latest_stock")
    return _latest_stock_table(spark, source_dir, st).latest().select(*STOCK_COLUMNS)


def stream_weekly_demand(spark: SparkSession, source_dir: str,
                         store: TableStore | None = None) -> DataFrame:
    """Maintain the weekly demand history as issue rows arrive.

    The first micro-batch gives the whole history. After each later one, the
    (week, SKU) keys touched by the old and the new winners of its ids are
    recomputed from the winners table and replace their rows in the history, so
    late rows update old weeks and corrections move units between weeks.
    """
    st = _stream_store(spark, source_dir, store, "stream_weekly_demand")
    history = VersionedTable(st, "weekly_demand", ["week", *SKU])

    def ledger_of(winners: DataFrame) -> DataFrame:
        return facts.transaction_ledger(_clean_from_winners(winners), _empty_returns(winners.sparkSession))

    def on_batch(batch: DataFrame, batch_id: int, prev: DataFrame | None) -> None:
        current = winners_table.latest()
        rows = demand.demand_history(ledger_of(current))
        old = history.latest(before=batch_id)
        if old is not None:
            either = current if prev is None else current.unionByName(prev)
            changed = either.join(batch.select("issue_id").distinct(), "issue_id", "left_semi")
            touched = facts.with_week(demand.known_issues(ledger_of(changed))).select("week", *SKU).distinct()
            rows = old.join(touched, ["week", *SKU], "left_anti").unionByName(
                rows.join(touched, ["week", *SKU], "left_semi"))
        history.replace(rows.select(*HISTORY_COLUMNS), batch_id)

    winners_table = VersionedTable(st, "issue_winners", ["issue_id"])
    _issue_winners(spark, source_dir, st, on_batch=on_batch)
    out = history.latest()
    return out.select(*HISTORY_COLUMNS)


def _empty_returns(spark: SparkSession) -> DataFrame:
    schema = ("return_id string, employee_id string, item string, size_normalized string, "
              "size_original string, region_normalized string, region_original string, "
              "return_date_parsed date, reason string, quantity_int bigint")
    return spark.createDataFrame([], schema)


def stream_stockout_alerts(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                           config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keep the stock-out alert set current as movements and counts arrive.

    After every micro-batch of any of the three feeds the alert table is
    rebuilt from the maintained ledger and latest stock, which retracts
    alerts of weeks that are no longer the latest or of SKUs whose status
    has changed.
    """
    st = _stream_store(spark, source_dir, store, "stream_stockout_alerts")
    lead = lead_times.lead_time_stats(blanked_feed(spark, source_dir, "lead_times"))
    state = {"winners": VersionedTable(st, "issue_winners", ["issue_id"]),
             "stock": VersionedTable(st, "latest_stock", SKU)}

    def refresh(*_args) -> None:
        winners = state["winners"].latest()
        current = state["stock"].latest()
        if winners is None or current is None or not st.names("clean_returns"):
            return
        ledger = facts.transaction_ledger(_clean_from_winners(winners),
                                          _stored_returns(st, "clean_returns"))
        kpis = demand.weekly_kpis(ledger, current, lead, config.consistent_units,
                                  config.low_stock_factor)
        st.write(alerts.stockout_alerts(alerts.latest_week_rows(kpis, ledger), config.as_of).select(*ALERT_COLUMNS),
                 "stockout_alerts")

    _issue_winners(spark, source_dir, st, on_batch=refresh)
    _returns_stream(spark, source_dir, st, on_batch=refresh)
    _latest_stock_table(spark, source_dir, st, on_batch=refresh)
    refresh()
    return st.read("stockout_alerts").select(*ALERT_COLUMNS)


def _movement_rows(src: DataFrame, kind: str) -> DataFrame:
    """Raw movement rows passing the row-level rules, with their week (no dedup by id)."""
    if kind == ISSUE:
        id_col, date_col, aliases = "issue_id", "issue_date", SIZE_ALIASES_ISSUES
    else:
        id_col, date_col, aliases = "return_id", "return_date", SIZE_ALIASES_RETURNS
    d = parse_iso_date(F.col(date_col))
    q = parse_whole_number(F.col("quantity"))
    rows = src.select(
        F.lit(kind).alias("transaction_type"),
        F.col(id_col).alias("transaction_id"), "employee_id",
        F.col("item").alias("item_name"),
        normalize_size(F.col("size"), aliases).alias("size_code"),
        normalize_region(F.col("region_code")).alias("region_code"),
        F.col(date_col).alias("raw_date"), F.col("quantity").alias("raw_quantity"),
        F.col("size").alias("raw_size"), F.col("region_code").alias("raw_region"),
        *([F.col("reason")] if kind == RETURN else [F.lit(None).cast("string").alias("reason")]),
        d.alias("issue_date"), q.alias("quantity"), "loaded_at")
    return rows.filter((F.col("transaction_id") != "") & F.col("issue_date").isNotNull()
                       & (F.col("quantity") > 0))


def _rows_once(rows: DataFrame) -> DataFrame:
    """Stored movement rows, those equal in every column once, without their week.

    Each task holds all its different rows to compare them, so rows are made
    narrow first: a raw value is only kept where it differs from the cleaned
    one beside it. The week follows from the date, and so does the raw date,
    as dates are only parsed from one form.
    """
    cleaned = {"raw_quantity": "quantity", "raw_size": "size_code", "raw_region": "region_code"}
    return rows.drop("week", "raw_date").withColumns({
        raw: F.nullif(F.col(raw), F.col(clean).cast("string")) for raw, clean in cleaned.items()}).distinct()


def stream_weekly_flows_watermarked(spark: SparkSession, source_dir: str,
                                    store: TableStore | None = None,
                                    lateness_days: int = 28) -> DataFrame:
    """Weekly issued, returned and net units per SKU, each week stored once, when it closes.

    A row counts when it lands before its week's end plus ``lateness_days``
    (``week + 7 + lateness_days`` at midnight); later rows are counted as late
    instead. Each feed has its own watermark, the newest arrival seen in it, and
    a week closes when both have passed its closing time: one feed may arrive
    long after the other. Until then its rows wait in folders by week, where a
    closed week is never read again. Rows equal in every column count once.
    """
    st = _stream_store(spark, source_dir, store, "stream_weekly_flows_watermarked")
    rows = _movement_rows(read_feed_stream(spark, source_dir, "uniform_issues"), ISSUE) \
        .unionByName(_movement_rows(read_feed_stream(spark, source_dir, "uniform_returns"), RETURN))
    closes = F.to_timestamp(F.date_add(F.col("week"), 7 + lateness_days))

    def watermark(before: int) -> dt.datetime | None:
        """The slower feed's newest arrival in batches before a number; None until both have arrived."""
        seen = st.read_all("flow_progress")
        feeds = [] if seen is None else seen.filter(F.col("batch") < before).groupBy("transaction_type").agg(
            F.max("loaded_at").alias("newest")).collect()  # a row per feed
        return min(f.newest for f in feeds) if len(feeds) == 2 else None

    def sink(batch: DataFrame, batch_id: int) -> None:
        name, number = f"{batch_id:012d}", F.lit(batch_id).cast("long").alias("batch")
        b = run_copy(batch.withColumn("week", week_start(F.col("issue_date"))))
        st.write(b.groupBy("transaction_type").agg(F.max("loaded_at").alias("loaded_at")).select("*", number),
                 f"flow_progress/{name}")
        closed_before, closed_now = watermark(batch_id), watermark(batch_id + 1)
        late = F.col("loaded_at") >= closes
        if closed_before:
            late |= closes <= F.lit(closed_before)
        st.write(b.filter(late), f"flow_late_rows/{name}")
        st.write(b.filter(~late).hint("rebalance", "week"), f"flow_rows/{name}", ["week"], read_back=False)
        if closed_now:
            due = closes <= F.lit(closed_now)
            if closed_before:
                due &= closes > F.lit(closed_before)
            waiting = reduce(DataFrame.unionByName, [
                st.read(f"flow_rows/{n}") for n in st.names("flow_rows") if n <= name])
            flows = demand.weekly_flows(_rows_once(waiting.filter(due)).withColumn(
                "quantity", F.when(F.col("transaction_type") == RETURN, -F.col("quantity")).otherwise(F.col("quantity"))))
            st.write(flows, f"flows_closed/{name}")

    _run(rows, st, "weekly_flows", sink, mode="append")
    late_rows = facts.with_week(_rows_once(st.read_all("flow_late_rows"))).groupBy("week", *SKU).agg(
        F.count(F.lit(1)).alias("late_rows"))
    closed = st.read_all("flows_closed")
    if closed is None:  # one of the feeds hasn't arrived yet
        closed = late_rows.limit(0).select("week", *SKU, *[
            F.lit(0).cast("long").alias(c) for c in ("issues_qty", "returns_qty", "net_demand")])
    return closed.join(late_rows, ["week", *SKU], "left").select(
        "week", *SKU, "issues_qty", "returns_qty", "net_demand",
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"))
