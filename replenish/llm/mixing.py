"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated as often
as a document may be used. A place in a queue has a virtual finish time: the
source's words up to and with it, divided by the source's target. Sorted by
finish time over all sources and cut at the total budget, the queues have
each had about their target.

A source's part of the mix is thus a beginning of its own queue, so the mix is
stated by one threshold per source, and documents are matched with that small
table: texts are never shuffled, and a source with most of the rows is spread
over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from replenish.llm.common import WORD, checkpoint, lookup
from replenish.operators.ranking import global_rank


def _size(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """The source as text that is never null; null sorts after every source."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _place(doc_id: Column, text: Column, seed: int) -> Column:
    """A document's place in its source's shuffled queue; repeated rows have the same."""
    return F.xxhash64(F.lit(seed), doc_id, text)


def rotating_weights(sources: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """``source_key`` and ``weight``: the weights in turn over the sources in code-point order."""
    ranked = global_rank(sources.select("source_key"), [F.col("source_key")], ["source_key"], "position")
    turn = (F.col("position") - 1) % len(weights) + 1
    return ranked.select("source_key", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int"))
                         .alias("weight"))


def source_targets(sources: DataFrame, weights: DataFrame, share: float, most_uses: int) -> DataFrame:
    """``source_key``, ``source_size``, ``target``: the budget divided by weight.

    The budget is ``share`` of all words. No target exceeds ``most_uses`` times
    its source; what a source can't take is shared by weight among the others,
    until none is above. Sources without a weight get nothing.
    """
    s = checkpoint(sources.join(weights, "source_key", "left").select(
        "source_key", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"),
        (F.col("source_size") * most_uses).cast("double").alias("most")))
    budget = (s.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full_before = 0.0, -1
    while True:  # each step fills at least one more source, or ends
        full = F.col("most") <= F.col("weight") * level
        used, weight, n_full = s.agg(
            F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)), F.count_if(full)).first()
        if n_full == full_before or not weight:
            break
        level, full_before = (budget - used) / weight, n_full
    target = F.least("most", F.col("weight") * level) if weight else F.when(F.col("weight") > 0, F.col("most")).otherwise(0.0)
    return s.select("source_key", "source_size", target.alias("target"))


def running_totals(rows: DataFrame, group: list[str], order: list[str], amount: str) -> DataFrame:
    """Add ``total``: the sum of ``amount`` up to and with each row, per ``group`` in ``order``.

    The rows are range-sorted by group and order, so a group with most of the
    rows is spread over many partitions; each partition sums its own rows and
    adds the totals of its group's earlier partitions. ``order`` must not tie.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    inside = W.partitionBy("part", *group).orderBy(*order).rowsBetween(W.unboundedPreceding, 0)
    local = checkpoint(rows.repartitionByRange(parts, *group, *order)
                       .withColumn("part", F.spark_partition_id())
                       .withColumn("inside", F.sum(amount).over(inside)))
    before = W.partitionBy(*group or [F.lit(0)]).orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    earlier = (local.groupBy("part", *group).agg(F.sum(amount).alias("sum"))
               .select("part", *group, F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("before")))
    return (local.join(lookup(checkpoint(earlier)), ["part", *group])
            .withColumn("total", F.col("inside") + F.col("before")).drop("part", "inside", "before"))


def mix(docs: DataFrame, weights: DataFrame | None = None, share: float = 1.5, most_uses: int = 2,
        seed: int = 42, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Choose how often each document is used: ``row``, ``size``, ``source_size``, ``target``, ``uses``.

    ``row`` holds all columns of ``docs``; ``size`` is the text's words (0 if
    null); ``uses`` is 0 to ``most_uses``. ``weights`` has ``source_key``
    and ``weight``; without it the sources weigh 3, 1, 2 in turn. A null source
    is a source of its own, the last. Rows that repeat both id and text stand
    one behind the other in the queue, and the mix may end between them. Reruns
    over the same rows agree.
    """
    r = F.col("row")
    sized = docs.select(F.struct("*").alias("row")).select(
        "row", _source_key(r[source]).alias("source_key"),
        _place(r[doc_id], r[text], seed).alias("place"), _size(r[text]).alias("size"))
    places = checkpoint(sized.groupBy("source_key", "place").agg(F.max("size").alias("size"), F.count("*").alias("n"))
                        .select("source_key", "place", "size", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("copy")))
    sources = checkpoint(places.groupBy("source_key").agg(F.sum("size").alias("source_size")))
    targets = checkpoint(source_targets(
        sources, rotating_weights(sources) if weights is None else weights, share, most_uses))
    n_sources = targets.count()

    queued = running_totals(places, ["source_key"], ["place", "copy"], "size").join(
        lookup(targets, n_sources), "source_key").filter("target > 0")
    finish = (F.col("total") + F.col("turn") * F.col("source_size")) / F.col("target")
    entries = (queued.withColumn("turn", F.explode(F.array(*map(F.lit, range(most_uses)))))
               .select(finish.alias("finish"), "source_key", "turn", "place", "copy", "size"))
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    taken = running_totals(entries, [], ["finish", "source_key", "turn", "place", "copy"], "size").filter(
        F.col("total") <= budget)
    last = checkpoint(taken.groupBy("source_key").agg(F.max(F.struct("turn", "place", "copy")).alias("last")))
    limits = checkpoint(targets.join(last, "source_key", "left"))
    uses = F.when(F.col("last").isNull() | (F.col("target") <= 0), 0).otherwise(
        F.col("last.turn") + (F.col("place") <= F.col("last.place")).cast("int"))
    limited = sized.join(lookup(limits, n_sources), "source_key")
    columns = ["row", "size", "source_size", "target"]
    ends = places.join(lookup(limits, n_sources), "source_key").filter("place = last.place and copy > last.copy")
    if ends.isEmpty():
        return limited.select(*columns, uses.alias("uses"))
    # The mix ends between equal rows: number these, and use the later ones once less.
    at_end = F.coalesce(F.col("place") == F.col("last.place"), F.lit(False))
    equal = checkpoint(limited.filter(at_end).select(
        *columns, "source_key", "last", uses.alias("uses"), F.xxhash64(F.to_json("row")).alias("hash"),
        F.monotonically_increasing_id().alias("number"), F.lit(1).alias("one")))
    numbered = running_totals(equal, ["source_key"], ["hash", "number"], "one")
    return limited.filter(~at_end).select(*columns, uses.alias("uses")).union(numbered.select(
        *columns, (F.col("uses") - (F.col("total") > F.col("last.copy")).cast("int")).alias("uses")))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is used, with the columns it came with."""
    return (mixed.filter("uses > 0").withColumn("use", F.explode(F.sequence(F.lit(1), F.col("uses"))))
            .select("row.*"))
