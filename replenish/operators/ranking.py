"""Global ranking without a single-partition window.

``rank()`` or ``row_number()`` over an unpartitioned window moves every row
into one task. Here the rows are range-partitioned on the sort key instead:
each range partition holds a contiguous slice of the order, so a row's
global position is the number of rows in earlier partitions plus its
position inside its own partition. Only one count per partition (a table
the size of the partition count) is combined globally.

For ``rank`` ties must share a value, so the rows are first reduced to their
distinct sort keys with a count, which range partitioning never splits; a
key repeated a million times is one row of the ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def _positions(keys: DataFrame, order: list[Column], weight: str | None,
               partitions: int) -> DataFrame:
    """Add ``_before``: the total weight of all rows strictly before each row.

    Range bounds come from sampling, so two evaluations of a range
    partitioning can disagree. The numbered rows are therefore checkpointed
    (a reliable checkpoint in the cluster's ``spark.checkpoint.dir``) and
    both the per-partition totals and the final positions read that one
    copy; a lost executor re-reads it instead of re-sampling.
    """
    w = F.col(weight) if weight else F.lit(1).cast("bigint")
    ranged = (keys.repartitionByRange(partitions, *order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_w", w))
    inside = F.sum("_w").over(
        W.partitionBy("_part").orderBy(*order).rowsBetween(W.unboundedPreceding, -1))
    local = checkpoint(ranged.withColumn("_inside", F.coalesce(inside, F.lit(0))))
    per_part = local.groupBy("_part").agg(F.sum("_w").alias("_part_total"))
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_part_total").over(
            W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    joined = local.join(F.broadcast(offsets), "_part")
    return joined.withColumn("_before", F.col("_offset") + F.col("_inside"))


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the cluster's shared checkpoint folder."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    return df.checkpoint(eager=True)


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def global_rank(df: DataFrame, order: list[Column], key_names: list[str], name: str,
                partitions: int | None = None) -> DataFrame:
    """Add column ``name`` = SQL ``rank()`` over ``order`` across all rows.

    ``key_names`` are the columns ``order`` sorts on; equal keys share a rank
    and the next rank skips. The offsets table has one row per range
    partition, a bound set by ``partitions``, so broadcasting it is safe.
    ``df`` is checkpointed first, so its plan runs once even though the
    ranking reads it several times (sampling, counting, joining back).
    """
    p = _partitions(df, partitions)
    df = checkpoint(df)
    keys = df.groupBy(*key_names).agg(F.count(F.lit(1)).alias("_n"))
    ranked = _positions(keys, order, "_n", p)
    renamed = [f"_key{i}" for i in range(len(key_names))]
    ranks = ranked.select(*[F.col(k).alias(r) for k, r in zip(key_names, renamed)],
                          (F.col("_before") + 1).cast("bigint").alias(name))
    cond = [F.col(k).eqNullSafe(F.col(r)) for k, r in zip(key_names, renamed)]
    return df.join(ranks, cond).select(*df.columns, name)


def global_row_number(df: DataFrame, order: list[Column], name: str,
                      partitions: int | None = None) -> DataFrame:
    """Add column ``name`` = ``row_number()`` over ``order`` across all rows.

    ``order`` must be a total order (include a unique key) for the numbering
    to be deterministic.
    """
    p = _partitions(df, partitions)
    numbered = _positions(df, order, None, p)
    return numbered.withColumn(name, (F.col("_before") + 1).cast("bigint")).drop(
        "_part", "_w", "_offset", "_inside", "_before")
