"""Helpers shared by the corpus operators: words, intermediate copies, checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
BREAK = r"[\x20\x09-\x0D]+"

#: Most rows a lookup table may have to be copied to every executor.
BROADCAST_ROWS = 200_000


def words(text: Column) -> Column:
    """The words of a text as an array; none for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BREAK), "")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared folder of ``spark.checkpoint.dir``.

    Later steps read that copy, also after an executor is lost. Without the
    setting the caller must have given the context a checkpoint folder.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return df.checkpoint(eager=True)


def lookup(small: DataFrame, rows: int | None = None) -> DataFrame:
    """``small`` marked for broadcast if it has at most BROADCAST_ROWS rows, else as it is.

    ``small`` should be checkpointed, since its rows are counted here. Beyond
    the limit the join shuffles, and adaptive execution splits skewed keys.
    """
    n = small.count() if rows is None else rows
    return F.broadcast(small) if n <= BROADCAST_ROWS else small


def evaluated(df: DataFrame, keep: list[str], **columns: Column) -> DataFrame:
    """``df`` with only ``keep`` and the new ``columns``, each computed exactly once per row.

    The optimizer likes to copy a column's expression to every place that
    reads it, also into filters and lambdas, which then repeat the work for
    every array element. It doesn't do so with the output of a generator.
    """
    return df.select(*keep, F.inline(F.array(F.struct(
        *[c.alias(name) for name, c in columns.items()]))))
