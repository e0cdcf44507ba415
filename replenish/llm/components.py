"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish.llm.common import checkpoint


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for each node in ``links`` (``a``, ``b``).

    Every round links each node's larger neighbours, then its smaller ones, to
    the smallest node around it, until the graph consists of stars. The number
    of links never grows, and the number of rounds only with the logarithm of
    the graph's size.
    """
    edges = checkpoint(_ordered(links.select("a", "b")))
    before = None
    while (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = _ordered(both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))  # a > b in every link
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = checkpoint(_ordered(small.union(lowest)))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node first, without loops."""
    return links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
