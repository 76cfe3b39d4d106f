"""Connected components of a graph given as links between whole numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import staged


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach) for every node of ``links`` (columns ``a`` and ``b``).

    Each round joins every node's larger neighbours, then its smaller ones, to the smallest node next to it, until all
    components are stars. The number of rounds grows with the logarithm of a component's size, and the links never
    become more.
    """
    links = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    seen = None
    while (state := _state(links)) != seen:
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.filter("a != b").distinct()
        near = _to_smallest(large)
        small = near.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(near.select("a", F.col("least").alias("b")))
        links = staged(small.filter("a != b").distinct(), "links")
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots.select("node", F.col("node").alias("root")))


def _to_smallest(links: DataFrame) -> DataFrame:
    """``links`` with ``least``, the smallest of ``a`` and all it is linked to."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return links.join(least, "a")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
