"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biocatalog.llm.storage import stored
from biocatalog.operators.joins import hot_keys, join_facts


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every
    node of the undirected links ``a, b``.

    Each pass moves links towards smaller nodes: first a node's larger
    neighbours, then its smaller ones, are linked to the smallest node next to
    it. When nothing moves, every node is linked to its root. Links are stored
    after each pass; nodes with very many links are split over tasks."""
    now = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    state = _state(now)
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"), F.count(F.lit(1)).alias("n"))
        hot = hot_keys(least, ["a"], "n")
        # The larger neighbours of each node go to the smallest node next to it.
        down = join_facts(both.filter("b > a"), least.drop("n"), "a", hot=hot).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        down = stored(down, "links")
        # So do a node's smaller neighbours, and the node itself.
        least = down.groupBy("a").agg(F.min("b").alias("low"))
        moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = stored(moved.union(least).filter("a != b").distinct(), "links")
        before, state = state, _state(now)
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(links: DataFrame) -> tuple:
    """Number of links and a sum that changes with any of them."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
