"""Connected components of a graph held as a distributed table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.llm.scratch import Scratch


def _smallest(edges: DataFrame) -> DataFrame:
    """Per node of column ``a``, the smallest of itself and its neighbours in ``b``."""
    return edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))


def _pairs(frame: DataFrame, a: str, b: str) -> DataFrame:
    return frame.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) of every node in ``edges``.

    ``edges`` has the columns a and b.  Rounds of two steps turn each component into a
    star around its smallest node: larger neighbours, then smaller ones, are hung onto the
    smallest neighbour.  The number of rounds grows with the logarithm of the longest
    path.  Only minima are grouped, so a node with very many edges is combined early.
    """
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    edges = scratch.keep(_pairs(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "a", "b").distinct(), "edges-0")
    before, round_ = None, 0
    while (now := edges.agg(state.alias("s")).first().s) != before and now[0]:
        both = edges.union(edges.select("b", "a"))
        large = both.join(_smallest(both), "a").where("b > a")
        large = _pairs(large, "b", "root").distinct()
        small = large.join(_smallest(large), "a")
        small = _pairs(small, "b", "root").union(_pairs(small, "a", "root")).distinct()
        before, edges, round_ = now, scratch.keep(small, f"edges-{round_ + 1}"), round_ + 1
        scratch.drop(f"edges-{round_ - 1}")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
