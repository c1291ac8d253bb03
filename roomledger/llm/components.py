"""Connected components of a table of links, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Up to so many links, tables with a row or two for each are sent to every task instead of being shuffled.
FEW_LINKS = 500_000


def _closest(edges: DataFrame, few: bool) -> DataFrame:
    """Add `low`, the smallest number among u and its neighbours, to directed edges (u, v)."""
    low = edges.groupBy("u").agg(F.least(F.min("v"), "u").alias("low"))
    return edges.join(F.broadcast(low) if few else low, "u")


def _both(first: tuple[str, str], second: tuple[str, str]) -> Column:
    """Two edges (u, v) from each row, made in one pass."""
    edge = lambda u, v: F.struct(F.col(u).alias("u"), F.col(v).alias("v"))
    return F.inline(F.array(edge(*first), edge(*second)))


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs under one other, which hangs under none."""
    ends = F.inline(F.array(
        F.struct(F.col("u").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")),
        F.struct(F.col("v").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")),
    ))
    nodes = edges.select(ends).groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return nodes.where("hangs > 1 OR hangs = 1 AND holds = 1").count() == 0


def connected_components(links: DataFrame, scratch: str) -> DataFrame:
    """(node, component): the smallest number that each linked node reaches.

    `links` has long columns a and b. Each round hangs every node's larger neighbours, then its smaller
    ones, under the smallest; the number of rounds grows with the logarithm of the longest chain. Rounds
    are written below `scratch`, a new folder. To add links to components that are known, pass these as
    links too: they take no rounds of their own.
    """
    spark = links.sparkSession
    links = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links.distinct().write.parquet(f"{scratch}/0")
    turn = 0
    while True:
        edges = spark.read.parquet(f"{scratch}/{turn}")
        few = edges.count() <= FEW_LINKS
        if _settled(edges):
            found = edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
            return F.broadcast(found) if few else found
        turn += 1
        large = _closest(edges.select(_both(("u", "v"), ("v", "u"))), few).where("v > u").selectExpr("v AS u", "low AS v")
        hung = _closest(large, few).select(_both(("v", "low"), ("u", "low")))
        hung.where("u != v").distinct().write.parquet(f"{scratch}/{turn}")
