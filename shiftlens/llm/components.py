"""Connected components of a graph that is held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.llm.frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of links (a, b).

    Alternates two steps until nothing changes: each node links its larger neighbours to the smallest
    node it sees, then its smaller neighbours likewise. Both only regroup links, so the number of
    links never grows, and chains shorten by about half each time. Links from a node to itself and
    null nodes are ignored.
    """
    links = stored(links.select("a", "b").where("a <> b"))
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        large = _to_smallest(both, "b > a")
        links = stored(_to_smallest(large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), None).distinct())
        now = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )


def _to_smallest(links: DataFrame, keep: str | None) -> DataFrame:
    """Link every neighbour of a (those that `keep` holds for) to the smallest of a and its neighbours."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = links.join(smallest, "a")
    near = moved.where(keep) if keep else moved
    out = near.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not keep:  # the node itself moves as well
        out = out.union(smallest.select("a", "low"))
    return out.where("a <> b")
