"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordinotes.llm.store import stage


def connected_components(links: DataFrame, rounds: int = 50) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: each node links its larger
    neighbours to its smallest one, then its smaller neighbours to it.  Either
    step keeps the components and no step makes more links than there were.
    Every round is written to the shared folder.  Links from a node to itself and
    repeated links do no harm; nodes without a link are not returned.
    """
    links = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    for _ in range(rounds):
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        near = large.join(lowest, "a")
        small = near.select("b", "low").where("b <> low").union(lowest.select("a", "low")).toDF("a", "b").distinct()
        after = stage(small, "links")
        # A star forest: no node is both the end and the centre of a link, and each end has one centre.
        total = after.agg(F.count("*"), F.count_distinct("a")).first()
        tangled = total[0] != total[1] or after.join(after.select(F.col("b").alias("a")).distinct(), "a", "left_semi").limit(1).count()
        links = after
        if not tangled:
            break
    else:
        raise RuntimeError(f"components did not settle in {rounds} rounds")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
