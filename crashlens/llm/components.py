"""Connected components of a link table, by alternating star contractions.

Each round links every node to the smallest node among its neighbours, first for the larger
neighbours, then for the smaller ones; all groups end as stars around their smallest node after
about log2(longest path) rounds. Links stay distributed, a node with many links is reduced by a
partial aggregate, and each round is stored so that a lost executor repeats only one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.frames import kept_result


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links (a, b) from each node's neighbours to the smallest node around it."""
    around = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger_only:
        around = around.where("b < a")
    low = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = (around.where("b > a") if larger_only else around).join(low, "a")
    out = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger_only:
        out = out.union(low.select("a", F.col("low").alias("b")))
    return out.where("a <> b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), component being the smallest node reachable.

    Links with a null end or from a node to itself are ignored, repeated links count once, and
    an empty table gives an empty result.
    """
    state = None
    links = kept_result(links.select("a", "b").where("a <> b").distinct())
    while True:
        before, state = state, links.agg(
            F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first()
        if state == before or state[0] == 0:
            break
        links = kept_result(_to_smallest(_to_smallest(links, True), False))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
