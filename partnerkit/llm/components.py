"""Connected components of a link table, by repeated joins that keep every task's share small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerkit.llm.common import cut_lineage


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two long columns, ``a`` and ``b``; order, repeats and self links do not
    matter. Returns ``node`` and ``component``, one row per node that has a link to
    another one. Alternates the two star steps of Kiveris et al. (2014): each node hands its
    neighbours to the smallest of them, so that long chains shrink fast and a hub
    never has to hold its neighbours in one place. Rounds end when the links stay as they are.
    """
    def sign(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())

    edges = cut_lineage(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = sign(edges)
    for _ in range(max_rounds):
        if not before[0]:
            break
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.filter("low < a").select("a", F.col("low").alias("b"))).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        edges = cut_lineage(large.join(low, "a").select(F.explode(F.array(F.col("a"), F.col("b"))).alias("a"),
                                                        F.col("low").alias("b")).filter("a <> b").distinct())
        after = sign(edges)
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = after
    if before[0]:
        raise RuntimeError(f"links did not settle in {max_rounds} rounds")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
