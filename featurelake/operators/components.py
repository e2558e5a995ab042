"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str = "a", b: str = "b",
                         hub_links: int = 1_000_000) -> DataFrame:
    """The smallest id reachable from every linked id: ``node`` and ``component``.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest id it knows. Trees
    flatten to stars in a number of rounds that grows with the logarithm of
    the longest path. Every round is checkpointed, so lost executors cost no
    more than the round at hand. Links of an id to itself and repeated links
    change nothing; ids in no other link are left out. Ids may be of any type
    that can be ordered. The links of a node with over ``hub_links`` of them
    stay spread over all tasks.
    """
    pairs = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
             .where("node != root").distinct().checkpoint())
    before = signature(pairs)
    while before[0]:
        most = max(hub_links, before[0] // 1_000)
        has_hubs = 2 * before[0] > most
        both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        larger = (with_least(both, most, has_hubs).where("root > node")
                  .select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct())
        smaller = with_least(larger, most, has_hubs).select(F.col("root").alias("node"), F.col("least").alias("root"))
        own = larger.groupBy("node").agg(F.min("root").alias("root"))
        pairs = smaller.unionByName(own).where("node != root").distinct().checkpoint()
        after = signature(pairs)
        if after == before:
            break
        before = after
    roots = pairs.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct()
    return pairs.withColumnRenamed("root", "component").unionByName(roots)


def with_least(pairs: DataFrame, most: int, has_hubs: bool) -> DataFrame:
    """Add to every pair the ``least`` root of its node.

    Nodes with over ``most`` pairs are joined by broadcast. As that is at least a
    thousandth of the links, there are a few thousand of them at most.
    """
    least = pairs.groupBy("node").agg(F.min("root").alias("least"), F.count(F.lit(1)).alias("links"))
    if not has_hubs:
        return pairs.join(least.drop("links"), "node")
    hubs = F.broadcast(least.where(F.col("links") > most).drop("links"))
    others = least.where(F.col("links") <= most).drop("links")
    return (pairs.join(hubs, "node")
            .unionByName(pairs.join(hubs.select("node"), "node", "left_anti").join(others, "node")))


def signature(pairs: DataFrame) -> tuple[int, int | None]:
    """The number of pairs and a hash over all of them that ignores their order."""
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())
