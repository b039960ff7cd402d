"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node that a link touches.

    `links` has two columns of one orderable type. Alternates "large star"
    (every larger neighbour of a node moves to the node's smallest neighbour)
    and "small star" (the same for smaller neighbours) until every component
    is a star around its smallest node. The number of rounds grows with the
    logarithm of the graph's size. Hubs are reduced before they are joined.
    """
    a, b = links.columns
    stars = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("lower"))
                   .where("node <> lower").distinct(), "component_links")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "lower"))).first())

    before = state(stars)
    while before[0]:
        both = stars.union(stars.select("lower", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("lowest"))
        large = (both.join(least, "node").where("other > node")
                 .select(F.col("other").alias("node"), F.col("lowest").alias("lower")).distinct())
        least = large.groupBy("node").agg(F.min("lower").alias("lowest"))
        small = large.join(least, "node")
        stars = stored(small.select("node", F.col("lowest").alias("lower"))
                       .union(small.select("lower", "lowest")).where("node <> lower").distinct(),
                       "component_links")
        after = state(stars)
        if after == before:
            break
        before = after
    return stars.union(stars.select("lower", "lower").distinct()).toDF("node", "component")


def linked_groups(met: DataFrame, near: Callable[[Column, Column], Column],
                  verify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components of the similar nodes among those that share a token.

    `met` has the columns token, node, rank and info. `near` is a cheap test
    on the info of two nodes under one token; `verify` reduces pairs (a, b) to
    the similar ones. Returns node and component like `components`.

    Groups can hold a large part of all nodes, so not all pairs in them are
    compared. First, each node is compared with the hub of its tokens, the node
    of lowest rank. After that, only pairs that the links found so far don't
    connect are compared, all of them, so no group is missed.
    """
    def ordered(a: str, b: str) -> list[Column]:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    hubs = met.groupBy("token").agg(
        F.min(F.struct("rank", "node", "info")).alias("hub"),
        F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    met = stored(met.drop("rank").join(hubs.select("token", "hub"), "token"), "shared_tokens")
    pairs = stored(met.where(F.col("node") != F.col("hub.node"))
                   .where(near(F.col("info"), F.col("hub.info")))
                   .select(*ordered("node", "hub.node")).distinct(), "candidate_pairs")
    links = verify(pairs)

    is_hub = (F.col("node") == F.col("hub.node")).alias("is_hub")
    apart = (met.select("token", "node", "info", is_hub).join(components(links).toDF("node", "found"), "node", "left")
             .withColumn("found", F.coalesce("found", "node")))
    split = apart.groupBy("token").agg(
        F.min("found").alias("low"), F.max("found").alias("high"),
        F.max(F.when(F.col("is_hub"), F.col("found"))).alias("main"),
    ).where("low < high").select("token", "main")
    apart = stored(apart.join(split, "token").select("token", "node", "info", "found", "main"),
                   "unlinked_tokens")
    more = (apart.where("found <> main").alias("l").join(apart.alias("r"), "token")
            .where("l.found <> r.found").where("r.found = r.main or l.node < r.node")
            .where(near(F.col("l.info"), F.col("r.info")))
            .select(*ordered("l.node", "r.node")).distinct().join(pairs, ["a", "b"], "left_anti"))
    return components(links.union(verify(stored(more, "candidate_pairs"))))
