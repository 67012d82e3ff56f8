"""Connected components of a graph that may be of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstream.llm.stored import discard, store

LINK_BYTES = 16


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b: bigint) with its component's smallest node.

    Returns (node, component), stored. Alternates two steps until nothing
    changes: each node's larger neighbours are moved to its smallest neighbour,
    then its smaller ones are. Every step is a grouped minimum, combined before
    the shuffle, and a join, which adaptive execution splits where one node has
    very many links.
    """
    edges = store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "edges", LINK_BYTES * links.count())
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))
        ).alias("x")).select("x.*").where("a <> b").distinct()
        following = store(smaller, "edges", LINK_BYTES * state[0])
        reached = _state(following)
        discard(edges)
        edges = following
        if reached == state:
            break
        state = reached
    labels = store(edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct(), "components", LINK_BYTES * state[0])
    discard(edges)
    return labels


def _state(edges: DataFrame) -> tuple:
    """Two numbers that differ, but for a freak of hashing, when two sets of edges do."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    return row[0], row[1]
