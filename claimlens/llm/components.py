"""Connected components of a large graph with DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import saved
from claimlens.operators.joins import join_back


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie every node's larger (or its other) neighbours to the smallest one around it."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    near = both if larger else both.where("v < u")
    least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    tied = join_back(near, least, "u")
    if larger:
        tied = tied.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        tied = tied.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v")))
    return tied.where("u != v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """For edges (u, v) of longs: each node but the roots with its component's smallest node, as (u, v).

    Alternates large and small stars until nothing changes; the number of turns grows with the logarithm of the
    graph's diameter. Stars are joined back from aggregates, so a node with very many neighbours can be split.
    """
    now = saved(edges.where("u != v").distinct(), "edges")
    state = None
    while True:
        found = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if tuple(found) == state or not found[0]:
            return now
        state = tuple(found)
        now = saved(_star(_star(now, True), False), "stars")
