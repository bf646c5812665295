"""Connected components of a graph too large for one machine.

Edges are rewired towards the smallest node near them, first from each node to its larger
neighbours, then to its smaller ones, until every node points straight at its component's smallest.
The number of rounds grows with the logarithm of the longest chain, and no task needs a whole
component: a node's minimum is a map-side aggregate, and a node with very many edges is an ordinary
skewed join.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.plans.store import new_run_dir


def _fixed(edges: DataFrame, path: str) -> tuple[DataFrame, tuple]:
    """The edges written to the shared folder, and what tells one set of edges from another."""
    edges.distinct().write.parquet(path)
    edges = edges.sparkSession.read.schema(edges.schema).parquet(path)
    code = F.xxhash64("node", "to").cast("decimal(38,0)")
    return edges, tuple(edges.agg(F.count("*"), F.sum(code)).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """For each node that has an edge: node and component, its component's smallest node.

    Direction, repetition and edges from a node to itself don't matter; a null end is ignored.
    """
    folder = new_run_dir(edges.sparkSession, "components")
    pairs = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull()
    )
    now, state = _fixed(pairs, f"{folder}/0")
    for turn in count(1):
        both = now.unionByName(now.select(F.col("to").alias("node"), F.col("node").alias("to")))
        nearest = both.groupBy("node").agg(F.min("to").alias("low")).withColumn("low", F.least("node", "low"))
        larger = both.join(nearest, "node").where("to > node").select(F.col("to").alias("node"), F.col("low").alias("to"))
        larger = larger.unionByName(now.where("node = to")).distinct()
        lowest = larger.groupBy("node").agg(F.min("to").alias("low"))
        smaller = larger.join(lowest, "node").where("to != low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        before = state
        now, state = _fixed(smaller.unionByName(lowest.withColumnRenamed("low", "to")), f"{folder}/{turn}")
        if state == before:
            break
    # by now each node but the smallest of its component has one edge, to that smallest
    roots = now.select(F.col("to").alias("node"), "to")
    return now.unionByName(roots).groupBy("node").agg(F.min("to").alias("component"))
