"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.skew import join_by_size
from shelfstar.sources.storage import materialize


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """`edges` (a, b) as stars (node, root): every node that has an edge, but
    for the smallest of its component, with that smallest node.

    Each step links the larger neighbours of a node, then the smaller ones, to
    the smallest neighbour. Edges never grow in number, and the number of steps
    grows with the logarithm of a component's diameter. Each step is written
    to `folder`, so a lost executor costs one step at most.
    """
    current = materialize(_downward(edges), f"{folder}/step-0")
    seen = _signature(current)
    step = 0
    while True:
        step += 1
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = materialize(_downward(larger), f"{folder}/step-{step}-larger")
        smaller = _to_smallest(larger).select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = larger.groupBy("a").agg(F.min("b").alias("b"))
        current = materialize(_downward(smaller.unionByName(own)), f"{folder}/step-{step}")
        now = _signature(current)
        if now == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, loops left out."""
    return (
        edges.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with `least`, the smallest of a and its neighbours b."""
    least = edges.groupBy("a").agg(
        F.least("a", F.min("b")).alias("least"), F.count("*").alias("degree")
    )
    return join_by_size(edges, least, "a", "degree", edges.count())


def _signature(edges: DataFrame) -> tuple:
    return tuple(
        edges.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
    )
