"""Connected components of a graph of any size, by shrinking it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acqlens.llm.stored import store

FEW_LINKS = 20_000  # links that one task can join in well under a second


def connected_components(links: DataFrame) -> DataFrame:
    """Name the component of each linked node by its smallest node.

    `links` has the columns a and b, both long.  Returns node and component.
    Links with a NULL end, or from a node to itself, are ignored; without links
    the result is empty.

    Each round merges every node into its first neighbour, or itself, and keeps
    the links between what is left.  The first round takes the smallest number
    as first, which finishes stars at once; later rounds take an order drawn
    anew each time, which halves long chains.  Links and names are stored after
    each round.  Once at most FEW_LINKS are left, one task joins them.
    """
    edges = store(_distinct(links.select("a", "b")), "links")
    names = store(
        edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("name", F.col("node")),
        "names",
    )
    turn = 0
    while left := edges.count():
        few = left <= FEW_LINKS
        into = edges.repartition(1).mapInPandas(_roots, "node long, first long") if few else _first_neighbours(edges, turn)
        names = store(
            names.join(into.withColumnRenamed("node", "name"), "name", "left").select(
                "node", F.coalesce("first", "name").alias("name")
            ),
            "names",
        )
        if few:
            break
        ends = edges.join(into.select(F.col("node").alias("a"), F.col("first").alias("first_a")), "a").join(
            into.select(F.col("node").alias("b"), F.col("first").alias("first_b")), "b"
        )
        edges = store(_distinct(ends.select(F.col("first_a").alias("a"), F.col("first_b").alias("b"))), "links")
        turn += 1
    smallest = names.groupBy("name").agg(F.min("node").alias("component"))
    return names.join(smallest, "name").select("node", "component")


def _roots(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each node of a small graph with one node that stands for its component."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    yield pd.DataFrame({"node": list(parent), "first": [root(x) for x in list(parent)]}, dtype="int64")


def _distinct(links: DataFrame) -> DataFrame:
    ends = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return ends.where(F.col("a") < F.col("b")).distinct()


def _first_neighbours(edges: DataFrame, turn: int) -> DataFrame:
    def order(node: Column) -> Column:
        return node if turn == 0 else F.xxhash64(F.lit(turn), node)

    both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
    nearest = both.groupBy("node").agg(F.min(order(F.col("other"))).alias("best"), F.min_by("other", order(F.col("other"))).alias("other"))
    return nearest.select(
        "node", F.when(F.col("best") < order(F.col("node")), F.col("other")).otherwise(F.col("node")).alias("first")
    )
