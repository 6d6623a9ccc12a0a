"""Connected components of a graph whose edges are a DataFrame.

Alternates two steps until nothing changes (large star, small star): every node
hands its larger neighbours, then its smaller ones, to the smallest node it
knows. The number of rounds grows with the logarithm of the graph's size. A
node with very many neighbours is reduced to their minimum before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolyard.llm.scratch import store


def _star(pairs: DataFrame, large: bool) -> DataFrame:
    """One step over pairs (u, v): v's new parent is the smallest node next to u."""
    if large:
        pairs = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    moved = pairs.join(least, "u")
    moved = moved.filter("v > u") if large else moved
    result = moved.select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not large:
        result = result.unionByName(least.select("u", F.col("m").alias("v")))
    return result.filter("u > v").distinct()


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of an edge; ``component`` is its component's smallest node.

    Edges have no direction; loops, repeated edges and edges with a NULL end are ignored.
    """
    pairs = store(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).alias("a"), F.col(b).alias("b"))
        .filter("a is not null and b is not null and u > v").select("u", "v").distinct())
    state = None
    while True:
        pairs = store(_star(_star(pairs, True), False))
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = pairs.select(F.col("v").alias("u"), "v").distinct()
    return pairs.unionByName(roots).toDF("node", "component")
