"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; the component is named by its smallest node.

    Every node is linked again and again to the smallest node around it: first
    its larger neighbours, then its smaller ones, until each component is a
    star. Smallest neighbours are written out before the join that uses them,
    so that Spark can split the rows of a node with very many links. Links of a
    node to itself and null ends are ignored.
    """
    edges = (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    )
    seen = _fingerprint(edges)
    while seen[0]:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least")).checkpoint()
        larger = edges.select(F.col("low").alias("node"), F.col("high").alias("other")).join(least, "node")
        around = larger.select(F.col("other").alias("high"), F.col("least").alias("low")).distinct().checkpoint()
        least = around.groupBy("high").agg(F.min("low").alias("least")).checkpoint()
        smaller = around.join(least, "high").filter(F.col("low") != F.col("least")).select("low", "least")
        edges = smaller.union(least).toDF("high", "low").distinct().checkpoint()
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.toDF("node", "component").union(roots)
