"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def component_roots(edges: DataFrame) -> DataFrame:
    """``(a, b)``: every node ``a`` that has an edge in ``edges`` (a, b) and is
    not the smallest of its component, with that smallest node ``b``.

    Stars are pulled tighter in turns: every node hangs its larger neighbours,
    then its smaller ones, on the smallest node it sees. The number of turns
    grows with the logarithm of the longest path, and the number of edges
    never does. Each turn is checkpointed.
    """
    edges = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .filter("a != b").distinct().checkpoint())
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("root"))
        hung = large.join(lower, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("root").alias("b")),
            F.struct(F.col("a"), F.col("root").alias("b")))).alias("e")).select("e.*")
        edges = hung.filter("a != b").distinct().checkpoint()
    return edges
