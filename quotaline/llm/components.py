"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline.llm.staging import staged


def _contract(edges: DataFrame) -> DataFrame:
    """One round over edges (a, b) with a > b: skip to the next root, then join roots that share a node.

    Both steps aggregate a node's neighbours before the join, so a node with very
    many neighbours costs one row per task.
    """
    least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    jumped = (edges.join(least, F.col("b") == F.col("node"), "left")
              .select("a", F.coalesce("root", "b").alias("b")))
    least = jumped.groupBy("a").agg(F.min("b").alias("root"))
    others = jumped.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return least.select("a", F.col("root").alias("b")).union(others).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (a, b) to the smallest node it can reach.

    Returns (node, root) without the roots themselves; loops and null ends are
    ignored. Rounds go on until no edge changes, which takes few even for
    long chains, and only edges ever move between executors.
    """
    oriented = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, seen = staged(oriented.distinct(), "components"), None
    while True:
        state = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        current = staged(_contract(current), "components")
