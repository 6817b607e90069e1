"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.texts import saved


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it.

    With ``larger_only`` the neighbours above the node move (a large star),
    otherwise the node and its smaller neighbours do (a small star). Only
    minima are aggregated, so no neighbourhood is ever gathered in one task.
    """
    arcs = edges.select("a", "b")
    if larger_only:
        arcs = arcs.union(edges.select(F.col("b"), F.col("a")))
    least = arcs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    linked = arcs.join(least, "a")
    moved = linked.where("b > a") if larger_only else linked
    out = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger_only:
        out = out.union(least.select("a", F.col("low").alias("b")))
    return out.where("a > b").distinct()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` ``(a, b)``.

    ``component`` is the smallest node reachable. Self-links and nulls are
    ignored; an empty edge table gives an empty result. Each round is written
    under ``folder``; the number of rounds grows with the logarithm of the
    largest component.
    """
    ordered = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current = saved(ordered, f"{folder}/round-0")
    mark, turn = None, 0
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct()
            )
        mark, turn = now, turn + 1
        current = saved(_stars(_stars(current, True), False), f"{folder}/round-{turn}")
