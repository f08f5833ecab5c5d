"""Strongly connected components of a directed link table.

Two nodes belong together if each can be reached from the other. The graph shrinks first:

* A node that nothing leads to, or that leads nowhere, is alone.
* A node with a single way out is bypassed: what led to it now leads to where it leads. The same goes for a
  single way in. A hash decides which neighbours go in one round, so a cycle or chain of n nodes takes O(log n) rounds.

In the rest, every node learns the smallest node that reaches it. Those that also reach that
node are its component; what remains is searched again. Bypassed nodes join a component
afterwards, if it leads back to them. All steps are joins and aggregates that combine before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stored


def turned(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("b").alias("a"), F.col("a").alias("b"))


def trimmed(edges: DataFrame) -> DataFrame:
    """Edges between nodes that can be left and reached."""
    return (edges.join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
            .join(edges.select(F.col("a").alias("b")).distinct(), "b", "left_semi").select("a", "b"))


def bypassed(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame] | None:
    """The edges without some nodes that have one way out, and ``(u, v, w)`` for each u -> v -> w through such a node.

    None if there is no such node. No two neighbours go at once.
    """
    single = stored(edges.groupBy("a").agg(F.count("*").alias("n"), F.min("b").alias("w")).where("n = 1")
                    .select(F.col("a").alias("v"), "w"), "single")
    if single.isEmpty():
        return None

    def side(node: str):
        return F.xxhash64(F.lit(seed), node).bitwiseAND(1)

    gone = single.where((side("v") == 1) & (side("w") == 0))
    through = stored(edges.join(gone, edges.b == gone.v).select(F.col("a").alias("u"), "v", "w"), "through")
    kept = edges.join(gone, edges.b == gone.v, "left_anti").join(gone, edges.a == gone.v, "left_anti")
    return kept.union(through.select("u", "w")).where("a <> b").distinct(), through


def core_components(edges: DataFrame) -> DataFrame:
    """``(id, ring)`` of the nodes that reach the smallest node that reaches them."""
    seen = stored(edges.select(F.col("a").alias("id")).union(edges.select("b")).distinct().withColumn("least", F.col("id")), "seen")
    while True:
        via = (edges.join(seen.withColumnRenamed("id", "a"), "a").groupBy(F.col("b").alias("id")).agg(F.min("least").alias("new")))
        after = stored(seen.join(via, "id", "left").select("id", F.least("least", "new").alias("least"),
                                                           (F.col("new") < F.col("least")).alias("moved")), "seen")
        seen = after.drop("moved")
        if after.where("moved").isEmpty():
            break
    inner = edges.join(seen.withColumnRenamed("id", "a"), "a").join(
        seen.select(F.col("id").alias("b"), F.col("least").alias("other")), "b").where("least = other").select("a", "b")
    inner = stored(inner, "inner")
    found = stored(seen.where("id = least"), "found")
    new = found
    while not new.isEmpty():
        before = inner.join(new.select(F.col("id").alias("b"), "least"), "b").select(F.col("a").alias("id"), "least").distinct()
        new = stored(before.join(found, "id", "left_anti"), "found")
        found = stored(found.union(new), "found")
    return found.withColumnRenamed("least", "ring")


def strongly_connected(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(id, ring)`` for every node with an edge to another node; ``ring`` is the smallest id in its component.

    Edges may repeat; edges from a node to itself or with a null end are ignored.
    """
    edges = stored(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct(), "edges")
    nodes = edges.select(F.col("a").alias("id")).union(edges.select("b")).distinct()
    rings = edges.select(F.col("a").alias("id"), F.col("a").alias("ring")).where("false")
    ways: list[DataFrame] = []
    left, idle = stored(trimmed(edges), "edges"), 0
    while not left.isEmpty():
        step = bypassed(left, len(ways)) if idle < 2 else None
        if step:
            ways.append(step[1])
            left, idle = stored(turned(trimmed(step[0])), "edges"), 0
        elif idle < 2:
            left, idle = turned(left), idle + 1
        else:
            found = core_components(left)
            rings = stored(rings.union(found), "rings")
            rest = left.join(found, left.a == found.id, "left_anti").join(found, left.b == found.id, "left_anti")
            left, idle = stored(trimmed(rest), "edges"), 0
    for through in reversed(ways):
        of = [rings.select(F.col("id").alias(k), F.col("ring").alias(f"ring_{k}")) for k in "uw"]
        back = through.join(of[0], "u", "left").join(of[1], "w", "left").select(
            F.col("v").alias("id"), F.coalesce("ring_w", "w").alias("ring"), F.coalesce("ring_u", "u").alias("from"))
        rings = stored(rings.union(back.where("from = ring").select("id", "ring").distinct()), "rings")
    # A component that began with one node is named after it, though that node itself isn't listed.
    named = nodes.join(rings, "id", "left").select("id", F.coalesce("ring", "id").alias("ring"))
    return named.join(named.groupBy("ring").agg(F.min("id").alias("first")), "ring").select("id", F.col("first").alias("ring"))
