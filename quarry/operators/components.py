"""Connected components of a link table, by randomised contraction.

In each round every node joins the neighbour (or itself) with the smallest
hash, and links are redrawn between the chosen nodes. The hash changes every
round, so a constant share of the nodes disappears each time whatever the
shape of the graph: a chain of n links takes O(log n) rounds. Only aggregates
that combine before the shuffle and joins against one row per node are used,
so a node with very many links never gathers in one task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(id, component)`` for every node with a link to another node.

    ``component`` is the smallest id that can be reached. Links may repeat and
    may be given in either direction; links from a node to itself or with a
    null end are ignored, so an empty result means that nothing is linked.
    """
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    links = stored(links.union(links.select("b", "a")).distinct(), "links")
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        seed = F.lit(len(rounds))
        chosen = (links.groupBy("a").agg(F.min(F.struct(F.xxhash64(seed, "b").alias("h"), F.col("b").alias("to")))
                                         .alias("m"))
                  .select("a", F.least("m", F.struct(F.xxhash64(seed, "a").alias("h"), F.col("a").alias("to")))["to"]
                          .alias("to")))
        chosen = stored(chosen, "chosen")
        rounds.append(chosen)
        left = chosen.select("a", F.col("to").alias("x"))
        right = chosen.select(F.col("a").alias("b"), F.col("to").alias("y"))
        links = stored(links.join(left, "a").join(right, "b").where("x <> y")
                       .select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    final = rounds.pop()
    while rounds:
        later = final.select(F.col("a").alias("to"), F.col("to").alias("end"))
        final = rounds.pop().join(later, "to", "left").select("a", F.coalesce("end", "to").alias("to"))
    final = stored(final, "ends")
    smallest = final.groupBy("to").agg(F.min("a").alias("component"))
    return final.join(smallest, "to").select(F.col("a").alias("id"), "component")
