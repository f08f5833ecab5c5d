"""Shards of equal size by a consistent-hash ring with bounded loads.

Every shard has many virtual nodes on a ring. A document's id is hashed to a point of the
ring and belongs to the shard of the next node. A shard that is full takes no more: what
overflows goes on clockwise to the next shard with room. All shards together have room for
exactly all documents, so their row counts differ by one at most. When documents or a shard
are added, most documents stay where they are.

Where a document overflows depends only on how many share its point. The documents are
counted per point, the ring is filled with these counts (a table of ``POINTS`` rows,
whatever the size of the corpus), and each document finds its shard by its rank at its point.
The same rank gives it a slot in the shard.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import stored

N_SHARDS = 16
N_NODES = 128
POINTS = 1 << 16


def ring(spark: SparkSession, n_shards: int, n_nodes: int = N_NODES) -> DataFrame:
    """``(point, shards)``: all shards in the order in which their next nodes follow clockwise.

    A node's place depends on its shard and number alone, so it stays when other shards come or go.
    """
    nodes = (spark.range(n_shards * n_nodes)
             .select((F.col("id") % n_shards).alias("shard"), F.floor(F.col("id") / n_shards).alias("node"))
             .groupBy(F.pmod(F.xxhash64("shard", "node"), F.lit(POINTS)).alias("point"))
             .agg(F.collect_set("shard").alias("here")))
    ahead = Window.orderBy(F.desc("point")).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def next_node(shard: int) -> Column:
        place = F.when(F.array_contains("here", F.lit(shard).cast("long")), F.col("point"))
        return F.coalesce(F.min(place).over(ahead), F.min(place).over(Window.partitionBy()) + POINTS)

    order = F.array_sort(F.array(*[F.struct(next_node(k).alias("at"), F.lit(k).alias("shard")) for k in range(n_shards)]))
    return (spark.range(POINTS).select(F.col("id").alias("point")).join(nodes, "point", "left")
            .select("point", F.transform(order, lambda s: s["shard"]).alias("shards")))


def filled(counts: DataFrame, n_shards: int) -> DataFrame:
    """``(point, shard, first, n, slot)``: from rank ``first`` on, ``n`` documents of a point go to a shard, from ``slot`` on.

    ``counts`` has (point, n, shards). In each round all documents without a place ask the next shard
    that has room. It takes them by a fixed order of the points until it is full. Each round ends the
    search for all or fills another shard, so there are ``n_shards`` rounds at most.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    most = [(total + n_shards - 1 - k) // n_shards for k in range(n_shards)]
    taken = [0] * n_shards
    earlier = Window.partitionBy("shard").orderBy(F.xxhash64("point"), "point").rowsBetween(Window.unboundedPreceding, -1)
    waiting, parts = counts.withColumn("first", F.lit(0).cast("long")), []
    while not parts or sum(taken) < total:
        full = F.array(*[F.lit(n == m) for n, m in zip(taken, most)])
        before, limit = (F.get(F.array(*[F.lit(n).cast("long") for n in x]), F.col("shard")) for x in (taken, most))
        asking = waiting.withColumn("shard", F.get(F.filter("shards", lambda s: ~F.get(full, s)), F.lit(0)))
        slot = before + F.coalesce(F.sum("n").over(earlier), F.lit(0))
        asked = stored(asking.select("point", "shard", "first", "n", "shards", slot.alias("slot"),
                                     F.greatest(F.lit(0), F.least("n", limit - slot)).alias("fits")), "ring")
        parts.append(asked.where("fits > 0").select("point", "shard", "first", F.col("fits").alias("n"), "slot"))
        for shard, n in parts[-1].groupBy("shard").agg(F.sum("n")).collect():
            taken[shard] += n
        waiting = asked.where("fits < n").select("point", (F.col("n") - F.col("fits")).alias("n"), "shards",
                                                 (F.col("first") + F.col("fits")).alias("first"))
    return reduce(DataFrame.union, parts)


def assign_shards(rows: DataFrame, id_col: str = "doc_id", n_shards: int = N_SHARDS, n_nodes: int = N_NODES) -> DataFrame:
    """``rows`` with their ``shard`` (from 0) and ``slot``, a number within the shard without gaps.

    The id alone says where on the ring a row belongs. Null is an id like any other, and rows with
    one id share a point; they are taken in turn until their shard is full. The rows are read twice
    and sorted by point, so leave large columns out and join them back by id. An
    empty table gives an empty result. Columns named shard or slot are replaced.
    """
    own = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]).alias("row"),
                      F.pmod(F.xxhash64(F.col(id_col)), F.lit(POINTS)).alias("point"), F.col(id_col).alias("id"))
    counts = own.groupBy("point").agg(F.count("*").alias("n")).join(ring(rows.sparkSession, n_shards, n_nodes), "point")
    parts = filled(counts, n_shards)
    rank = F.row_number().over(Window.partitionBy("point").orderBy(F.xxhash64(F.lit(1), "id"), "id")) - 1
    return (own.withColumn("rank", rank).join(parts, "point").where("rank >= first and rank < first + n")
            .select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("slot") + F.col("rank") - F.col("first")).alias("slot")))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document; the shards' numbers of documents differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(stored(docs, "sizes")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
