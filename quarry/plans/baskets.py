"""What goes together: products wanted by the same users, and parts ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.topk import top_k_per_group
from quarry.plans.events import _user_events, _with_clean, product_id
from quarry.session import stored
from quarry.sources.tables import Tables

#: Users who want more products than this (bots, mostly) don't form pairs of products one by one.
MANY_PRODUCTS = 500


# ---------------------------------------------------------------- recommendations

def similar_products(wanted: DataFrame, k: int = 10, many: int = MANY_PRODUCTS) -> DataFrame:
    """Per product the ``k`` others with the largest share of common users, from distinct (user_id, product_id).

    Users with up to ``many`` products give the pairs of their products. Users with more
    would give pairs without end. Products are grouped by which of these heavy users want them.
    Beside pairs that lighter users give as well, only the ``k`` least wanted products of another group
    can be among the best of a product, as all of that group share the same heavy users with it.
    """
    wanted = stored(wanted, "wanted")
    busy = wanted.groupBy("user_id").count().where(F.col("count") > many).select("user_id")
    light = wanted.join(busy, "user_id", "left_anti")
    pairs = (light.select("user_id", F.col("product_id").alias("a")).join(light.select("user_id", F.col("product_id").alias("b")), "user_id")
             .where("a < b").groupBy("a", "b").agg(F.count("*").alias("n_light")))

    heavy = wanted.join(busy, "user_id").groupBy("product_id").agg(F.array_sort(F.collect_set("user_id")).alias("heavy"))
    products = stored(wanted.groupBy("product_id").agg(F.count("*").alias("n_users")).join(heavy, "product_id", "left")
                      .withColumn("heavy", F.coalesce("heavy", F.array().cast("array<bigint>"))), "products")
    marked = products.where(F.size("heavy") > 0)
    least = top_k_per_group(marked, ["heavy"], [F.asc("n_users"), F.asc("product_id")], k + 1, salt_col="product_id")
    groups = stored(marked.select("heavy", F.explode("heavy").alias("user_id")).distinct(), "groups")
    meeting = (groups.withColumnRenamed("heavy", "own").join(groups.withColumnRenamed("heavy", "other"), "user_id")
               .select("own", "other").distinct())
    by_heavy = (marked.select(F.col("heavy").alias("own"), F.col("product_id").alias("x"))
                .join(meeting, "own").join(least.select(F.col("heavy").alias("other"), F.col("product_id").alias("y")), "other")
                .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())

    sides = [products.select(F.col("product_id").alias(s), F.struct("n_users", "heavy").alias(f"p{s}")) for s in "ab"]
    both = F.coalesce("n_light", F.lit(0)) + F.size(F.array_intersect("pa.heavy", "pb.heavy"))
    scored = (pairs.join(by_heavy, ["a", "b"], "full").join(sides[0], "a").join(sides[1], "b")
              .select("a", "b", both.cast("bigint").alias("n_both"), (F.col("pa.n_users") + F.col("pb.n_users")).alias("n_sum"))
              .withColumn("similarity", F.col("n_both") / (F.col("n_sum") - F.col("n_both"))))
    directed = scored.select(F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("rec_product_id")),
                                               F.struct(F.col("b").alias("product_id"), F.col("a").alias("rec_product_id")))).alias("p"),
                             "n_both", "similarity").select("p.*", "n_both", "similarity")
    return (top_k_per_group(directed, ["product_id"], [F.desc("similarity"), F.desc("n_both"), F.asc("rec_product_id")], k,
                            salt_col="rec_product_id")
            .select("product_id", "rank", "rec_product_id", "n_both", "similarity"))


def product_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten products most often wanted by the same users, for each product put into a cart or bought."""
    wanted = (_user_events(spark, base_dir).where(F.col("event_type").isin("add_to_cart", "purchase"))
              .select("user_id", product_id().alias("product_id")).where("product_id is not null").distinct())
    return similar_products(wanted)


PRODUCT_RECOMMENDATIONS_SQL = _with_clean("""
, wanted AS (
  SELECT DISTINCT user_id, CAST(json_extract(try_cast(props AS JSON), '$.product_id') AS BIGINT) AS p FROM uev
  WHERE event_type IN ('add_to_cart', 'purchase')
    AND json_type(try_cast(props AS JSON), '$.product_id') IN ('UBIGINT', 'BIGINT')),
sizes AS (SELECT p, count(*) AS n FROM wanted GROUP BY p),
pairs AS (SELECT a.p AS a, b.p AS b, count(*) AS n_both FROM wanted a JOIN wanted b ON a.user_id = b.user_id AND a.p <> b.p GROUP BY ALL),
scored AS (SELECT a, b, n_both, n_both / (x.n + y.n - n_both) AS similarity FROM pairs JOIN sizes x ON x.p = a JOIN sizes y ON y.p = b)
SELECT a AS product_id, CAST(row_number() OVER (PARTITION BY a ORDER BY similarity DESC, n_both DESC, b) AS INTEGER) AS rank,
       b AS rec_product_id, n_both, similarity
FROM scored QUALIFY rank <= 10""")


# ---------------------------------------------------------------- bundles

def bundles(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Sets of two or more items that at least ``min_orders`` orders contain, from distinct (order, item).

    Sets grow by one item at a time, in ascending order, and only where they occur: an order that holds a frequent set
    is joined with its own later items. Every part of a frequent set is frequent, so orders
    drop out as soon as none of their sets is.
    """
    often = lines.groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") >= min_orders).select("item")
    items = stored(lines.join(often, "item"), "items")
    held = items.select("order", F.array("item").alias("parts"))
    found = []
    while True:
        grown = (held.join(items, "order").where(F.col("item") > F.element_at("parts", -1))
                 .select("order", F.concat("parts", F.array("item")).alias("parts")))
        grown = stored(grown, "grown")
        frequent = stored(grown.groupBy("parts").agg(F.count("*").alias("n_orders")).where(F.col("n_orders") >= min_orders), "bundles")
        found.append(frequent)
        if frequent.isEmpty():
            break
        held = grown.join(frequent.select("parts"), "parts")
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def order_part_bundles(spark: SparkSession, base_dir: str, min_orders: int = 2) -> DataFrame:
    """Sets of parts that several orders have in common, whatever else these orders contain."""
    lines = Tables(spark, base_dir).lineitem.select(F.col("l_orderkey").alias("order"), F.col("l_partkey").cast("bigint").alias("item"))
    return bundles(lines.where("item is not null").distinct(), min_orders)


ORDER_PART_BUNDLES_SQL = """
WITH RECURSIVE items AS (SELECT DISTINCT l_orderkey AS o, CAST(l_partkey AS BIGINT) AS p FROM lineitem WHERE l_partkey IS NOT NULL),
sets AS (
  SELECT o, [p] AS parts FROM items
  UNION ALL
  SELECT s.o, list_append(s.parts, i.p) FROM sets s JOIN items i ON i.o = s.o AND i.p > s.parts[len(s.parts)])
SELECT parts, count(*) AS n_orders FROM sets WHERE len(parts) > 1 GROUP BY parts HAVING count(*) >= 2"""
