"""Relational jobs over the order star schema (lineitem, orders, customer, part,
nation, region).

Design notes that hold for every job here:

* Money is summed exactly: prices are cast to DECIMAL(12,2) and discounts to
  DECIMAL(4,2) before multiplying, so results do not depend on the order in
  which partial sums meet after a shuffle.
* nation and region have a fixed number of rows at every scale, so they are
  broadcast explicitly; customer, orders and lineitem grow with the data and
  are left to shuffle joins (AQE may still convert a small side at runtime).
* Line items are pre-aggregated per order before they meet orders; the
  aggregate and the join share the same hash partitioning on the order key,
  so the big table is shuffled exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.topk import top_k_per_group
from quarry.sources.tables import Tables

# Exact revenue expression: price at 2 and discount at 2 decimal places.
def _revenue_expr() -> F.Column:
    price = F.col("l_extendedprice").cast("decimal(12,2)")
    disc = F.col("l_discount").cast("decimal(4,2)")
    return price * (F.lit(1).cast("decimal(1,0)") - disc)


def _date_range(col: str, start: str, end: str) -> F.Column:
    return (F.col(col) >= F.lit(start).cast("timestamp_ntz")) & (F.col(col) < F.lit(end).cast("timestamp_ntz"))


def _order_geo(orders: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """orders -> customer -> nation -> region, inner, with the fixed-size dimensions broadcast."""
    geo = F.broadcast(nation.join(F.broadcast(region), F.col("n_regionkey") == F.col("r_regionkey")))
    return (orders.join(customer, F.col("o_custkey") == F.col("c_custkey"))
            .join(geo, F.col("c_nationkey") == F.col("n_nationkey")))


def _lines_per_order(lineitem: DataFrame) -> DataFrame:
    """Line count and exact revenue per order key (map-side combined)."""
    return (lineitem.where(F.col("l_orderkey").isNotNull())
            .groupBy("l_orderkey")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum(_revenue_expr()).alias("revenue")))


# ---------------------------------------------------------------- revenue

def revenue_by_region(lineitem: DataFrame, orders: DataFrame, customer: DataFrame,
                      nation: DataFrame, region: DataFrame,
                      start: str = "1996-01-01", end: str = "1997-01-01") -> DataFrame:
    """Revenue and line count per region for orders placed in [start, end)."""
    o = orders.where(_date_range("o_orderdate", start, end)).select("o_orderkey", "o_custkey")
    geo = _order_geo(o, customer.select("c_custkey", "c_nationkey"),
                     nation.select("n_nationkey", "n_regionkey"), region.select("r_regionkey", "r_name"))
    lines = lineitem.select("l_orderkey", _revenue_expr().alias("revenue"))
    return (lines.join(geo, F.col("l_orderkey") == F.col("o_orderkey"))
            .groupBy("r_name")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("revenue").cast("double").alias("revenue")))


def region_revenue_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue_by_region(t.lineitem, t.orders, t.customer, t.nation, t.region)


REGION_REVENUE_REPORT_SQL = """
SELECT r_name, count(*) AS n_lines,
       CAST(sum(CAST(l_extendedprice AS DECIMAL(12,2)) * (1 - CAST(l_discount AS DECIMAL(4,2)))) AS DOUBLE) AS revenue
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
WHERE o_orderdate >= TIMESTAMP '1996-01-01' AND o_orderdate < TIMESTAMP '1997-01-01'
GROUP BY r_name
"""


def revenue_with_grouping_sets(lineitem: DataFrame, orders: DataFrame, customer: DataFrame,
                               nation: DataFrame, region: DataFrame) -> DataFrame:
    """Revenue by (region, nation), (region), (segment) and grand total in one result.

    The join is first reduced to its finest grain (region, nation, segment);
    the grouping-set expansion then runs over that small aggregate rather than
    over every line item.
    """
    per_order = _lines_per_order(lineitem.select("l_orderkey", "l_extendedprice", "l_discount"))
    geo = _order_geo(orders.select("o_orderkey", "o_custkey"),
                     customer.select("c_custkey", "c_nationkey", "c_mktsegment"),
                     nation.select("n_nationkey", "n_name", "n_regionkey"),
                     region.select("r_regionkey", "r_name"))
    fine = (per_order.join(geo, F.col("l_orderkey") == F.col("o_orderkey"))
            .groupBy("r_name", "n_name", "c_mktsegment")
            .agg(F.sum("n_lines").alias("n_lines"), F.sum("revenue").alias("revenue")))
    spark = fine.sparkSession
    return spark.sql(
        """
        SELECT CAST(grouping_id(r_name, n_name, c_mktsegment) AS INT) AS level,
               r_name, n_name, c_mktsegment,
               CAST(sum(n_lines) AS BIGINT) AS n_lines,
               CAST(sum(revenue) AS DOUBLE) AS revenue
        FROM {fine}
        GROUP BY GROUPING SETS ((r_name, n_name), (r_name), (c_mktsegment), ())
        """, fine=fine)


def revenue_grouping_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue_with_grouping_sets(t.lineitem, t.orders, t.customer, t.nation, t.region)


REVENUE_GROUPING_SETS_SQL = """
SELECT CAST(grouping_id(r_name, n_name, c_mktsegment) AS INTEGER) AS level,
       r_name, n_name, c_mktsegment, count(*) AS n_lines,
       CAST(sum(CAST(l_extendedprice AS DECIMAL(12,2)) * (1 - CAST(l_discount AS DECIMAL(4,2)))) AS DOUBLE) AS revenue
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
GROUP BY GROUPING SETS ((r_name, n_name), (r_name), (c_mktsegment), ())
"""


# ---------------------------------------------------------------- scans and filters

def lineitem_slice(lineitem: DataFrame, start: str = "1996-01-01", end: str = "1996-04-01",
                   max_qty: float = 24.0) -> DataFrame:
    """Selected columns of line items shipped in [start, end) with quantity below max_qty."""
    return (lineitem.select("l_orderkey", "l_linenumber", "l_quantity", "l_extendedprice",
                            "l_discount", "l_shipdate")
            .where(_date_range("l_shipdate", start, end) & (F.col("l_quantity") < max_qty)))


def lineitem_scan_select(spark: SparkSession, base_dir: str) -> DataFrame:
    return lineitem_slice(Tables(spark, base_dir).lineitem)


LINEITEM_SCAN_SELECT_SQL = """
SELECT l_orderkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_shipdate
FROM lineitem
WHERE l_shipdate >= TIMESTAMP '1996-01-01' AND l_shipdate < TIMESTAMP '1996-04-01' AND l_quantity < 24
"""


def lineitem_derived(lineitem: DataFrame) -> DataFrame:
    """Derived prices and a size class for line items passing list, range and null predicates."""
    disc_price = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    q = F.col("l_quantity")
    return (lineitem
            .where(F.col("l_returnflag").isin("A", "R")
                   & F.col("l_discount").between(0.05, 0.07)
                   & q.isNotNull())
            .select("l_orderkey", "l_linenumber",
                    disc_price.alias("disc_price"),
                    (disc_price * (1 + F.col("l_tax"))).alias("charge"),
                    F.when(q < 10, "small").when(q < 30, "medium").otherwise("large").alias("size_class")))


def lineitem_derived_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return lineitem_derived(Tables(spark, base_dir).lineitem)


LINEITEM_DERIVED_FILTER_SQL = """
SELECT l_orderkey, l_linenumber,
       l_extendedprice * (1 - l_discount) AS disc_price,
       l_extendedprice * (1 - l_discount) * (1 + l_tax) AS charge,
       CASE WHEN l_quantity < 10 THEN 'small' WHEN l_quantity < 30 THEN 'medium' ELSE 'large' END AS size_class
FROM lineitem
WHERE l_returnflag IN ('A', 'R') AND l_discount BETWEEN 0.05 AND 0.07 AND l_quantity IS NOT NULL
"""


# ---------------------------------------------------------------- subqueries and joins

def above_customer_average(orders: DataFrame) -> DataFrame:
    """Orders priced strictly above their customer's mean order price.

    An aggregate joined back (rather than a window over each customer) keeps
    a very large customer from landing whole in one task: the mean is
    combined map-side and AQE can split a skewed join partition. Sums and the
    comparison are decimal, so equal prices are never above their own mean.
    """
    o = orders.select("o_orderkey", "o_custkey", "o_totalprice").where(
        F.col("o_custkey").isNotNull() & F.col("o_totalprice").isNotNull())
    exact = F.col("o_totalprice").cast("decimal(24,6)")
    avg = (o.groupBy("o_custkey").agg(F.sum(exact).alias("total"), F.count(F.lit(1)).alias("n"))
           .withColumn("cust_avg", F.col("total").cast("double") / F.col("n")))
    return (o.join(avg, "o_custkey")
            .where(exact * F.col("n") > F.col("total"))
            .select("o_orderkey", "o_custkey", "o_totalprice", "cust_avg"))


def orders_above_customer_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    return above_customer_average(Tables(spark, base_dir).orders)


ORDERS_ABOVE_CUSTOMER_AVG_SQL = """
SELECT o_orderkey, o_custkey, o_totalprice, cust_avg
FROM (SELECT *, avg(o_totalprice) OVER (PARTITION BY o_custkey) AS cust_avg
      FROM orders WHERE o_custkey IS NOT NULL AND o_totalprice IS NOT NULL)
WHERE o_totalprice > cust_avg
"""


def enrich_orders(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Every order with its customer's name, segment and nation (nulls when unmatched)."""
    cust = (customer.select("c_custkey", "c_name", "c_mktsegment", "c_nationkey")
            .join(F.broadcast(nation.select("n_nationkey", "n_name")),
                  F.col("c_nationkey") == F.col("n_nationkey"), "left"))
    return (orders.select("o_orderkey", "o_orderdate", "o_totalprice", "o_custkey")
            .join(cust, F.col("o_custkey") == F.col("c_custkey"), "left")
            .select("o_orderkey", "o_orderdate", "o_totalprice", "c_name", "c_mktsegment", "n_name"))


def orders_enriched_nation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return enrich_orders(t.orders, t.customer, t.nation)


ORDERS_ENRICHED_NATION_SQL = """
SELECT o_orderkey, o_orderdate, o_totalprice, c_name, c_mktsegment, n_name
FROM orders LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN nation ON c_nationkey = n_nationkey
"""


def outer_match(orders: DataFrame, lineitem: DataFrame, start: str = "1997-01-01",
                end: str = "1998-01-01") -> DataFrame:
    """Full outer join of orders placed and lines shipped in [start, end), labelled by side."""
    o = (orders.where(_date_range("o_orderdate", start, end))
         .select("o_orderkey", "o_orderdate", F.lit(True).alias("_o")))
    li = (lineitem.where(_date_range("l_shipdate", start, end))
          .select("l_orderkey", "l_linenumber", "l_shipdate", F.lit(True).alias("_l")))
    j = o.join(li, F.col("o_orderkey") == F.col("l_orderkey"), "full")
    side = (F.when(F.col("_o").isNotNull() & F.col("_l").isNotNull(), "both")
            .when(F.col("_o").isNotNull(), "order_only").otherwise("line_only"))
    return j.select("o_orderkey", "o_orderdate", "l_orderkey", "l_linenumber", "l_shipdate", side.alias("side"))


def orders_lineitem_outer_match(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return outer_match(t.orders, t.lineitem)


ORDERS_LINEITEM_OUTER_MATCH_SQL = """
WITH o AS (SELECT o_orderkey, o_orderdate FROM orders
           WHERE o_orderdate >= TIMESTAMP '1997-01-01' AND o_orderdate < TIMESTAMP '1998-01-01'),
     l AS (SELECT l_orderkey, l_linenumber, l_shipdate FROM lineitem
           WHERE l_shipdate >= TIMESTAMP '1997-01-01' AND l_shipdate < TIMESTAMP '1998-01-01')
SELECT o.o_orderkey, o.o_orderdate, l.l_orderkey, l.l_linenumber, l.l_shipdate,
       CASE WHEN o.o_orderkey IS NOT NULL AND l.l_orderkey IS NOT NULL THEN 'both'
            WHEN o.o_orderkey IS NOT NULL THEN 'order_only' ELSE 'line_only' END AS side
FROM o FULL OUTER JOIN l ON o.o_orderkey = l.l_orderkey
"""


def orders_line_presence(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Each order with has_lines; an EXISTS subquery, planned as an existence join."""
    spark = orders.sparkSession
    return spark.sql(
        """
        SELECT o.o_orderkey,
               EXISTS (SELECT 1 FROM {lineitem} l WHERE l.l_orderkey = o.o_orderkey) AS has_lines
        FROM {orders} o
        """, orders=orders.select("o_orderkey"), lineitem=lineitem.select("l_orderkey"))


def orders_with_without_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return orders_line_presence(t.orders, t.lineitem)


ORDERS_WITH_WITHOUT_LINES_SQL = """
SELECT o_orderkey, EXISTS (SELECT 1 FROM lineitem WHERE l_orderkey = o_orderkey) AS has_lines FROM orders
"""


# ---------------------------------------------------------------- windows, sorts, top-k

def rank_orders_in_customer(orders: DataFrame) -> DataFrame:
    """row_number / rank / dense_rank / NTILE(4) of each customer's orders by price."""
    by_price = F.col("o_totalprice").desc_nulls_last()
    w_total = Window.partitionBy("o_custkey").orderBy(by_price, F.col("o_orderkey").asc())
    w_price = Window.partitionBy("o_custkey").orderBy(by_price)
    return (orders.where(F.col("o_custkey").isNotNull())
            .select("o_orderkey", "o_custkey", "o_totalprice",
                    F.row_number().over(w_total).alias("rn"),
                    F.rank().over(w_price).alias("rnk"),
                    F.dense_rank().over(w_price).alias("drnk"),
                    F.ntile(4).over(w_total).alias("quartile")))


def order_rank_in_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return rank_orders_in_customer(Tables(spark, base_dir).orders)


ORDER_RANK_IN_CUSTOMER_SQL = """
SELECT o_orderkey, o_custkey, o_totalprice,
  CAST(row_number() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC NULLS LAST, o_orderkey) AS INTEGER) AS rn,
  CAST(rank() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC NULLS LAST) AS INTEGER) AS rnk,
  CAST(dense_rank() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC NULLS LAST) AS INTEGER) AS drnk,
  CAST(ntile(4) OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC NULLS LAST, o_orderkey) AS INTEGER) AS quartile
FROM orders WHERE o_custkey IS NOT NULL
"""


def orders_page(orders: DataFrame, page: int = 3, page_size: int = 20) -> DataFrame:
    """One page of orders by descending price.

    ``orderBy().limit(n)`` plans as a per-partition top-n followed by a
    merge of at most n rows per partition, so no full sort of the table runs;
    positions are then numbered over those n rows only.
    """
    n = page * page_size
    order = [F.col("o_totalprice").desc_nulls_last(), F.col("o_orderkey").asc()]
    top = orders.select("o_orderkey", "o_totalprice").orderBy(*order).limit(n)
    pos = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return (top.select(pos.alias("position"), "o_orderkey", "o_totalprice")
            .where(F.col("position") > n - page_size))


def largest_orders_page(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders_page(Tables(spark, base_dir).orders)


LARGEST_ORDERS_PAGE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY o_totalprice DESC NULLS LAST, o_orderkey) AS position, o_orderkey, o_totalprice
  FROM orders) WHERE position BETWEEN 41 AND 60
"""


def top_customers_by_nation(orders: DataFrame, customer: DataFrame, nation: DataFrame, k: int = 3) -> DataFrame:
    """The k customers with the highest total order value in each nation."""
    spent = (orders.where(F.col("o_totalprice").isNotNull() & F.col("o_custkey").isNotNull())
             .groupBy("o_custkey").agg(F.sum("o_totalprice").alias("total_spent")))
    cust = (customer.select("c_custkey", "c_name", "c_nationkey")
            .join(F.broadcast(nation.select("n_nationkey", "n_name")), F.col("c_nationkey") == F.col("n_nationkey")))
    ranked = top_k_per_group(
        spent.join(cust, F.col("o_custkey") == F.col("c_custkey")),
        group_cols=["n_nationkey"], order=[F.col("total_spent").desc(), F.col("c_custkey").asc()],
        k=k, rank_col="rank_in_nation", salt_col="c_custkey")
    return ranked.select("n_name", "c_custkey", "c_name", "total_spent", "rank_in_nation")


def top_customers_per_nation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return top_customers_by_nation(t.orders, t.customer, t.nation)


TOP_CUSTOMERS_PER_NATION_SQL = """
SELECT n_name, c_custkey, c_name, total_spent, CAST(rank_in_nation AS INTEGER) AS rank_in_nation FROM (
  SELECT n_name, c_custkey, c_name, total_spent,
         row_number() OVER (PARTITION BY n_nationkey ORDER BY total_spent DESC, c_custkey) AS rank_in_nation
  FROM (SELECT o_custkey, sum(o_totalprice) AS total_spent FROM orders
        WHERE o_totalprice IS NOT NULL GROUP BY o_custkey) s
  JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey)
WHERE rank_in_nation <= 3
"""


def running_totals(orders: DataFrame) -> DataFrame:
    """Running, 3-order trailing and 90-day trailing spend per customer at each order."""
    micros = F.unix_micros(F.col("o_orderdate").cast("timestamp"))
    o = (orders.where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
         .select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice", micros.alias("_t")))
    w = Window.partitionBy("o_custkey").orderBy("o_orderdate", "o_orderkey")
    w90 = Window.partitionBy("o_custkey").orderBy("_t").rangeBetween(-(90 * 86_400_000_000 - 1), 0)
    return o.select(
        "o_orderkey", "o_custkey", "o_orderdate",
        F.sum("o_totalprice").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_total"),
        F.sum("o_totalprice").over(w.rowsBetween(-2, 0)).alias("trailing_3"),
        F.sum("o_totalprice").over(w90).alias("trailing_90d"))


def running_trailing_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_totals(Tables(spark, base_dir).orders)


RUNNING_TRAILING_TOTALS_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate,
  sum(o_totalprice) OVER (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
  sum(o_totalprice) OVER (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS trailing_3,
  (SELECT sum(o2.o_totalprice) FROM orders o2 WHERE o2.o_custkey = o.o_custkey
     AND o2.o_orderdate > o.o_orderdate - INTERVAL 90 DAY AND o2.o_orderdate <= o.o_orderdate) AS trailing_90d
FROM orders o WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
"""


# ---------------------------------------------------------------- set operations

SET_OPS = ("union", "intersect", "except", "union_all", "intersect_all", "except_all")


def cohort_set_ops(orders: DataFrame, year_a: int = 1996, year_b: int = 1997) -> DataFrame:
    """Customers of year A versus year B under the six SQL set operations.

    All six results follow from each key's multiplicity in A and in B, so one
    aggregation (one shuffle, combined map-side) replaces six set operators.
    A null key groups like any other value, as SQL set operations treat it.
    """
    yr = F.year("o_orderdate")
    counts = (orders.where(yr.isin(year_a, year_b))
              .groupBy("o_custkey")
              .agg(F.count_if(yr == year_a).alias("a"), F.count_if(yr == year_b).alias("b")))
    a, b = F.col("a"), F.col("b")
    one = F.lit(1).cast("bigint")
    zero = F.lit(0).cast("bigint")
    ops = F.array(*[F.struct(F.lit(name).alias("op"), n.alias("n")) for name, n in [
        ("union", one),
        ("intersect", F.when((a > 0) & (b > 0), one).otherwise(zero)),
        ("except", F.when((a > 0) & (b == 0), one).otherwise(zero)),
        ("union_all", a + b),
        ("intersect_all", F.least(a, b)),
        ("except_all", F.greatest(a - b, zero)),
    ]])
    return (counts.select("o_custkey", F.inline(ops))
            .where(F.col("n") > 0)
            .select("op", "o_custkey", "n"))


def customer_cohort_set_ops(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort_set_ops(Tables(spark, base_dir).orders)


CUSTOMER_COHORT_SET_OPS_SQL = """
WITH a AS (SELECT o_custkey FROM orders WHERE year(o_orderdate) = 1996),
     b AS (SELECT o_custkey FROM orders WHERE year(o_orderdate) = 1997)
SELECT 'union' AS op, o_custkey, 1::BIGINT AS n FROM (SELECT * FROM a UNION SELECT * FROM b)
UNION ALL SELECT 'intersect', o_custkey, 1 FROM (SELECT * FROM a INTERSECT SELECT * FROM b)
UNION ALL SELECT 'except', o_custkey, 1 FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL SELECT 'union_all', o_custkey, count(*) FROM (SELECT * FROM a UNION ALL SELECT * FROM b) GROUP BY o_custkey
UNION ALL SELECT 'intersect_all', o_custkey, count(*) FROM (SELECT * FROM a INTERSECT ALL SELECT * FROM b) GROUP BY o_custkey
UNION ALL SELECT 'except_all', o_custkey, count(*) FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b) GROUP BY o_custkey
"""


# ---------------------------------------------------------------- scalar functions

def normalize_part_names(part: DataFrame) -> DataFrame:
    """Lower-cased, space-collapsed part names, their words and the brand number."""
    norm = F.trim(F.regexp_replace(F.lower(F.col("p_name")), r"(?U)\s+", " "))
    words = F.when(F.col("name_norm") == "", F.array().cast("array<string>")).otherwise(
        F.split(F.col("name_norm"), " "))
    digits = F.regexp_extract(F.col("p_brand"), r"([0-9]+)", 1)
    return (part.select("p_partkey", "p_name", "p_brand", norm.alias("name_norm"))
            .withColumn("words", words)
            .select("p_partkey", "name_norm", "words",
                    F.try_element_at(F.col("words"), F.lit(1)).alias("first_word"),
                    F.when(F.col("p_name").isNotNull(), F.size("words")).alias("n_words"),
                    F.when(digits != "", digits.try_cast("int")).alias("brand_num")))


def part_name_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize_part_names(Tables(spark, base_dir).part)


def ship_delay_by_month(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Calendar-day delay between order and shipment, summarized per order month."""
    j = (lineitem.select("l_orderkey", "l_shipdate").where(F.col("l_shipdate").isNotNull())
         .join(orders.select("o_orderkey", "o_orderdate").where(F.col("o_orderdate").isNotNull()),
               F.col("l_orderkey") == F.col("o_orderkey")))
    delay = F.datediff(F.to_date("l_shipdate"), F.to_date("o_orderdate"))
    return (j.select(F.trunc(F.to_date("o_orderdate"), "month").alias("order_month"), delay.alias("d"))
            .groupBy("order_month")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.avg("d").alias("avg_delay"),
                 F.max("d").alias("max_delay"), F.count_if(F.col("d") < 0).alias("n_early")))


def order_month_ship_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return ship_delay_by_month(t.lineitem, t.orders)


ORDER_MONTH_SHIP_DELAY_SQL = """
SELECT CAST(date_trunc('month', o_orderdate) AS DATE) AS order_month, count(*) AS n_lines,
       avg(CAST(l_shipdate AS DATE) - CAST(o_orderdate AS DATE)) AS avg_delay,
       CAST(max(CAST(l_shipdate AS DATE) - CAST(o_orderdate AS DATE)) AS INTEGER) AS max_delay,
       count(*) FILTER (WHERE CAST(l_shipdate AS DATE) < CAST(o_orderdate AS DATE)) AS n_early
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
WHERE l_shipdate IS NOT NULL AND o_orderdate IS NOT NULL
GROUP BY 1
"""


def price_buckets_of(part: DataFrame, low: float = 900.0, high: float = 2100.0, n: int = 12) -> DataFrame:
    """Rounded, natural-log and equal-width-bucketed retail prices."""
    p = F.col("p_retailprice")
    return part.select(
        "p_partkey",
        F.round(p, 0).alias("price_r"),
        F.when(p > 0, F.ln(p)).alias("log_price"),
        F.width_bucket(p, F.lit(low), F.lit(high), F.lit(n)).cast("bigint").alias("bucket"))


def price_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_buckets_of(Tables(spark, base_dir).part)


PRICE_BUCKETS_SQL = """
SELECT p_partkey, round(p_retailprice, 0) AS price_r,
       CASE WHEN p_retailprice > 0 THEN ln(p_retailprice) END AS log_price,
       CASE WHEN p_retailprice IS NULL THEN NULL
            WHEN p_retailprice < 900 THEN 0 WHEN p_retailprice >= 2100 THEN 13
            ELSE CAST(floor((p_retailprice - 900) / 100) AS BIGINT) + 1 END AS bucket
FROM part
"""


def weighted_median_price(lineitem: DataFrame) -> DataFrame:
    """Lower quantity-weighted median unit price per part.

    Lines are first combined per (part, unit price) so the window sorts
    distinct prices only; the cumulative weight then finds the first price
    reaching half of the part's quantity.
    """
    li = (lineitem.where(F.col("l_partkey").isNotNull() & (F.col("l_quantity") > 0)
                         & F.col("l_extendedprice").isNotNull())
          .select("l_partkey", "l_quantity",
                  (F.col("l_extendedprice") / F.col("l_quantity")).alias("unit_price")))
    by_price = li.groupBy("l_partkey", "unit_price").agg(
        F.count(F.lit(1)).alias("n"), F.sum("l_quantity").alias("q"))
    w_all = Window.partitionBy("l_partkey")
    w_cum = w_all.orderBy("unit_price").rowsBetween(Window.unboundedPreceding, 0)
    cum = by_price.select("l_partkey", "unit_price", "n", "q",
                          F.sum("q").over(w_cum).alias("cum_q"),
                          F.sum("q").over(w_all).alias("total_qty"),
                          F.sum("n").over(w_all).alias("n_lines"))
    return (cum.where(F.col("cum_q") * 2 >= F.col("total_qty"))
            .groupBy("l_partkey")
            .agg(F.first("n_lines").alias("n_lines"), F.first("total_qty").alias("total_qty"),
                 F.min("unit_price").alias("wmedian")))


def part_weighted_median_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return weighted_median_price(Tables(spark, base_dir).lineitem)


PART_WEIGHTED_MEDIAN_PRICE_SQL = """
WITH li AS (SELECT l_partkey, l_quantity, l_extendedprice / l_quantity AS unit_price FROM lineitem
            WHERE l_partkey IS NOT NULL AND l_quantity > 0 AND l_extendedprice IS NOT NULL),
     tot AS (SELECT l_partkey, count(*) AS n_lines, sum(l_quantity) AS total_qty FROM li GROUP BY l_partkey)
SELECT t.l_partkey, t.n_lines, t.total_qty,
       (SELECT min(a.unit_price) FROM li a WHERE a.l_partkey = t.l_partkey AND
          (SELECT sum(b.l_quantity) FROM li b WHERE b.l_partkey = t.l_partkey AND b.unit_price <= a.unit_price) * 2 >= t.total_qty) AS wmedian
FROM tot t
"""


# ---------------------------------------------------------------- format round trip

ROUNDTRIP_FORMATS = ("csv", "json", "orc")


def format_roundtrip(spark: SparkSession, df: DataFrame, schema, out_dir: str) -> DataFrame:
    """Write ``df`` in each format to its own folder, read it back with ``schema``,
    fail on any difference, and return the read-backs stacked with a ``fmt`` column."""
    from quarry.sources.formats import assert_same_rows, read_format, write_format
    parts = []
    for fmt in ROUNDTRIP_FORMATS:
        path = f"{out_dir}/{fmt}"
        write_format(df, fmt, path)
        back = read_format(spark, fmt, path, schema)
        assert_same_rows(df, back, fmt)
        parts.append(back.select(F.lit(fmt).alias("fmt"), *df.columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orders_format_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    from quarry.session import scratch_path
    from quarry.sources.tables import SCHEMAS
    return format_roundtrip(spark, Tables(spark, base_dir).orders, SCHEMAS["orders"],
                            scratch_path(spark, "orders_roundtrip"))
