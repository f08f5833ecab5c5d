"""Star-schema jobs checked against DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from quarry.plans import star
from tests.oracle import assert_same, duck

CASES = [
    ("region_revenue_report", star.REGION_REVENUE_REPORT_SQL),
    ("revenue_grouping_sets", star.REVENUE_GROUPING_SETS_SQL),
    ("lineitem_scan_select", star.LINEITEM_SCAN_SELECT_SQL),
    ("lineitem_derived_filter", star.LINEITEM_DERIVED_FILTER_SQL),
    ("orders_above_customer_avg", star.ORDERS_ABOVE_CUSTOMER_AVG_SQL),
    ("orders_enriched_nation", star.ORDERS_ENRICHED_NATION_SQL),
    ("orders_lineitem_outer_match", star.ORDERS_LINEITEM_OUTER_MATCH_SQL),
    ("orders_with_without_lines", star.ORDERS_WITH_WITHOUT_LINES_SQL),
    ("order_rank_in_customer", star.ORDER_RANK_IN_CUSTOMER_SQL),
    ("largest_orders_page", star.LARGEST_ORDERS_PAGE_SQL),
    ("top_customers_per_nation", star.TOP_CUSTOMERS_PER_NATION_SQL),
    ("running_trailing_totals", star.RUNNING_TRAILING_TOTALS_SQL),
    ("customer_cohort_set_ops", star.CUSTOMER_COHORT_SET_OPS_SQL),
    ("order_month_ship_delay", star.ORDER_MONTH_SHIP_DELAY_SQL),
    ("price_buckets", star.PRICE_BUCKETS_SQL),
    ("part_weighted_median_price", star.PART_WEIGHTED_MEDIAN_PRICE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, folder, name, sql):
    base = request.getfixturevalue(folder)
    df = getattr(star, name)(spark, base)
    assert_same(df, duck(base), sql)


def test_part_names(spark, sf001):
    rows = {r.p_partkey: r for r in star.part_name_normalize(spark, sf001).collect()}
    r = next(iter(rows.values()))
    assert r.name_norm == r.name_norm.strip().lower()
    assert r.words == r.name_norm.split(" ")


def test_part_names_odd_rows(spark):
    # made-up part rows: odd spacing, Unicode spaces, empty and null names, brands without digits
    df = spark.createDataFrame(
        [(1, "  Red  GREEN\tblue ", "Brand#13"), (2, "", "Brand#x"), (3, None, None),
         (4, "one", "B7 and 9")],
        "p_partkey long, p_name string, p_brand string")
    got = {r.p_partkey: r for r in star.normalize_part_names(df).collect()}
    assert got[1].name_norm == "red green blue" and got[1].words == ["red", "green", "blue"]
    assert got[1].brand_num == 13 and got[1].n_words == 3 and got[1].first_word == "red"
    assert got[2].words == [] and got[2].first_word is None and got[2].n_words == 0
    assert got[2].brand_num is None
    assert got[3].words is None and got[3].n_words is None and got[3].name_norm is None
    assert got[4].brand_num == 7


def test_set_ops_match_spark_set_operators(spark, sf001):
    from quarry.sources.tables import read_table
    from pyspark.sql import functions as F
    o = read_table(spark, sf001, "orders")
    a = o.where(F.year("o_orderdate") == 1996).select("o_custkey")
    b = o.where(F.year("o_orderdate") == 1997).select("o_custkey")
    got = star.cohort_set_ops(o)

    def n_of(op):
        return {r.o_custkey: r.n for r in got.where(F.col("op") == op).collect()}

    def bag(df):
        return {r.o_custkey: r["count"] for r in df.groupBy("o_custkey").count().collect()}

    assert n_of("intersect_all") == bag(a.intersectAll(b))
    assert n_of("except_all") == bag(a.exceptAll(b))
    assert set(n_of("intersect")) == {r.o_custkey for r in a.intersect(b).collect()}
    assert set(n_of("except")) == {r.o_custkey for r in a.subtract(b).collect()}
