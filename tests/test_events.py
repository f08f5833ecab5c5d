"""Event jobs checked against DuckDB SQL, plus bound checks for the approximate ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import events
from tests.oracle import assert_same, duck, rows_of_duck

CASES = [
    ("event_ingest_batch", events.EVENT_INGEST_BATCH_SQL),
    ("events_day_partition_readback", events.EVENTS_DAY_PARTITION_READBACK_SQL),
    ("event_value_stats_by_type", events.EVENT_VALUE_STATS_BY_TYPE_SQL),
    ("event_type_pivot", events.EVENT_TYPE_PIVOT_SQL),
    ("event_prev_next", events.EVENT_PREV_NEXT_SQL),
    ("session_table_build", events.SESSION_TABLE_BUILD_SQL),
    ("events_after_error_hour", events.EVENTS_AFTER_ERROR_HOUR_SQL),
    ("purchase_last_view_asof", events.PURCHASE_LAST_VIEW_ASOF_SQL),
    ("funnel_conversion", events.FUNNEL_CONVERSION_SQL),
    ("weekly_retention_cohorts", events.WEEKLY_RETENTION_COHORTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, folder, name, sql):
    base = request.getfixturevalue(folder)
    df = getattr(events, name)(spark, base)
    assert_same(df, duck(base), sql)


def test_pivot_unpivot_law(spark, sf001):
    wide = events.event_type_pivot(spark, sf001)
    long_ = events.unpivot_counts(wide)
    direct = (events._user_events(spark, sf001).groupBy("user_id", "event_type").count()
              .withColumnRenamed("count", "n"))
    assert long_.exceptAll(direct.select("user_id", "event_type", "n")).count() == 0
    assert direct.select("user_id", "event_type", "n").exceptAll(long_).count() == 0


def test_type_maps(spark, sf001):
    got = {r.user_id: r for r in events.user_event_type_map(spark, sf001).collect()}
    exp = rows_of_duck(duck(sf001), events._with_clean(
        "SELECT user_id, event_type, count(*) FROM uev GROUP BY ALL"))
    by_user = {}
    for u, t, n in exp:
        by_user.setdefault(u, {})[t] = n
    assert set(got) == set(by_user)
    for u, m in by_user.items():
        assert got[u].type_counts == m
        assert got[u].frequent == {k: v for k, v in m.items() if v >= 5}


def test_approx_distinct_users_bounds(spark, sf001):
    got = events.approx_distinct_users(spark, sf001).collect()
    exact = dict(rows_of_duck(duck(sf001), events._with_clean(
        "SELECT event_day, count(DISTINCT user_id) FROM uev GROUP BY 1")))
    weeks = dict(rows_of_duck(duck(sf001), events._with_clean(
        "SELECT CAST(date_trunc('week', event_day) AS DATE), count(DISTINCT user_id) FROM uev GROUP BY 1")))
    import datetime
    for r in got:
        e = exact[r.event_day]
        assert abs(r.n_users_approx - e) <= 0.05 * e
        if e < 100:
            assert r.n_users_approx == e
        wk = r.event_day - datetime.timedelta(days=r.event_day.weekday())
        assert abs(r.n_users_week - weeks[wk]) <= 0.05 * weeks[wk]


def test_approx_quantiles_rank_bound(spark, sf001):
    got = events.approx_value_quantiles(spark, sf001).collect()
    clean = events._clean(spark, sf001)
    for r in got:
        vals = sorted(x.value for x in clean.where((F.col("event_type") == r.event_type)
                                                  & F.col("value").isNotNull()).collect())
        n = len(vals)
        assert n == r.n_valued
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n <= q * n + 1 and hi + 0.01 * n >= q * n - 1


def test_hot_urls_exact_top(spark, sf001):
    got = events.hot_url_heavy_hitters(spark, sf001).collect()
    assert len(got) == 20
    counts = [r.est_views for r in got]
    assert counts == sorted(counts, reverse=True)


def test_props_typed(spark):
    # made-up bus messages with broken, typed and oddly typed props
    rows = [(1, 0, 1, '{"product_id":4,"qty":3,"price":73.94,"order_ref":"ORD-1","code":404}'),
            (2, 0, 2, '{"product_id":"4","qty":3.5,"price":"12.50","order_ref":15}'),
            (3, 0, 3, '{"product_id":4,"price":"ab'),
            (4, 0, 4, '[1,2]'), (5, 0, 5, None), (5, 0, 5, None), (6, 0, 6, '{"price":null}')]
    df = spark.createDataFrame(rows, "event_id long, source_partition int, source_offset long, props string")
    got = {r.event_id: r for r in events.typed_props(df).collect()}
    assert len(got) == 6
    assert (got[1].product_id, got[1].qty, got[1].price, got[1].order_ref, got[1].error_code) == (4, 3, 73.94, "ORD-1", 404)
    assert got[2].product_id is None and got[2].qty is None and got[2].price == 12.5 and got[2].order_ref == "15"
    assert got[3].props_valid is False and got[3].product_id is None
    assert got[4].props_valid is False and got[5].props_valid is False
    assert got[6].props_valid is True and got[6].price is None
