"""Products and parts that go together, checked against SQL and plain counts."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from quarry.plans import baskets
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", [("product_recommendations", baskets.PRODUCT_RECOMMENDATIONS_SQL),
                                      ("order_part_bundles", baskets.ORDER_PART_BUNDLES_SQL)])
def test_matches_duckdb(spark, request, folder, name, sql):
    base = request.getfixturevalue(folder)
    assert_same(getattr(baskets, name)(spark, base), duck(base), sql)


def test_heavy_users_change_nothing(spark):
    rng = random.Random(3)
    wanted = {(u, rng.randrange(60)) for u in range(40) for _ in range(3)}
    wanted |= {(100 + u, p) for u, most in enumerate((80, 70, 25)) for p in rng.sample(range(90), most)}
    users = {p: {u for u, q in wanted if q == p} for _, p in wanted}
    expected = []
    for a in users:
        best = sorted((-len(users[a] & users[b]) / len(users[a] | users[b]), -len(users[a] & users[b]), b)
                      for b in users if b != a and users[a] & users[b])[:4]
        expected += [(a, i + 1, b, -n, -s) for i, (s, n, b) in enumerate(best)]
    table = spark.createDataFrame(sorted(wanted), "user_id long, product_id long")
    for many in (20, 500):
        assert sorted(map(tuple, baskets.similar_products(table, 4, many).collect())) == sorted(expected)


def test_bundles_of_every_size(spark):
    rng = random.Random(4)
    orders = {o: {rng.randrange(12) for _ in range(rng.randrange(8))} for o in range(60)}
    counts = Counter(c for items in orders.values() for k in range(2, 9) for c in combinations(sorted(items), k))
    lines = spark.createDataFrame([(o, i) for o, items in orders.items() for i in items], "order long, item long")
    got = {tuple(r.parts): r.n_orders for r in baskets.bundles(lines, 3).collect()}
    assert got == {c: n for c, n in counts.items() if n >= 3} and max(map(len, got)) > 2
