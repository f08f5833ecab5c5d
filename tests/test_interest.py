"""Audience overlaps against exact sets, and change points against every possible cut."""

from __future__ import annotations

import math
from datetime import date, timedelta
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F
from quarry.plans import interest
from quarry.session import scratch_path


def test_large_audiences_added_day_by_day(spark):
    path, days = scratch_path(spark, "audiences"), [date(2026, 3, 1), date(2026, 3, 2), date(2026, 3, 2)]
    for day in days:
        users = spark.range(60_000).select(
            F.lit(day).alias("event_day"), F.lit("view").alias("event_type"), (F.col("id") + (day.day - 1) * 30_000).alias("user_id"),
            F.explode(F.array(F.lit("https://a.example/x"), F.when(F.col("id") % 3 == 0, "https://a.example/y"))).alias("page_url"))
        interest.add_audience_days(users, path)
    r, = interest.overlaps(spark.read.schema(interest.AUDIENCE_SCHEMA).parquet(path)).collect()
    assert abs(r.n_a - 90_000) < 4_500 and abs(r.n_b - 30_000) < 1_500 and abs(r.n_both - 30_000) < 4_500


def plain_cut(counts: list[int]) -> tuple:
    def cost(part: list[int]) -> float:
        return 10 - (sum(part) * math.log(sum(part) / len(part)) if sum(part) else 0)

    n, found = len(counts), []
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            edges = [0, *cuts, n]
            found.append((sum(cost(counts[a:b]) for a, b in zip(edges, edges[1:])), k, edges[:-1]))
    least = min(f[0] for f in found)
    return min((k, starts) for total, k, starts in found if total <= least + 1e-9)[1]


def test_cheapest_periods_beat_every_other_cut():
    rng = np.random.default_rng(1)
    series = [[0] * 9, [5] * 9, [0, 0, 0, 40, 40, 40, 0, 0, 0], [30, 0, 30, 0, 30, 0, 30], [7], [0, 90], [90, 0, 0, 90]]
    series += [rng.poisson(np.repeat(rng.integers(0, 60, 3), 3)).tolist() for _ in range(25)]
    for counts in series:
        assert interest.cheapest_periods(np.array(counts)) == plain_cut(counts)


def test_shifts_are_found_and_steady_products_have_one_period(spark):
    first = date(2026, 3, 1)
    daily = {1: [20] * 10 + [60] * 10, 2: [20] * 20, 3: [0] * 20, 4: [0] * 19 + [1]}
    rows = [(p, first + timedelta(d)) for p, counts in daily.items() for d, n in enumerate(counts) for _ in range(n)]
    rows += [(3, first + timedelta(20))]
    got = interest.interest_periods(spark.createDataFrame(rows, "product_id long, event_day date")).collect()
    assert sorted(map(tuple, got)) == [
        (1, first, first + timedelta(9), 200, 20.0), (1, first + timedelta(10), first + timedelta(19), 600, 60.0),
        (2, first, first + timedelta(19), 400, 20.0), (4, first, first + timedelta(19), 1, 0.05)]
    assert interest.interest_periods(spark.createDataFrame([], "product_id long, event_day date")).count() == 0


def test_periods_of_the_shop_cover_all_days(spark, sf001):
    got = interest.event_change_points(spark, sf001).toPandas()
    days = (got["period_end"] - got["period_start"]).map(lambda d: d.days + 1)
    assert days.groupby(got["product_id"]).sum().nunique() == 1 and (got["n_views"] >= 0).all()
