"""Who looks at the shop's pages and products: overlapping audiences, and lasting changes of interest."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.urls import normalize_url
from quarry.plans.events import clean_events, product_id
from quarry.session import scratch_path, stored
from quarry.sources.tables import Tables

# ---------------------------------------------------------------- audiences

SKETCH_LG_K = 14  # 2^14 hashes kept: relative standard error about 0.8 %
AUDIENCE_SCHEMA = "page string, users binary, event_day date"


def add_audience_days(events: DataFrame, path: str) -> None:
    """Store one sketch of users per page and day of ``events``, and one per day for all pages (null).

    Only the days that ``events`` holds are written; they replace what was stored for them.
    """
    views = (events.where("event_type = 'view' AND user_id IS NOT NULL")
             .select("event_day", "user_id", normalize_url(F.col("page_url")).alias("page")).where("page IS NOT NULL"))
    daily = views.groupBy("event_day", "page").agg(F.theta_sketch_agg("user_id", SKETCH_LG_K).alias("users"))
    every = (daily.groupBy("event_day").agg(F.theta_union_agg("users", SKETCH_LG_K).alias("users"))
             .withColumn("page", F.lit(None).cast("string")))
    (stored(daily, "page_audiences").unionByName(every).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_day").parquet(path))


def overlaps(audiences: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Estimated sizes and overlap for all pairs of pages that at least ``min_share`` of all users viewed.

    The share bounds the number of such pages (100 times the pages of an average user at 0.01), however
    many pages and users there are, so all their pairs are a small table.
    """
    total = F.theta_sketch_estimate(F.theta_union_agg("users", SKETCH_LG_K))
    everyone = audiences.where("page IS NULL").agg(total.alias("n")).first()["n"] or 0
    pages = (audiences.where("page IS NOT NULL").groupBy("page").agg(F.theta_union_agg("users", SKETCH_LG_K).alias("users"))
             .withColumn("n", F.theta_sketch_estimate("users")).where(F.col("n") >= min_share * everyone))
    pages = stored(pages, "large_pages")
    a = pages.select(F.col("page").alias("page_a"), F.col("n").alias("n_a"), F.col("users").alias("users_a"))
    b = pages.select(F.col("page").alias("page_b"), F.col("n").alias("n_b"), F.col("users").alias("users_b"))
    both = F.theta_sketch_estimate(F.theta_intersection("users_a", "users_b"))
    return a.join(b, F.col("page_a") < F.col("page_b")).select("page_a", "page_b", "n_a", "n_b", both.alias("n_both"))


def audience_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the audiences of the larger pages overlap, from stored daily summaries."""
    path = scratch_path(spark, "audiences")
    add_audience_days(clean_events(Tables(spark, base_dir).event_log), path)
    return overlaps(spark.read.schema(AUDIENCE_SCHEMA).parquet(path))


# ---------------------------------------------------------------- change points

PERIOD_COST = 10.0
TIE = 1e-9
PERIOD_SCHEMA = "product_id long, period_start date, period_end date, n_views long, views_per_day double"


def cheapest_periods(counts: np.ndarray) -> list[int]:
    """Where the periods of a daily series start when their total cost is least.

    A period costs PERIOD_COST less the log-likelihood of a constant rate of views. The best cut of each
    remainder of the series is found from its end. Equal totals prefer fewer periods, then earlier starts.
    """
    n, sums = len(counts), np.concatenate([[0], np.cumsum(counts)])
    best, periods, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for i in range(n - 1, -1, -1):
        views, days = sums[i + 1:] - sums[i], np.arange(1, n - i + 1)
        totals = PERIOD_COST - views * np.log(np.maximum(views, 1) / days) * (views > 0) + best[i + 1:]
        ties = np.flatnonzero(totals <= totals.min() + TIE)
        j = ties[np.argmin(periods[i + 1 + ties])]
        best[i], periods[i], following[i] = totals[j], periods[i + 1 + j] + 1, i + 1 + j
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = int(following[at])
    return starts


def interest_periods(views: DataFrame) -> DataFrame:
    """Periods of steady interest per product from ``views`` (product_id, event_day), one row per view.

    The last day may be incomplete and is left out. Views are counted per day first, so a
    product's group holds one row per day at most.
    """
    daily = stored(views.groupBy("product_id", "event_day").agg(F.count(F.lit(1)).alias("n")), "daily_views")
    span = daily.agg(F.min("event_day").alias("first"), F.max("event_day").alias("last")).first()
    first, last = span["first"], span["last"]
    n_days = (last - first).days if first else 0

    def periods(product: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(n_days, np.int64)
        counts[product["day"].to_numpy()] = product["n"].to_numpy()
        starts = cheapest_periods(counts)
        ends = [*starts[1:], n_days]
        sums = [int(counts[a:b].sum()) for a, b in zip(starts, ends)]
        return pd.DataFrame({"product_id": product["product_id"].iloc[0],
                             "period_start": [first + timedelta(a) for a in starts],
                             "period_end": [first + timedelta(b - 1) for b in ends], "n_views": sums,
                             "views_per_day": [s / (b - a) for s, a, b in zip(sums, starts, ends)]})

    days = daily.where(F.col("event_day") < F.lit(last)).select(
        "product_id", F.date_diff("event_day", F.lit(first)).alias("day"), "n")
    return days.groupBy("product_id").applyInPandas(periods, PERIOD_SCHEMA)


def event_change_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """When the interest in a shop product lastingly rose or fell, and its level before and after."""
    views = clean_events(Tables(spark, base_dir).event_log).where("event_type = 'view'")
    return interest_periods(views.select(product_id().alias("product_id"), "event_day").where("product_id IS NOT NULL"))
