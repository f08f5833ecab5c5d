"""Account feed and daily-metrics jobs checked against DuckDB, plus merge laws."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import accounts, daily, events, marketing
from quarry.session import scratch_path
from quarry.sources.tables import read_table
from tests.oracle import assert_same, duck, rows_of_spark

CASES = [
    (accounts, "account_state_merge", accounts.ACCOUNT_STATE_MERGE_SQL),
    (accounts, "account_history_versions", accounts.ACCOUNT_HISTORY_VERSIONS_SQL),
    (accounts, "account_data_erasure", accounts.ACCOUNT_DATA_ERASURE_SQL),
    (accounts, "account_plan_movements", accounts.ACCOUNT_PLAN_MOVEMENTS_SQL),
    (marketing, "channel_revenue_attribution", marketing.CHANNEL_REVENUE_ATTRIBUTION_SQL),
    (accounts, "events_with_account_version", accounts.EVENTS_WITH_ACCOUNT_VERSION_SQL),
    (accounts, "conversion_by_account_plan", accounts.CONVERSION_BY_ACCOUNT_PLAN_SQL),
    (daily, "event_value_fx_asof", daily.EVENT_VALUE_FX_ASOF_SQL),
    (daily, "user_daily_metrics", daily.USER_DAILY_METRICS_SQL),
    (daily, "daily_metrics_late_upsert", daily.DAILY_METRICS_LATE_UPSERT_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, folder, mod, name, sql):
    base = request.getfixturevalue(folder)
    df = getattr(mod, name)(spark, base)
    assert_same(df, duck(base), sql)


def test_state_merge_in_batches_and_any_order(spark, odd):
    changes = read_table(spark, odd, "account_changes")
    one_shot = accounts.account_state_merge(spark, odd)
    slices = [changes.where(F.pmod(F.col("change_seq") * 7919, F.lit(3)) == i) for i in (2, 0, 1)]
    # replay one slice again: redelivered changes must be no-ops
    slices.append(slices[0])
    state_path, _ = accounts.apply_feed(spark, slices, scratch_path(spark, "acct_batches"))
    merged = accounts.current_accounts(spark.read.schema(accounts.STATE_SCHEMA).parquet(state_path))
    assert rows_of_spark(merged) == rows_of_spark(one_shot)


def test_history_merge_matches_rebuild(spark, odd):
    changes = accounts.distinct_changes(read_table(spark, odd, "account_changes"))
    first = changes.where(F.col("changed_at") < F.lit("2026-01-01").cast("timestamp"))
    hist = accounts.version_history(first)
    touched = changes.subtract(first).select("user_id").distinct()
    merged = accounts.merge_history(hist, changes, touched)
    assert rows_of_spark(merged) == rows_of_spark(accounts.version_history(changes))
    current = merged.where("is_current").groupBy("user_id").count().where("count > 1")
    assert current.count() == 0


def test_erasure_rewrites_only_the_days_it_touches(spark, odd):
    raw = read_table(spark, odd, "event_log")
    out = scratch_path(spark, "erase")
    paths = events.run_event_ingest(spark, raw, out)
    table = events.read_event_table(spark, paths["events"])
    by_day = {}
    for r in table.select("event_day", "user_id").distinct().collect():
        by_day.setdefault(r.event_day, set()).add(r.user_id)
    user = min((u for users in by_day.values() for u in users if u is not None),
               key=lambda u: sum(u in users for users in by_day.values()))
    lonely = spark.createDataFrame([(9, user), (10, 1)], "event_id long, user_id long")
    day = "1999-01-01"
    (lonely.where(f"user_id = {user}").withColumn("event_day", F.lit(day).cast("date"))
     .write.mode("append").partitionBy("event_day").parquet(paths["events"]))
    before = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{paths['events']}/event_day=*/*.parquet")}
    expected = rows_of_spark(events.read_event_table(spark, paths["events"]).where(f"user_id IS NULL OR user_id <> {user}"))
    gone = spark.createDataFrame([(user,)], "user_id long")
    for _ in range(2):
        accounts.erase_users(gone, paths["events"], [paths["quarantine"]])
        assert rows_of_spark(events.read_event_table(spark, paths["events"])) == expected
    touched = {str(d) for d, users in by_day.items() if user in users} | {day}
    after = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{paths['events']}/event_day=*/*.parquet")}
    for f, changed in before.items():
        assert (after.get(f) == changed) != (f.split("event_day=")[1][:10] in touched)


def test_late_upsert_in_slices_equals_full(spark, odd):
    raw = read_table(spark, odd, "event_log")
    fx = read_table(spark, odd, "fx_rates")
    path = daily.late_upsert(spark, raw, fx, scratch_path(spark, "late3"), n_slices=3)
    assert rows_of_spark(daily.read_metrics(spark, path)) == rows_of_spark(daily.user_daily_metrics(spark, odd))


def test_propensity_ignores_the_judged_week(spark, data_root):
    log = marketing._user_events(spark, f"{data_root}/sf0.1")
    got = marketing.purchase_propensity(log, "2026-03-22", scratch_path(spark, "propensity")).toPandas()
    assert got["p_buy"].between(0, 1).all() and got["user_id"].is_unique
    ranks = got["p_buy"].rank()
    yes = got["bought"].sum()
    auc = (ranks[got["bought"]].sum() - yes * (yes + 1) / 2) / (yes * (len(got) - yes))
    assert auc >= 0.6
    earlier = marketing.purchase_propensity(log.where("event_time < '2026-03-22'"), "2026-03-22",
                                            scratch_path(spark, "propensity")).toPandas()
    both = got.merge(earlier, on="user_id", suffixes=("", "_earlier"))
    assert len(both) == len(got) == len(earlier) and not earlier["bought"].any()
    assert (both["p_buy"] - both["p_buy_earlier"]).abs().max() < 1e-6
