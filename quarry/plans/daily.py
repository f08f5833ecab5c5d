"""Euro conversion at the rate in force, the daily per-user metrics table, and its
incremental upsert when late events arrive.

fx_rates has a fixed size (a few hundred rows per currency), so the rate
table is broadcast, behind a row-count check. Each rate interval
[valid_from, next valid_from) is expanded into the UTC days it covers, so the
broadcast join matches on (currency, day) and tests the exact interval only on
the handful of rates of that day, instead of scanning every rate of a
currency for every event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.events import _user_events, _with_clean, clean_events, read_event_table, write_event_table
from quarry.session import scratch_path
from quarry.sources.tables import Tables

BROADCAST_MAX_ROWS = 2_000_000


def rate_intervals(fx: DataFrame) -> DataFrame:
    """Deduplicated rates with their validity end (the next valid_from of the currency)."""
    w = Window.partitionBy("currency").orderBy("valid_from")
    return (fx.dropDuplicates(["currency", "valid_from"])
            .select(F.upper(F.trim("currency")).alias("currency"), "valid_from", "units_per_eur")
            .withColumn("valid_to", F.lead("valid_from").over(w)))


def _rate_days(fx: DataFrame) -> tuple[DataFrame, object]:
    iv = rate_intervals(fx)
    cap_day = iv.agg(F.date_add(F.max(F.to_date("valid_from")), 1).alias("d")).first()["d"]
    cap = F.lit(cap_day)
    days = iv.select("*", F.explode(F.sequence(
        F.to_date("valid_from"),
        F.coalesce(F.to_date("valid_to"), cap))).alias("day"))
    n = days.count()
    return (F.broadcast(days) if n <= BROADCAST_MAX_ROWS else days), cap_day


def attach_rate(df: DataFrame, fx: DataFrame, time_col: str = "event_time", ccy_col: str = "currency_norm") -> DataFrame:
    """Add ``rate``: units per euro in force at ``time_col`` (1 for EUR, null when unknown)."""
    days, cap_day = _rate_days(fx)
    key_day = F.least(F.to_date(F.col(time_col)), F.lit(cap_day))
    left = df.withColumn("_day", key_day)
    r = days.select(F.col("currency").alias("_c"), F.col("day").alias("_d"), F.col("valid_from").alias("_vf"),
                    F.col("valid_to").alias("_vt"), F.col("units_per_eur").alias("_rate"))
    cond = ((F.col(ccy_col) == F.col("_c")) & (F.col("_day") == F.col("_d"))
            & (F.col("_vf") <= F.col(time_col)) & (F.col("_vt").isNull() | (F.col(time_col) < F.col("_vt"))))
    j = left.join(r, cond, "left")
    rate = F.when(F.col(ccy_col) == "EUR", F.lit(1.0)).otherwise(F.col("_rate"))
    return j.withColumn("rate", rate).drop("_day", "_c", "_d", "_vf", "_vt", "_rate")


def euro_values(clean: DataFrame, fx: DataFrame) -> DataFrame:
    """Cart and purchase amounts converted to euros at the rate in force."""
    ev = (clean.where(F.col("event_type").isin("purchase", "add_to_cart") & F.col("value").isNotNull())
          .select("event_id", "event_time", F.upper(F.trim("currency")).alias("currency_norm"), "value"))
    return (attach_rate(ev, fx)
            .select("event_id", "event_time", "currency_norm", "value", "rate",
                    (F.col("value") / F.col("rate")).alias("value_eur")))


def event_value_fx_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return euro_values(clean_events(t.event_log), t.fx_rates)


METRIC_COLUMNS = ["user_id", "event_day", "n_events", "n_views", "n_clicks", "n_purchases", "revenue_eur",
                  "n_unconverted", "first_event", "last_event"]
METRICS_SCHEMA = ("user_id bigint, n_events bigint, n_views bigint, n_clicks bigint, n_purchases bigint, "
                  "revenue_eur double, n_unconverted bigint, first_event timestamp, last_event timestamp, "
                  "event_day date")


def daily_metrics(user_events: DataFrame, fx: DataFrame) -> DataFrame:
    """Per (user, day): event counts, euro revenue of converted purchases, unconverted count."""
    ev = user_events.withColumn("currency_norm", F.upper(F.trim("currency")))
    purchases = ev.where(F.col("event_type") == "purchase")
    others = ev.where(F.col("event_type") != "purchase").withColumn("rate", F.lit(None).cast("double"))
    with_rate = attach_rate(purchases, fx).unionByName(others)
    is_p = F.col("event_type") == "purchase"
    converted = is_p & F.col("value").isNotNull() & F.col("rate").isNotNull()
    return (with_rate.groupBy("user_id", "event_day").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("event_type") == "view").alias("n_views"),
        F.count_if(F.col("event_type") == "click").alias("n_clicks"),
        F.count_if(is_p).alias("n_purchases"),
        F.sum(F.when(converted, F.col("value") / F.col("rate"))).alias("revenue_eur"),
        F.count_if(is_p & ~converted).alias("n_unconverted"),
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"))
        .select(*METRIC_COLUMNS))


def write_metrics(metrics: DataFrame, path: str, replace_days_only: bool = True) -> None:
    """Write partitioned by event_day; with dynamic overwrite only the days present are replaced."""
    (metrics.sortWithinPartitions("event_day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic" if replace_days_only else "static")
     .partitionBy("event_day").parquet(path))


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(METRICS_SCHEMA).parquet(path).select(*METRIC_COLUMNS)


def user_daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    out = scratch_path(spark, "user_daily_metrics")
    write_metrics(daily_metrics(_user_events(spark, base_dir), t.fx_rates), out)
    return read_metrics(spark, out)


def rerun_metrics_day(spark: SparkSession, user_events: DataFrame, fx: DataFrame, path: str, day: str) -> None:
    """Recompute one event_day and replace only that day's partition, also if no event is left on it."""
    d = F.lit(day).cast("date")
    (daily_metrics(user_events.where(F.col("event_day") == d), fx).drop("event_day")
     .write.mode("overwrite").parquet(f"{path}/event_day={day}"))


# ---------------------------------------------------------------- late upsert

def upsert_late_events(spark: SparkSession, raw_late: DataFrame, fx: DataFrame,
                       events_path: str, metrics_path: str, work_dir: str) -> None:
    """Merge a slice of late raw messages into the event table and the metrics table.

    New clean events are those whose event_id is not yet in the event table.
    Each (user, day) that gains one is recomputed from all of its events; the
    rows are staged first (the target cannot be overwritten while read), then
    only the affected day partitions are replaced. Untouched days are not written.
    """
    existing = read_event_table(spark, events_path)
    new = clean_events(raw_late).join(existing.select("event_id"), "event_id", "left_anti")
    new_path = f"{work_dir}/new_events"
    new.write.mode("overwrite").parquet(new_path)
    new = spark.read.schema(existing.schema).parquet(new_path)
    keys = new.where(F.col("user_id").isNotNull()).select("user_id", "event_day").distinct()
    days = keys.select("event_day").distinct()
    affected_events = (existing.join(F.broadcast(days), "event_day", "left_semi")
                       .join(keys, ["user_id", "event_day"], "left_semi")
                       .unionByName(new.join(keys, ["user_id", "event_day"], "left_semi")))
    recomputed = daily_metrics(affected_events, fx)
    old = read_metrics(spark, metrics_path).join(F.broadcast(days), "event_day", "left_semi")
    untouched = old.join(keys, ["user_id", "event_day"], "left_anti")
    staged_path = f"{work_dir}/staged_metrics"
    write_metrics(untouched.unionByName(recomputed), staged_path, replace_days_only=False)
    write_metrics(read_metrics(spark, staged_path), metrics_path)
    new.write.mode("append").partitionBy("event_day").parquet(events_path)


def late_upsert(spark: SparkSession, raw: DataFrame, fx: DataFrame, out_dir: str,
                cutoff: str = "2026-03-20 00:00:00", n_slices: int = 1) -> str:
    """Build metrics from messages ingested before ``cutoff``, then merge the rest in slices."""
    c = F.lit(cutoff).cast("timestamp")
    events_path, metrics_path = f"{out_dir}/events", f"{out_dir}/metrics"
    early = clean_events(raw.where(F.col("ingest_time") < c))
    write_event_table(early, events_path)
    write_metrics(daily_metrics(read_event_table(spark, events_path).where(F.col("user_id").isNotNull()), fx),
                  metrics_path, replace_days_only=False)
    late = raw.where(F.col("ingest_time") >= c)
    if n_slices > 1:
        bounds = late.agg(F.min("ingest_time").alias("lo"), F.max("ingest_time").alias("hi")).first()
        lo, hi = bounds["lo"], bounds["hi"]
        if lo is None:
            return metrics_path
        step = (hi - lo) / n_slices
        edges = [lo + step * i for i in range(n_slices)] + [None]
    else:
        edges = [None, None]
    for i in range(len(edges) - 1):
        sl = late
        if edges[i] is not None and i > 0:
            sl = sl.where(F.col("ingest_time") >= F.lit(edges[i]))
        if edges[i + 1] is not None:
            sl = sl.where(F.col("ingest_time") < F.lit(edges[i + 1]))
        upsert_late_events(spark, sl, fx, events_path, metrics_path, f"{out_dir}/slice_{i}")
    return metrics_path


def daily_metrics_late_upsert(spark: SparkSession, base_dir: str, cutoff: str = "2026-03-20 00:00:00") -> DataFrame:
    t = Tables(spark, base_dir)
    path = late_upsert(spark, t.event_log, t.fx_rates, scratch_path(spark, "late_upsert"), cutoff)
    return read_metrics(spark, path)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_FX_CTE = """
, fx AS (SELECT DISTINCT upper(trim(currency)) AS currency, valid_from, units_per_eur FROM fx_rates)
"""

EVENT_VALUE_FX_ASOF_SQL = _with_clean(_FX_CTE + """
, ev AS (SELECT event_id, event_time, upper(trim(currency)) AS currency_norm, value FROM clean
         WHERE event_type IN ('purchase', 'add_to_cart') AND value IS NOT NULL)
SELECT event_id, event_time, currency_norm, value, rate, value / rate AS value_eur FROM (
  SELECT ev.*, CASE WHEN currency_norm = 'EUR' THEN 1.0 ELSE
     (SELECT units_per_eur FROM fx WHERE fx.currency = ev.currency_norm AND fx.valid_from <= ev.event_time
      ORDER BY valid_from DESC LIMIT 1) END AS rate
  FROM ev)""")

USER_DAILY_METRICS_SQL = _with_clean(_FX_CTE + """
, r AS (
  SELECT u.*, CASE WHEN event_type <> 'purchase' OR value IS NULL THEN NULL
                   WHEN upper(trim(currency)) = 'EUR' THEN 1.0 ELSE
     (SELECT units_per_eur FROM fx WHERE fx.currency = upper(trim(u.currency)) AND fx.valid_from <= u.event_time
      ORDER BY valid_from DESC LIMIT 1) END AS rate
  FROM uev u)
SELECT user_id, event_day, count(*) AS n_events,
  count(*) FILTER (WHERE event_type = 'view') AS n_views, count(*) FILTER (WHERE event_type = 'click') AS n_clicks,
  count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases,
  sum(value / rate) FILTER (WHERE event_type = 'purchase' AND rate IS NOT NULL) AS revenue_eur,
  count(*) FILTER (WHERE event_type = 'purchase' AND rate IS NULL) AS n_unconverted,
  min(event_time) AS first_event, max(event_time) AS last_event
FROM r GROUP BY user_id, event_day""")

DAILY_METRICS_LATE_UPSERT_SQL = USER_DAILY_METRICS_SQL
