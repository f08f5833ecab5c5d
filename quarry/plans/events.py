"""Event-bus jobs: cleaning the raw dump into a typed event table, and the
analytics built on the clean events.

Skew: one bot account holds about a tenth of all events. Nothing here
partitions a window by user alone; per-user timelines go through
:mod:`quarry.operators.scan` (windows on (user, hour) plus a small per-bucket
prefix), and per-user totals use map-side combined aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.urls import normalize_url
from quarry.operators.asof import asof_lookup
from quarry.operators.scan import running_scan
from quarry.session import scratch_path, stored
from quarry.sources.tables import Tables

# The six event types of the bus, as stored after trimming and lower-casing.
EVENT_TYPES = ["view", "click", "add_to_cart", "purchase", "signup", "error"]

# Accepted client clock skew around the server ingest time.
MAX_EARLY = "7 days"
MAX_AHEAD = "1 hour"

# Tasks that share the rows of one day when days are written.
DAY_FILES = 8

CLEAN_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("event_time", T.TimestampType()),
    T.StructField("ingest_time", T.TimestampType()), T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()), T.StructField("value", T.DoubleType()),
    T.StructField("currency", T.StringType()), T.StructField("page_url", T.StringType()),
    T.StructField("props", T.StringType()), T.StructField("event_day", T.DateType()),
])
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]


# ---------------------------------------------------------------- cleaning

def normalized_type(col: str = "event_type") -> Column:
    return F.lower(F.trim(F.col(col)))


def rejection_reason() -> Column:
    """Why a raw message is invalid, or null when it is valid (first failing check)."""
    t, et, it = normalized_type(), F.col("event_time"), F.col("ingest_time")
    return (F.when(t.isNull() | ~t.isin(EVENT_TYPES), F.lit("bad_event_type"))
            .when(et.isNull(), F.lit("missing_event_time"))
            .when((et < it - F.expr(f"INTERVAL {MAX_EARLY}")) | (et > it + F.expr(f"INTERVAL {MAX_AHEAD}")),
                  F.lit("clock_out_of_range")))


def clean_events(raw: DataFrame) -> DataFrame:
    """One row per valid event_id, taken from its earliest copy on the bus.

    The earliest copy is the least (ingest_time, source_partition, source_offset);
    taking ``min`` of a struct led by those fields keeps this a plain aggregate,
    combined map-side before the shuffle on event_id.
    """
    valid = raw.where(rejection_reason().isNull())
    first = F.min(F.struct(
        "ingest_time", "source_partition", "source_offset", "event_time", "user_id",
        normalized_type().alias("event_type"), "value",
        F.upper(F.trim(F.col("currency"))).alias("currency"), "page_url", "props"))
    return (valid.groupBy("event_id").agg(first.alias("m"))
            .select("event_id", "m.event_time", "m.ingest_time", "m.user_id", "m.event_type", "m.value",
                    "m.currency", "m.page_url", "m.props", F.to_date("m.event_time").alias("event_day")))


def quarantined_messages(raw: DataFrame) -> DataFrame:
    """Each invalid message once (exact replays collapse), with its raw columns and the reason."""
    return (raw.withColumn("reason", rejection_reason())
            .where(F.col("reason").isNotNull())
            .dropDuplicates(["source_partition", "source_offset"]))


def write_event_table(clean: DataFrame, path: str) -> None:
    """Write the clean table partitioned by event_day; a rerun replaces the table."""
    (clean.sortWithinPartitions("event_day")
     .write.mode("overwrite").option("maxRecordsPerFile", 5_000_000)
     .partitionBy("event_day").parquet(path))


def read_event_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).parquet(path)


def erase_from_days(events_path: str, users: DataFrame) -> None:
    """Delete the rows of ``users`` from a stored event table; only the days that hold any are written again.

    What stays of these days is stored apart first, so that a failure while they are replaced loses nothing.
    A day that held nothing else becomes an empty partition.
    """
    spark = users.sparkSession
    table = read_event_table(spark, events_path)
    days = [r.event_day for r in table.join(users, "user_id", "left_semi").select("event_day").distinct().collect()]
    if not days:
        return
    kept = stored(table.where(F.col("event_day").isin(days)).join(users, "user_id", "left_anti").select(*table.columns),
                  "kept_events")
    (kept.repartition("event_day", F.pmod("event_id", F.lit(DAY_FILES))).sortWithinPartitions("event_day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_day").parquet(events_path))
    left = {r.event_day for r in kept.select("event_day").distinct().collect()}
    for day in set(days) - left:
        kept.where("false").drop("event_day").write.mode("overwrite").parquet(f"{events_path}/event_day={day}")


def run_event_ingest(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Batch ingest: write the clean day-partitioned table and the quarantine table."""
    paths = {"events": f"{out_dir}/events", "quarantine": f"{out_dir}/quarantine"}
    write_event_table(clean_events(raw), paths["events"])
    quarantined_messages(raw).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def event_ingest_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = Tables(spark, base_dir).event_log
    paths = run_event_ingest(spark, raw, scratch_path(spark, "event_ingest"))
    return read_event_table(spark, paths["events"]).select(*CLEAN_COLUMNS)


def day_partition(spark: SparkSession, table_path: str, day: str) -> DataFrame:
    """Rows of one event_day; the filter on the partition column prunes all other folders."""
    return read_event_table(spark, table_path).where(F.col("event_day") == F.lit(day).cast("date"))


def events_day_partition_readback(spark: SparkSession, base_dir: str, day: str = "2026-03-14") -> DataFrame:
    raw = Tables(spark, base_dir).event_log
    out = scratch_path(spark, "event_table")
    write_event_table(clean_events(raw), out)
    return day_partition(spark, out, day).select(*CLEAN_COLUMNS)


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_events(Tables(spark, base_dir).event_log)


def _user_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean(spark, base_dir).where(F.col("user_id").isNotNull())


# ---------------------------------------------------------------- JSON props

PROPS_SCHEMA = "product_id bigint, qty int, price string, order_ref string, code int"


DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def props_valid() -> Column:
    """True where ``props`` parses as one JSON object without anything after it."""
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("props"), F.lit("]")))
    return F.coalesce(F.schema_of_variant(listed).startswith("ARRAY<OBJECT")
                      & F.try_variant_get(listed, "$[1]", "variant").isNull(), F.lit(False))


def product_id() -> Column:
    """The integer product_id of valid ``props``, else null."""
    return F.when(props_valid(), F.from_json("props", "product_id bigint")["product_id"])


def typed_props(raw: DataFrame) -> DataFrame:
    """Typed fields from each distinct message's JSON props; broken props give nulls.

    from_json with per-field types returns a field only when its JSON type fits
    (an integer for product_id, qty and code), leaving the other fields intact.
    """
    msgs = raw.dropDuplicates(["source_partition", "source_offset"])
    j = F.from_json(F.col("props"), PROPS_SCHEMA)

    def keep(c: Column) -> Column:
        return F.when(F.col("props_valid"), c)

    return (msgs.select("event_id", "source_partition", "source_offset", "props", props_valid().alias("props_valid"))
            .withColumn("j", j)
            .select("event_id", "source_partition", "source_offset",
                    keep(F.col("j.product_id")).alias("product_id"),
                    keep(F.col("j.qty")).alias("qty"),
                    keep(F.when(F.col("j.price").rlike(DECIMAL), F.col("j.price").try_cast("double"))).alias("price"),
                    keep(F.col("j.order_ref")).alias("order_ref"),
                    keep(F.col("j.code")).alias("error_code"),
                    "props_valid"))


def event_props_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed_props(Tables(spark, base_dir).event_log)


# ---------------------------------------------------------------- aggregates

def exact_percentiles(df: DataFrame, by: str, value: str, shares: dict[str, float]) -> DataFrame:
    """Percentiles of ``value`` per ``by``, linear between ranks, one column per entry of ``shares``.

    Equal values are counted first, and a running count finds the two ranks around each
    percentile, so a group of any size is spread over many tasks.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(by, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    ranked = running_scan(counts, [by], F.floor("v").cast("long"), [F.col("v")], {"upto": (F.col("n"), "sum")}, bucket_us=1)
    totals = counts.groupBy(F.col(by).alias("_by")).agg(F.sum("n").alias("total"))
    rows = ranked.join(totals, F.col(by) == F.col("_by"))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("upto") - F.col("n") <= rank) & (rank < F.col("upto")), F.col("v")))

    found = {}
    for name, share in shares.items():
        place = (F.col("total") - 1) * F.lit(share)
        low, high = at(F.floor(place)), at(F.ceil(place))
        found[name] = (low + (high - low) * F.max(place - F.floor(place))).alias(name)
    return rows.groupBy(by).agg(*found.values())


def value_stats_by_type(clean: DataFrame) -> DataFrame:
    """Counts, distinct users and exact value statistics per event type."""
    v = F.col("value")
    events = stored(clean.select("event_type", "user_id", "value"), "event_values")
    totals = events.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("user_id").alias("n_users"),
        F.count(v).alias("n_valued"),
        F.sum(v).alias("sum_value"), F.avg(v).alias("mean_value"))
    return totals.join(exact_percentiles(events, "event_type", "value", {"p50": 0.5, "p90": 0.9}), "event_type", "left")


def event_value_stats_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return value_stats_by_type(_clean(spark, base_dir))


def type_pivot(user_events: DataFrame) -> DataFrame:
    """Per user, one count column per event type (explicit pivot values: no extra pass)."""
    wide = (user_events.groupBy("user_id").pivot("event_type", EVENT_TYPES).count()
            .na.fill(0, subset=EVENT_TYPES))
    total = sum((F.col(t) for t in EVENT_TYPES[1:]), F.col(EVENT_TYPES[0]))
    return wide.select("user_id", *[F.col(t).cast("bigint").alias(t) for t in EVENT_TYPES],
                       total.cast("bigint").alias("total"))


def event_type_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return type_pivot(_user_events(spark, base_dir))


def unpivot_counts(wide: DataFrame) -> DataFrame:
    """Inverse of :func:`type_pivot`: long (user_id, event_type, n) rows without zeros."""
    return (wide.unpivot("user_id", EVENT_TYPES, "event_type", "n").where(F.col("n") > 0))


def type_count_maps(user_events: DataFrame, min_count: int = 5) -> DataFrame:
    """Per user, a map type -> count and its restriction to counts >= min_count."""
    per_type = user_events.groupBy("user_id", "event_type").agg(F.count(F.lit(1)).alias("n"))
    return (per_type.groupBy("user_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("event_type", "n"))).alias("type_counts"))
            .select("user_id", "type_counts",
                    F.map_filter("type_counts", lambda k, v: v >= min_count).alias("frequent")))


def user_event_type_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return type_count_maps(_user_events(spark, base_dir))


# ---------------------------------------------------------------- approximate summaries

HLL_LG_K = 14  # 2^14 registers: relative standard error about 0.8%


def approx_daily_users(user_events: DataFrame) -> DataFrame:
    """Distinct users per day and per ISO week from mergeable HLL sketches.

    Each day keeps one sketch; the week's estimate unions the sketches of its
    days, so no user list is ever gathered in one place.
    """
    daily = user_events.groupBy("event_day").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.hll_sketch_agg("user_id", HLL_LG_K).alias("sk"))
    week = F.date_trunc("week", F.col("event_day").cast("timestamp")).cast("date")
    weekly = (daily.groupBy(week.alias("week"))
              .agg(F.hll_sketch_estimate(F.hll_union_agg("sk")).alias("n_users_week")))
    return (daily.withColumn("week", week)
            .join(weekly, "week")
            .select("event_day", "n_events", F.hll_sketch_estimate("sk").alias("n_users_approx"),
                    "n_users_week"))


def approx_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_daily_users(_user_events(spark, base_dir))


QUANTILE_ACCURACY = 10_000  # rank error at most n / accuracy


def approx_quantiles(clean: DataFrame, types: tuple[str, ...] = ("purchase", "add_to_cart")) -> DataFrame:
    """Approximate q50/q90/q99 of raw amounts per type, from mergeable quantile summaries."""
    v = F.col("value")
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (clean.where(F.col("event_type").isin(*types) & v.isNotNull())
            .groupBy("event_type").agg(F.count(F.lit(1)).alias("n_valued"), q.alias("q"))
            .select("event_type", "n_valued", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"),
                    F.col("q")[2].alias("q99")))


def approx_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_quantiles(_clean(spark, base_dir))


def top_viewed_urls(clean: DataFrame, k: int = 20) -> DataFrame:
    """The k most viewed normalized URLs.

    Counts are exact: the per-URL aggregate is combined map-side, so hot URLs
    cost no more than cold ones, and the top k is taken with a per-partition
    top-k merge rather than a sort of all URLs. Exact counts satisfy any
    error bound on the estimate.
    """
    views = (clean.where((F.col("event_type") == "view") & F.col("page_url").isNotNull())
             .select(normalize_url(F.col("page_url")).alias("url_norm")))
    counts = views.groupBy("url_norm").agg(F.count(F.lit(1)).alias("est_views"))
    return counts.orderBy(F.col("est_views").desc(), F.col("url_norm")).limit(k)


def hot_url_heavy_hitters(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_viewed_urls(_clean(spark, base_dir))


# ---------------------------------------------------------------- timelines

def _us(col: str) -> Column:
    return F.unix_micros(F.col(col))


def prev_next_events(user_events: DataFrame) -> DataFrame:
    """Previous and next event type per user by (event_time, event_id), and the gap to the previous."""
    base = user_events.select("event_id", "user_id", "event_time", "event_type")
    order = [_us("event_time"), F.col("event_id")]
    with_prev = running_scan(
        base, ["user_id"], _us("event_time"), order,
        {"_prev": (F.struct(_us("event_time").alias("t"), F.col("event_id").alias("id"),
                            F.col("event_type").alias("type")), "max")}, inclusive=False)
    neg_order = [-_us("event_time"), -F.col("event_id")]
    with_next = running_scan(
        with_prev, ["user_id"], -_us("event_time"), neg_order,
        {"_next": (F.struct((-_us("event_time")).alias("t"), (-F.col("event_id")).alias("id"),
                            F.col("event_type").alias("type")), "max")}, inclusive=False)
    return with_next.select(
        "event_id", "user_id", F.col("_prev.type").alias("prev_type"), F.col("_next.type").alias("next_type"),
        ((_us("event_time") - F.col("_prev.t")) / F.lit(1_000_000.0)).alias("secs_since_prev"))


def event_prev_next(spark: SparkSession, base_dir: str) -> DataFrame:
    return prev_next_events(_user_events(spark, base_dir))


SESSION_GAP_US = 30 * 60 * 1_000_000


def sessions_of(user_events: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """One row per session: runs of a user's events with gaps of at most ``gap_us``.

    A scan finds each event's predecessor time; events more than the gap after
    it open a session; a second scan carries the latest opening time forward,
    which names the session. The final aggregate per (user, session_start) is
    combined map-side, so even a session holding a bot's whole month is fine.
    """
    base = user_events.select("user_id", "event_id", "event_time", "event_type")
    t = _us("event_time")
    with_prev = running_scan(base, ["user_id"], t, [t, F.col("event_id")],
                             {"_prev_t": (t, "max")}, inclusive=False)
    opens = F.col("_prev_t").isNull() | (t - F.col("_prev_t") > gap_us)
    marked = with_prev.withColumn("_open", F.when(opens, t))
    with_start = running_scan(marked, ["user_id"], t, [t, F.col("event_id")],
                              {"_start": (F.col("_open"), "max")}, inclusive=True)
    return (with_start.groupBy("user_id", "_start")
            .agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
                 F.count(F.lit(1)).alias("n_events"),
                 F.count_if(F.col("event_type") == "purchase").alias("n_purchases"))
            .select("user_id", "session_start", "session_end", "n_events", "n_purchases",
                    F.floor((F.unix_micros("session_end") - F.unix_micros("session_start")) / 1_000_000)
                    .cast("bigint").alias("duration_s")))


def write_sessions(sessions: DataFrame, path: str) -> None:
    (sessions.withColumn("session_date", F.to_date("session_start"))
     .sortWithinPartitions("session_date")
     .write.mode("overwrite").partitionBy("session_date").parquet(path))


SESSION_SCHEMA = ("user_id bigint, session_start timestamp, session_end timestamp, n_events bigint, "
                  "n_purchases bigint, duration_s bigint, session_date date")


def session_table_build(spark: SparkSession, base_dir: str) -> DataFrame:
    out = scratch_path(spark, "sessions")
    write_sessions(sessions_of(_user_events(spark, base_dir)), out)
    return (spark.read.schema(SESSION_SCHEMA).parquet(out)
            .select("user_id", "session_start", "session_end", "n_events", "n_purchases", "duration_s"))


def error_followups(user_events: DataFrame, horizon_us: int = 3_600_000_000) -> DataFrame:
    """For each error E, the user's events in (E, E + horizon]: all, errors, purchases.

    Counts in a half-open interval are differences of running counts: probes
    at E and at E + horizon are scanned together with the events (probes sort
    after events of the same instant), so each probe reads C(x) = the number
    of events at or before x, and the answer is C(E + horizon) - C(E). No
    pairs of events are ever formed.
    """
    ev = user_events.select("user_id", "event_id", "event_time", "event_type")
    errors = ev.where(F.col("event_type") == "error")
    t = _us("event_time")
    events = ev.select("user_id", t.alias("_t"), F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("_err_id"),
                       F.lit(None).cast("int").alias("_end"),
                       F.lit(1).alias("w_all"), (F.col("event_type") == "error").cast("int").alias("w_err"),
                       (F.col("event_type") == "purchase").cast("int").alias("w_pur"))
    probes = [errors.select("user_id", (t + end * horizon_us).alias("_t"), F.lit(1).alias("_kind"),
                            F.col("event_id").alias("_err_id"), F.lit(end).alias("_end"),
                            F.lit(0).alias("w_all"), F.lit(0).alias("w_err"), F.lit(0).alias("w_pur"))
              for end in (0, 1)]
    u = events.unionByName(probes[0]).unionByName(probes[1])
    scanned = running_scan(u, ["user_id"], F.col("_t"), [F.col("_t"), F.col("_kind")],
                           {"c_all": (F.col("w_all"), "sum"), "c_err": (F.col("w_err"), "sum"),
                            "c_pur": (F.col("w_pur"), "sum")}, inclusive=True)
    sign = F.when(F.col("_end") == 1, 1).otherwise(-1)
    diffs = (scanned.where(F.col("_kind") == 1)
             .groupBy("_err_id")
             .agg(F.sum(sign * F.col("c_all")).alias("n_after"), F.sum(sign * F.col("c_err")).alias("n_errors_after"),
                  F.sum(sign * F.col("c_pur")).alias("n_purchases_after")))
    return (errors.join(diffs, errors.event_id == diffs._err_id)
            .select(F.col("event_id").alias("error_event_id"), "user_id", F.col("event_time").alias("error_time"),
                    F.col("n_after").cast("bigint").alias("n_after"),
                    F.col("n_errors_after").cast("bigint").alias("n_errors_after"),
                    F.col("n_purchases_after").cast("bigint").alias("n_purchases_after")))


def events_after_error_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return error_followups(_user_events(spark, base_dir))


def last_view_before_purchase(user_events: DataFrame) -> DataFrame:
    """Each purchase with the user's latest view at or before it (greater event_id on ties)."""
    ev = user_events.select("user_id", "event_id", "event_time", "event_type", "props")
    purchases = ev.where(F.col("event_type") == "purchase").select(
        "user_id", F.col("event_id").alias("purchase_event_id"), F.col("event_time").alias("p_time"))
    views = ev.where(F.col("event_type") == "view")
    m = asof_lookup(purchases, views, ["user_id"], F.col("p_time"), F.col("event_time"), [F.col("event_id")],
                    {"view_event_id": F.col("event_id"), "view_time": F.col("event_time"),
                     "view_product_id": product_id()})
    return m.select("purchase_event_id", "user_id", F.col("match.view_event_id"),
                    F.col("match.view_time"), F.col("match.view_product_id"),
                    F.floor((F.unix_micros("p_time") - F.unix_micros(F.col("match.view_time"))) / 1_000_000)
                    .cast("bigint").alias("gap_s"))


def purchase_last_view_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    return last_view_before_purchase(_user_events(spark, base_dir))


def daily_funnel(user_events: DataFrame, step_us: int = 3_600_000_000) -> DataFrame:
    """Daily view -> add_to_cart -> purchase funnel with one-hour step limits.

    A cart at c qualifies for day D when a D-view lies in [c - 1h, c]; since
    that window spans at most two days, the first and the last view inside it
    give all its days. A qualifying cart counts as bought when the user's
    next purchase at or after c is within 1h. All lookups are as-of scans.
    """
    ev = user_events.select("user_id", "event_id", "event_time", "event_type")
    views = ev.where(F.col("event_type") == "view")
    carts = ev.where(F.col("event_type") == "add_to_cart").select(
        "user_id", F.col("event_id").alias("cart_id"), F.col("event_time").alias("c_time"))
    purchases = ev.where(F.col("event_type") == "purchase")
    step = F.expr(f"INTERVAL {step_us // 1_000_000} SECONDS")
    c1 = asof_lookup(carts, views, ["user_id"], F.col("c_time"), F.col("event_time"), [F.col("event_id")],
                     {"t": F.col("event_time")}, "backward", out="last_view")
    c2 = asof_lookup(c1.withColumn("c_lo", F.col("c_time") - step), views, ["user_id"], F.col("c_lo"),
                     F.col("event_time"), [F.col("event_id")], {"t": F.col("event_time")}, "forward",
                     out="first_view")
    c3 = asof_lookup(c2, purchases, ["user_id"], F.col("c_time"), F.col("event_time"), [F.col("event_id")],
                     {"t": F.col("event_time")}, "forward", out="next_purchase")
    qualifying = c3.where(F.col("last_view.t") >= F.col("c_lo"))
    bought = F.coalesce(F.col("next_purchase.t") <= F.col("c_time") + step, F.lit(False))
    cart_days = qualifying.select(
        "user_id", F.explode(F.array_distinct(F.array(F.to_date("first_view.t"), F.to_date("last_view.t"))))
        .alias("event_day"), bought.alias("bought"))
    per_user_day = cart_days.groupBy("user_id", "event_day").agg(F.bool_or("bought").alias("bought"))
    viewers = views.select("user_id", F.to_date("event_time").alias("event_day")).distinct()
    joined = viewers.join(per_user_day, ["user_id", "event_day"], "left")
    return (joined.groupBy("event_day")
            .agg(F.count(F.lit(1)).alias("n_viewers"),
                 F.count(F.col("bought")).alias("n_carted"),
                 F.count_if(F.col("bought")).alias("n_bought"))
            .select("event_day", "n_viewers", "n_carted", "n_bought",
                    (F.col("n_carted") / F.col("n_viewers")).alias("cart_rate"),
                    (F.col("n_bought") / F.col("n_viewers")).alias("buy_rate")))


def funnel_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_funnel(_user_events(spark, base_dir))


def retention_cohorts(user_events: DataFrame, n_weeks: int = 5) -> DataFrame:
    """Weekly retention by cohort (ISO week of the user's first event), offsets 0..n_weeks-1."""
    week = F.date_trunc("week", F.col("event_time")).cast("date")
    active = user_events.select("user_id", week.alias("week")).distinct()
    cohort = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("n_users"))
    offs = (active.join(cohort, "user_id")
            .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
            .where(F.col("week_offset").between(0, n_weeks - 1))
            .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("n_active")))
    grid = sizes.select("cohort_week", "n_users", F.explode(F.sequence(F.lit(0), F.lit(n_weeks - 1))).alias("week_offset"))
    return (grid.join(offs, ["cohort_week", "week_offset"], "left")
            .select("cohort_week", "week_offset", "n_users",
                    F.coalesce("n_active", F.lit(0)).cast("bigint").alias("n_active"),
                    (F.coalesce("n_active", F.lit(0)) / F.col("n_users")).alias("retention")))


def weekly_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return retention_cohorts(_user_events(spark, base_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

CLEAN_EVENTS_CTE = """
valid AS (
  SELECT *, lower(trim(event_type)) AS et FROM event_log
  WHERE lower(trim(event_type)) IN ('view', 'click', 'add_to_cart', 'purchase', 'signup', 'error')
    AND event_time IS NOT NULL
    AND event_time >= ingest_time - INTERVAL 7 DAY AND event_time <= ingest_time + INTERVAL 1 HOUR),
clean AS (
  SELECT event_id, event_time, ingest_time, user_id, et AS event_type, value,
         upper(trim(currency)) AS currency, page_url, props, CAST(event_time AS DATE) AS event_day
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id
                                     ORDER BY ingest_time, source_partition, source_offset) AS rn FROM valid)
  WHERE rn = 1),
uev AS (SELECT * FROM clean WHERE user_id IS NOT NULL)
"""


def _with_clean(body: str) -> str:
    return "WITH " + CLEAN_EVENTS_CTE + body


EVENT_INGEST_BATCH_SQL = _with_clean("SELECT * FROM clean")

EVENTS_DAY_PARTITION_READBACK_SQL = _with_clean("SELECT * FROM clean WHERE event_day = DATE '2026-03-14'")

EVENT_VALUE_STATS_BY_TYPE_SQL = _with_clean("""
SELECT event_type, count(*) AS n_events, count(DISTINCT user_id) AS n_users, count(value) AS n_valued,
       sum(value) AS sum_value, avg(value) AS mean_value,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.9) AS p90
FROM clean GROUP BY event_type""")

EVENT_TYPE_PIVOT_SQL = _with_clean("""
SELECT user_id,
  count(*) FILTER (WHERE event_type = 'view') AS view, count(*) FILTER (WHERE event_type = 'click') AS click,
  count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchase,
  count(*) FILTER (WHERE event_type = 'signup') AS signup, count(*) FILTER (WHERE event_type = 'error') AS error,
  count(*) AS total
FROM uev GROUP BY user_id""")

EVENT_PREV_NEXT_SQL = _with_clean("""
SELECT event_id, user_id,
  lag(event_type) OVER w AS prev_type, lead(event_type) OVER w AS next_type,
  (epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 1000000.0 AS secs_since_prev
FROM uev WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id)""")

SESSION_TABLE_BUILD_SQL = _with_clean("""
, marked AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
  FROM uev WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id)),
numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY event_time, event_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM marked)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS n_events,
       count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases,
       CAST(floor((epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1000000) AS BIGINT) AS duration_s
FROM numbered GROUP BY user_id, sid""")

EVENTS_AFTER_ERROR_HOUR_SQL = _with_clean("""
SELECT e.event_id AS error_event_id, e.user_id, e.event_time AS error_time,
  count(o.event_id) AS n_after,
  count(o.event_id) FILTER (WHERE o.event_type = 'error') AS n_errors_after,
  count(o.event_id) FILTER (WHERE o.event_type = 'purchase') AS n_purchases_after
FROM uev e LEFT JOIN uev o ON o.user_id = e.user_id AND o.event_time > e.event_time
                           AND o.event_time <= e.event_time + INTERVAL 1 HOUR
WHERE e.event_type = 'error'
GROUP BY e.event_id, e.user_id, e.event_time""")

PURCHASE_LAST_VIEW_ASOF_SQL = _with_clean("""
, m AS (
  SELECT p.event_id AS purchase_event_id, p.user_id, p.event_time AS p_time, v.event_id AS view_event_id,
         v.event_time AS view_time, v.props,
         row_number() OVER (PARTITION BY p.event_id ORDER BY v.event_time DESC, v.event_id DESC) AS rn
  FROM uev p LEFT JOIN uev v ON v.user_id = p.user_id AND v.event_type = 'view' AND v.event_time <= p.event_time
  WHERE p.event_type = 'purchase')
SELECT purchase_event_id, user_id, view_event_id, view_time,
  CASE WHEN json_type(try_cast(props AS JSON), '$.product_id') IN ('UBIGINT', 'BIGINT')
       THEN CAST(json_extract(try_cast(props AS JSON), '$.product_id') AS BIGINT) END AS view_product_id,
  CAST(floor((epoch_us(p_time) - epoch_us(view_time)) / 1000000) AS BIGINT) AS gap_s
FROM m WHERE rn = 1""")

FUNNEL_CONVERSION_SQL = _with_clean("""
, v AS (SELECT user_id, event_time AS t, CAST(event_time AS DATE) AS d FROM uev WHERE event_type = 'view'),
c AS (SELECT user_id, event_time AS t FROM uev WHERE event_type = 'add_to_cart'),
p AS (SELECT user_id, event_time AS t FROM uev WHERE event_type = 'purchase'),
viewers AS (SELECT DISTINCT user_id, d FROM v),
cv AS (SELECT DISTINCT v.user_id, v.d, c.t AS ct FROM v JOIN c ON c.user_id = v.user_id
       AND c.t >= v.t AND c.t <= v.t + INTERVAL 1 HOUR),
carted AS (SELECT DISTINCT user_id, d FROM cv),
bought AS (SELECT DISTINCT cv.user_id, cv.d FROM cv JOIN p ON p.user_id = cv.user_id
           AND p.t >= cv.ct AND p.t <= cv.ct + INTERVAL 1 HOUR)
SELECT w.d AS event_day, count(*) AS n_viewers, count(c2.user_id) AS n_carted, count(b.user_id) AS n_bought,
       count(c2.user_id) / count(*) AS cart_rate, count(b.user_id) / count(*) AS buy_rate
FROM viewers w LEFT JOIN carted c2 ON c2.user_id = w.user_id AND c2.d = w.d
LEFT JOIN bought b ON b.user_id = w.user_id AND b.d = w.d
GROUP BY w.d""")

WEEKLY_RETENTION_COHORTS_SQL = _with_clean("""
, aw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_time) AS DATE) AS wk FROM uev),
co AS (SELECT user_id, min(wk) AS cohort_week FROM aw GROUP BY user_id),
sz AS (SELECT cohort_week, count(*) AS n_users FROM co GROUP BY cohort_week),
g AS (SELECT cohort_week, n_users, o AS week_offset FROM sz, range(0, 5) t(o)),
act AS (SELECT cohort_week, CAST((wk - cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS n_active
        FROM aw JOIN co USING (user_id) GROUP BY ALL)
SELECT g.cohort_week, CAST(g.week_offset AS INTEGER) AS week_offset, g.n_users,
       coalesce(act.n_active, 0) AS n_active, coalesce(act.n_active, 0) / g.n_users AS retention
FROM g LEFT JOIN act ON act.cohort_week = g.cohort_week AND act.week_offset = g.week_offset""")
