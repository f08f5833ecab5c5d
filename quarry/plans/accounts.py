"""Account change feed: current state, version history, and event enrichment with
the account version in force at each event.

The feed is applied as a merge: every run anti-joins the incoming changes
against the log of changes already applied (so a redelivered change is a
no-op), keeps tombstones for deleted accounts (so an older change can never
resurrect or overwrite a newer one), and writes a new version of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import nfc
from quarry.operators.components import connected_components
from quarry.operators.scan import running_scan
from quarry.plans.events import CLEAN_COLUMNS, _user_events, erase_from_days, read_event_table, run_event_ingest
from quarry.plans.events import _with_clean as _wc
from quarry.session import scratch_path, stored
from quarry.sources.tables import Tables

VALUE_COLS = ["email", "display_name", "country", "plan", "marketing_opt_in"]

STATE_SCHEMA = ("user_id bigint, op string, change_seq bigint, email string, display_name string, "
                "country string, plan string, marketing_opt_in boolean, updated_at timestamp, n_changes bigint")
LOG_SCHEMA = ("change_seq bigint, user_id bigint, op string, changed_at timestamp, email string, "
              "display_name string, country string, plan string, marketing_opt_in boolean")


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Collapse exact redeliveries: one row per change_seq."""
    return changes.dropDuplicates(["change_seq"])


def normalized_values(df: DataFrame) -> DataFrame:
    """email lower(trim), display_name NFC, country upper(trim)."""
    return (df.withColumn("email", F.lower(F.trim("email")))
            .withColumn("display_name", nfc(F.col("display_name")))
            .withColumn("country", F.upper(F.trim("country"))))


def empty_state(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], STATE_SCHEMA)


def empty_log(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LOG_SCHEMA)


def merge_changes(state: DataFrame, log: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of changes to (state with tombstones, applied-change log).

    Returns the new state and the new log. Users without new changes keep
    their stored row; a user's row is replaced only by a change with a greater
    change_seq than the stored one.
    """
    new = distinct_changes(batch).join(log.select("change_seq"), "change_seq", "left_anti")
    new_log = log.unionByName(new.select(*log.columns))
    latest = (new.groupBy("user_id")
              .agg(F.max_by(F.struct("op", "change_seq", *VALUE_COLS, F.col("changed_at").alias("updated_at")),
                            F.col("change_seq")).alias("c"),
                   F.count(F.lit(1)).alias("n_new"))
              .select("user_id", "c.*", "n_new"))
    latest = normalized_values(latest)
    s = state.alias("s")
    n = latest.alias("n")
    joined = s.join(n, "user_id", "full")
    take_new = F.col("s.change_seq").isNull() | (F.col("n.change_seq") > F.col("s.change_seq"))
    cols = []
    for c in ["op", "change_seq", *VALUE_COLS, "updated_at"]:
        cols.append(F.when(F.col("n.change_seq").isNotNull() & take_new, F.col(f"n.{c}"))
                    .otherwise(F.col(f"s.{c}")).alias(c))
    n_changes = (F.coalesce(F.col("s.n_changes"), F.lit(0)) + F.coalesce(F.col("n.n_new"), F.lit(0))).cast("bigint")
    return joined.select("user_id", *cols, n_changes.alias("n_changes")), new_log


def current_accounts(state: DataFrame) -> DataFrame:
    """The visible current-state table: users whose last change is not a delete."""
    return (state.where(F.col("op") != "delete")
            .select("user_id", "email", "display_name", "country", "plan", "marketing_opt_in",
                    "updated_at", "n_changes"))


def apply_feed(spark: SparkSession, batches: list[DataFrame], out_dir: str) -> tuple[str, str]:
    """Merge batches one after another, writing each state and log version to ``out_dir``."""
    state, log = empty_state(spark), empty_log(spark)
    state_path = log_path = None
    for i, batch in enumerate(batches):
        state, log = merge_changes(state, log, batch)
        state_path, log_path = f"{out_dir}/state_v{i}", f"{out_dir}/log_v{i}"
        state.write.mode("overwrite").parquet(state_path)
        log.write.mode("overwrite").parquet(log_path)
        state = spark.read.schema(STATE_SCHEMA).parquet(state_path)
        log = spark.read.schema(LOG_SCHEMA).parquet(log_path)
    return state_path, log_path


def account_state_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    changes = Tables(spark, base_dir).account_changes
    state_path, _ = apply_feed(spark, in_two_batches(changes), scratch_path(spark, "account_state"))
    return current_accounts(spark.read.schema(STATE_SCHEMA).parquet(state_path))


# ---------------------------------------------------------------- history

def version_history(log: DataFrame) -> DataFrame:
    """One row per insert/update with [valid_from, valid_to) from the user's next change.

    The next change is found with a forward scan ordered by change_seq, so a
    user with a very long feed is still processed in bounded pieces.
    """
    seq = F.col("change_seq")
    nxt = running_scan(log, ["user_id"], -seq, [-seq],
                       {"_next": (F.struct((-seq).alias("s"), F.col("changed_at").alias("t")), "max")},
                       inclusive=False, bucket_us=1_000_000)
    rows = normalized_values(nxt.where(F.col("op") != "delete"))
    return rows.select("change_seq", "user_id", F.col("changed_at").alias("valid_from"),
                       F.col("_next.t").alias("valid_to"), F.col("_next").isNull().alias("is_current"),
                       *VALUE_COLS)


def merge_history(history: DataFrame, log: DataFrame, touched_users: DataFrame) -> DataFrame:
    """Rebuild the history of the users touched by a batch; keep every other user's rows."""
    kept = history.join(touched_users, "user_id", "left_anti").select(*history.columns)
    rebuilt = version_history(log.join(touched_users, "user_id", "left_semi"))
    return kept.unionByName(rebuilt)


def store_history(spark: SparkSession, batches: list[DataFrame], out_dir: str) -> DataFrame:
    """The version history after merging ``batches`` into it one by one, as stored under ``out_dir``.

    The log of applied changes is stored beside it, since a late change can fall between two known ones.
    """
    log, history = empty_log(spark), version_history(empty_log(spark))
    for i, batch in enumerate(batches):
        new = distinct_changes(batch).select(*log.columns).join(log.select("change_seq"), "change_seq", "left_anti")
        log.unionByName(new).write.parquet(f"{out_dir}/log_v{i}")
        later_log = spark.read.schema(LOG_SCHEMA).parquet(f"{out_dir}/log_v{i}")
        (merge_history(history, later_log, new.select("user_id").distinct())
         .write.parquet(f"{out_dir}/history_v{i}"))
        log, history = later_log, spark.read.schema(history.schema).parquet(f"{out_dir}/history_v{i}")
    return history


def in_two_batches(changes: DataFrame) -> list[DataFrame]:
    """The feed up to the middle of its time span, and the rest."""
    t = F.unix_micros("changed_at")
    span = changes.agg(F.min(t).alias("lo"), F.max(t).alias("hi")).first()
    middle = ((span["lo"] or 0) + (span["hi"] or 0)) // 2
    return [changes.where(t <= middle), changes.where(t > middle)]


def account_history_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    changes = Tables(spark, base_dir).account_changes
    return store_history(spark, in_two_batches(changes), scratch_path(spark, "account_history"))


# ---------------------------------------------------------------- erasure

def deleted_accounts(changes: DataFrame) -> DataFrame:
    """Users whose last change is a delete."""
    return changes.groupBy("user_id").agg(F.max_by("op", "change_seq").alias("op")).where("op = 'delete'").select("user_id")


def erase_from_table(path: str, users: DataFrame) -> None:
    """Delete the rows of ``users`` from the Parquet table at ``path``, which stays as it is if it has none."""
    table = users.sparkSession.read.parquet(path)
    if not table.join(users, "user_id", "left_semi").isEmpty():
        stored(table.join(users, "user_id", "left_anti").select(*table.columns), "kept_rows").write.mode("overwrite").parquet(path)


def erase_users(users: DataFrame, events_path: str, other_paths: list[str]) -> None:
    """Delete the rows of ``users`` from the event table and other stored tables, in place; rows without a user stay.

    Afterwards no file of these tables holds their data. A second run changes nothing.
    """
    erase_from_days(events_path, users)
    for path in other_paths:
        erase_from_table(path, users)


def account_data_erasure(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean event table after the data of deleted accounts has gone from it, the quarantine, the history and its log."""
    t, out = Tables(spark, base_dir), scratch_path(spark, "erasure")
    tables = run_event_ingest(spark, t.event_log, out)
    store_history(spark, [t.account_changes], f"{out}/accounts")
    users = stored(deleted_accounts(t.account_changes), "deleted_accounts")
    erase_users(users, tables["events"], [tables["quarantine"], f"{out}/accounts/history_v0", f"{out}/accounts/log_v0"])
    return read_event_table(spark, tables["events"]).select(*CLEAN_COLUMNS)


# ---------------------------------------------------------------- plan movements

NO_ACCOUNT = "(no account)"


def plan_movements(changes: DataFrame) -> DataFrame:
    """How many users moved from which plan to which in each month; staying counts as a movement too.

    Only months in which a user's account changed become rows of their own. The months between them
    are added up as one step up and one down per plan, so users who never change cost nothing.
    """
    month = (F.year("changed_at") * 12 + F.month("changed_at") - 1).alias("month")
    state = F.when(F.col("op") == "delete", NO_ACCOUNT).otherwise(F.coalesce("plan", F.lit("(none)")))
    monthly = stored(changes.groupBy("user_id", month)
                     .agg(F.max(F.struct("change_seq", state.alias("plan"))).alias("last")), "monthly_plans")
    end = monthly.agg(F.max("month") + 1).first()[0]
    months = Window.partitionBy("user_id").orderBy("month")
    ends = monthly.select("user_id", "month", F.max("last").over(months)["plan"].alias("to_plan"))
    moves = ends.select("month", "to_plan", F.coalesce(F.lag("to_plan").over(months), F.lit(NO_ACCOUNT)).alias("from_plan"),
                        F.coalesce(F.lead("month").over(months), F.lit(end)).alias("until"))
    changed = moves.groupBy("month", "from_plan", "to_plan").agg(F.count(F.lit(1)).alias("n_users"))
    steps = (moves.where(F.col("until") > F.col("month") + 1)
             .select("to_plan", F.inline(F.array(F.struct((F.col("month") + 1).alias("month"), F.lit(1).alias("step")),
                                                 F.struct(F.col("until").alias("month"), F.lit(-1).alias("step")))))
             .groupBy("to_plan", "month").agg(F.sum("step").alias("step")))
    by_plan = Window.partitionBy("to_plan").orderBy("month")
    stayed = (steps.select("to_plan", "month", F.sum("step").over(by_plan).alias("n_users"), F.lead("month").over(by_plan).alias("until"))
              .where("n_users > 0")
              .select(F.explode(F.sequence("month", F.col("until") - 1)).alias("month"), F.col("to_plan").alias("from_plan"),
                      "to_plan", "n_users"))
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    return (changed.unionByName(stayed).where(f"from_plan <> '{NO_ACCOUNT}' OR to_plan <> '{NO_ACCOUNT}'")
            .groupBy(first_day.alias("month"), "from_plan", "to_plan").agg(F.sum("n_users").alias("n_users")))


def account_plan_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month by month, how many accounts joined, left, stayed on a plan or switched."""
    return plan_movements(Tables(spark, base_dir).account_changes)


# ---------------------------------------------------------------- event enrichment

def with_account_version(user_events: DataFrame, changes: DataFrame) -> DataFrame:
    """Each event with the greatest change_seq among the user's changes at or before it.

    Events and changes are scanned together in time order (changes first at
    equal instants); a running max, led by change_seq, gives each event its version.
    The hot bot account is split into (user, hour) pieces by the scan.
    """
    ch = distinct_changes(changes)
    ev = user_events.select("event_id", "user_id", "event_time", "event_type", "event_day")
    probes = ev.select("user_id", "event_id", "event_time", "event_type", "event_day",
                       F.col("event_time").alias("_t"), F.lit(1).alias("_kind"),
                       F.lit(None).cast("struct<change_seq:bigint,op:string,plan:string,country:string>").alias("_version"))
    cands = ch.select("user_id", F.col("changed_at").alias("_t"), F.lit(0).alias("_kind"),
                      F.struct("change_seq", "op", "plan", "country").alias("_version"))
    u = probes.unionByName(cands, allowMissingColumns=True)
    t = F.unix_micros("_t")
    scanned = running_scan(u, ["user_id"], t, [t, F.col("_kind")], {"ver": (F.col("_version"), "max")})
    j = scanned.where(F.col("_kind") == 1).select("event_id", "user_id", "event_time", "event_type", "event_day", "ver.*")
    status = (F.when(F.col("op").isin("insert", "update"), "active")
              .when(F.col("op") == "delete", "deleted").otherwise("unknown"))
    active = status == "active"
    return j.select("event_id", "user_id", "event_time", "event_type", "event_day", status.alias("account_status"),
                    F.when(active, F.col("plan")).alias("plan"),
                    F.when(active, F.upper(F.trim("country"))).alias("country"))


def events_with_account_version(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return (with_account_version(_user_events(spark, base_dir), t.account_changes)
            .select("event_id", "user_id", "event_time", "account_status", "plan", "country"))


def conversion_by_plan(enriched: DataFrame) -> DataFrame:
    """Daily distinct active and buying users per plan in force at the event."""
    plan_key = F.coalesce(F.col("plan"), F.lit("(none)"))
    buyer = F.when(F.col("event_type") == "purchase", F.col("user_id"))
    return (enriched.groupBy("event_day", plan_key.alias("plan_key"))
            .agg(F.count_distinct("user_id").alias("n_active"), F.count_distinct(buyer).alias("n_buyers"))
            .withColumn("conversion", F.col("n_buyers") / F.col("n_active")))


def conversion_by_account_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return conversion_by_plan(with_account_version(_user_events(spark, base_dir), t.account_changes))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)


_CH_CTE = """
ch AS (SELECT DISTINCT ON (change_seq) * FROM account_changes ORDER BY change_seq)
"""

ACCOUNT_STATE_MERGE_SQL = "WITH " + _CH_CTE + """
, last AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY change_seq DESC) AS rn,
                  count(*) OVER (PARTITION BY user_id) AS n_changes FROM ch)
SELECT user_id, lower(trim(email)) AS email, nfc_normalize(display_name) AS display_name,
       upper(trim(country)) AS country, plan, marketing_opt_in, changed_at AS updated_at, n_changes
FROM last WHERE rn = 1 AND op <> 'delete'"""

ACCOUNT_HISTORY_VERSIONS_SQL = "WITH " + _CH_CTE + """
, nx AS (SELECT *, lead(changed_at) OVER (PARTITION BY user_id ORDER BY change_seq) AS valid_to FROM ch)
SELECT change_seq, user_id, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
       lower(trim(email)) AS email, nfc_normalize(display_name) AS display_name,
       upper(trim(country)) AS country, plan, marketing_opt_in
FROM nx WHERE op <> 'delete'"""

ACCOUNT_DATA_ERASURE_SQL = _wc(", " + _CH_CTE + """
SELECT * FROM clean WHERE user_id IS NULL OR user_id NOT IN (
  SELECT user_id FROM ch GROUP BY user_id HAVING arg_max(op, change_seq) = 'delete')""")

ACCOUNT_PLAN_MOVEMENTS_SQL = "WITH " + _CH_CTE + """
, months AS (SELECT unnest(generate_series(date_trunc('month', min(changed_at)), date_trunc('month', max(changed_at)),
                                           INTERVAL 1 MONTH)) AS m FROM ch),
users AS (SELECT DISTINCT user_id FROM ch),
moves AS (
  SELECT m, user_id,
    coalesce((SELECT arg_max(CASE WHEN op = 'delete' THEN '(no account)' ELSE coalesce(plan, '(none)') END, change_seq)
              FROM ch WHERE ch.user_id = users.user_id AND changed_at < m), '(no account)') AS from_plan,
    coalesce((SELECT arg_max(CASE WHEN op = 'delete' THEN '(no account)' ELSE coalesce(plan, '(none)') END, change_seq)
              FROM ch WHERE ch.user_id = users.user_id AND changed_at < m + INTERVAL 1 MONTH), '(no account)') AS to_plan
  FROM months, users)
SELECT CAST(m AS DATE) AS month, from_plan, to_plan, count(*) AS n_users FROM moves
WHERE from_plan <> '(no account)' OR to_plan <> '(no account)' GROUP BY ALL"""

EVENTS_WITH_ACCOUNT_VERSION_SQL = _wc(", " + _CH_CTE + """
, v AS (SELECT e.event_id, e.user_id, e.event_time, e.event_type, e.event_day,
          (SELECT max(change_seq) FROM ch WHERE ch.user_id = e.user_id AND ch.changed_at <= e.event_time) AS ver
        FROM uev e)
SELECT v.event_id, v.user_id, v.event_time,
  CASE WHEN ch.op IN ('insert', 'update') THEN 'active' WHEN ch.op = 'delete' THEN 'deleted' ELSE 'unknown' END
    AS account_status,
  CASE WHEN ch.op IN ('insert', 'update') THEN ch.plan END AS plan,
  CASE WHEN ch.op IN ('insert', 'update') THEN upper(trim(ch.country)) END AS country
FROM v LEFT JOIN ch ON ch.change_seq = v.ver""")

CONVERSION_BY_ACCOUNT_PLAN_SQL = _wc(", " + _CH_CTE + """
, v AS (SELECT e.*, (SELECT max(change_seq) FROM ch WHERE ch.user_id = e.user_id
                                                 AND ch.changed_at <= e.event_time) AS ver FROM uev e),
p AS (SELECT v.*, coalesce(CASE WHEN ch.op IN ('insert', 'update') THEN ch.plan END, '(none)') AS plan_key
      FROM v LEFT JOIN ch ON ch.change_seq = v.ver)
SELECT event_day, plan_key, count(DISTINCT user_id) AS n_active,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS n_buyers,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') / count(DISTINCT user_id) AS conversion
FROM p GROUP BY event_day, plan_key""")


# ---------------------------------------------------------------- identities

def identity_clusters(changes: DataFrame) -> DataFrame:
    """Accounts that share an e-mail address, directly or through others, as one identity each.

    Every change counts. Each user is linked to the smallest user of each of their addresses, which
    connects the same users as all pairs would, however many share an address.
    """
    email = F.lower(F.trim("email"))
    used = stored(changes.where(F.col("user_id").isNotNull())
                  .select("user_id", F.when(email != "", email).alias("email")).distinct(), "emails")
    named = used.where(F.col("email").isNotNull())
    first = named.groupBy("email").agg(F.min("user_id").alias("first"))
    groups = connected_components(named.join(first, "email"), "user_id", "first")
    users = (used.select("user_id").distinct().join(groups, F.col("user_id") == F.col("id"), "left")
             .select("user_id", F.coalesce("component", "user_id").alias("identity_id")))
    users = stored(users, "identities")
    accounts = users.groupBy("identity_id").agg(F.count(F.lit(1)).alias("n_accounts"))
    emails = (named.join(users, "user_id").select("identity_id", "email").distinct()
              .groupBy("identity_id").agg(F.count(F.lit(1)).alias("n_emails")))
    return (users.join(accounts, "identity_id").join(emails, "identity_id", "left")
            .select("user_id", "identity_id", "n_accounts", F.coalesce("n_emails", F.lit(0)).alias("n_emails")))


def account_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity_clusters(Tables(spark, base_dir).account_changes)
