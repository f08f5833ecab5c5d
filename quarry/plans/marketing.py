"""Which channels bring revenue, and which users are likely to buy next."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.scan import running_scan
from quarry.plans.daily import EVENT_VALUE_FX_ASOF_SQL, euro_values
from quarry.plans.events import _user_events, _with_clean
from quarry.session import scratch_path, stored
from quarry.sources.tables import Tables

WEEK_US = 7 * 24 * 3_600_000_000


# ---------------------------------------------------------------- attribution

def referrer(props: Column) -> Column:
    """The referrer of a view, if ``props`` is a JSON object that names one as a string."""
    parsed = F.when(props.rlike(r"^\s*\{") & props.rlike(r"\}\s*$"), F.try_parse_json(props))
    kind = F.schema_of_variant(F.try_variant_get(parsed, "$.referrer", "variant"))
    return F.when(kind == "STRING", F.try_variant_get(parsed, "$.referrer", "string"))


def attributed_revenue(user_events: DataFrame, values: DataFrame) -> DataFrame:
    """Euro revenue and purchases per day and channel.

    A purchase's value is split equally over the user's views with a referrer in the seven days up to it;
    without any, it goes to the null channel. Views are not paired with purchases: a running count of views per
    user and channel, read at both ends of the week, gives how many there were, whatever their number.
    """
    at = F.unix_micros("event_time")
    touches = (user_events.where("event_type = 'view'").select("user_id", referrer(F.col("props")).alias("channel"), at.alias("t"))
               .where("channel is not null"))
    touches = stored(touches.groupBy("user_id", "channel", "t").agg(F.count(F.lit(1)).alias("n")), "touches")
    bought = stored(user_events.where("event_type = 'purchase'").join(
        values.where("value_eur is not null").select("event_id", "value_eur"), "event_id")
        .select("event_id", "user_id", "event_day", "value_eur", at.alias("t")), "purchases")
    channels = touches.select("user_id", "channel").distinct()
    # The end of the week counts views up to the purchase, its start those before the week.
    edges = F.explode(F.array(F.struct(F.col("t"), F.lit(2).alias("place"), F.lit(1).alias("sign")),
                              F.struct((F.col("t") - WEEK_US).alias("t"), F.lit(0).alias("place"), F.lit(-1).alias("sign"))))
    probes = bought.join(channels, "user_id").select("user_id", "channel", "event_id", edges.alias("e"))
    rows = (probes.select("user_id", "channel", "event_id", "e.*", F.lit(0).cast("long").alias("n"))
            .unionByName(touches.withColumn("place", F.lit(1)), allowMissingColumns=True))
    counted = running_scan(rows, ["user_id", "channel"], F.col("t"), [F.col("t"), F.col("place")], {"seen": (F.col("n"), "sum")})
    shares = (counted.where("event_id is not null").groupBy("event_id", "channel")
              .agg(F.sum(F.col("seen") * F.col("sign")).alias("n")).where("n > 0"))
    totals = shares.groupBy("event_id").agg(F.sum("n").alias("total"))
    share = F.coalesce(F.col("n") / F.col("total"), F.lit(1.0))
    return (bought.join(totals, "event_id", "left").join(shares, "event_id", "left").groupBy("event_day", "channel")
            .agg(F.count(F.lit(1)).alias("n_purchases"), F.sum(F.col("value_eur") * share).alias("revenue_eur")))


def channel_revenue_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    events = _user_events(spark, base_dir)
    return attributed_revenue(events, euro_values(events, Tables(spark, base_dir).fx_rates))


# ---------------------------------------------------------------- propensity

def behaviour(user_events: DataFrame, until: Column) -> DataFrame:
    """What each user did before ``until``: log counts in the last one, three, seven and 14 days and ever, and recency."""
    age = (F.unix_micros(until) - F.unix_micros("event_time")) / (24 * 3_600_000_000)
    counts = [F.log1p(F.count_if((F.col("event_type") == kind) & (F.col("age") <= days)).cast("double")).alias(f"{kind}_{name}")
              for kind in ("view", "click", "add_to_cart", "purchase") for name, days in
              (("1", 1), ("3", 3), ("7", 7), ("14", 14), ("ever", 1e9))]
    return (user_events.where(F.col("event_time") < until).withColumn("age", age).groupBy("user_id")
            .agg(*counts, F.log1p(F.min("age")).alias("last_seen"), F.log1p(F.max("age")).alias("first_seen")))


def purchase_propensity(user_events: DataFrame, at: str, out_dir: str) -> DataFrame:
    """A score per user for buying in the seven days from ``at``, and whether they did.

    The model learns from behaviour up to a week earlier and the purchases of that week, so nothing
    from ``at`` on has a part in it. Where that week teaches nothing, every user gets the share that bought.
    """
    now = F.lit(at).cast("timestamp")
    week = F.expr("INTERVAL 7 DAYS")

    def labelled(start: Column) -> DataFrame:
        buyers = (user_events.where((F.col("event_type") == "purchase") & (F.col("event_time") >= start)
                                    & (F.col("event_time") < start + week)).select("user_id").distinct()
                  .withColumn("bought", F.lit(True)))
        known = behaviour(user_events, start)
        features = VectorAssembler(inputCols=known.columns[1:], outputCol="features")
        return features.transform(known).join(buyers, "user_id", "left").select(
            "user_id", "features", F.coalesce("bought", F.lit(False)).alias("bought"))

    train = stored(labelled(now - week).withColumn("label", F.col("bought").cast("double")), "propensity_training")
    share = train.agg(F.avg("label")).first()[0]
    judged = labelled(now)
    if share in (None, 0.0, 1.0):
        return judged.select("user_id", F.lit(share or 0.0).alias("p_buy"), "bought")
    model = LogisticRegression(regParam=0.01).fit(train)
    model.write().save(f"{out_dir}/model")
    scored = stored(model.transform(judged).select("user_id", vector_to_array("probability")[1].alias("p_buy"), "bought"), "propensity")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_buy", labelCol="label").evaluate(
        scored.withColumn("label", F.col("bought").cast("double")))
    (scored.agg(F.count(F.lit(1)).alias("n_users"), F.count_if("bought").alias("n_bought"), F.lit(auc).alias("auc"))
     .write.parquet(f"{out_dir}/metrics"))
    return scored


def purchase_propensity_model(spark: SparkSession, base_dir: str, at: str = "2026-03-22") -> DataFrame:
    return purchase_propensity(_user_events(spark, base_dir), at, scratch_path(spark, "propensity_model"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

CHANNEL_REVENUE_ATTRIBUTION_SQL = _with_clean(", eur AS (" + EVENT_VALUE_FX_ASOF_SQL + """),
p AS (SELECT uev.event_id, uev.user_id, uev.event_time, uev.event_day, eur.value_eur FROM uev JOIN eur USING (event_id)
      WHERE event_type = 'purchase' AND value_eur IS NOT NULL),
t AS (SELECT user_id, event_time, json_extract_string(props, '$.referrer') AS channel
      FROM (SELECT * REPLACE (CASE WHEN json_valid(props) THEN props END AS props) FROM uev WHERE event_type = 'view')
      WHERE json_type(props, '$.referrer') = 'VARCHAR'),
m AS (SELECT p.*, t.channel, count(*) OVER (PARTITION BY event_id) AS n
      FROM p LEFT JOIN t ON t.user_id = p.user_id AND t.event_time BETWEEN p.event_time - INTERVAL 7 DAY AND p.event_time)
SELECT event_day, channel, count(DISTINCT event_id) AS n_purchases, sum(value_eur / n) AS revenue_eur
FROM m GROUP BY ALL""")
