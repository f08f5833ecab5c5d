"""Human judgments of crawled pages: majority labels per page and each
annotator's agreement with them.

Both jobs are two aggregations: the latest judgment per (fetch, annotator),
then vote counts per fetch. Vote counts are sums, so they combine map-side and
a page judged by many annotators never gathers its judgments into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import Tables


def counted_judgments(labels: DataFrame) -> DataFrame:
    """Each annotator's latest judgment of each fetch (judged_at, then judgment_id)."""
    latest = F.max(F.struct("judged_at", "judgment_id", "quality", "toxic")).alias("j")
    return (labels.groupBy("fetch_id", "annotator_id").agg(latest)
            .select("fetch_id", "annotator_id", "j.judgment_id", "j.quality", "j.toxic"))


def _majority(ones: Column, zeros: Column, votes: Column) -> Column:
    return F.when(ones * 2 > votes, F.lit(1)).when(zeros * 2 > votes, F.lit(0)).cast("int")


def consensus(labels: DataFrame) -> DataFrame:
    """Per fetch: judges, strict-majority quality and toxicity labels and the quality agreement."""
    c = counted_judgments(labels)
    g = c.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("n_judges"),
        F.count("quality").alias("qn"), F.count_if(F.col("quality") == 1).alias("q1"),
        F.count_if(F.col("quality") == 0).alias("q0"),
        F.count("toxic").alias("tn"), F.count_if(F.col("toxic") == 1).alias("t1"),
        F.count_if(F.col("toxic") == 0).alias("t0"))
    q = _majority(F.col("q1"), F.col("q0"), F.col("qn"))
    agree = F.when(q == 1, F.col("q1") / F.col("qn")).when(q == 0, F.col("q0") / F.col("qn"))
    return g.select("fetch_id", F.col("n_judges").cast("bigint"), q.alias("quality_label"),
                    _majority(F.col("t1"), F.col("t0"), F.col("tn")).alias("toxic_label"),
                    agree.alias("quality_agreement"))


def label_consensus(spark: SparkSession, base_dir: str) -> DataFrame:
    return consensus(Tables(spark, base_dir).text_labels)


LABEL_CONSENSUS_SQL = """
WITH c AS (
  SELECT fetch_id, annotator_id, arg_max(quality, (judged_at, judgment_id)) AS quality,
         arg_max(toxic, (judged_at, judgment_id)) AS toxic
  FROM text_labels GROUP BY fetch_id, annotator_id),
g AS (
  SELECT fetch_id, count(*) AS n_judges, count(quality) AS qn, count(*) FILTER (WHERE quality = 1) AS q1,
         count(*) FILTER (WHERE quality = 0) AS q0, count(toxic) AS tn,
         count(*) FILTER (WHERE toxic = 1) AS t1, count(*) FILTER (WHERE toxic = 0) AS t0
  FROM c GROUP BY fetch_id),
l AS (
  SELECT *, CASE WHEN q1 * 2 > qn THEN 1 WHEN q0 * 2 > qn THEN 0 END AS quality_label,
         CASE WHEN t1 * 2 > tn THEN 1 WHEN t0 * 2 > tn THEN 0 END AS toxic_label
  FROM g)
SELECT fetch_id, n_judges, CAST(quality_label AS INTEGER) AS quality_label,
       CAST(toxic_label AS INTEGER) AS toxic_label,
       CASE WHEN quality_label = 1 THEN q1 / qn WHEN quality_label = 0 THEN q0 / qn END AS quality_agreement
FROM l
"""


def agreement(labels: DataFrame) -> DataFrame:
    """Per annotator: counted judgments, those comparable with a majority label, and agreement."""
    c = counted_judgments(labels)
    cons = consensus(labels).select("fetch_id", "n_judges", "quality_label")
    j = c.join(cons, "fetch_id")
    compared = F.col("quality").isNotNull() & (F.col("n_judges") >= 2) & F.col("quality_label").isNotNull()
    g = j.groupBy("annotator_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_judged"), F.count_if(compared).cast("bigint").alias("n_compared"),
        F.count_if(compared & (F.col("quality") == F.col("quality_label"))).cast("bigint").alias("n_agree"))
    return g.withColumn("agreement", F.when(F.col("n_compared") > 0, F.col("n_agree") / F.col("n_compared")))


def annotator_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    return agreement(Tables(spark, base_dir).text_labels)


ANNOTATOR_AGREEMENT_SQL = """
WITH c AS (
  SELECT fetch_id, annotator_id, arg_max(quality, (judged_at, judgment_id)) AS quality
  FROM text_labels GROUP BY fetch_id, annotator_id),
g AS (
  SELECT fetch_id, count(*) AS n_judges, count(quality) AS qn, count(*) FILTER (WHERE quality = 1) AS q1,
         count(*) FILTER (WHERE quality = 0) AS q0
  FROM c GROUP BY fetch_id),
l AS (SELECT fetch_id, n_judges, CASE WHEN q1 * 2 > qn THEN 1 WHEN q0 * 2 > qn THEN 0 END AS quality_label FROM g),
j AS (
  SELECT c.annotator_id, c.quality, l.quality_label,
         c.quality IS NOT NULL AND l.n_judges >= 2 AND l.quality_label IS NOT NULL AS compared
  FROM c JOIN l USING (fetch_id))
SELECT annotator_id, count(*) AS n_judged, count(*) FILTER (WHERE compared) AS n_compared,
       count(*) FILTER (WHERE compared AND quality = quality_label) AS n_agree,
       CASE WHEN count(*) FILTER (WHERE compared) > 0
            THEN (count(*) FILTER (WHERE compared AND quality = quality_label))
                 / (count(*) FILTER (WHERE compared)) END AS agreement
FROM j GROUP BY annotator_id
"""
