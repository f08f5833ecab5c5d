"""Page quality and toxicity scores learned from human judgments.

Features are hashed term frequencies of the page title and article text,
weighted by IDF (MLlib, fitted on training pages only); one logistic
regression per target. Training pages are the labelled pages outside the
held-out MD5 buckets; every usable page is scored, and the held-out AUCs are
written next to the models.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.crawl import extract_text
from quarry.plans.labels import consensus
from quarry.plans.vectors import heldout_flag
from quarry.session import scratch_path
from quarry.sources.tables import Tables

N_FEATURES = 1 << 18


def _pipeline(label: str) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="doc", outputCol="tokens", pattern=r"[^\p{L}\p{Nd}]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=N_FEATURES),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol=label, regParam=0.01, maxIter=100,
                           probabilityCol=f"prob_{label}", rawPredictionCol=f"raw_{label}",
                           predictionCol=f"pred_{label}")])


def score_pages(spark: SparkSession, fetches: DataFrame, labels: DataFrame, out_dir: str) -> DataFrame:
    pages = extract_text(fetches).select(
        "fetch_id", F.concat_ws("\n", F.coalesce("title", F.lit("")), "text").alias("doc"),
        heldout_flag("fetch_id").alias("heldout"))
    cons = consensus(labels).select("fetch_id", F.col("quality_label").cast("double").alias("quality"),
                                    F.col("toxic_label").cast("double").alias("toxic"))
    data = pages.join(cons, "fetch_id", "left").checkpoint()
    scored = data
    metrics = []
    for label, out_col in (("quality", "p_quality"), ("toxic", "p_toxic")):
        train = data.where(F.col(label).isNotNull() & ~F.col("heldout"))
        model = _pipeline(label).fit(train)
        model.write().overwrite().save(f"{out_dir}/model_{label}")
        pred = model.transform(scored)
        scored = pred.select(*scored.columns, vector_to_array(f"prob_{label}")[1].alias(out_col)).checkpoint()
        test = pred.where(F.col("heldout") & F.col(label).isNotNull())
        auc = BinaryClassificationEvaluator(rawPredictionCol=f"raw_{label}", labelCol=label,
                                            metricName="areaUnderROC").evaluate(test)
        metrics.append((label, test.count(), float(auc)))
    out = scored.select("fetch_id", "p_quality", "p_toxic", "heldout")
    out.where("heldout").write.mode("overwrite").parquet(f"{out_dir}/heldout_scores")
    spark.createDataFrame(metrics, "target string, n_heldout bigint, auc double").write.mode("overwrite") \
        .parquet(f"{out_dir}/heldout_metrics")
    return out


def quality_toxicity_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return score_pages(spark, t.web_fetches, t.text_labels, scratch_path(spark, "page_classifier"))
