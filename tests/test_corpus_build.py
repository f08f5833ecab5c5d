"""The crawl-to-corpus job: stage bookkeeping and exact columns of kept pages."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from quarry.plans import corpus_build
from quarry.sources.tables import Tables


def test_each_page_is_judged_once(spark, sf0001, monkeypatch):
    """Pages that a stage drops are listed from its stored result, not by judging all pages again."""
    judged, signals = spark.sparkContext.accumulator(0), corpus_build.quality_signals

    @F.udf("boolean")
    def counted(keep):
        judged.add(1)
        return keep

    monkeypatch.setattr(corpus_build, "quality_signals", lambda *args: signals(*args).withColumn("keep", counted("keep")))
    t = Tables(spark, sf0001)
    paths = corpus_build.build_corpus(spark, t.web_fetches, t.eval_items, tempfile.mkdtemp(prefix="corpus-"))
    counts = {r.stage: r.rows_in for r in spark.read.parquet(paths["stage_counts"]).collect()}
    assert judged.value == counts["quality"] > 0
