"""The whole crawl-to-corpus job, stage by stage:

1. latest usable fetch per normalized URL;
2. article text of each chosen page;
3. quality filter (keep flag of the quality signals);
4. decontamination against evaluation passages (13-word overlaps);
5. exact dedup (smallest fetch_id per identical text);
6. near dedup (smallest fetch_id per MinHash cluster);
7. redaction of personal data and secrets.

Writes the corpus table, the dropped pages with the stage that dropped them,
and the row counts in and out of every stage. Each stage is the same function
that its stand-alone job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import words
from quarry.plans.corpus import contamination, exact_groups, near_duplicate_clusters, quality_signals, redact_documents
from quarry.plans.crawl import extract_text, latest_state
from quarry.session import scratch_path, stored
from quarry.sources.tables import Tables


def build_corpus(spark: SparkSession, fetches: DataFrame, eval_items: DataFrame, out_dir: str) -> dict[str, str]:
    paths = {k: f"{out_dir}/{k}" for k in ("corpus", "dropped", "stage_counts")}
    latest = latest_state(fetches).where("latest is not null").select("latest.fetch_id", "url_norm")
    latest = stored(latest, "latest")
    pages = stored(extract_text(fetches.join(latest, "fetch_id", "left_semi")).join(latest, "fetch_id")
                   .select("fetch_id", "url_norm", "text"), "pages")
    n_latest = latest.count()
    counts = [("latest_pages", fetches.count(), n_latest), ("extract_text", n_latest, pages.count())]
    dropped = []

    def stage(name: str, before: DataFrame, keep_ids: DataFrame) -> DataFrame:
        after = stored(before.join(keep_ids, "fetch_id", "left_semi"), name)
        # What is dropped follows from the stored pages, so that no stage's work is done twice.
        dropped.append(before.join(after, "fetch_id", "left_anti").select("fetch_id", "url_norm", F.lit(name).alias("stage")))
        counts.append((name, counts[-1][2], after.count()))
        return after

    q = quality_signals(pages, "text", "fetch_id")
    s3 = stage("quality", pages, q.where("keep").select("fetch_id"))
    bench = eval_items.select("item_id", F.col("passage").alias("text"))
    c = contamination(s3, bench, text_col="text", id_col="fetch_id")
    s4 = stage("decontaminate", s3, c.where(~F.col("contaminated")).select("fetch_id"))
    ex = exact_groups(s4, "text", "fetch_id")
    s5 = stage("exact_dedup", s4, ex.where(F.col("fetch_id") == F.col("canonical_id")).select("fetch_id"))
    near = near_duplicate_clusters(s5.select(F.col("fetch_id").alias("doc_id"), "text"))
    s6 = stage("near_dedup", s5, near.where(F.col("doc_id") == F.col("cluster_id"))
               .select(F.col("doc_id").alias("fetch_id")))
    red = redact_documents(s6, "text", "fetch_id")
    corpus = (s6.select("fetch_id", "url_norm").join(red, "fetch_id")
              .select("fetch_id", "url_norm", F.col("text_redacted").alias("text"),
                      F.size(words(F.col("text_redacted"))).cast("bigint").alias("n_words")))
    corpus.write.mode("overwrite").parquet(paths["corpus"])
    counts.append(("redact", counts[-1][2], spark.read.parquet(paths["corpus"]).count()))
    all_dropped = dropped[0]
    for d in dropped[1:]:
        all_dropped = all_dropped.unionByName(d)
    all_dropped.write.mode("overwrite").parquet(paths["dropped"])
    spark.createDataFrame(counts, "stage string, rows_in bigint, rows_out bigint").write.mode("overwrite") \
        .parquet(paths["stage_counts"])
    return paths


def crawl_corpus_build(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    paths = build_corpus(spark, t.web_fetches, t.eval_items, scratch_path(spark, "corpus_build"))
    return spark.read.parquet(paths["corpus"])
