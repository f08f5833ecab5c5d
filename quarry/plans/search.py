"""Keyword search over the corpus, ranked by BM25."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import letter_digit_tokens
from quarry.session import stored
from quarry.sources.tables import Tables

K1, B = 1.2, 0.75
BROADCAST_MAX_ROWS = 2_000_000
# A task scores documents of about this many words, so its memory doesn't grow with the corpus.
TASK_WORDS = 1_000_000


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (doc_id, text) that fit each query (item_id, text) best, or fewer if fewer share a word.

    Words of documents that no query asks for are dropped where they are read. The rest is shuffled once,
    by document; scores are summed and the best documents picked within those partitions before the
    last shuffle, so few rows per query and partition leave them. Beyond BROADCAST_MAX_ROWS words in all
    queries together, scores take a shuffle of their own.
    """
    asked = stored(queries.select("item_id", F.explode(F.array_distinct(letter_digit_tokens(F.col("text")))).alias("token")),
                   "query_tokens")
    texts = (docs.select("doc_id", letter_digit_tokens(F.col("text")).alias("tokens")).where(F.size("tokens") > 0)
             .withColumn("n", F.size("tokens")))
    corpus = texts.agg(F.count(F.lit(1)).alias("size"), F.avg("n").alias("length")).first()
    tasks = 1 + int(corpus["size"] * (corpus["length"] or 0)) // TASK_WORDS
    found = (texts.select("doc_id", "n", F.explode("tokens").alias("token"))
             .join(asked.select("token").distinct(), "token", "left_semi").repartition(tasks, "doc_id")
             .groupBy("doc_id", "n", "token").agg(F.count(F.lit(1)).alias("f")))
    df = F.count(F.lit(1))
    weights = stored(found.groupBy("token").agg(F.log(1 + (F.lit(corpus["size"]) - df + 0.5) / (df + 0.5)).alias("idf")), "idf")
    saturation = F.col("f") + K1 * (1 - B + B * F.col("n") / F.lit(corpus["length"]))
    wanted = stored(asked.join(weights, "token"), "query_weights")
    if wanted.count() <= BROADCAST_MAX_ROWS:
        wanted = F.broadcast(wanted)
    scores = (found.join(wanted, "token").groupBy("item_id", "doc_id")
              .agg(F.round(F.sum(F.col("idf") * (K1 + 1) * F.col("f") / saturation), 6).alias("score")))
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return (scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def document_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best documents for each benchmark text."""
    t = Tables(spark, base_dir)
    return best_documents(t.documents, t.benchmark)
