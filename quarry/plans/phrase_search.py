"""Word-for-word search in a stored index that grows by segments.

The index holds one row for every two neighbouring tokens of a document: both tokens, the
document and the position. Pairs are far rarer than single words, so a phrase with
common words still has few places to look at, and every comparison is an equality join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import letter_digit_tokens
from quarry.session import scratch_path, stored
from quarry.sources.tables import Tables

INDEX_SCHEMA = "token string, next string, doc_id long, pos int, segment string"
BROADCAST_MAX_ROWS = 2_000_000
BATCHES = 2


def by_token(pairs: DataFrame) -> DataFrame:
    """Pairs with equal tokens together and in order, so that a reader skips the parts of a file with other words.

    Partitions that a very common pair would make too large are split.
    """
    return pairs.hint("rebalance", "token", "next").sortWithinPartitions("token", "next", "doc_id", "pos")


def add_segment(docs: DataFrame, index_dir: str, name: str) -> None:
    """Index ``docs`` (doc_id, text) as the segment ``name``; no other segment is read or changed.

    A batch that runs again under its name replaces its own segment.
    """
    tokens = docs.select("doc_id", letter_digit_tokens(F.col("text")).alias("t")).where(F.size("t") > 1)
    pairs = F.arrays_zip(F.col("t").alias("token"), F.slice("t", F.lit(2), F.size("t")).alias("next"))
    (tokens.select("doc_id", F.posexplode(pairs).alias("pos", "pair"))
     .select("pair.token", "pair.next", "doc_id", "pos").where(F.col("next").isNotNull())
     .transform(by_token).write.mode("overwrite").parquet(f"{index_dir}/segment={name}"))


def read_index(spark: SparkSession, index_dir: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(index_dir)


def merge_segments(spark: SparkSession, index_dir: str, merged_dir: str) -> None:
    """Write all segments of an index as the only segment of a new one, once there are many small ones."""
    read_index(spark, index_dir).drop("segment").transform(by_token).write.parquet(f"{merged_dir}/segment=merged")


def sentences(texts: DataFrame) -> DataFrame:
    """The sentences of ``texts`` (item_id, text) with two tokens or more, numbered from 1 in text order."""
    pieces = texts.select("item_id", F.posexplode(F.split("text", r"[.!?\n]", -1)).alias("piece", "text"))
    found = (pieces.select("item_id", "piece", letter_digit_tokens(F.col("text")).alias("tokens"))
             .where(F.size("tokens") > 1))
    order = Window.partitionBy("item_id").orderBy("piece")
    return found.select("item_id", F.row_number().over(order).alias("phrase_no"), "tokens")


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_MAX_ROWS else df


def find_phrases(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Where each phrase (item_id, phrase_no, tokens) starts in the indexed documents.

    Every phrase is looked up by its rarest pair. Each place found must then also have the
    other pairs; every second one is enough to cover all tokens. Equal phrases are looked up once.
    """
    asked = stored(phrases.withColumn("phrase", F.array_join("tokens", " ")), "phrases")
    size = F.size("tokens")
    offsets = F.array_distinct(F.concat(F.sequence(F.lit(0), size - 2, F.lit(2)), F.array(size - 2)))
    pairs = (asked.dropDuplicates(["phrase"]).select("phrase", "tokens", F.explode(offsets).alias("offset"))
             .select("phrase", "offset", F.get("tokens", F.col("offset")).alias("token"),
                     F.get("tokens", F.col("offset") + 1).alias("next")))
    pairs = stored(pairs, "phrase_pairs")
    postings = stored(index.join(_small(pairs.select("token", "next").distinct()), ["token", "next"], "left_semi")
                      .select("token", "next", "doc_id", "pos"), "asked_postings")
    counts = postings.groupBy("token", "next").agg(F.count(F.lit(1)).alias("n"))
    rarest = (pairs.join(counts, ["token", "next"], "left").groupBy("phrase")
              .agg(F.min_by(F.struct("token", "next", "offset"), F.struct(F.coalesce("n", F.lit(0)), "offset")).alias("p"),
                   F.count(F.lit(1)).alias("n_pairs")).select("phrase", "n_pairs", "p.*"))
    rarest = _small(stored(rarest, "rarest_pairs"))
    starts = (postings.join(rarest, ["token", "next"])
              .select("phrase", "n_pairs", "doc_id", (F.col("pos") - F.col("offset")).alias("start"),
                      F.col("offset").alias("known")).where("start >= 0"))
    rest = (starts.join(_small(pairs), "phrase").where("offset <> known")
            .select("phrase", "n_pairs", "doc_id", "start", "token", "next", (F.col("start") + F.col("offset")).alias("pos")))
    whole = (rest.join(postings, ["token", "next", "doc_id", "pos"]).groupBy("phrase", "n_pairs", "doc_id", "start")
             .agg(F.count(F.lit(1)).alias("n")).where("n = n_pairs - 1").select("phrase", "doc_id", "start"))
    hits = (starts.where("n_pairs = 1").select("phrase", "doc_id", "start").unionByName(whole).groupBy("phrase", "doc_id")
            .agg(F.count(F.lit(1)).alias("n_hits"), F.min("start").cast("long").alias("first_pos")))
    return asked.join(hits, "phrase").select("item_id", "phrase_no", "doc_id", "n_hits", "first_pos")


def document_phrase_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that quote a sentence of the benchmark texts word for word, from an index filled in batches."""
    t, index_dir = Tables(spark, base_dir), scratch_path(spark, "phrase_index")
    for i in range(BATCHES):
        add_segment(t.documents.where(F.pmod("doc_id", F.lit(BATCHES)) == i), index_dir, f"batch-{i}")
    return find_phrases(read_index(spark, index_dir), sentences(t.benchmark))
