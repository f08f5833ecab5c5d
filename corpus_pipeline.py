"""Prepares a corpus for training: from raw documents to token ids.

Each stage takes the documents that the one before it kept. Stages that filter
leave the columns as they are; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import languages, mixing, pieces, secrets, simhash
from quarry.session import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach, labelled by what they contain; the rest goes.

    Null texts and texts without a letter go as well. If no document has a label, there is
    nothing to learn from and all documents stay as they are.
    """
    model = languages.train(docs)
    if not model.names:
        return docs
    found = languages.identify(docs, model, only_known=True)
    return (docs.withColumn("lang", F.get(found, F.lit(0))["lang"]).where("lang is not null").select(docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked. Null and empty texts are one group."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with keys, passwords and tokens in their texts masked; null texts stay null."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source has its share of the words. Null is a source of its own."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, also of repeated ones; null and empty texts have none."""
    return pieces.encode_texts(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next one starts."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "_"))
    return docs
