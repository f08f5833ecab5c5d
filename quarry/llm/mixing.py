"""Mixing sources to target weights.

Every source gets a share of the corpus by weight. Dividing that target by the
source's own size gives its repetition rate, and each document is emitted
floor(rate) times plus once more with the probability of the remaining
fraction. The extra copy is decided by a hash of the document's id, so reruns
agree and no order or partitioning matters.

Everything runs as DataFrame expressions. Sizes are summed per source before
the shuffle; what remains is one row per source, which is joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
N_SEEDS = 32


def n_words(text: Column) -> Column:
    """Number of words parted by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_rates(sized: DataFrame, weights: tuple = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source its ``source_size``, ``target`` and repetition ``rate``.

    ``sized`` has the columns source and size. Sources take the ``weights`` in
    turn, by code point with null last, and share the total size. No target
    exceeds ``max_repeats`` times the source's size: what it would get beyond is
    shared among the others by weight. In the order of limit per weight, the share
    per weight that the earlier sources leave when filled to their limits rises
    until the first source that stays below its limit, and falls from there on.
    Its peak is therefore the level to which all sources are filled.
    A source of size zero has target and rate zero.
    """
    total = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * max_repeats
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / F.sum("weight").over(rest))
    filled = (total.withColumn("weight", weight).withColumn("limit", limit).withColumn("share", share)
              .withColumn("level", F.max("share").over(everything)))
    target = F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight"))
    return filled.select("source", "source_size", target.alias("target"),
                         F.when(F.col("source_size") > 0, F.least(F.lit(float(max_repeats)), target / F.col("source_size")))
                         .otherwise(0.0).alias("rate"))


def extra_copy(seed: Column, doc_id: Column, rate: Column) -> Column:
    """1 with the probability of the rate's fraction, else 0, by a hash of seed and id."""
    chance = F.pmod(F.xxhash64(seed, doc_id), F.lit(1 << 52)) / float(1 << 52)
    return (chance < rate - F.floor(rate)).cast("long")


def source_plan(sized: DataFrame, id_col: str = "doc_id", n_seeds: int = N_SEEDS) -> DataFrame:
    """The rates of ``source_rates`` and, per source, the ``seed`` that brings its copies nearest to the target.

    A source of few or very unequal documents can end far from its target by
    chance. All ``n_seeds`` draws are summed in one pass, and the best one is kept.
    """
    rates = source_rates(sized)
    joined = sized.join(rates.select(F.struct("source").alias("of"), "rate"), F.struct("source").eqNullSafe(F.col("of")))
    drawn = joined.groupBy("of").agg(*[
        F.sum(extra_copy(F.lit(k), F.col(id_col), F.col("rate")) * F.col("size")).alias(f"drawn{k}")
        for k in range(n_seeds)])
    wanted = (F.col("rate") - F.floor("rate")) * F.col("source_size")
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"drawn{k}") - wanted), F.lit(k).alias("seed"))
                                 for k in range(n_seeds)]))
    return rates.join(drawn, F.struct("source").eqNullSafe(F.col("of"))).select(
        "of", F.struct("source_size", "target", "rate", best["seed"].alias("seed")).alias("mix"))


def with_copies(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with the struct ``mix`` of its source and ``copies``, the times that the mix takes each document."""
    return (docs.join(plan, F.struct(docs["source"]).eqNullSafe(plan["of"])).drop("of")
            .withColumn("copies", (F.floor("mix.rate") + extra_copy(F.col("mix.seed"), F.col(id_col), F.col("mix.rate")))
                        .cast("long")))


def sizes(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Id, source and number of words of each document, stored so that the texts are read once for it."""
    return stored(docs.select(id_col, "source", n_words(F.col("text")).alias("size")), "sizes")


def mix_sources(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it, with unchanged columns.

    Null or empty texts have size zero. Null is a source of its own. Repeated rows
    count like any others and get equal decisions.
    """
    plan = stored(source_plan(sizes(docs, id_col), id_col), "mix")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), id_col, "source")
    return (with_copies(rows, plan, id_col).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes of each document, beside its source's size and target."""
    sized = sizes(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return with_copies(sized, source_plan(sized)).select(
        "doc_id", "size", "mix.source_size", "mix.target", (F.col("copies") * F.col("size")).alias("taken"))
