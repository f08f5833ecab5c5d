"""Quality rules with thresholds that adapt to language and source.

What is an odd share of symbols or of repeated lines depends on the language
and on where a text comes from. Each signal's distribution is therefore
summarised per language and source in a quantile sketch. Sketches merge, so
any number of tasks can build them, and a language's is the merger of those of
its sources. The upper fence of a signal is its third quartile plus a multiple of the
deviation of its quantiles; documents beyond a fence are dropped. Most documents have no
symbols and no repeated lines, so the quartiles of these signals are often 0, but
the highest quantiles tell how usual such documents are in a group. A source is judged as if
some documents of its language were added to it, and a language as if some of the corpus were.
Two fixed rules, for very short and for mostly repeated texts, always hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.word_hashes import WordHashes, window_hashes
from quarry.session import stored

SYMBOLS = b"#*$%&|<>"
NOT_SYMBOLS = bytes(set(range(256)) - set(SYMBOLS))
CONTINUED = bytes(range(0x80, 0xC0))
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Standard deviations from the third quartile to the fence.
FENCE = 3.0
#: So many documents of its language count with those of a source, and so many of the corpus with those of a language.
ADDED = 50
SKETCH_SIZE = 2000
#: The quantiles that describe a signal's distribution.
RANKS = [(i + 0.5) / 500 for i in range(500)]


def text_counts(text: bytes | None, hashes: WordHashes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated windows."""
    text = text or b""
    words = text.split()
    chars = sum(map(len, words)) - (len(text) - len(text.translate(None, CONTINUED)))
    symbols = len(text.translate(None, NOT_SYMBOLS))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    windows = window_hashes(hashes.of(words), REPEAT_WINDOW)
    repeated = 0
    if len(windows):
        _, group, size = np.unique(windows, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(size[group] > 1)
        if len(starts):
            steps = np.zeros(len(words) + 1, np.int64)
            steps[starts] += 1
            steps[starts + REPEAT_WINDOW] -= 1
            repeated = int(np.count_nonzero(np.cumsum(steps)))
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated


def quality_signals(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts per row of ``docs`` beside its id, lang and source. A null text has none."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for pdf in batches:
            counts = np.array([text_counts(t, hashes) for t in pdf["text"]], np.int64).reshape(-1, len(names))
            yield pd.concat([pdf.drop(columns="text"), pd.DataFrame(counts, pdf.index, names)], axis=1)

    rows = docs.select(F.col(id_col).alias("doc_id"), "lang", "source", F.col("text").cast("binary").alias("text"))
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema[:3])
    return rows.mapInPandas(run, kept + "".join(f", {n} long" for n in names))


def shares() -> dict[str, Column]:
    """The signals that are compared with fences, from the counts.

    All lie between 0 and 1, so that one extreme text can't widen a fence much. Word length is
    therefore the share of word characters when each word counts as one more.
    """
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "dup_line_share": F.col("n_dup_lines") / words,
        "word_length": F.col("word_chars") / (F.col("word_chars") + words),
    }


def fences(signals: DataFrame, fence: float = FENCE) -> DataFrame:
    """``(group, fences)`` for each language and source, from merged sketches."""
    names = list(shares())
    rows = signals.select("lang", "source", *[v.alias(k) for k, v in shares().items()])
    by_source = stored(rows.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(k, SKETCH_SIZE).alias(k) for k in names]), "sketches")

    def merged(*by: str) -> DataFrame:
        return by_source.groupBy(*by).agg(
            F.sum("n").alias("n"), *[F.kll_merge_agg_double(k, SKETCH_SIZE).alias(k) for k in names])

    def levels(of: DataFrame) -> Column:
        def level(k: str) -> Column:
            def average(power: int) -> Column:
                quantiles = F.kll_sketch_get_quantile_double(of[k], F.array(*map(F.lit, RANKS)))
                return F.aggregate(quantiles, F.lit(0.0), lambda total, x: total + F.pow(x, F.lit(power))) / len(RANKS)
            return F.struct(F.kll_sketch_get_quantile_double(of[k], F.lit(0.75)).alias("third"), average(1).alias("mean"),
                            F.greatest(F.lit(0.0), average(2) - average(1) * average(1)).alias("variance")).alias(k)
        return F.struct(*[level(k) for k in names])

    def mixed(group: str, n: str, rest: str) -> Column:
        """Levels of a group of ``n`` documents and ADDED ones of ``rest``; its variance includes the distance of the two."""
        share = F.col(n) / (F.col(n) + ADDED)

        def level(k: str) -> Column:
            a, b = F.col(group)[k], F.col(rest)[k]
            apart = a["mean"] - b["mean"]
            both = {x: share * a[x] + (1 - share) * b[x] for x in ("third", "mean", "variance")}
            both["variance"] += share * (1 - share) * apart * apart
            return F.struct(*[v.alias(x) for x, v in both.items()]).alias(k)
        return F.struct(*[level(k) for k in names])

    # Stored, so that the sketches are read once and not wherever a level is used.
    own = stored(by_source.select(F.struct("lang", "source").alias("group"), F.struct("lang").alias("language"),
                                  F.col("n").alias("n_own"), levels(by_source).alias("own")), "levels")
    lang, whole = merged("lang"), merged().where("n > 0")  # an empty table has no quantiles
    lang = stored(lang.select(F.struct("lang").alias("of"), F.col("n").alias("n_lang"), levels(lang).alias("alone")), "levels")
    lang = (lang.crossJoin(F.broadcast(stored(whole.select(levels(whole).alias("of_all")), "levels")))
            .select("of", "n_lang", mixed("alone", "n_lang", "of_all").alias("of_lang")))
    found = (own.join(lang, own["language"].eqNullSafe(lang["of"]))
             .select("group", mixed("own", "n_own", "of_lang").alias("levels")))
    return found.select("group", F.struct(*[
        (F.col("levels")[k]["third"] + fence * F.sqrt(F.col("levels")[k]["variance"])).alias(k) for k in names]).alias("fences"))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", fence: float = FENCE) -> DataFrame:
    """Per row of ``docs`` its id, counts, ``base_failed``, the signals ``beyond`` their fence, and ``kept``.

    Null and empty texts have no words and fail the fixed rule. Null languages and
    sources are groups of their own.
    """
    signals = stored(quality_signals(docs, id_col), "signals")
    limits = fences(signals, fence)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    beyond = F.filter(F.array(*[F.when(v > F.col("fences")[k], F.lit(k)) for k, v in shares().items()]),
                      lambda k: k.isNotNull())
    return (signals.join(limits, F.struct("lang", "source").eqNullSafe(F.col("group")))
            .withColumn("base_failed", failed).withColumn("beyond", beyond)
            .withColumn("kept", ~F.col("base_failed") & (F.size("beyond") == 0)).drop("group", "fences"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and the keep decision of every document."""
    return judge_quality(spark.read.parquet(f"{base_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "beyond")
