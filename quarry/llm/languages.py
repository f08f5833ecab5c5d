"""Language ID as mixture inference.

A document can hold several languages. Its words are taken as drawn from a
mixture: first a language, by the document's unknown proportions, then a word, by
that language's likelihood from byte trigrams. Expectation-maximisation estimates
the proportions. How many languages a document has is then decided by penalised
likelihood: the next language by proportion is added only while the fit gains more
than the penalty for another parameter.

Trigrams are hashed into a fixed number of bins, and counted over all labelled
texts. The model is a table of languages by bins, whatever the size of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.word_hashes import Places

BINS = 1 << 16
ROUNDS = 12
PENALTY = 2.0
UNKNOWN = "und"
DIGIT = re.compile(rb"[0-9]")
KNOWN_WORDS = 200_000
#: Words times languages that are judged together.
BATCH = 400_000


def trigram_bins(text: bytes) -> np.ndarray:
    """Bin of each byte trigram of ``text``."""
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    code = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BINS.bit_length() + 1)


def normal(text: bytes) -> bytes:
    """A-Z in lower case, words parted by one space, one at each end."""
    return b" " + b" ".join(text.lower().split()) + b" "


@dataclass
class LanguageModel:
    """Natural logarithm of each trigram bin's probability, one row per language."""

    names: list[str]
    log_p: np.ndarray

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Log-likelihood of each word by language, shape (words, languages)."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        line = b" " + b" ".join(words) + b" "
        ends = np.cumsum(sizes + 1)
        sums = np.concatenate([np.zeros((1, len(self.names))),
                               np.cumsum(self.log_p[:, trigram_bins(line)].T, axis=0, dtype=np.float64)])
        # The trigrams of a word run from the space before it to the one after it.
        return sums[ends - 1] - sums[ends - 1 - sizes]


def train(docs: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """A model from all rows of ``docs`` that have a text and a lang."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for pdf in batches:
            for lang, text in zip(pdf["lang"], pdf["text"]):
                if len(line := normal(text)) > 2:
                    bins = trigram_bins(line)
                    held = counts.setdefault(lang, np.zeros(BINS, np.int64))
                    if len(bins) > BINS // 8:
                        held += np.bincount(bins, minlength=BINS)
                    else:
                        np.add.at(held, bins, 1)
        for lang, held in counts.items():
            used = np.flatnonzero(held)
            yield pd.DataFrame({"lang": lang, "bin": used.astype(np.int32), "n": held[used]})

    labelled = docs.where("lang is not null and text is not null").select("lang", F.col("text").cast("binary").alias("text"))
    found = (labelled.mapInPandas(count, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
             .toPandas())
    names = sorted(found["lang"].unique())
    counts = np.full((len(names), BINS), smoothing)
    np.add.at(counts, (np.searchsorted(names, found["lang"]) if names else [], found["bin"].to_numpy(int)),
              found["n"].to_numpy(float))
    return LanguageModel(names, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def proportions(likely: np.ndarray, doc: np.ndarray, n: np.ndarray, first: np.ndarray,
                allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mixture proportions and log-likelihood per document, by expectation-maximisation.

    ``likely`` has a row per distinct word of a document: its likelihood by language.
    ``n`` counts the word and ``doc`` names the document, whose rows begin at ``first``.
    """
    share = allowed / allowed.sum(axis=1, keepdims=True)
    total = np.add.reduceat(n, first)[:, None]
    for _ in range(ROUNDS):
        part = likely * share[doc]
        part *= (n / part.sum(axis=1))[:, None]
        share = np.add.reduceat(part, first) / total
    return share, np.add.reduceat(n * np.log((likely * share[doc]).sum(axis=1)), first)


def mixtures(likely: np.ndarray, doc: np.ndarray, n: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Proportions per document over its selected set of languages; others are zero."""
    first = np.flatnonzero(np.diff(doc, prepend=-1))
    share, _ = proportions(likely, doc, n, first, np.ones((len(first), likely.shape[1])))
    order = np.argsort(-share, axis=1, kind="stable")
    words = np.add.reduceat(n, first)
    best = np.zeros_like(share)
    np.put_along_axis(best, order[:, :1], 1.0, axis=1)
    fit = np.add.reduceat(n * np.log((likely * best[doc]).sum(axis=1)), first)
    open_ = np.arange(len(first))
    for k in range(2, likely.shape[1] + 1):
        # The next language can only pay off if it explains a word or more.
        open_ = open_[share[open_, order[open_, k - 1]] * words[open_] >= 1]
        if not len(open_):
            break
        place = np.full(len(first), -1)
        place[open_] = np.arange(len(open_))
        rows = place[doc] >= 0
        own = place[doc[rows]]
        allowed = np.zeros((len(open_), likely.shape[1]))
        np.put_along_axis(allowed, order[open_, :k], 1.0, axis=1)
        more, gained = proportions(likely[rows], own, n[rows], np.flatnonzero(np.diff(own, prepend=-1)), allowed)
        better = gained - fit[open_] > penalty * np.log(words[open_] + 1)
        best[open_[better]], fit[open_[better]] = more[better], gained[better]
        open_ = open_[better]
    return best


class Identifier:
    """Applies a model to batches of texts and remembers the scores of frequent words."""

    def __init__(self, model: LanguageModel, only_known: bool = False):
        self.model, self.only_known = model, only_known
        self.forget()

    def forget(self) -> None:
        self.places, self.likely, self.gain = Places(), np.empty((0, len(self.model.names))), np.empty(0)

    def word_places(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        if len(self.places) > KNOWN_WORDS:
            self.forget()
        found = [np.fromiter(map(self.places.__getitem__, t), np.int64, len(t)) for t in texts]
        if self.places.new:
            scores = self.model.word_scores(self.places.new)
            # How much better the best language explains a word than trigrams drawn evenly from all bins do.
            # Numbers and keys with digits belong to no language.
            sizes = np.fromiter(map(len, self.places.new), np.int64, len(self.places.new))
            plain = np.fromiter((not DIGIT.search(w) for w in self.places.new), bool, len(self.places.new))
            self.gain = np.append(self.gain, plain * (scores.max(axis=1) + sizes * np.log(BINS)))
            self.places.new = []
            self.likely = np.concatenate([self.likely, np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))])
        return found

    def __call__(self, texts: list[str | None]) -> list[list[tuple[str, float]]]:
        """Languages of each text with their proportions, largest first; none for texts without a letter.

        With ``only_known``, there are none either for a text that is less likely in every language than by chance.
        """
        found: list[list[tuple[str, float]]] = [[] for _ in texts]
        if not self.model.names:
            return found
        held, size = [], 0
        for i, text in enumerate(texts):
            if text and any(map(str.isalpha, text)):
                held.append((i, text.encode().lower().split()))
                size += len(held[-1][1])
            if held and (size * len(self.model.names) >= BATCH or i == len(texts) - 1):
                self.judge(held, found)
                held, size = [], 0
        if held:
            self.judge(held, found)
        return found

    def judge(self, held: list[tuple[int, list[bytes]]], found: list[list[tuple[str, float]]]) -> None:
        places = self.word_places([words for _, words in held])
        doc = np.repeat(np.arange(len(held)), [len(p) for p in places])
        pairs, n = np.unique(doc * len(self.likely) + np.concatenate(places), return_counts=True)
        doc, word = np.divmod(pairs, len(self.likely))
        share = mixtures(self.likely[word], doc, n.astype(float))
        known = np.bincount(doc, n * self.gain[word]) >= 0
        for (i, _), row, fits in zip(held, share, known):
            if fits or not self.only_known:
                found[i] = [(self.model.names[k], float(min(1.0, row[k])))
                            for k in np.argsort(-row, kind="stable") if row[k] > 0]


def identify(docs: DataFrame, model: LanguageModel, only_known: bool = False) -> Column:
    """Column with the languages of ``docs.text``: array of (lang, share), largest first.

    Empty for null texts, texts without a letter, and if the model has learned nothing. With
    ``only_known``, texts in a language that the model hasn't learned get none instead of the nearest one.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def languages(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        judge = Identifier(held.value, only_known)
        for texts in batches:
            yield pd.Series([[{"lang": k, "share": v} for k, v in t] for t in judge(texts.tolist())], dtype=object)

    # Marked as if it were random, so that a filter on the result doesn't run it a second time.
    judged = F.pandas_udf(languages, "array<struct<lang: string, share: double>>").asNondeterministic()
    return judged(docs["text"])


def held_out(doc_id: Column) -> Column:
    """True for the third of the ids that a model is judged on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main language of every document, by a model that never saw the held-out third."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(docs, model).alias("languages"))
            .select("doc_id", "held_out", F.coalesce(F.get("languages", F.lit(0))["lang"], F.lit(UNKNOWN)).alias("lang_pred"),
                    F.coalesce(F.get("languages", F.lit(0))["share"], F.lit(0.0)).alias("score"), "languages"))
