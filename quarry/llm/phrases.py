"""Collocations: words that follow each other far more often than their own frequency explains.

Phrases of two or three words are mined for each language, level by level:

1. The words are counted, and the texts are stored as hashes of their words. All later steps read those.
2. A sieve adds up hashes of the phrases whose parts of one word less are frequent (no other
   phrase can be). Hashes that stay rare rule out their phrases.
3. The phrases that remain are candidates. They are put into double-array tries of a bounded size.
   Each is broadcast, and the tasks run the positions of their texts that begin with its pairs of words through
   it at once; their counts are summed.

What is known of a level below reaches the tasks as a Bloom filter of bounded size, so it may let a rare
phrase through, but never holds back a frequent one. Only the counts of the tries enter the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.phrase_trie import PhraseTrie
from quarry.llm.slices import text_slices
from quarry.llm.word_hashes import Places, joined
from quarry.operators.topk import top_k_per_group
from quarry.session import stored

MIN_COUNT = 10
TOP = 2000
#: A phrase goes if a longer one that holds it occurs at least this often, in percent of it.
COVERED = 50
KNOWN_WORDS = 300_000
#: Short rows keep small the batches in which Spark hands them on.
ROW_WORDS = 200
#: Phrases in one trie.
PART = 1_000_000
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 30
#: Ends a piece of text; no text has this byte.
END = b"\xff"
#: Lower case for A-Z, and the end of a piece for punctuation and line ends.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + END * 10)


class Words:
    """Numbers the words of one language; number 0 is the end of a piece.

    A word's hash is Spark's ``xxhash64(lang, word)``, so equal words of two languages differ.
    """

    def __init__(self, lang: str):
        self.lang, self.seed = lang, xxhash.xxh64_intdigest(lang.encode(), 42)
        self.places = Places()
        self.places[END] = 0
        self.hashes = np.zeros(1, np.uint64)

    def read(self, texts: list[bytes]) -> np.ndarray:
        text = END.join([*texts, b""]).translate(PLAIN).replace(END, b" " + END + b" ")
        numbers = np.array(list(map(self.places.__getitem__, text.split())), np.int32)
        new, self.places.new = self.places.new, []
        own = np.fromiter((xxhash.xxh64_intdigest(w, self.seed) for w in new), np.uint64, len(new))
        self.hashes = np.append(self.hashes, own)
        return numbers


def read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, np.ndarray]]:
    """The words of all texts, given as (lang, text), by language and in blocks of bounded size."""
    known: dict[str, Words] = {}
    for batch in text_slices(batches, 1):
        by_lang: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            by_lang.setdefault(lang, []).append(text)
        for lang, texts in by_lang.items():
            if sum(len(w.places) for w in known.values()) > KNOWN_WORDS:
                known.clear()
            words = known.setdefault(lang, Words(lang))
            yield words, words.read(texts)


def hashed_rows(numbers: np.ndarray, hashes: np.ndarray) -> pa.Array:
    """The hash of each word, in rows of about ``ROW_WORDS`` that end where pieces do."""
    ends = np.flatnonzero(numbers == 0) + 1
    cuts = np.unique(np.append(ends[np.searchsorted(ends, np.arange(ROW_WORDS, len(numbers), ROW_WORDS))], len(numbers)))
    return pa.array([row.tobytes() for row in np.split(hashes[numbers], cuts[:-1])], pa.binary())


def read_once(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(key, lang, word, n)`` for every word, and the texts as ``(hashes)``, where 0 ends a piece."""
    schema = pa.schema([("lang", pa.string()), ("word", pa.string()), ("n", pa.int64()), ("hashes", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[Words, np.ndarray] = {}

        def rows(words: Words) -> pa.RecordBatch:
            n = counts.pop(words)
            n[0] = 0
            some = np.flatnonzero(n)
            names = pa.array(words.places, pa.binary()).take(pa.array(some)).cast(pa.string())
            return pa.RecordBatch.from_arrays(
                [pa.repeat(words.lang, len(some)), names, pa.array(n[some]), pa.nulls(len(some), pa.binary())], schema=schema)

        for words, numbers in read_words(batches):
            for old in [w for w in counts if w.lang == words.lang and w is not words]:
                yield rows(old)
            n = np.bincount(numbers, minlength=len(words.places))
            if words in counts:
                n[:len(counts[words])] += counts[words]
            counts[words] = n
            texts = hashed_rows(numbers, words.hashes)
            yield pa.RecordBatch.from_arrays([*(pa.nulls(len(texts), t) for t in schema.types[:3]), texts], schema=schema)
        yield from map(rows, list(counts))

    read = stored(docs.mapInArrow(run, "lang string, word string, n long, hashes binary"), "words_read", "zstd")
    counts = read.where("word is not null").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    return (stored(counts.select(F.xxhash64("lang", "word").alias("key"), "lang", "word", "n"), "words"),
            read.where("hashes is not null").select("hashes"))


def read_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The word hashes of many texts in a row, in blocks of bounded size."""
    for batch in text_slices(batches, 0, 4 << 20):
        yield np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)


def bloom_filter(keys: DataFrame) -> Broadcast:
    """A bit table of the column ``key``: two bits for each key, sixteen bits in all, up to ``MOST_BITS`` altogether."""
    size = min(MOST_BITS, max(LEAST_BITS, 1 << (16 * keys.count()).bit_length()))
    bit = F.explode(F.array(*[F.shiftrightunsigned("key", k).bitwiseAND(size - 1) for k in (0, 32)]))
    rows = (keys.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow())
    table = np.zeros(size // 64, np.int64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(table.view(np.uint64))


def passes(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether both bits of each key are set."""
    out = np.ones(len(keys), bool)
    for shift in (0, 32):
        bit = keys >> np.uint64(shift) & np.uint64(64 * len(table) - 1)
        out &= (table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
    return out


def possible(hashes: np.ndarray, filters: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where phrases of one word, two words and so on start, and their keys.

    The k-th filter knows the frequent phrases of k words. A phrase counts if its parts of one word less pass it.
    """
    keys, fine = hashes, hashes != 0
    for table in filters:
        yield np.flatnonzero(fine), keys
        fine = fine & passes(table, keys)
        keys, fine = joined(keys[:-1], hashes[len(hashes) - len(keys) + 1:]), fine[:-1] & fine[1:]
    yield np.flatnonzero(fine), keys


#: Spreads the number of a preceding word over the bits of a key.
SPREAD = 0x9E3779B1


def preceding(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A number of 8 bits for the word before each place."""
    return np.append(np.uint64(0), hashes[:-1])[at] & np.uint64(0xFF)


def sieve(texts: DataFrame, filters: list[Broadcast]) -> DataFrame:
    """``(key, n, before)`` of phrases with one word more than there are filters.

    ``before`` is the smallest number of a word that precedes the phrase: later, only these occurrences speak for it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes in read_hashes(batches):
            *_, (at, keys) = possible(hashes, [f.value for f in filters])
            if len(at):
                order = np.argsort(keys[at])
                at = at[order]
                first = np.flatnonzero(np.append(True, np.diff(keys[at]) != 0))
                before = np.minimum.reduceat(preceding(hashes, at), first)
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (
                    keys[at[first]].view(np.int64), np.diff(np.append(first, len(at))), before)], ["key", "n", "before"])

    return texts.mapInArrow(run, "key long, n long, before long").groupBy("key").agg(F.sum("n").alias("n"), F.min("before").alias("before"))


def candidates(texts: DataFrame, filters: list[Broadcast], speakers: list[Broadcast]) -> DataFrame:
    """``(key, w0, w1, w2, head, tail)`` of each phrase that occurs after the word that ``speakers`` knows for it.

    These are its key, the hashes of its words (the third may be 0), and its keys without the last and without the first word.
    """
    names = ["w0", "w1", "w2"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, speaking, seen = [f.value for f in filters], [f.value for f in speakers], np.empty(0, np.uint64)
        for hashes in read_hashes(batches):
            hashes = np.append(hashes, np.uint64(0))
            for k, (at, keys) in enumerate(possible(hashes, tables), 1):
                if k > 1:
                    at = at[passes(speaking[k - 2], keys[at] ^ preceding(hashes, at) * np.uint64(SPREAD))]
                    found, first = np.unique(keys[at], return_index=True)
                    new = ~np.isin(found, seen, assume_unique=True)
                    at, seen = at[first[new]], np.append(seen, found[new])
                    third = hashes[at + 2] if k == 3 else np.zeros(len(at), np.uint64)
                    yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)) for h in (hashes[at], hashes[at + 1], third)], names)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, c = (x.to_numpy().view(np.uint64) for x in batch.columns)
            pair, long = joined(a, b), c != 0
            keys = [np.where(long, joined(pair, c), pair), np.where(long, pair, a), np.where(long, joined(b, c), b)]
            key, head, tail = (pa.array(k.view(np.int64)) for k in keys)
            yield pa.RecordBatch.from_arrays([key, *batch.columns, head, tail], ["key", *names, "head", "tail"])

    return (texts.mapInArrow(run, "w0 long, w1 long, w2 long").distinct()
            .mapInArrow(keyed, "key long, w0 long, w1 long, w2 long, head long, tail long"))


def trie_counts(texts: DataFrame, phrases: DataFrame, most: int = PART) -> DataFrame:
    """``(key, n)`` of the given candidates, with one trie and one pass over the texts for about ``most`` of them.

    Phrases that begin with the same two words share a trie, so each place in the texts is looked up in one of them.
    """
    n_parts = max(1, -(-phrases.count() // most))
    pair = F.when(F.col("w2") == 0, F.col("key")).otherwise(F.col("head"))

    def counter(part: Broadcast, k: int) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trie, keys = part.value
            total = np.zeros(len(keys), np.int64)
            for hashes in read_hashes(batches):
                at = np.flatnonzero(joined(hashes[:-1], hashes[1:]).view(np.int64) % n_parts == k)
                near = np.zeros(len(hashes) + 1, bool)
                near[at] = near[at + 1] = near[at + 2] = True
                ids = np.full(len(hashes), -1, np.int32)
                ids[near[:-1]] = trie.ids(hashes[near[:-1]])
                total += trie.count(ids, at)
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(keys[some]), pa.array(total[some])], ["key", "n"])
        return run

    counted = []
    for k in range(n_parts):
        rows = phrases.where(F.pmod(pair, F.lit(n_parts)) == k).select("key", "w0", "w1", "w2").toArrow()
        if rows.num_rows:
            trie = PhraseTrie(np.stack([c.to_numpy() for c in rows.columns[1:]], axis=1).view(np.uint64))
            part = texts.sparkSession.sparkContext.broadcast((trie, rows["key"].to_numpy()))
            counted.append(stored(texts.mapInArrow(counter(part, k), "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "counts"))
    return reduce(DataFrame.union, counted) if counted else phrases.select("key", F.lit(0).cast("long").alias("n"))


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, covered: int = COVERED) -> DataFrame:
    """Per language the ``top`` phrases: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has the columns lang and text. Words are lower-cased (A-Z) and parted by spaces and tabs; punctuation
    and line ends part pieces, which no phrase crosses. A phrase occurs ``a`` times, at least ``min_count``. Cut
    in two, its parts occur ``l`` and ``r`` times; the cut with the lowest score 1000000 * a * a / (l * r), rounded
    down, counts. The language has ``n`` words. A phrase inside a longer one that occurs at least ``covered``
    percent as often is left out. Null texts are empty and a null language is ``und``; repeated rows count each time.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words, texts = read_once(docs)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    words = words.where(F.col("n") >= min_count)
    filters, speakers = [bloom_filter(words)], []
    while len(speakers) < 2:
        level = stored(sieve(texts, filters[:len(speakers) + 1]).where(F.col("n") >= min_count).select("key", "before"), "sieve")
        speakers.append(bloom_filter(level.select(F.col("key").bitwiseXOR(F.col("before") * SPREAD).alias("key"))))
        if len(filters) < 2:
            filters.append(bloom_filter(level))
    found = stored(candidates(texts, filters, speakers), "candidates")
    counted = trie_counts(texts, found).where(F.col("n") >= min_count)
    phrases = stored(found.join(counted.withColumnRenamed("n", "a"), "key"), "phrases")

    parts = words.select("key", "n").union(phrases.select("key", F.col("a").alias("n")))
    long = F.col("w2") != 0
    cuts = phrases.select("key", "a", F.explode(F.array_distinct(F.array(
        F.struct(F.lit(1).alias("k"), F.col("w0").alias("left"), F.col("tail").alias("right")),
        F.struct(F.when(long, 2).otherwise(1).alias("k"), F.col("head").alias("left"),
                 F.when(long, F.col("w2")).otherwise(F.col("w1")).alias("right"))))).alias("cut"))
    score = F.expr("(cast(1000000 as decimal(38, 0)) * a * a) div (cast(l as decimal(19, 0)) * r)")
    scored = (cuts.select("key", "a", "cut.*").join(parts.select(F.col("key").alias("left"), F.col("n").alias("l")), "left")
              .join(parts.select(F.col("key").alias("right"), F.col("n").alias("r")), "right")
              .groupBy("key").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    longer = (phrases.where(long).select(F.explode(F.array("head", "tail")).alias("key"), "a")
              .groupBy("key").agg(F.max("a").alias("longest")))
    kept = (phrases.join(longer, "key", "left").where(F.col("longest").isNull() | (100 * F.col("longest") < covered * F.col("a")))
            .join(scored, "key"))
    named = kept.select("key", "a", "cut.score", "cut.l", "cut.r", F.posexplode(F.array("w0", "w1", "w2")).alias("place", "word_key")).where("word_key <> 0").join(
        words.select(F.col("key").alias("word_key"), "lang", "word"), "word_key")
    named = named.groupBy("key", "lang", "a", "score", "l", "r").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    ranked = top_k_per_group(named, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top, salt_col="key")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest collocations of each language in the documents."""
    return mine_phrases(spark.read.parquet(f"{base_dir}/documents.parquet"))
