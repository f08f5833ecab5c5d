"""Removal of long passages that repeat across documents: seed and extend.

The seeds are winnowed anchors: of the short word runs inside every window of
``length`` words, the one with the smallest hash. Two equal windows have the same
anchor, so documents that share a window meet at an anchor, while only a small
share of all positions is kept. Neighbouring windows with one anchor form a
stretch that reaches from the anchor to both sides.

* A stretch that an earlier document has in full is a match over its whole reach.
* Anchors that appear in several different stretches are extended window by
  window, for one document per distinct stretch. Matches end there inside a
  stretch, where copied text meets text of its own.

Matches that touch or overlap merge into maximal repeats. All steps are
aggregates over hashes that combine before the shuffle; a passage in a third of
all documents never yields pairs of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.word_hashes import WordHashes, joined, window_hashes, window_minimum
from quarry.session import stored

WINDOW = 50
ANCHOR = 10


def runs_of(values: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal neighbours; runs beyond ``longest`` are cut."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    lengths = np.diff(np.append(starts, len(values)))
    pieces = -(-lengths // longest)
    if pieces.max() > 1:
        offsets = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        ends = np.repeat(starts + lengths, pieces)
        starts = np.repeat(starts, pieces) + offsets * longest
        lengths = np.minimum(longest, ends - starts)
    return starts, lengths


def stretches(docs: DataFrame, length: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``(doc, version, seed, stretch, start, n)``: per run of windows with one anchor its hashes and place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            columns, rows = [[], [], [], []], []
            for i, text in enumerate(batch.column(2)):
                words = hashes.of((text.as_py() or b"").split())
                if len(words) < length:
                    continue
                windows = window_hashes(words, length)
                seeds = window_minimum(window_hashes(words, anchor), length - anchor + 1)
                starts, n = runs_of(seeds, length)
                # The first and the last window cover the stretch, as it has at most ``length`` windows.
                whole = joined(windows[starts], windows[starts + n - 1]) ^ n.astype(np.uint64)
                rows.append(np.full(len(starts), i))
                for c, v in zip(columns, (seeds[starts].view(np.int64), whole.view(np.int64), starts, n)):
                    c.append(v)
            if rows:
                at = pa.array(np.concatenate(rows))
                seed, whole, starts, n = map(np.concatenate, columns)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), pa.array(seed), pa.array(whole),
                     pa.array(starts.astype(np.int32)), pa.array(n.astype(np.int32))],
                    ["doc", "version", "seed", "stretch", "start", "n"])

    return docs.mapInArrow(run, f"doc {kind(docs)}, version long, seed long, stretch long, start int, n int")


def kind(docs: DataFrame) -> str:
    return docs.schema["doc"].dataType.simpleString()


def extended(docs: DataFrame, places: DataFrame, length: int = WINDOW) -> DataFrame:
    """``(doc, version, seed, window, start)``: each window of the stretches in ``places``, which start in ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows, seeds, found, starts = [], [], [], []
            for i in range(batch.num_rows):
                windows = window_hashes(hashes.of(batch.column(2)[i].as_py().split()), length).view(np.int64)
                spans = batch.column(3)[i].values
                start, n, seed = (spans.field(k).to_numpy() for k in range(3))
                at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
                rows.append(np.full(len(at), i))
                seeds.append(np.repeat(seed, n))
                found.append(windows[at])
                starts.append(at)
            if rows:
                take = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(take), batch.column(1).take(take), pa.array(np.concatenate(seeds)),
                     pa.array(np.concatenate(found)), pa.array(np.concatenate(starts).astype(np.int32))],
                    ["doc", "version", "seed", "window", "start"])

    spans = places.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "n", "seed")).alias("spans"))
    return (docs.join(spans, ["doc", "version"])
            .mapInArrow(run, f"doc {kind(docs)}, version long, seed long, window long, start int"))


def repeated_stretches(docs: DataFrame, length: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``(doc, version, start, n)``: runs of n windows from ``start`` that also start in a document with a smaller id."""
    seeds = stored(stretches(docs, length, anchor), "stretches")
    first = stored(seeds.groupBy("seed", "stretch").agg(F.min("doc").alias("first"), F.max("doc").alias("last")), "first")
    # Beside copies of whole stretches, only anchors with stretches from several documents matter.
    # What is joined is stored before, so that Spark knows its size and can split the rows of a very common passage.
    shared = stored(first.groupBy("seed").agg(F.min("first").alias("low"), F.max("first").alias("high"))
                    .where("low < high").select("seed", F.lit(True).alias("shared")), "shared")
    matters = stored(first.join(shared, "seed", "left").where("first < last or shared").drop("last"), "matters")
    known = stored(seeds.join(matters, ["seed", "stretch"]).where("doc > first or shared"), "known")
    whole = known.where("doc > first").select("doc", "version", "start", "n")
    windows = stored(extended(docs, known.where("doc = first and shared"), length), "windows")
    earliest = stored(windows.groupBy("seed", "window").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
                      .where("first < last").drop("last"), "earliest")
    single = windows.join(earliest, ["seed", "window"]).where("doc > first")
    return whole.union(single.select("doc", "version", "start", F.lit(1)))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", length: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Per row of ``docs``: id, n_words, n_removed, the maximal ``repeats`` and the ``kept_text``.

    A repeat is a stretch of words (start, end exclusive) covered by windows of
    ``length`` words that also start in a document with a smaller id. The kept
    words are joined by one space. Null and short texts, and rows with a null id,
    lose nothing. Repeated rows with one id aren't copies of each other.
    """
    if not 0 < anchor < length:
        raise ValueError("anchor must be shorter than length")
    docs = docs.select(F.col(id_col).alias("doc"), F.xxhash64("text").alias("version"),
                       F.col("text").cast("binary").alias("text"))
    covered = (repeated_stretches(docs.where("doc is not null and text is not null"), length, anchor)
               .groupBy("doc", "version").agg(F.collect_list(F.struct("start", "n")).alias("spans")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, repeats, kept = [], [], [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                words, found = (text.as_py() or b"").split(), []
                if spans.is_valid:
                    start, n = (spans.values.field(k).to_numpy() for k in (0, 1))
                    steps = np.zeros(len(words) + 1, np.int64)
                    np.add.at(steps, start, 1)
                    np.add.at(steps, start + n + length - 1, -1)
                    inside = np.concatenate([[0], np.cumsum(steps) > 0]).astype(np.int8)
                    found = list(zip(np.flatnonzero(np.diff(inside) == 1).tolist(),
                                     np.flatnonzero(np.diff(inside) == -1).tolist()))
                counts.append(len(words))
                removed.append(sum(b - a for a, b in found))
                repeats.append([{"start": a, "end": b} for a, b in found])
                ends = [0, *(place for pair in found for place in pair), len(words)]
                kept.append(b" ".join(b" ".join(words[a:b]) for a, b in zip(ends[::2], ends[1::2]) if a < b))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(repeats, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                [id_col, "n_words", "n_removed", "repeats", "kept_text"])

    return (docs.join(covered, ["doc", "version"], "left").select("doc", "text", "spans")
            .mapInArrow(run, f"`{id_col}` {kind(docs)}, n_words long, n_removed long, "
                             "repeats array<struct<start: int, end: int>>, kept_text string"))


def passage_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document loses as repeated passages, and a digest of the words that stay."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed",
                                       F.sha2("kept_text", 256).alias("kept_sha256"), "repeats")
