"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Each document becomes a 64-bit fingerprint of its word shingles, and documents
whose fingerprints differ in few bits are linked. Equal fingerprints are
merged first, so a large group of copies is one entry.

Fingerprints within ``max_bits`` of each other agree on at least one of
``max_bits + 1`` blocks of bits. For each block the fingerprints are rotated so
that it leads, and sorted by Gray rank, the order in which neighbours differ in
one bit. Ranges of this order are the leaves of an index: a node stores the bits
that all its members share, and the nodes above it what these share in turn.
Two nodes whose shared bits differ in more than ``max_bits`` places, or in the
leading block, are dropped with everything below them.

Spark sorts the order and cuts it into pages of bounded size, so a range of very
many similar fingerprints is spread over many tasks. Pages in which one leading
block goes on are compared pair by pair where their shared bits allow it.
Only as many links leave a page as are needed to connect its groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.components import connected_components
from quarry.llm.groups import Groups, links_of
from quarry.session import stored

SHINGLE = 3
MAX_BITS = 3
SEED = 42
PAGE = 16_384
FAN = 8
U64 = np.uint64


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text: a bit is set if over half of the shingles' hashes have it. No word: zero."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    size = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(size + 1) - 1
    first = max(1, len(words) - shingle + 1)
    starts, ends = (end - size)[:first].tolist(), end[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends)], "<u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, first, 65_536):
        part = hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > first, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", shingle: int = SHINGLE) -> DataFrame:
    """``(doc, fp)`` for each row of ``docs``; fp holds the 64 bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], U64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc", "fp"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, F.col("text").cast("binary")).mapInArrow(run, f"doc {kind}, fp long")


def bits_set(x: np.ndarray) -> np.ndarray:
    return np.bitwise_count(x)


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Place of each value in the Gray order."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> U64(shift))
    return x


class Tree:
    """The index over fingerprints in Gray order. A node has the bits that its members share (``same``) and their ``value``."""

    def __init__(self, fps: np.ndarray):
        self.levels = [(np.full(len(fps), ~U64(0)), fps)]
        while len(self.levels[-1][0]) > 1:
            same, value = self.levels[-1]
            starts = np.arange(0, len(same), FAN)
            every, some = np.bitwise_and.reduceat(value, starts), np.bitwise_or.reduceat(value, starts)
            common = np.bitwise_and.reduceat(same, starts) & ~(every ^ some)
            self.levels.append((common, value[starts] & common))


def link_near(a: np.ndarray, b: np.ndarray | None, groups: Groups, leading: int, max_bits: int) -> None:
    """Join in ``groups`` what is within ``max_bits`` and agrees on the ``leading`` bits.

    Positions of ``b`` follow those of ``a``; without ``b``, ``a`` is compared with itself.
    """
    block = ~U64(0) << U64(64 - leading)
    left, right = Tree(a), Tree(a if b is None else b)
    while len(left.levels) < len(right.levels):
        left.levels.append(left.levels[-1])
    while len(right.levels) < len(left.levels):
        right.levels.append(right.levels[-1])
    steps = np.arange(FAN)
    pending = [(len(left.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while pending:
        level, i, j = pending.pop()
        if len(i) > 65_536:
            half = len(i) // 2
            pending += [(level, i[half:], j[half:]), (level, i[:half], j[:half])]
            continue
        (same_i, value_i), (same_j, value_j) = left.levels[level], right.levels[level]
        differ = (value_i[i] ^ value_j[j]) & same_i[i] & same_j[j]
        near = (bits_set(differ) <= max_bits) & (differ & block == 0)
        i, j = i[near], j[near]
        if level == 0:
            apart = i != j if b is None else np.ones(len(i), bool)
            groups.join(i[apart], j[apart] + (0 if b is None else len(a)))
        elif len(i):
            def below(tree: Tree, nodes: np.ndarray) -> np.ndarray:
                grown = len(tree.levels[level - 1][0]) > len(tree.levels[level][0])
                return nodes[:, None] * FAN + steps if grown else np.where(steps == 0, nodes[:, None], 1 << 60)

            x, y = below(left, i), below(right, j)
            x, y = np.repeat(x, FAN, axis=1).ravel(), np.tile(y, (1, FAN)).ravel()
            there = (x < len(left.levels[level - 1][0])) & (y < len(right.levels[level - 1][0]))
            if b is None:
                there &= x <= y
            pending.append((level - 1, x[there], y[there]))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)`` links that connect all ids of ``prints`` (id, fp distinct) within ``max_bits`` of each other."""
    blocks = max_bits + 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    widths = [edges[k + 1] - edges[k] for k in range(blocks)]

    def rotate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            fps = pdf["fp"].to_numpy().view(U64)
            for k in range(blocks):
                turned = (fps << U64(edges[k]) | fps >> U64(64 - edges[k])) if k else fps
                # The sign bit is flipped so that the order of signed longs is that of the ranks.
                rank = (gray_rank(turned) ^ U64(1 << 63)).view(np.int64)
                yield pd.DataFrame({"block": k, "rank": rank, "fp": turned.view(np.int64), "id": pdf["id"]})

    def pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def page(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
            for k, part in rows.groupby("block", sort=False):
                fps, ids = part["fp"].to_numpy().view(U64), part["id"].to_numpy()
                groups = Groups(len(fps))
                link_near(fps, None, groups, widths[k], max_bits)
                yield links_of(groups, ids)
                # A leading block at either end of the page may go on in another page.
                lead = fps >> U64(64 - widths[k])
                for key in {int(lead[0]), int(lead[-1])}:
                    own, of = fps[lead == key], ids[lead == key]
                    same = ~(np.bitwise_and.reduce(own) ^ np.bitwise_or.reduce(own))
                    yield pd.DataFrame({"block": [k], "lead": [key], "same": [same.view(np.int64)],
                                        "value": [own[0].view(np.int64)], "first": [int(part["rank"].iloc[0])],
                                        "fps": [own.tobytes()], "ids": [of.tobytes()]})

        kept = None
        for pdf in batches:
            kept = pdf if kept is None else pd.concat([kept, pdf], ignore_index=True)
            while len(kept) >= PAGE:
                yield from page(kept.iloc[:PAGE])
                kept = kept.iloc[PAGE:]
        if kept is not None and len(kept):
            yield from page(kept)

    columns = ["a", "b", "block", "lead", "same", "value", "first", "fps", "ids"]
    found = stored(
        prints.mapInPandas(rotate, "block int, rank long, fp long, id long")
        .repartitionByRange("block", "rank").sortWithinPartitions("block", "rank")
        .mapInPandas(lambda it: (p.reindex(columns=columns).astype(object).where(lambda x: x.notna(), None)
                                 for p in pages(it)),
                     "a long, b long, block int, lead long, same long, value long, first long, fps binary, ids binary"),
        "pages")

    def across(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for r in pdf.itertuples():
                a, b = np.frombuffer(r.fps, U64), np.frombuffer(r.fps2, U64)
                groups = Groups(len(a) + len(b))
                link_near(a, b, groups, widths[r.block], max_bits)
                yield links_of(groups, np.concatenate([np.frombuffer(r.ids, np.int64), np.frombuffer(r.ids2, np.int64)]))

    ends = found.where("a is null").drop("a", "b")
    other = ends.select("block", "lead", *[F.col(c).alias(f"{c}2") for c in ("same", "value", "first", "fps", "ids")])
    differ = F.col("value").bitwiseXOR(F.col("value2")).bitwiseAND(F.col("same")).bitwiseAND(F.col("same2"))
    crossing = (ends.join(other, ["block", "lead"]).where(F.col("first") < F.col("first2"))
                .where(F.bit_count(differ) <= max_bits).select("block", "fps", "ids", "fps2", "ids2"))
    return found.where("a is not null").select("a", "b").union(crossing.mapInPandas(across, "a long, b long"))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", shingle: int = SHINGLE,
                   max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc, fp, component)``: each document's fingerprint and the smallest id that links lead to.

    Null and empty texts have fingerprint zero and link like any other. Repeated rows
    stay and share their component. A row with a null id gets the component of
    its fingerprint, or null if no row with an id is near.
    """
    prints = stored(fingerprints(docs, id_col, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc").alias("id")), "distinct")
    groups = connected_components(near_links(distinct.where("id is not null"), max_bits))
    named = (distinct.join(groups, "id", "left")
             .select("fp", F.coalesce("component", "id").alias("component")))
    return prints.join(named, "fp").select("doc", "fp", "component")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", shingle: int = SHINGLE,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """Rows of ``docs`` whose id is the smallest of its group, with unchanged columns.

    Of rows with equal ids one stays. Rows with a null id can't be named as copies and all stay.
    """
    kept = simhash_groups(docs, id_col, shingle, max_bits).where("doc = component").select("doc")
    return (docs.join(kept, docs[id_col] == kept["doc"], "left_semi").dropDuplicates([id_col])
            .union(docs.where(F.col(id_col).isNull())))


def simhash_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return simhash_groups(docs).select(F.col("doc").alias("doc_id"),
                                       F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                                       F.col("component").alias("component_id"))
