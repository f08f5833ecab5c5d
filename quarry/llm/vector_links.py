"""Near-duplicate embeddings: random hyperplanes, exact cosines, connected components.

Each hyperplane gives a vector one bit, the side on which it lies, and similar
vectors share most bits. Several tables hash every vector by bits of their own.
Vectors that share a bucket in any table are compared exactly. The number of
bits follows from the number of vectors, so that buckets of unrelated vectors stay
small, and the number of tables from the wanted recall at the threshold.

Equal vectors are merged first. Spark sorts the rest by bucket and cuts the order
into pages of bounded size; a bucket that goes on over several pages is
compared page by page. A page returns the number of links of each vector and as
many links as connect its groups, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.components import connected_components
from quarry.llm.groups import Groups, links_of
from quarry.session import stored

MIN_COSINE = 0.95
RECALL = 0.998
PAGE = 2_048
SEED = 7


def usable(vector: Column) -> Column:
    """False for null, empty and zero vectors and for any with a null or non-finite component."""
    def bad(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    return F.coalesce(F.exists(vector, lambda x: x != 0) & ~F.exists(vector, bad), F.lit(False))


def table_sizes(n: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """Bits per table and number of tables for ``n`` vectors."""
    bits = max(6, min(30, math.ceil(math.log2(max(n, 1))) - 5))
    same = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - same))


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def vector_links(vectors: DataFrame, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> DataFrame:
    """Partial results over ``vectors`` (id, copies, vector; all different and usable).

    Rows are either ``(id, n)``, links that a page found for id (to be summed), or
    ``(a, b)``, links that connect what is similar.
    """
    bits, tables = table_sizes(vectors.count(), min_cosine, recall)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes: dict[int, np.ndarray] = {}
        for pdf in batches:
            for dims, part in pdf.groupby(pdf["vector"].map(len)):
                if dims not in planes:
                    planes[dims] = np.random.default_rng((SEED, dims)).standard_normal((dims, bits * tables))
                for at in range(0, len(part), PAGE):
                    some = part.iloc[at:at + PAGE]
                    rows = np.stack(some["vector"].to_numpy())
                    sides = (unit(rows) @ planes[dims] > 0).reshape(len(rows), tables, bits)
                    keys = (sides @ (1 << np.arange(bits))).astype(np.int32)
                    packed, signs = [r.tobytes() for r in rows], [k.tobytes() for k in keys]
                    for t in range(tables):
                        yield pd.DataFrame({"place": t, "dims": dims, "bucket": keys[:, t], "id": some["id"].to_numpy(),
                                            "copies": some["copies"].to_numpy(), "keys": signs, "vector": packed})

    def unpack(part: pd.DataFrame, dims: int) -> tuple[np.ndarray, ...]:
        width = len(part["vector"].iloc[0]) // dims
        return (part["id"].to_numpy(), part["copies"].to_numpy(), np.frombuffer(b"".join(part["keys"]), np.int32).reshape(-1, tables),
                unit(np.frombuffer(b"".join(part["vector"]), f"f{width}").reshape(-1, dims)))

    def compare(place: int, a: tuple, b: tuple | None) -> Iterator[pd.DataFrame]:
        ids, copies, keys, rows = a
        other = a if b is None else b
        i, j = np.nonzero(rows @ other[3].T >= min_cosine)
        if b is None:
            i, j = i[i < j], j[i < j]
        # A pair counts in the first table in which it shares a bucket.
        new = np.ones(len(i), bool)
        for t in range(place):
            new &= keys[i, t] != other[2][j, t]
        i, j = i[new], j[new]
        if not len(i):
            return
        n = len(ids)
        if b is not None:
            ids, copies, j = np.concatenate([ids, b[0]]), np.concatenate([copies, b[1]]), j + n
        links = (np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))).astype(np.int64)
        yield pd.DataFrame({"id": ids[links > 0], "n": links[links > 0]})
        groups = Groups(len(ids))
        groups.join(i, j)
        yield links_of(groups, ids)

    columns = ["id", "n", "a", "b", "place", "dims", "bucket", "first", "rows"]
    item = "struct<id: long, copies: long, keys: binary, vector: binary>"

    def page(kept: pd.DataFrame) -> Iterator[pd.DataFrame]:
        keys = kept[["place", "dims", "bucket"]].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
        for start, end in zip(starts, np.append(starts[1:], len(kept))):
            place, dims, bucket = keys[start].tolist()
            part = kept.iloc[start:end]
            if len(part) > 1:
                yield from compare(place, unpack(part, dims), None)
            if start == 0 or end == len(kept):  # the bucket may go on in another page
                yield pd.DataFrame({"place": [place], "dims": [dims], "bucket": [bucket], "first": [part["id"].iloc[0]],
                                    "rows": [part[["id", "copies", "keys", "vector"]].to_dict("records")]})

    def pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for pdf in batches:
            kept = pdf if kept is None else pd.concat([kept, pdf], ignore_index=True)
            while len(kept) >= PAGE:
                yield from page(kept.iloc[:PAGE])
                kept = kept.iloc[PAGE:]
        if kept is not None and len(kept):
            yield from page(kept)

    def complete(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pages(batches):
            pdf = pdf.reindex(columns=columns).astype(object)
            yield pdf.where(pdf.notna(), None)

    found = stored(
        vectors.mapInPandas(hashed, "place int, dims int, bucket int, id long, copies long, keys binary, vector binary")
        .repartitionByRange("place", "dims", "bucket", "id").sortWithinPartitions("place", "dims", "bucket", "id")
        .mapInPandas(complete, "id long, n long, a long, b long, place int, dims int, bucket int, first long, "
                               f"rows array<{item}>"), "vector_pages")

    def across(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for r in pdf.itertuples():
                a, b = (unpack(pd.DataFrame([dict(x) for x in rows]), r.dims) for rows in (r.rows, r.rows2))
                for part in compare(r.place, a, b):
                    part = part.reindex(columns=columns[:4]).astype(object)
                    yield part.where(part.notna(), None)

    key = ["place", "dims", "bucket"]
    ends = found.where("place is not null").select(*key, "first", "rows")
    other = ends.select(*key, F.col("first").alias("first2"), F.col("rows").alias("rows2"))
    crossing = ends.join(other, key).where("first < first2").select(*key, "rows", "rows2")
    return (found.where("place is null").select(*columns[:4])
            .union(crossing.mapInPandas(across, "id long, n long, a long, b long")))


def near_vectors(items: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 min_cosine: float = MIN_COSINE, recall: float = RECALL) -> DataFrame:
    """``(id, n_links, component)`` per row of ``items``.

    ``n_links`` is the number of other rows linked directly, ``component`` the smallest id
    that links lead to. Vectors of different length are never linked, and unusable
    ones (see ``usable``) link with nothing. Repeated rows are links of each other.
    """
    vector = F.when(usable(F.col(vector_col)), F.col(vector_col))
    rows = stored(items.select(F.col(id_col).alias("id"), vector.alias("vector"))
                  .withColumn("class", F.when(F.col("vector").isNotNull(), F.struct(
                      F.xxhash64(F.lit(0), "vector").alias("x"), F.xxhash64(F.lit(1), "vector").alias("y")))), "vectors")
    classes = stored(rows.where("vector is not null and id is not null").groupBy("class")
                     .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"),
                          F.first("vector").alias("vector")), "classes")
    found = stored(vector_links(classes.select(F.col("first").alias("id"), "copies", "vector"), min_cosine, recall),
                   "vector_links")
    counts = found.where("n is not null").groupBy("id").agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("a is not null"))
    known = (classes.drop("vector").join(counts, F.col("first") == counts["id"], "left").drop("id")
             .join(groups, F.col("first") == groups["id"], "left")
             .select("class", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first").alias("component")))
    return (rows.drop("vector").join(known, "class", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component")))


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and group of every embedding, and whether it is the one that its group keeps."""
    found = near_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))
