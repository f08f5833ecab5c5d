"""Nearest neighbours by cosine, computed as products of blocks of vectors.

Vectors are packed into blocks of bounded size. A block of queries meets the
blocks of candidates in the same cell, and one matrix product compares them. Only
the best ``k`` candidates of each query leave a pair of blocks, so neither the
driver nor one task ever holds all vectors or all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1024
# More than a cosine in single precision can be off.
ROUGH = 1e-5


def packed(v: DataFrame) -> DataFrame:
    """Blocks of up to BLOCK rows of ``v`` (cell string, vec_id, u) that stand together and share a cell."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            blocks = [(cell, part["vec_id"].to_numpy(np.int64).tobytes(), np.stack(part["u"]).astype(float).tobytes())
                      for cell, rows in pdf.groupby("cell", sort=False)
                      for part in (rows.iloc[i:i + BLOCK] for i in range(0, len(rows), BLOCK))]
            yield pd.DataFrame(blocks, columns=["cell", "ids", "units"])

    return v.select("cell", "vec_id", "u").mapInPandas(run, "cell string, ids binary, units binary")


def _better(best: pd.DataFrame | None, q: np.ndarray, a: np.ndarray, c: np.ndarray, b: np.ndarray, k: int) -> pd.DataFrame:
    """``best`` (row, neighbor_id, cosine; up to k per row of ``a``) after the candidates ``c`` with the vectors ``b``.

    A product in single precision leaves out what can't be among the best; the rest is computed in double precision.
    """
    rough = a.astype(np.float32) @ b.astype(np.float32).T
    worst = np.full(len(q), -np.inf, np.float32)
    if best is None:
        if len(c) > k + 1:  # one more than k, as a vector may meet itself
            worst = np.partition(rough, len(c) - k - 1, axis=1)[:, len(c) - k - 1]
    else:
        last = best[best.groupby("row").cumcount() == k - 1]
        worst[last["row"]] = last["cosine"]
    row, col = np.nonzero(rough >= (worst - np.float32(ROUGH))[:, None])
    row, col = (x[q[row] != c[col]] for x in (row, col))
    many = len(row) > 64 * len(q)
    cosine = (a @ b.T)[row, col] if many else np.einsum("ij,ij->i", a[row], b[col])
    found = pd.concat([best, pd.DataFrame({"row": row, "neighbor_id": c[col], "cosine": cosine})])
    found = found.sort_values(["row", "cosine", "neighbor_id"], ascending=[True, False, True])
    return found[found.groupby("row").cumcount() < k]


def best_of_blocks(queries: DataFrame, candidates: DataFrame, k: int, spread: int = 1, query_spread: int = 1) -> DataFrame:
    """``(query_id, rank, neighbor_id, cosine)``: up to ``k`` candidates from the cells that a query is in.

    Both sides are packed blocks. A cell's candidates are dealt to ``spread`` tasks, each of
    which gets a copy of the cell's queries, and its queries to ``query_spread``, each with a copy of the candidates.
    A block of queries keeps its best while it meets one block of candidates after another, so that few rows leave
    a task. A vector is never its own neighbour, and a candidate that a query meets in several cells counts once.
    """
    def unpack(ids: bytes, units: bytes) -> tuple[np.ndarray, np.ndarray]:
        found = np.frombuffer(ids, np.int64)
        return found, np.frombuffer(units, float).reshape(len(found), -1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, best, q, a = None, None, None, None
        for pdf in batches:
            for r in pdf.itertuples():
                if (r.cell, r.ids) != now:
                    if best is not None:
                        yield best.assign(query_id=q[best["row"]]).drop(columns="row")
                    now, best, (q, a) = (r.cell, r.ids), None, unpack(r.ids, r.units)
                best = _better(best, q, a, *unpack(r.ids2, r.units2), k)
        if best is not None:
            yield best.assign(query_id=q[best["row"]]).drop(columns="row")

    def dealt(blocks: DataFrame, part: str, parts: int) -> DataFrame:
        return blocks.withColumn(part, F.pmod(F.xxhash64("ids"), F.lit(parts)))

    def copied(blocks: DataFrame, part: str, parts: int) -> DataFrame:
        return blocks.withColumn(part, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    asked = copied(dealt(queries, "query_part", query_spread), "part", spread)
    held = copied(dealt(candidates, "part", spread), "query_part", query_spread)
    found = (asked.join(held.withColumnsRenamed({"ids": "ids2", "units": "units2"}), ["cell", "part", "query_part"])
             .select("cell", "ids", "units", "ids2", "units2")
             .mapInPandas(run, "query_id long, neighbor_id long, cosine double"))
    order = Window.partitionBy("query_id").orderBy(F.col("cosine").desc(), "neighbor_id")
    # A candidate met in several cells has the same cosine each time up to rounding, so it is made unique first.
    unique = found.groupBy("query_id", "neighbor_id").agg(F.max("cosine").alias("cosine"))
    return (unique.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "neighbor_id", "cosine"))
