"""Embedding tables: validation and quarantine, array statistics, exact
nearest neighbours, k-means clusters and a per-model category classifier.

One model holds almost all vectors, so nothing here groups a whole model into
one task: neighbours are found between blocks of vectors, clusters from sums that
each task makes, and the classifier is an MLlib estimator.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.nearest import best_of_blocks, packed
from quarry.plans.corpus import md5_bucket
from quarry.session import checkpoint_root, scratch_path, stored
from quarry.sources.tables import Tables

# Expected number of elements per embedding model.
MODEL_DIMS = {"enc-a-48": 48, "enc-b-32": 32}

# The approximate index is tuned on this many vectors of each model, to find this share of their neighbours.
TUNING_QUERIES = 200
TUNING_RECALL = 0.97
# A vector is sent to about this many cells at most, however many vectors there are.
MOST_CELLS = 8


def _dim_expected(model: Column) -> Column:
    e = F.lit(None).cast("int")
    for m, d in MODEL_DIMS.items():
        e = F.when(model == m, F.lit(d)).otherwise(e)
    return e


def _sum_sq(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double"))


# ---------------------------------------------------------------- validation

def validated(items: DataFrame) -> DataFrame:
    """Per vector: dim, norm, validity, the first failing check and the unit vector."""
    e = F.col("embedding")
    base = items.select("vec_id", "model", "embedding", "category", "created_at",
                        F.size(e).alias("_size"), F.sqrt(_sum_sq(e)).alias("norm"),
                        F.exists(e, lambda x: F.isnan(x) | (F.abs(x) == float("inf"))).alias("_nonfinite"))
    dim = F.when(e.isNotNull(), F.col("_size")).cast("int")
    reason = (F.when(e.isNull(), "null")
              .when(F.coalesce(dim != _dim_expected(F.col("model")), F.lit(True)), "dimension")
              .when(F.col("_nonfinite"), "non_finite")
              .when(F.col("norm") == 0, "zero"))
    out = base.select("vec_id", "model", "embedding", "category", "created_at", dim.alias("dim"),
                      F.when(e.isNotNull(), F.col("norm")).alias("norm"), reason.alias("reason"))
    unit = F.when(F.col("reason").isNull(),
                  F.transform("embedding", lambda x: (x.cast("double") / F.col("norm")).cast("float")))
    return out.select("*", F.col("reason").isNull().alias("is_valid"), unit.alias("unit_embedding"))


VALIDATE_COLUMNS = ["vec_id", "model", "dim", "norm", "is_valid", "reason", "unit_embedding"]


def write_validated(v: DataFrame, out_dir: str) -> dict[str, str]:
    """Quarantine (invalid rows with their reason) and valid unit vectors partitioned by model."""
    paths = {"all": f"{out_dir}/validated", "valid": f"{out_dir}/valid", "quarantine": f"{out_dir}/quarantine"}
    v.write.mode("overwrite").parquet(paths["all"])
    spark = v.sparkSession
    stored = spark.read.parquet(paths["all"])
    (stored.where("is_valid").select("vec_id", "model", "unit_embedding", "category", "created_at")
     .write.mode("overwrite").partitionBy("model").parquet(paths["valid"]))
    (stored.where(~F.col("is_valid")).select("vec_id", "model", "reason", "embedding", "created_at")
     .write.mode("overwrite").parquet(paths["quarantine"]))
    return paths


def vector_table_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = write_validated(validated(Tables(spark, base_dir).vector_items), scratch_path(spark, "vectors"))
    return spark.read.parquet(paths["all"]).select(*VALIDATE_COLUMNS)


def valid_vectors(items: DataFrame) -> DataFrame:
    """Valid vectors with their unit vector in double precision.

    Spark may divide before it drops the invalid rows, so a length of zero must not be an error.
    """
    v = validated(items).where("is_valid")
    return v.select("vec_id", "model", "category", "created_at",
                    F.transform("embedding", lambda x: x.cast("double") / F.nullif("norm", F.lit(0.0))).alias("u"))


# ---------------------------------------------------------------- array statistics

def slice_norm(items: DataFrame) -> DataFrame:
    e = F.col("embedding")
    l1 = F.aggregate(e, F.lit(0.0).cast("double"), lambda acc, x: acc + F.abs(x.cast("double")))
    argmax = F.when(F.size(e) > 0, (F.array_position(e, F.array_max(e)) - 1).cast("int"))
    return items.where(e.isNotNull()).select("vec_id", F.slice(e, 1, 8).alias("head"), F.sqrt(_sum_sq(e)).alias("l2"),
                                             l1.alias("l1"), argmax.alias("argmax"), F.size(e).cast("int").alias("dim"))


def vector_slice_norm(spark: SparkSession, base_dir: str) -> DataFrame:
    return slice_norm(Tables(spark, base_dir).vector_items)


VECTOR_SLICE_NORM_SQL = """
SELECT vec_id, list_slice(embedding, 1, 8) AS head,
       sqrt(list_reduce(list_prepend(0.0::DOUBLE, list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE)),
                        lambda a, b: a + b)) AS l2,
       list_reduce(list_prepend(0.0::DOUBLE, list_transform(embedding, lambda x: abs(x::DOUBLE))), lambda a, b: a + b) AS l1,
       CASE WHEN len(embedding) > 0 THEN CAST(list_position(embedding, list_max(embedding)) - 1 AS INTEGER) END
         AS argmax,
       CAST(len(embedding) AS INTEGER) AS dim
FROM vector_items WHERE embedding IS NOT NULL
"""


# ---------------------------------------------------------------- nearest neighbours

def exact_topk(candidates: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Exact k nearest candidates by cosine for every query, same model, never the query itself.

    Both inputs carry (vec_id, model, u) with ``u`` a unit vector. The candidates of a model, which may be
    nearly all of them, are dealt to as many tasks as the session shuffles to.
    """
    tasks = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return best_of_blocks(packed(queries.withColumnRenamed("model", "cell")),
                          packed(candidates.withColumnRenamed("model", "cell")), k, tasks)


def vector_exact_topk(spark: SparkSession, base_dir: str, day: str = "2026-03-28") -> DataFrame:
    """Top ten neighbours of the vectors created on ``day`` (UTC)."""
    v = valid_vectors(Tables(spark, base_dir).vector_items)
    start = F.to_timestamp(F.lit(day))
    q = v.where((F.col("created_at") >= start) & (F.col("created_at") < start + F.expr("INTERVAL 1 DAY")))
    return exact_topk(v, q)


def _cells_to_search(centres: np.ndarray, pairs: list[tuple[list[float], list[float]]], recall: float) -> tuple[np.ndarray, int]:
    """The centres to use, and how many cells nearest to a vector hold the share ``recall`` of its neighbours.

    ``pairs`` are vectors with a neighbour each. Half of the centres are left out as long as it takes more than MOST_CELLS cells.
    """
    if not pairs:
        return centres, 1
    asked, found = (np.array(side) for side in zip(*pairs))
    while True:
        near = asked @ centres.T
        home = (found @ centres.T).argmax(axis=1)
        places = 1 + (near > near[np.arange(len(near)), home][:, None]).sum(axis=1)
        n = int(np.quantile(places, recall, method="higher"))
        if n <= MOST_CELLS:
            return centres, n
        centres = centres[:max(MOST_CELLS, len(centres) // 2)]


def approximate_topk(v: DataFrame, k: int = 10, recall: float = TUNING_RECALL, tuning: int = TUNING_QUERIES) -> DataFrame:
    """About the k nearest vectors of the same model for every vector of ``v`` (vec_id, model, u).

    A model's vectors are stored in cells, each around a sampled vector, and every vector looks for neighbours in
    the cells nearest to it. How many cells that takes depends on the data, so the exact neighbours of ``tuning``
    vectors per model decide it: as many as hold the share ``recall`` of them. There are sqrt(n) cells for n vectors,
    or fewer and larger ones where a vector would have to be sent to more than MOST_CELLS of them.
    A vector whose cells hold fewer than k others looks into further ones, the nearest first, until they do.
    Equal vectors are searched for once: each distinct one keeps its k + 1 smallest ids,
    which is all that any answer can need, so a large group of copies doesn't fill a cell.
    """
    v = stored(v.select("vec_id", "model", "u"), "vectors")
    same = Window.partitionBy("model", "u")
    first = stored(v.withColumn("place", F.row_number().over(same.orderBy("vec_id"))).where(F.col("place") <= k + 1),
                   "first_copies")
    distinct = first.where("place = 1").select("vec_id", "model", "u")

    def sample(model: str, n: int, seed: int) -> DataFrame:
        return distinct.where(F.col("model") == model).orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(n)

    sizes = {r["model"]: r["count"] for r in distinct.groupBy("model").count().collect()}
    centres = {m: np.array([r["u"] for r in sample(m, math.isqrt(n - 1) + 1, 0).collect()]) for m, n in sizes.items()}

    probes = {}
    for model in sizes:
        asked = stored(sample(model, tuning, 1), "tuning")
        exact = exact_topk(distinct.where(F.col("model") == model), asked, k).select("query_id", F.col("neighbor_id").alias("vec_id"))
        vectors = {r["vec_id"]: r["u"] for r in asked.collect()}
        pairs = [(vectors[r["query_id"]], r["u"]) for r in exact.join(distinct, "vec_id").select("query_id", "u").collect()]
        centres[model], probes[model] = _cells_to_search(centres[model], pairs, recall)

    def in_cells(probes: dict[str, int], held: dict[str, np.ndarray] | None = None) -> DataFrame:
        """``distinct`` with the ``cells`` nearest to each vector, the nearest first.

        Given how many vectors each cell has ``held``, they are as many as it takes to meet k others.
        """
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                for model, rows in pdf.groupby("model"):
                    for part in (rows.iloc[i:i + 1024] for i in range(0, len(rows), 1024)):
                        near = np.argsort(-(np.stack(part["u"]) @ centres[model].T), axis=1)
                        n = np.full(len(part), probes[model])
                        if held:
                            n = np.maximum(n, 1 + (np.cumsum(held[model][near], axis=1) <= k).sum(axis=1))
                        yield part.assign(cells=[[f"{model}/{c}" for c in row[:m]] for row, m in zip(near, n)])

        return distinct.mapInPandas(run, "vec_id long, model string, u array<double>, cells array<string>")

    home = stored(in_cells(dict.fromkeys(sizes, 1)).withColumn("cell", F.col("cells")[0]).drop("cells"), "home_cells")
    held = {m: np.zeros(len(c), np.int64) for m, c in centres.items()}
    for r in home.groupBy("model", "cell").count().collect():
        held[r["model"]][int(r["cell"].rpartition("/")[2])] = r["count"]

    def blocks(rows: DataFrame) -> DataFrame:
        return packed(rows.repartitionByRange("cell", "vec_id").sortWithinPartitions("cell"))

    # Few cells are searched by several tasks each, so that all cores have work.
    tasks = int(v.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    searchers = min(MOST_CELLS, max(1, tasks // max(1, sum(map(len, centres.values())))))
    near = best_of_blocks(blocks(in_cells(probes, held).withColumn("cell", F.explode("cells"))), blocks(home), k,
                          query_spread=searchers)
    # Back from distinct vectors to all: every copy has the others of its group and the copies of near vectors.
    own = distinct.select(F.col("vec_id").alias("query_id"), F.col("vec_id").alias("group"), F.lit(1.0).alias("cosine"))
    groups = near.select("query_id", F.col("neighbor_id").alias("group"), "cosine").union(own)
    heads = distinct.select("model", "u", F.col("vec_id").alias("head"))
    copies = first.join(heads, ["model", "u"]).select(F.col("head").alias("group"), F.col("vec_id").alias("neighbor_id"))
    best = Window.partitionBy("query_id").orderBy(F.col("cosine").desc(), "neighbor_id")
    answers = (groups.join(copies, "group").withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
               .select(F.col("query_id").alias("head"), "neighbor_id", "cosine"))
    members = v.join(heads, ["model", "u"]).select("vec_id", "head")
    order = Window.partitionBy("vec_id").orderBy(F.col("cosine").desc(), "neighbor_id")
    return (members.join(answers, "head").where("vec_id <> neighbor_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("vec_id", "rank", "neighbor_id", "cosine"))


def vector_ann_topk(spark: SparkSession, base_dir: str) -> DataFrame:
    return approximate_topk(valid_vectors(Tables(spark, base_dir).vector_items))


# ---------------------------------------------------------------- k-means

def _distances(u: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((u[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def _nearest(u: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid and squared distance; the smaller number wins a tie within 1e-9."""
    d = _distances(u, centroids)
    cluster = (np.sqrt(d) <= np.sqrt(d.min(axis=1, keepdims=True)) + 1e-9).argmax(axis=1)
    return cluster, d[np.arange(len(u)), cluster]


def _by_model(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    for pdf in batches:
        for model, rows in pdf.groupby("model"):
            yield model, rows["vec_id"].to_numpy(np.int64), np.stack(rows["u"])


def _farthest(v: DataFrame, centroids: dict[str, np.ndarray]) -> dict[str, tuple[float, list[float]]]:
    """Per model the vector with the greatest distance to its nearest centroid; the smallest id wins a tie."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for model, ids, u in _by_model(batches):
            d = _distances(u, centroids[model]).min(axis=1)
            i = np.lexsort((ids, -d))[0]
            yield pd.DataFrame({"model": [model], "d": [d[i]], "id": [-ids[i]], "u": [u[i]]})

    found = v.mapInPandas(run, "model string, d double, id long, u array<double>")
    return {r["model"]: (r["m"]["d"], r["m"]["u"])
            for r in found.groupBy("model").agg(F.max(F.struct("d", "id", "u")).alias("m")).collect()}


def _first_centroids(v: DataFrame, k: int) -> dict[str, np.ndarray]:
    """Farthest-point seeds per model: the vector with the smallest id hash, then always the one
    farthest from all chosen ones. A model with fewer distinct vectors gets fewer."""
    first = (v.groupBy("model").agg(F.min_by("u", F.struct(F.xxhash64("vec_id"), "vec_id")).alias("u")).collect())
    centroids = {r["model"]: np.array([r["u"]]) for r in first}
    for _ in range(1, k):
        for model, (d, u) in _farthest(v, centroids).items():
            if d > 0:
                centroids[model] = np.vstack([centroids[model], u])
    return centroids


def kmeans(v: DataFrame, k: int = 10, max_rounds: int = 100) -> tuple[DataFrame, dict[str, np.ndarray]]:
    """Lloyd iterations per model until no vector changes its cluster, or ``max_rounds``.

    The vectors are stored once. A round reads them and brings back one row of sums per cluster and batch,
    added up by Spark; whether a vector moved follows from the centroids of this round and the last one.
    A cluster that loses all members restarts at the vector farthest from its centroid.
    Returns the assignments with their distance, and the centroids per model.
    """
    v = stored(v.select("vec_id", "model", "u"), "vectors")
    centroids, before = _first_centroids(v, k), None
    for _ in range(max_rounds):
        def sums(batches: Iterator[pd.DataFrame], now=centroids, last=before) -> Iterator[pd.DataFrame]:
            for model, _, u in _by_model(batches):
                cluster = _nearest(u, now[model])[0]
                moved = np.ones(len(u), bool) if last is None else cluster != _nearest(u, last[model])[0]
                for c in np.unique(cluster):
                    own = cluster == c
                    yield pd.DataFrame({"model": model, "cluster": c, "n": own.sum(), "moved": moved[own].sum(),
                                        "i": np.arange(u.shape[1]), "x": u[own].sum(axis=0)})

        parts = v.mapInPandas(sums, "model string, cluster int, n long, moved long, i int, x double")
        total = parts.groupBy("model", "cluster", "i").agg(*[F.sum(c).alias(c) for c in ("n", "moved", "x")]).collect()
        means = {m: np.full_like(c, np.nan) for m, c in centroids.items()}
        for r in total:
            means[r["model"]][r["cluster"], r["i"]] = r["x"] / r["n"]
        empty = {m: np.flatnonzero(np.isnan(c).any(axis=1)) for m, c in means.items()}
        while any(len(e) for e in empty.values()):
            filled = {m: c[~np.isnan(c).any(axis=1)] for m, c in means.items()}
            far = _farthest(v, filled)
            for m, e in empty.items():
                if len(e):
                    means[m][e[0]], empty[m] = far[m][1], e[1:]
        if not any(r["moved"] for r in total):
            break
        before, centroids = centroids, means

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for model, ids, u in _by_model(batches):
            cluster, d = _nearest(u, centroids[model])
            yield pd.DataFrame({"vec_id": ids, "model": model, "cluster": cluster, "dist": np.sqrt(d)})

    return v.mapInPandas(assign, "vec_id long, model string, cluster int, dist double"), centroids


def write_centroids(spark: SparkSession, centroids: dict[str, np.ndarray], path: str) -> None:
    rows = [(m, i, c.tolist()) for m, cs in centroids.items() for i, c in enumerate(cs)]
    (spark.createDataFrame(rows, "model string, cluster int, centroid array<double>")
     .write.mode("overwrite").partitionBy("model").parquet(path))


def vector_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    assigned, centroids = kmeans(valid_vectors(Tables(spark, base_dir).vector_items))
    write_centroids(spark, centroids, scratch_path(spark, "kmeans_centroids"))
    return assigned


# ---------------------------------------------------------------- category classifier

def heldout_flag(id_col: str) -> Column:
    return md5_bucket(F.col(id_col)) >= 80


def category_classifier(spark: SparkSession, v: DataFrame, out_dir: str) -> DataFrame:
    """One multinomial logistic regression per embedding model, trained on labelled
    vectors outside the held-out buckets. Every valid vector gets a row; where a model
    has no labelled vectors, the prediction is null."""
    checkpoint_root(spark)
    data = (v.select("vec_id", "model", "category", array_to_vector("u").alias("features"),
                     heldout_flag("vec_id").alias("heldout")).checkpoint())
    models = [r["model"] for r in data.select("model").distinct().collect()]
    outs = []
    for m in models:
        part = data.where(F.col("model") == m)
        train = part.where(F.col("category").isNotNull() & ~F.col("heldout"))
        known = [r["category"] for r in train.select("category").distinct().limit(2).collect()]
        if len(known) < 2:  # nothing to tell apart: the only category, or none
            outs.append(part.select("vec_id", "model", F.lit(known[0] if known else None).cast("int").alias("pred"),
                                    F.lit(1.0 if known else None).cast("double").alias("p_pred"), "heldout", "category"))
            continue
        lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, regParam=1e-4,
                                family="multinomial")
        fitted = lr.fit(train.withColumn("label", F.col("category").cast("double")))
        fitted.write().overwrite().save(f"{out_dir}/model={m}")
        pred = fitted.transform(part).select(
            "vec_id", "model", F.col("prediction").cast("int").alias("pred"),
            F.array_max(vector_to_array("probability")).alias("p_pred"), "heldout", "category")
        outs.append(pred)
    result = data.where("false").select("vec_id", "model", F.col("category").alias("pred"),
                                        F.lit(0.0).alias("p_pred"), "heldout", "category")
    for o in outs:
        result = result.unionByName(o)
    result = result.checkpoint()
    (result.where(F.col("heldout") & F.col("category").isNotNull()).groupBy("model")
     .agg(F.count(F.lit(1)).alias("n_heldout"), F.avg((F.col("pred") == F.col("category")).cast("double"))
          .alias("accuracy"))
     .write.mode("overwrite").parquet(f"{out_dir}/heldout_metrics"))
    return result.select("vec_id", "model", "pred", "p_pred", "heldout")


def vector_category_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    v = valid_vectors(Tables(spark, base_dir).vector_items)
    return category_classifier(spark, v, scratch_path(spark, "vector_classifier"))


# ---------------------------------------------------------------- near duplicates

NEAR_COSINE = 0.9999
CELL = 0.05
CELL_DIMS = 5


def near_identical_pairs(v: DataFrame, min_cosine: float = NEAR_COSINE, dims: int = CELL_DIMS) -> DataFrame:
    """All pairs of one model's unit vectors ``u`` with a cosine of at least ``min_cosine``; none is missed.

    Unit vectors with that cosine differ by at most ``reach`` in every component. The first ``dims``
    components put each vector into one cell of a grid. The other side of the join also enters the neighbouring
    cells that lie within reach, so each pair meets exactly once, and only vectors from one small region are compared.
    """
    reach = math.sqrt(2 * (1 - min_cosine)) + 1e-9
    rounding = 1e-12

    def cell(k: int, shift: float) -> Column:
        return F.floor((F.coalesce(F.get("u", F.lit(k)), F.lit(0.0)) + shift) / CELL)

    a = v.select("model", F.col("vec_id").alias("vec_a"), F.col("u").alias("ua"), *[cell(k, 0).alias(f"c{k}") for k in range(dims)])
    b = v.select("model", F.col("vec_id").alias("vec_b"), F.col("u").alias("ub"), *[
        F.array_distinct(F.array(cell(k, -reach), cell(k, reach))).alias(f"c{k}") for k in range(dims)])
    for k in range(dims):
        b = b.withColumn(f"c{k}", F.explode(f"c{k}"))
    cosine = F.aggregate(F.zip_with("ua", "ub", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    return (a.join(b, ["model", *[f"c{k}" for k in range(dims)]]).where("vec_a < vec_b")
            .select("vec_a", "vec_b", cosine.alias("cosine")).where(F.col("cosine") >= min_cosine - rounding))


def vector_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return near_identical_pairs(valid_vectors(Tables(spark, base_dir).vector_items))
