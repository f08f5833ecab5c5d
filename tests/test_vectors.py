"""Vector jobs against NumPy brute force, DuckDB, fixed-point laws and held-out bars."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest

from quarry.operators.nearest import best_of_blocks, packed
from quarry.plans import vectors
from quarry.plans.vectors import MODEL_DIMS
from quarry.session import stored
from quarry.sources.tables import read_table
from tests.oracle import assert_same, duck


def py_validate(r):
    e = r.embedding
    if e is None:
        return None, None, "null"
    norm = math.sqrt(sum(float(x) * float(x) for x in e))
    if MODEL_DIMS.get(r.model) != len(e):
        return len(e), norm, "dimension"
    if any(math.isnan(x) or math.isinf(x) for x in e):
        return len(e), norm, "non_finite"
    if norm == 0:
        return len(e), norm, "zero"
    return len(e), norm, None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_validate(spark, request, folder):
    base = request.getfixturevalue(folder)
    items = read_table(spark, base, "vector_items").collect()
    got = {r.vec_id: r for r in vectors.vector_table_validate(spark, base).collect()}
    assert len(got) == len(items)
    reasons = Counter()
    for r in items:
        dim, norm, reason = py_validate(r)
        g = got[r.vec_id]
        reasons[reason] += 1
        assert (g.dim, g.reason, g.is_valid) == (dim, reason, reason is None)
        if norm is None:
            assert g.norm is None
        elif not math.isnan(norm):
            assert g.norm == pytest.approx(norm, rel=1e-12)
        if reason is None:
            assert g.unit_embedding == pytest.approx([x / norm for x in r.embedding], rel=1e-6, abs=1e-7)
        else:
            assert g.unit_embedding is None
    if folder == "sf001":
        assert reasons[None] > 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_slice_norm_matches_duckdb(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same(vectors.vector_slice_norm(spark, base), duck(base), vectors.VECTOR_SLICE_NORM_SQL)


def _valid_unit(spark, base):
    rows = vectors.valid_vectors(read_table(spark, base, "vector_items")).collect()
    return rows


def test_exact_topk_brute_force(spark, sf001):
    rows = _valid_unit(spark, sf001)
    got = {}
    for r in vectors.vector_exact_topk(spark, sf001).collect():
        got.setdefault(r.query_id, []).append(r)
    queries = [r for r in rows if str(r.created_at)[:10] == "2026-03-28"]
    assert queries and set(got) <= {q.vec_id for q in queries}
    for q in queries:
        cands = [(float(np.dot(q.u, c.u)), c.vec_id) for c in rows if c.model == q.model and c.vec_id != q.vec_id]
        exp = sorted(cands, key=lambda t: (-t[0], t[1]))[:10]
        g = sorted(got.get(q.vec_id, []), key=lambda r: r.rank)
        assert [r.rank for r in g] == list(range(1, len(exp) + 1))
        for (cos, _), r in zip(exp, g):
            assert abs(r.cosine - cos) < 1e-9
        exp_ids = {i for c, i in exp if c > exp[-1][0] + 1e-6}
        assert exp_ids <= {r.neighbor_id for r in g}


def test_approximate_topk_recall_and_copies(spark):
    """Ten made-up clusters, and one vector with 500 copies."""
    rng = np.random.default_rng(5)
    u = np.repeat(rng.normal(size=(10, 16)), 300, axis=0) + 0.3 * rng.normal(size=(3000, 16))
    u[1000:1500] = u[1000]
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    v = spark.createDataFrame([(i, "m", x.tolist()) for i, x in enumerate(u)], "vec_id long, model string, u array<double>")
    got = {}
    for r in vectors.approximate_topk(v).collect():
        got.setdefault(r.vec_id, []).append(r)
    cosine = u @ u.T
    np.fill_diagonal(cosine, -1)
    tenth = np.sort(cosine, axis=1)[:, -10]
    hits = 0
    for i in range(len(u)):
        near = sorted(got[i], key=lambda r: r.rank)
        assert [r.rank for r in near] == list(range(1, 11)) and len({r.neighbor_id for r in near} - {i}) == 10
        assert all(abs(r.cosine - cosine[i, r.neighbor_id]) < 1e-9 for r in near)
        hits += sum(r.cosine >= tenth[i] - 1e-6 for r in near)
    assert hits >= 0.9 * 10 * len(u)


@pytest.mark.parametrize("dealt", [{}, {"spread": 2, "query_spread": 3}])
def test_best_of_many_blocks(spark, dealt):
    """Made-up vectors that fill several blocks, 40 of them equal."""
    u = np.random.default_rng(7).normal(size=(2600, 8))
    u[100:140] = u[100]
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    v = spark.createDataFrame([(i, "m", x.tolist()) for i, x in enumerate(u)], "vec_id long, cell string, u array<double>")
    cosine = u @ u.T
    np.fill_diagonal(cosine, -1)
    got = best_of_blocks(packed(v), packed(v), 5, **dealt).toPandas().sort_values(["query_id", "rank"])
    assert (got["query_id"].to_numpy() == np.repeat(np.arange(len(u)), 5)).all() and (got["neighbor_id"] != got["query_id"]).all()
    assert np.allclose(got["cosine"].to_numpy().reshape(-1, 5), -np.sort(-cosine, axis=1)[:, :5], atol=1e-12)


def test_a_vector_is_sent_to_few_cells():
    """Made-up vectors without clusters: neighbours lie in many of 400 small cells, but in few large ones."""
    rng = np.random.default_rng(8)
    centres, asked = rng.normal(size=(400, 24)), rng.normal(size=(500, 24))
    centres, asked, found = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (centres, asked, asked + 0.7 * rng.normal(size=asked.shape)))
    kept, n = vectors._cells_to_search(centres, list(zip(asked, found)), 0.97)
    near = np.argsort(-(asked @ kept.T), axis=1)[:, :n]
    assert n <= vectors.MOST_CELLS <= len(kept) < 400
    assert (near == (found @ kept.T).argmax(axis=1)[:, None]).any(axis=1).mean() >= 0.97


def test_approximate_topk_of_small_groups(spark):
    """Made-up groups of 20 near copies, and 25 groups of 9 far from all others.

    Half of the neighbours is little enough to ask for one cell, and every vector still gets ten.
    """
    rng = np.random.default_rng(3)
    middles = np.zeros((125, 37))
    middles[:100, :12] = rng.normal(size=(100, 12))
    middles[100:, 12:] = np.eye(25)
    u = np.repeat(middles, [20] * 100 + [9] * 25, axis=0)
    u += 0.001 * rng.normal(size=u.shape)
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    v = spark.createDataFrame([(i, "m", x.tolist()) for i, x in enumerate(u)], "vec_id long, model string, u array<double>")
    found = {r.vec_id: r["count"] for r in vectors.approximate_topk(v, recall=0.5).groupBy("vec_id").count().collect()}
    assert found == dict.fromkeys(range(len(u)), 10)


def adjusted_rand(a, b):
    def comb2(n):
        return n * (n - 1) / 2
    pairs = Counter(zip(a, b))
    sa, sb = Counter(a), Counter(b)
    idx = sum(comb2(n) for n in pairs.values())
    ea, eb = sum(comb2(n) for n in sa.values()), sum(comb2(n) for n in sb.values())
    expected = ea * eb / comb2(len(a))
    return (idx - expected) / ((ea + eb) / 2 - expected)


def test_kmeans_fixed_point_and_quality(spark, sf001):
    rows = {r.vec_id: r for r in _valid_unit(spark, sf001)}
    got = vectors.vector_kmeans(spark, sf001).collect()
    assert {r.vec_id for r in got} == set(rows)
    by_model = {}
    for r in got:
        by_model.setdefault(r.model, []).append(r)
    for model, members in by_model.items():
        k = len({m.cluster for m in members})
        assert k == 10
        cents = {c: np.mean([rows[m.vec_id].u for m in members if m.cluster == c], axis=0) for c in range(10)}
        for m in members:
            u = np.asarray(rows[m.vec_id].u)
            d = {c: float(np.linalg.norm(u - v)) for c, v in cents.items()}
            assert abs(m.dist - d[m.cluster]) < 1e-6
            assert d[m.cluster] <= min(d.values()) + 1e-9
        labelled = [(m.cluster, rows[m.vec_id].category) for m in members if rows[m.vec_id].category is not None]
        if len(labelled) >= 50:
            assert adjusted_rand([x for x, _ in labelled], [y for _, y in labelled]) >= 0.6


def test_category_classifier_heldout(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    rows = {r.vec_id: r for r in _valid_unit(spark, base)}
    got = vectors.vector_category_classifier(spark, base).collect()
    assert {r.vec_id for r in got} == set(rows)
    acc = {}
    for r in got:
        assert 0 <= r.pred <= 9 and 0 <= r.p_pred <= 1
        c = rows[r.vec_id].category
        if r.heldout and c is not None:
            acc.setdefault(r.model, []).append(r.pred == c)
    for model, hits in acc.items():
        if len(hits) >= 100:
            assert sum(hits) / len(hits) >= 0.85, model


def test_near_identical_pairs_are_complete(spark, sf001):
    import numpy as np

    from quarry.plans.vectors import near_identical_pairs, valid_vectors
    from quarry.sources.tables import read_table

    v = valid_vectors(read_table(spark, sf001, "vector_items")).select("vec_id", "model", "u")
    rows = v.collect()
    expected = {}
    for model in {r.model for r in rows}:
        own = sorted((r for r in rows if r.model == model), key=lambda r: r.vec_id)
        ids, u = [r.vec_id for r in own], np.array([r.u for r in own], float)
        near = u @ u.T
        expected |= {(ids[i], ids[j]): near[i, j] for i, j in zip(*np.nonzero(near >= 0.9999)) if i < j}
    got = {(r.vec_a, r.vec_b): r.cosine for r in near_identical_pairs(v).collect()}
    assert expected and set(got) == set(expected)
    assert all(abs(got[k] - c) < 1e-9 for k, c in expected.items())


def test_zero_vectors_do_not_stop_the_search_for_near_copies(spark):
    """Made-up vectors; those without a length are invalid. Large tables are joined without a broadcast."""
    from quarry.plans.vectors import near_identical_pairs, valid_vectors
    from quarry.sources.tables import SCHEMAS
    rows = [{"vec_id": i, "model": "enc-b-32", "embedding": [float(i % 3)] * 32} for i in range(9)]
    items = stored(spark.createDataFrame(rows, SCHEMAS["vector_items"]), "zero_vectors")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = {(r.vec_a, r.vec_b) for r in near_identical_pairs(valid_vectors(items)).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    ids = [1, 2, 4, 5, 7, 8]
    assert got == {(a, b) for a in ids for b in ids if a < b}
