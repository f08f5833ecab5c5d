"""Keyword search against a plain scoring of every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from quarry.plans import search
from quarry.plans.search import best_documents, document_search
from quarry.sources.tables import read_table


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_search_matches_plain_scores(spark, request, folder):
    base = request.getfixturevalue(folder)
    docs = {r.doc_id: Counter(tokens(r.text)) for r in read_table(spark, base, "documents").collect()}
    docs = {i: c for i, c in docs.items() if c}
    length = sum(c.total() for c in docs.values()) / len(docs)
    df = Counter(t for c in docs.values() for t in c)
    got = {}
    for r in document_search(spark, base).collect():
        got.setdefault(r.item_id, []).append((r.rank, r.doc_id, r.score))
    queries = {r.item_id: set(tokens(r.text)) for r in read_table(spark, base, "benchmark").collect()}
    for item, asked in queries.items():
        scores = {}
        for i, c in docs.items():
            if shared := asked & c.keys():
                scores[i] = sum(math.log(1 + (len(docs) - df[t] + 0.5) / (df[t] + 0.5)) * 2.2 * c[t]
                                / (c[t] + 1.2 * (0.25 + 0.75 * c.total() / length)) for t in shared)
        best = sorted(scores.values(), reverse=True)[:10]
        rows = sorted(got.get(item, []))
        assert [r for r, _, _ in rows] == list(range(1, len(best) + 1))
        assert [s for _, _, s in rows] == pytest.approx(best, abs=2e-6)
        assert all(abs(scores[i] - s) < 2e-6 for _, i, s in rows)


def test_search_without_matches(spark):
    docs = spark.createDataFrame([(1, None), (2, "..."), (3, "One, two")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "TWO two"), (2, "three"), (3, None)], "item_id long, text string")
    assert [(r.item_id, r.rank, r.doc_id) for r in best_documents(docs, queries).collect()] == [(1, 1, 3)]
    assert best_documents(docs.where("false"), queries).count() == 0


def test_larger_corpora_are_scored_by_more_tasks(spark, monkeypatch, capsys):
    docs = spark.createDataFrame([(i, f"red w{i} blue") for i in range(100)], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "blue w7")], "item_id long, text string")
    monkeypatch.setattr(search, "TASK_WORDS", 30, raising=False)
    best = best_documents(docs, asked, 2)
    best.explain()
    assert re.search(r"hashpartitioning\(doc_id#\d+L, 11\)", capsys.readouterr().out)
    assert [(r.rank, r.doc_id) for r in best.orderBy("rank").collect()] == [(1, 7), (2, 0)]
