"""Strongly connected components and host rings, compared with plain reachability."""

from __future__ import annotations

import random

import pytest

from quarry.operators.rings import strongly_connected


def plain_rings(edges: set) -> dict:
    after, nodes = {}, {x for e in edges for x in e}
    for a, b in edges:
        after.setdefault(a, set()).add(b)

    def reach(start):
        seen, todo = {start}, [start]
        while todo:
            new = after.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        return seen

    reached = {n: reach(n) for n in nodes}
    return {n: min(m for m in reached[n] if n in reached[m]) for n in nodes}


def made_up_graphs() -> list[set]:
    rng = random.Random(9)
    cycle = {(i, (i + 1) % 60) for i in range(60)} | {(70 + i, 71 + i) for i in range(20)} | {(5, 70), (90, 95)}
    mixed = {(rng.randrange(80), rng.randrange(80)) for _ in range(130)}
    dense = {(block * 10 + i, block * 10 + j) for block in range(4) for i in range(8) for j in range(8) if i != j and rng.random() < 0.5}
    return [cycle, {e for e in mixed if e[0] != e[1]}, dense | {(3, 13), (14, 22), (33, 1), (6, 35)}]


@pytest.mark.parametrize("k", range(3))
def test_rings_match_reachability(spark, k):
    edges = made_up_graphs()[k]
    table = spark.createDataFrame([*edges, *list(edges)[:5], (4, 4), (None, 1)], "a int, b int")
    assert {r.id: r.ring for r in strongly_connected(table).collect()} == plain_rings(edges)


def test_no_edges(spark):
    assert strongly_connected(spark.createDataFrame([], "a int, b int")).count() == 0
