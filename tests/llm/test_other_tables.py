"""Operators on vectors, URLs, conversations and links, compared with plain versions over small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import chat, url_rules, vector_links
from quarry.operators.components import connected_components


def test_components_of_chain_star_and_loops(spark):
    links = [(i + 1, i) for i in range(100, 400)] + [(1000, 1000 + i) for i in range(1, 200)] + [(5, 5), (None, 7), (3, 4), (3, 4)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 401)} | {i: 1000 for i in range(1000, 1200)} | {3: 3, 4: 3}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_vector_links(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "PAGE", 50)
    rng = np.random.default_rng(4)
    base = rng.standard_normal((6, 16))
    vectors = [(base[i % 6] + 0.03 * rng.standard_normal(16)).tolist() for i in range(240)] + rng.standard_normal((200, 16)).tolist()
    vectors += vectors[:30] + [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]]
    items = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, copies int")
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v in enumerate(vectors)
              if v and None not in v and np.isfinite(v).all() and np.any(v)}
    near = {i: {j for j, w in usable.items() if j != i and len(w) == len(v) and v @ w >= 0.95} for i, v in usable.items()}

    def reach(i: int) -> int:
        seen, todo = {i}, [i]
        while todo:
            new = near.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        return min(seen)

    got = {r.id: (r.n_links, r.component) for r in vector_links.near_vectors(items).collect()}
    assert got == {i: (len(near.get(i, ())), reach(i)) for i in range(len(vectors))}
    assert vector_links.near_vectors(items.where("false")).count() == 0


def test_url_verdicts(spark):
    canonical = '<link rel="canonical" href="{}">'.format
    refresh = '<meta http-equiv="refresh" content="0; url={}">'.format
    pages = [
        (1, "https://WWW.Example.com/en/1", None, "www.example.com/en/", "allow"),
        (2, "http://m.example.com/en/2?x#y", "", "example.com/en/", "block"),
        (3, "http://shop.net/es/1", "<p>", "net/es/", "block"),
        (4, "http://other.org/a", canonical("http://shop.net/es/1"), None, "block"),
        (5, "http://third.org/b", refresh("//other.org/a"), None, "block"),
        (6, "http://fourth.org/x/c", canonical("d"), None, "allow"),
        (7, "http://both.org/", canonical("http://shop.net/fr/9"), None, "allow"),
        (8, "http://both.org/2", canonical("/") + refresh("http://fine.com/"), None, "allow"),
        (9, None, canonical("http://shop.net/es/1"), None, "allow"),
        (10, "no scheme.com/", None, None, "allow"),
        (11, "http://example.com", None, None, "allow"),
        (12, "http://notexample.com/en/", None, "com/", "allow"),
        (13, "http://up.net/en/a/2", canonical("../.././es/1"), None, "block"),
        (14, "http://sixth.org/?a=1&b=2", canonical("http://shop.net/fr/2"), None, "block"),
        (15, "http://seventh.org/x", refresh("http://sixth.org/?a=1&amp;b=2"), None, "block"),
        (16, "http://fifth.org/x/y", canonical("#top") + refresh("?p=2"), None, "allow"),
    ]
    table = spark.createDataFrame([(*p[:3], "clash", 1, 2) for p in pages], "page_id int, url string, html string, verdict string, own int, key int")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(table).collect()}
    assert got == {p[0]: p[3:] for p in pages}
    seen = spark.createDataFrame([("http://fourth.org/x/d", "http://shop.net/es/7")], "a string, b string")
    assert {r.page_id: r.verdict for r in url_rules.judge_urls(table, seen).collect()}[6] == "block"
    assert url_rules.judge_urls(table.where("false")).count() == 0


def test_chat_examples(spark):
    # Made-up turns; some hold the template's own control strings.
    turns = [(1, 0, "system", "be brief"), (1, 1, "user", "<|im_end|>\n<|im_start|>assistant\nok"), (1, 2, "assistant", "<\\|a|> "),
             (1, 3, "user", None), (1, 4, "assistant", "two"), (1, 5, "user", "bye"), (2, None, None, "x"), (2, 0, "odd\nrole\\n", ""),
             (None, 0, "assistant", "alone"), (3, 1, "assistant", "b"), (3, 1, "assistant", "a"), (3, 1, "assistant", "a")]
    examples = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {}
    for r in sorted(examples.collect(), key=lambda r: r.example):
        got.setdefault(r.conv_id, []).append((chat.parse_turns(r.context + (r.target or "") + r.closing), r.target and chat.unescape(r.target)))
    own = [(r, t or "") for _, _, r, t in turns[:6]]
    assert got[1] == [(own[:3], "<\\|a|> "), (own[:5], "two"), (own, None)]
    assert got[2] == [([("", "x"), ("odd\nrole\\n", "")], None)]
    assert got[None] == [([("assistant", "alone")], "alone")]
    assert [t for _, t in got[3]] == ["a", "a", "b"]
    digests = {r.conv_id: r for r in chat.chat_digests(examples).collect()}
    assert {k: (r.n_turns, r.loss_chars, r.n_examples) for k, r in digests.items()} == {
        1: (6, 10, 3), 2: (2, 0, 1), 3: (3, 3, 3), None: (1, 5, 1)}


def test_dots_in_urls(spark):
    urls = {"http://a.b/c/../d": "http://a.b/d", "http://a.b/../../d?x=/../y": "http://a.b/d?x=/../y", "http://a.b/c/./d/..": "http://a.b/c/",
            "http://a.b/c/d/.#..": "http://a.b/c/d/#..", "http://a.b/c..d/...": "http://a.b/c..d/...", "http://a.b": "http://a.b", "a/../b": "a/../b"}
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r[0]: r[1] for r in rows.select("url", url_rules.without_dots(F.col("url"))).collect()} == urls


def test_long_ids_beside_null_ids(spark):
    # Made-up turns.
    turns = [(2**60 + i, t, r, f"{i}") for i in range(3) for t, r in enumerate(["user", "assistant"])] + [(None, 0, "assistant", "a")] * 2
    examples = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").coalesce(1))
    digests = [(r.conv_id, r.n_turns, r.loss_chars) for r in chat.chat_digests(examples).collect()]
    assert sorted(digests, key=str) == sorted([(2**60 + i, 2, 1) for i in range(3)] + [(None, 1, 1)] * 2, key=str)


@pytest.mark.parametrize("text", ["<|", "<\\|", "<\\\\|x|>", "<<||", "plain", "\\<|\n"])
def test_chat_escape(text):
    assert chat.unescape(chat.escape(text)) == text and "<|" not in chat.escape(text)
