"""Word-for-word search against a plain scan of every document."""

from __future__ import annotations

import re

import pytest

from quarry.plans import phrase_search as ps
from quarry.session import scratch_path
from quarry.sources.tables import read_table


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def plain_hits(docs: dict, texts: dict) -> set[tuple]:
    docs = {i: tokens(t) for i, t in docs.items()}
    found = set()
    for item, text in texts.items():
        phrases = [p for p in map(tokens, re.split(r"[.!?\n]", text or "")) if len(p) > 1]
        for no, phrase in enumerate(phrases, 1):
            for doc, words in docs.items():
                at = [i for i in range(len(words) - len(phrase) + 1) if words[i:i + len(phrase)] == phrase]
                if at:
                    found.add((item, no, doc, len(at), at[0]))
    return found


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_finds_what_a_plain_scan_finds(spark, request, folder):
    base = request.getfixturevalue(folder)
    docs = {r.doc_id: r.text for r in read_table(spark, base, "documents").collect()}
    texts = {r.item_id: r.text for r in read_table(spark, base, "benchmark").collect()}
    got = [tuple(r) for r in ps.document_phrase_search(spark, base).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_hits(docs, texts)


def test_segments_can_be_added_repeated_and_merged(spark):
    docs = {1: "a b a b a b", 2: "A, b! A -- B?", 3: None, 4: "", 5: "b", 6: "x a b c", 7: "a b c", 8: "the a b a"}
    texts = {1: "a b. A b a! one\nb c?", 2: "a b", 3: None, 4: "a b c d. b", 5: "a b a b a"}
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    asked = ps.sentences(spark.createDataFrame(list(texts.items()), "item_id long, text string"))
    index, merged = scratch_path(spark, "index"), scratch_path(spark, "index")
    for name, part in (("one", "doc_id < 4"), ("two", "doc_id >= 4"), ("one", "doc_id < 4")):
        ps.add_segment(rows.where(part), index, name)
    ps.merge_segments(spark, index, merged)
    for path in (index, merged):
        assert {tuple(r) for r in ps.find_phrases(ps.read_index(spark, path), asked).collect()} == plain_hits(docs, texts)
