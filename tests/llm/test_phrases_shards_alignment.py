"""Phrase mining, sharding and tokenizer alignment, compared with plain versions over small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from quarry.llm import alignment, phrase_trie, phrases, shards

SCHEMA = "doc_id long, text string, lang string, key long, n int, shard string, links int"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    stems = ["the", "new", "york", "times", "red", "a", "Tab\tbed", "x,", "end.", "Ünï", "ice  cream", "o\nk"]
    texts = [" ".join(rng.choice(stems) for _ in range(rng.randrange(1, 80))) for _ in range(150)]
    texts += [None, "", " ", "  lead and trail \n ", "one", "New York Times " * 400, "y" * 3000, "<|endoftext|> plain",
              "mark ▁ here", "a b c " * 30, "a b 　 c\r\n\r\n  d", "\x00 \x1c zero", "don't stop 12,345.67!! 🎉🎉"]
    return [(i if i % 50 else None, t, [None, "en", "en", "de"][i % 4], 1, 2, "clash", 3) for i, t in enumerate(texts + texts[:9])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def plain_phrases(rows: list[tuple], min_count: int, top: int) -> list[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    seen, n, out = defaultdict(Counter), Counter(), []
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in (1, 2, 3):
                seen[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, f in seen.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        found = []
        for p, a in frequent.items():
            if any(p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in frequent.items() if len(q) > len(p)):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("most", [phrases.PART, 7])
def test_phrases(docs, rows, monkeypatch, most):
    monkeypatch.setattr(phrases.trie_counts, "__defaults__", (most,))
    expected = plain_phrases(rows, 4, 25)
    assert sorted(map(tuple, phrases.mine_phrases(docs, min_count=4, top=25).collect())) == expected
    assert {r[0] for r in expected} == {"en", "de", "und"}


def test_phrases_of_an_empty_table(docs):
    assert phrases.mine_phrases(docs.where("false")).count() == 0


def test_phrases_read_the_texts_once(spark, docs, rows):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    assert phrases.mine_phrases(docs.mapInArrow(counted, docs.schema), min_count=4, top=25).count() > 0
    assert read.value == len(rows)


def test_stored_rows_of_hashes_end_with_a_piece():
    numbers = np.append(np.random.default_rng(3).integers(0, 900, 50_000), 0)
    hashes = np.append(0, np.arange(1, 900) * 7).astype(np.uint64)
    stored = [np.frombuffer(r, np.uint64) for r in phrases.hashed_rows(numbers, hashes).to_pylist()]
    assert len(stored) > 10 and all(r[-1] == 0 for r in stored)
    assert np.concatenate(stored).tolist() == hashes[numbers].tolist()


def test_trie_with_crowded_nodes():
    rng = np.random.default_rng(2)
    words = rng.integers(1, 1 << 62, 700).astype(np.uint64)
    pairs = {(i, j, -1) for i in range(20) for j in range(600)} | {(i, i + 1, i + 2) for i in range(690)}
    rows = np.array(sorted(pairs))
    trie = phrase_trie.PhraseTrie(np.where(rows >= 0, words[rows], 0).astype(np.uint64))
    text = rng.integers(0, 700, 20_000)
    text[:600] = np.arange(600)
    ids = trie.ids(np.append(words, np.uint64(5)))
    assert ids[-1] == -1
    seen = Counter(zip(text, text[1:])) + Counter(zip(text, text[1:], text[2:]))
    assert trie.count(ids[text]).tolist() == [seen[tuple(r[r >= 0])] for r in rows]


def test_shards(spark, docs, rows):
    got = shards.assign_shards(docs, n_shards=7).collect()
    assert len(got) == len(rows) and got[0].__fields__[:-2] == [c for c in docs.columns if c != "shard"]
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(slots) == 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shards.assign_shards(docs.where("false")).count() == 0


def test_shards_keep_most_rows_in_place(spark):
    def placed(n: int, n_shards: int) -> dict:
        return {r.id: r.shard for r in shards.assign_shards(spark.range(n), "id", n_shards).collect()}

    before = placed(20_000, 8)
    assert placed(20_000, 8) == before
    for n, k, most in ((20_000, 9, 0.2), (21_000, 8, 0.05)):
        after = placed(n, k)
        assert sum(after[i] != s for i, s in before.items()) < most * len(before)


def plain_alignment(text: str | None, a: Tokenizer, b, sizes_a: dict, sizes_b: dict) -> tuple[str, Counter]:
    if not text:
        return "", Counter()
    a, b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    if b"".join(sizes_a[i] for i in a) != (" " + text).encode() or b"".join(sizes_b[i] for i in b) != (" " + text).encode():
        return "", Counter()
    spans = []
    for ids, table in ((a, sizes_a), (b, sizes_b)):
        ends = np.cumsum([len(table[i]) for i in ids]).tolist()
        spans.append(list(zip([0, *ends], ends, ids)))
    links = Counter((x, y) for s, e, x in spans[0] for t, f, y in spans[1] if s < f and t < e)
    cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
    groups = ["|".join(",".join(str(i) for s, e, i in side if low <= s and e <= high) for side in spans)
              for low, high in zip([0, *cuts], cuts)]
    return ";".join(groups), links


def test_alignment(docs, rows):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_FILE))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_FILE))
    encoder = alignment.TokenizerPair.load().encoder
    short = [r for r in rows if len(r[1] or "") < 4000]
    expected = [plain_alignment(r[1], a, b, encoder.a.tokens, encoder.b.tokens) for r in short]
    texts = alignment.align_texts(docs.where("text is null or length(text) < 4000"))
    got = sorted((r.groups, r.n_links, r.n_groups, sorted(map(tuple, r.links))) for r in texts.collect())
    assert got == sorted((g, sum(x.values()), g.count(";") + bool(g), sorted((*k, n) for k, n in x.items())) for g, x in expected)
    assert sum(g == "" for g, _ in expected) == 3

    n_docs = Counter(k for _, x in expected for k in x)
    best = {i: max(n for (j, _), n in n_docs.items() if j == i) for i, _ in n_docs}
    sums = sorted((sum(m for k, m in x.items() if n_docs[k] == best[k[0]]), sum(m * n_docs[k] for k, m in x.items())) for _, x in expected)
    for most in (alignment.PART, 50):
        assert sorted((r.n_best, r.count_sum) for r in alignment.weigh_links(texts, most).collect()) == sums
    assert alignment.weigh_links(alignment.align_texts(docs.where("false"))).count() == 0
