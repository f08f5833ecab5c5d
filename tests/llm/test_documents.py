"""Operators on documents, compared with plain versions over small made-up rows: nulls, empty and very
long texts, repeated rows, empty tables, and extra columns named like the operators' own."""

from __future__ import annotations

import base64
import json
import random
import re
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import languages, mixing, pieces, quality, repeats, secrets, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, doc string, fp int, size int, copies int, row int"
VOCABULARY = {"en": "the of and to in that was for with this", "de": "der und die zu nicht von mit das sich auch"}


def prose(rng: random.Random, n: int, lang: str = "en") -> str:
    stems = VOCABULARY[lang].split()
    return " ".join(rng.choice(stems) + rng.choice(["", rng.choice(stems)]) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    passage = prose(rng, 70)
    texts = [None, "", " \n\t ", "word", "two words", "x" * 50_000, prose(rng, 40_000), passage, passage,
             prose(rng, 30) + " " + passage + " " + prose(rng, 30), passage[:200] + " " + passage, "a b " * 200,
             "Ünïcode\u00a0stays one word \u2028 here", "1234 5678", "a b " * 300]
    texts += [prose(rng, rng.randrange(5, 200), rng.choice(["en", "de"])) for _ in range(60)]
    texts += [t + " more" for t in texts[15:40]]
    out = [(i * 7 % 101, t, "de" if t and "und" in t.split() else "en", [None, "s1", "s2", "hot", "hot", "hot"][i % 6],
            "clash", 1, 2, 3, 4) for i, t in enumerate(texts)]
    return out + out[20:22]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def components(ids: list, near) -> dict:
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in ids:
        for j in ids:
            if i < j and near(i, j):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs, rows, empty):
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    expected = components(sorted(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    got = simhash.simhash_groups(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc: (r.fp % (1 << 64), r.component) for r in got} == {i: (prints[i], expected[i]) for i in prints}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))
    assert simhash.simhash_groups(empty).count() == 0 and simhash.drop_near_duplicates(empty).count() == 0


def test_simhash_index_over_pages(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PAGE", 64)
    rng = np.random.default_rng(3)
    base = int(rng.integers(1 << 62))
    fps = {base ^ int(sum(1 << int(b) for b in rng.choice(24, k, replace=False))) for k in (1, 3, 5, 7) for _ in range(150)}
    fps = sorted(fps | {int(x) for x in rng.integers(1 << 62, size=200)})
    prints = spark.createDataFrame(list(enumerate(fps)), "id long, fp long")
    expected = components(list(range(len(fps))), lambda i, j: (fps[i] ^ fps[j]).bit_count() <= 3)
    from quarry.operators.components import connected_components
    found = {r.id: r.component for r in connected_components(simhash.near_links(prints)).collect()}
    assert {i: found.get(i, i) for i in expected} == expected


def test_repeats_match_plain_windows(docs, rows, empty):
    first: dict[tuple, int] = {}
    for doc, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i:i + 50]), doc)
    expected = {}
    for doc, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = {k for i in range(len(words) - 49) if first[tuple(words[i:i + 50])] < doc for k in range(i, i + 50)}
        expected[doc] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = repeats.remove_repeats(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == expected
    assert sum(n for _, n, _ in expected.values()) > 200
    assert repeats.remove_repeats(empty).count() == 0


def der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def test_secrets(spark, docs, rows, empty):
    # All keys and tokens here are made up for the test.
    number = b"\x01" * 64
    key = der(0x30, der(2, b"\0"), *[der(2, number)] * 8)
    b64 = base64.b64encode(key).decode()
    broken = base64.b64encode(key[:-3]).decode()
    part = lambda d: base64.urlsafe_b64encode(json.dumps(d).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'made up'})}.{'c2lnbmF0dXJl' * 3}"
    pem = "\n".join(b64[i:i + 64] for i in range(0, len(b64), 64))
    kinds = lambda t: [(t[a:b], k) for a, b, k in secrets.secret_spans(t)]
    assert kinds(f"é {pem} end") == [(pem, "key")]
    for encoded in (pem, b64):
        for after in ("end", "end\nand more words", "x" * 900):
            assert kinds(f"{encoded}\n{after}") == [(encoded, "key")]
    assert kinds(f"x {key.hex()} y") == [(key.hex(), "hex"), (key.hex(), "key")]
    assert kinds(broken) == [] and kinds(f"{token} and {token[3:]}") == [(token, "token")]
    assert kinds("PassWord = 'abcdefgh' token:short ſecret=abcdefghijk") == [("PassWord = 'abcdefgh", "assign")]
    assert kinds("AKIAABCDEFGHIJKL AKIASHORT") == [("AKIAABCDEFGHIJKL", "access")]
    blocks = b"".join(len(x).to_bytes(4, "big") + x for x in (b"none", b"none", b""))
    ssh = b"openssh-key-v1\0" + blocks + (1).to_bytes(4, "big") + b"\0\0\0\x20" + b"p" * 32 + b"\0\0\0\x40" + b"s" * 64
    assert [k for _, _, k in secrets.secret_spans(base64.b64encode(ssh).decode())] == ["ssh"]
    assert secrets.find_secrets(docs).count() == len(rows)
    more = spark.createDataFrame([(1, f"a {token} b"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.text for r in secrets.mask_secrets(more).orderBy("doc_id").collect()] == ["a [SECRET] b", None, ""]
    assert secrets.find_secrets(empty).count() == 0 and secrets.mask_secrets(empty).count() == 0


def test_secrets_in_other_forms():
    # All keys here are made up for the test.
    keys = [der(0x30, der(2, b"\0"), *[der(2, bytes([i]) * size)] * 8) for i, size in ((1, 64), (2, 64), (3, 61))]
    one, two, three = (base64.b64encode(k).decode().rstrip("=") for k in keys)
    lines = [one[i:i + 64] for i in range(0, len(one), 64)]
    found = lambda t: [(t[a:b], k) for a, b, k in secrets.secret_spans(t) if k != "hex"]
    for end in ("\\n", "\\r\\n", "\\\\n", "\n    ", "\r\n\t"):
        for after in ("", f"{end}-----END PRIVATE KEY-----", f"{end}more"):
            assert found(f"-----BEGIN PRIVATE KEY-----{end}{end.join(lines)}{after}") == [(end.join(lines), "key")]
    assert found("\n".join([one, two, three, one])) == [(k, "key") for k in (one, two, three, one)]
    assert found(f"{'MA' * 40}\n{one}") == [(one, "key")]
    upper = keys[0].hex().upper()
    assert found(f"x {upper} y") == [(upper, "key")] and secrets.secret_spans("AB12" * 20) == []


@pytest.mark.parametrize("unit", [base64.b64encode(b"openssh-key-v1\0" + b"\0\0\0\x04none" * 2).decode(), "MIIEpAIBAAKCAQEA", "MIIEpAIBAAKCAQEA\n", "30820101020100"])
def test_secret_scan_takes_linear_time(unit):
    # Made-up text that is full of beginnings of keys.
    started = time.process_time()
    assert not [k for _, _, k in secrets.secret_spans(unit * (3_000_000 // len(unit))) if k != "hex"]
    assert time.process_time() - started < 60


def test_base_secrets_match_plain_search(rows):
    rng = random.Random(12)
    parts = ["password", "Token", "api_key", "APIKEY", " = ", ": ", "=", '"', "'", "abcdefgh", "short", "AKIA", "ABCDEFGHIJKL1234", "0123456789abcdef" * 2,
             "ab12", " ", "\n", "é", "K", "sec", "secret", "ſecret"]
    for text in ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(2000)] + [r[1] or "" for r in rows]:
        low = "".join(c.lower() if c.isascii() else c for c in text)
        expected, at = [], 0
        while m := re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""").search(low, at):
            expected += [(*m.span(), "assign")] * (len(m[2]) >= 8)
            at = m.end()
        for kind, pattern, least in (("access", "AKIA[A-Z0-9]+", 16), ("hex", "[0-9a-f]+", 32)):
            expected += [(*m.span(), kind) for m in re.finditer(pattern, text) if len(m[0]) >= least]
        assert sorted(s for s in secrets.secret_spans(text) if s[2] in secrets.BASE_KINDS) == sorted(expected)


def test_quality_counts(docs, rows, empty):
    def counts(text: str | None) -> tuple:
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = {w: windows.count(w) for w in set(windows)} if len(windows) < 2_000 else {}
        repeated = {k for i, w in enumerate(windows) if seen.get(w, 0) > 1 for k in range(i, i + 8)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)

    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    for doc, text, *_ in rows:
        r = got[doc]
        if len(text or "") < 20_000:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(text), text
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.kept and r.base_failed)
    assert quality.judge_quality(empty).count() == 0


def test_quality_fences_adapt(spark):
    # Made-up texts: symbols are usual in source "code", odd in source "news".
    rng = random.Random(5)
    text = lambda share: " ".join(w + ("##" if rng.random() < share else "") for w in prose(rng, 100).split())
    data = [(i, text(0.9), "en", "code") for i in range(300)] + [(1000 + i, text(0.9 if i < 5 else 0), "en", "news") for i in range(300)]
    got = {r.doc_id: r.kept for r in quality.judge_quality(
        spark.createDataFrame(data, "doc_id long, text string, lang string, source string")).collect()}
    assert all(got[i] for i in range(300)) and not any(got[1000 + i] for i in range(5)) and all(got[1005 + i] for i in range(295))


def test_quality_fences_of_mostly_zero_signals(spark):
    # Made-up texts: a few symbols are usual in a fifth of source "shop" and in hardly any text of source "novel".
    rng = random.Random(6)

    def text(symbols: int) -> str:
        words = prose(rng, 100).split()
        return " ".join(w + "$" * (i < symbols) for i, w in enumerate(words))

    data = [(i, text(40 * (i < 60)), "en", "shop") for i in range(300)]
    data += [(1000 + i, text(40 * (i < 3)), "en", "novel") for i in range(300)]
    got = {r.doc_id: r.beyond for r in quality.judge_quality(
        spark.createDataFrame(data, "doc_id long, text string, lang string, source string")).collect()}
    assert {i for i, beyond in got.items() if "symbol_share" in beyond} == {1000, 1001, 1002}


@pytest.mark.parametrize("size", [40, 199, 200])
def test_quality_of_small_sources(spark, size):
    # Made-up texts: a source of clean documents full of symbols, in a language that is mostly prose.
    rng = random.Random(7)
    code = [(i, " ".join(w + "##" for w in prose(rng, 60).split()), "en", "code") for i in range(size)]
    news = [(1000 + i, prose(rng, 60), "en", f"news{i % 3}") for i in range(2000)]
    got = quality.judge_quality(spark.createDataFrame(code + news, "doc_id long, text string, lang string, source string"))
    assert got.where("array_contains(beyond, 'symbol_share')").count() == 0


def test_mixing_targets(docs, rows, empty):
    plan = mixing.with_copies(sized := mixing.sizes(docs), mixing.source_plan(sized)).collect()
    assert len(plan) == len(rows)
    sources = {}
    for r in plan:
        assert r.copies <= 3 and r.size == len(WORD.findall({x[0]: x[1] for x in rows}[r.doc_id] or ""))
        sources.setdefault(r.source, r.mix)
    total = sum(m.source_size for m in sources.values())
    order = sorted(sources, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, open_ = {}, set(order)
    while True:
        level = (total - sum(target.values())) / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 3 * sources[s].source_size}
        if not full:
            break
        target |= {s: 3 * sources[s].source_size for s in full}
        open_ -= full
    target |= {s: level * weight[s] for s in open_}
    assert {s: pytest.approx(target[s]) for s in order} == {s: m.target for s, m in sources.items()}
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in plan)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix_sources(docs).collect()))
    assert mixing.mix_sources(empty).count() == 0


def test_languages(spark, docs, rows, empty):
    rng = random.Random(9)
    model = languages.train(docs.where(F.col("doc_id") > 15))
    both = prose(rng, 60, "de") + " " + prose(rng, 40, "en")
    texts = [None, "", "12 34 !", prose(rng, 80, "en"), prose(rng, 80, "de"), both, prose(rng, 30_000, "de")]
    found = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = [[(x.lang, round(x.share, 1)) for x in r.l] for r in found.select("id", languages.identify(found, model).alias("l")).orderBy("id").collect()]
    assert got == [[], [], [], [("en", 1.0)], [("de", 1.0)], [("de", 0.6), ("en", 0.4)], [("de", 1.0)]]
    nothing = languages.train(empty)
    assert all(r[0] == [] for r in docs.select(languages.identify(docs, nothing)).collect())
    assert empty.select(languages.identify(empty, model)).count() == 0


def test_tokens_equal_library(docs, rows, empty):
    import sentencepiece
    reference = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    got = pieces.encode_texts(docs)
    texts = {r[0]: r[1] for r in rows}
    assert {r.doc_id: r.token_ids for r in got.collect()} == {i: reference.encode(t or "") for i, t in texts.items()}
    assert got.where("restored").count() == len(rows)
    decoded = got.select("doc_id", pieces.decode_ids(got).alias("text")).collect()
    assert {r.doc_id: r.text for r in decoded} == {i: t or "" for i, t in texts.items()}
    assert pieces.encode_texts(empty).count() == 0


@pytest.mark.parametrize("text", ["    if (x) {\n\t return  1;", "aaaaaaaaaaaaaaa", "🙂 漢字かな 한글 ñ", "=====----- ....", "x\u0001y", "  "])
def test_tokens_of_odd_texts(text):
    import sentencepiece
    model = pieces.PieceModel.load(pieces.default_model())
    ids, _ = pieces.Encoder(model)([text])
    assert ids.tolist() == sentencepiece.SentencePieceProcessor(model_file=pieces.default_model()).encode(text)
    assert pieces.decode(model, ids.tolist()) == text
