"""The corpus pipeline over small made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from quarry.llm import languages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, extra int"
WORDS = {"en": "the of and to in that was for with this", "de": "der und die zu nicht von mit das sich auch"}


def made_up(rng: random.Random, lang: str, n: int = 60) -> str:
    stems = WORDS[lang].split()
    return " ".join(rng.choice(stems) + rng.choice(["", rng.choice(stems)]) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(8)
    texts = [(made_up(rng, lang), lang) for lang in ("en", "de") * 40]
    texts += [texts[0], texts[0], (None, "en"), ("", None), ("½ ² 12", None), ("password = hunter2hunter2 " + made_up(rng, "en"), "en"),
              ("это совсем другой язык и никто его здесь не учил " * 5, None)]
    return [(i, t, lang, ["a", "b", None][i % 3], len(t or ""), 1) for i, (t, lang) in enumerate(texts)]


def test_only_documents_in_unknown_languages_go(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert {r.doc_id for r in kept} == {r[0] for r in rows} - {82, 83, 84, 86}
    nearest = docs.select("doc_id", languages.identify(docs, languages.train(docs)).alias("l")).collect()
    assert {r.doc_id for r in nearest if not r.l} == {82, 83, 84}


def test_documents_stay_if_no_language_can_be_learned(spark, rows):
    docs = spark.createDataFrame([(*r[:2], None, *r[3:]) for r in rows], SCHEMA)
    assert sorted(map(str, corpus_pipeline.keep_known_languages(spark, docs, "").collect())) == sorted(map(str, docs.collect()))


def test_all_stages(spark, rows, tmp_path):
    docs = spark.createDataFrame(rows, SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:4]:
        after = stage(spark, docs, "")
        assert after.columns == docs.columns, name
        assert stage(spark, docs.where("false"), "").count() == 0
        docs = after
    texts = [r.text for r in docs.collect()]
    assert texts and not any("hunter2" in t for t in texts)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(tokens) == len(texts) and all(r.n_tokens > 0 and r.restored for r in tokens)
