"""The corpus pipeline over small made-up tables, with one document for each decision."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
BENCHMARK = "item_id long, text string"


def _tables(spark, folder, texts, labels=(), benchmark=()):
    rows = [(i, t, "en", "abc"[i % 3], len(t or "")) for i, t in texts.items()]
    for name, data, schema in (("documents", rows, DOCUMENTS), ("labels", list(labels), LABELS),
                               ("benchmark", list(benchmark), BENCHMARK)):
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _text(rng, words):
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(words))


def _stages(spark, folder):
    """Documents after each stage, by its name."""
    docs, after = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, apply in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stage(apply(spark, docs, folder), "test")
        after[name] = docs
    return after


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(11)
    texts = {i: _text(rng, 60) for i in range(40)}
    texts[100] = "You idiot. You are a moron, you idiot. You scumbag and idiot, you moron."
    texts[101] = texts[3] + " again"
    passage = _text(rng, 15)
    texts[102] = f"{_text(rng, 80)} {passage} {_text(rng, 80)}"
    texts |= {103: None, 104: "", 105: _text(rng, 30_000)}
    after = _stages(spark, _tables(spark, tmp_path, texts, benchmark=[(1, passage), (2, None)]))
    ids = {name: [r.doc_id for r in docs.select("doc_id").collect()]
           for name, docs in after.items()}
    clean = set(texts) - {100}
    assert sorted(ids["toxicity"]) == sorted(clean)
    assert sorted(ids["near duplicates"]) == sorted(clean - {101})
    left = {r.doc_id: r for r in after["benchmark decontamination"].collect()}
    assert set(left) == clean - {101}
    assert passage not in left[102].text and left[102].n_chars == len(left[102].text)
    assert all(left[i].text == texts[i] for i in left if i != 102)
    for name in ("toxicity", "near duplicates", "benchmark decontamination", "source mix"):
        assert after[name].columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert set(ids["source mix"]) <= set(left) and len(ids["source mix"]) > len(set(ids["source mix"]))
    shards = after["shards"]
    assert sorted(ids["shards"]) == sorted(ids["source mix"])
    assert shards.filter("shard is null or shard not between 0 and 15").isEmpty()


def test_columns_of_any_name_pass_every_stage(spark, tmp_path):
    names = ["_id", "_key", "_copy", "_copies", "key", "row", "copies", "draw", "size", "toxicity"]
    rng = random.Random(12)
    folder = _tables(spark, tmp_path, {i: _text(rng, 50) for i in range(12)})
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.select("*", *[F.concat("doc_id", F.lit(name)).alias(name) for name in names])
    for name, apply in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stage(apply(spark, docs, folder), "test")
        rows = docs.collect()
        assert rows, name
        assert all(r[c] == f"{r.doc_id}{c}" for r in rows for c in names), name


@pytest.mark.parametrize("texts", [{}, {1: None, 2: None, 3: ""}])
def test_tables_without_text(spark, tmp_path, texts):
    folder = _tables(spark, tmp_path, texts)
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} <= set(texts)
