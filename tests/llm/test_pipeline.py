"""The stages from raw documents to tokens, over small tables made up here."""

from __future__ import annotations

import random

import pytest

pytest.importorskip("airq.llm.common")

import numpy as np

import corpus_pipeline
from airq.llm import quality


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words)) + "."


@pytest.fixture
def tables(spark, tmp_path):
    """Clean documents, toxic ones (a made-up insult), junk, copies and a leaked passage; ``score`` is the documents' own."""
    passage = prose(900, 40)
    kinds = {
        "clean": [prose(i) for i in range(80)], "toxic": [f"{prose(100 + i)} zorkun {prose(200 + i)}" for i in range(60)],
        "junk": ["BUY!! NOW!! $$$ " * 20 + f"{i}!!" for i in range(60)], "copy": [prose(0)] * 2, "leak": [f"{prose(901)} {passage} {prose(902)}"],
    }
    rows = [(i, text, kind, 7.5) for i, (kind, text) in enumerate((k, t) for k, texts in kinds.items() for t in texts)]
    docs = spark.createDataFrame([*rows, (500, None, "null", None)], "doc_id long, text string, source string, score double")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(kind != "junk"), int(kind == "toxic")) for i, _, kind, _ in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), docs, {i: kind for i, _, kind, _ in rows}


def test_each_stage_drops_its_own_and_keeps_the_columns(spark, tables):
    folder, docs, kinds = tables
    left = docs
    for (name, stage), gone in zip(corpus_pipeline.STAGES[:4], ("toxic", "junk", "copy", "leak")):
        left = spark.createDataFrame(stage(spark, left, folder).collect(), docs.schema)
        assert left.columns == docs.columns, name
        found = [kinds.get(r.doc_id) for r in left.select("doc_id").collect()]
        assert gone not in found and found.count("clean") >= 78, name
    assert {r.score for r in left.where("doc_id < 80").collect()} == {7.5}
    tokens = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in tokens.collect()} == {r.doc_id for r in left.collect()}


def test_a_stage_of_nothing_is_empty(spark, tables):
    folder, docs, _ = tables
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name


def test_long_texts_are_judged_like_short_ones_and_alone():
    rng = np.random.default_rng(1)
    field = quality.LineField(rng.normal(size=27), rng.normal(size=(2, 2)))
    chains = [rng.normal(size=(n, 27)) for n in (3, 40_000, 7, 1, 3)]
    good, moved = field.marginals(chains)
    apart = [field.marginals([c]) for c in chains]
    assert all(np.allclose(g, a[0][0]) for g, a in zip(good, apart)) and np.allclose(moved, sum(m for _, m in apart))
    # A short chain by brute force over all labellings.
    chain = chains[0]
    weights = {}
    for labels in np.ndindex(2, 2, 2):
        total = sum(chain[t] @ field.weights * y for t, y in enumerate(labels)) + sum(field.moves[a, b] for a, b in zip(labels, labels[1:]))
        weights[labels] = np.exp(total)
    for t in range(3):
        assert np.isclose(good[0][t], sum(w for y, w in weights.items() if y[t]) / sum(weights.values()))
